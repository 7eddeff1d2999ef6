"""Toxicity scores that see through disguised words.

Insults are often written as ``1d10t``, ``i d i o t`` or ``idiooot``.  A word that
looks disguised becomes a lattice: each symbol may stand for itself, for a letter
that it resembles, for a gap between words, or for nothing.  A Viterbi search finds
the reading that is likeliest under a character language model of the corpus and the
costs of the disguise.  The restored text is then scored by a logistic regression on
its words and their beginnings.

A null or empty text has no words and gets the score of a text without evidence.
Without labelled rows of both kinds, every text scores 0.  Rows with a null label
are not learnt from.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpscope.sinks.storage import stored

#: Letters that a symbol may stand for.
RESEMBLES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "!": "i", "|": "il", "@": "a", "$": "s", "+": "t", "€": "e",
}
#: Costs, in nats, of reading a symbol as a letter, of leaving out a repeated letter, of
#: leaving out a symbol or space between letters, and of a gap between words there.
AS_LETTER, REPEATED, LEFT_OUT, GAP = 1.0, 1.0, 1.0, 1.0
#: Letters of context in the language model, words it must have seen so often, and readings kept per symbol.
CONTEXT, SEEN, BEAM = 4, 3, 16
#: Tokens remembered while reading.
REMEMBERED = 200_000
#: A longer token, such as a key or an address, is no disguised word.
LONGEST = 40

#: Beginnings of words that are evidence beside whole words.
BEGINNINGS = (4, 5, 6)
#: Evidence must occur in so many toxic documents, and so much more often than chance.
LEAST, LIFT = 3, 2.0
#: Weight of the penalty on large coefficients.
PENALTY = 2e-5

_EDGES = "".join(chr(code) for code in range(33, 127) if not chr(code).isalnum()) + "«»“”„‘’…–—"
_LEADING = "".join(sign for sign in _EDGES if sign not in RESEMBLES)
_LETTER = re.compile(r"[^\W\d_]")
_REPEATS, _THRICE = re.compile(r"(\w)\1+"), re.compile(r"(\w)\1\1")
_LONG_REPEATS = re.compile(r"(.)\1{3,}")
_SPACED = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")


class Speller:
    """A character language model of the corpus, and the likeliest reading of disguised words under it."""

    def __init__(self, words: dict[str, int]):
        self.words = frozenset(words)
        self.counts: Counter[str] = Counter()
        for word, n in words.items():
            spelt = f" {word} "
            for at in range(1, len(spelt)):
                for start in range(max(0, at - CONTEXT), at + 1):
                    self.counts[spelt[start : at + 1]] += n
                    self.counts[spelt[start:at] + "\0"] += n

    @functools.cached_property
    def cost(self):
        """Negative logarithm of the probability of a letter after others, backing off to shorter contexts."""

        @functools.lru_cache(1 << 18)
        def cost(context: str, letter: str) -> float:
            if seen := self.counts.get(context + letter):
                return math.log(self.counts[context + "\0"] / seen)
            return 1.0 + cost(context[1:], letter) if context else 12.0

        return cost

    def __getstate__(self) -> dict:
        return {"words": self.words, "counts": self.counts}

    def is_stretched(self, word: str) -> bool:
        """Whether letters of ``word`` are repeated as no known word has them."""
        if word in self.words or not _REPEATS.search(word):
            return False
        return bool(_THRICE.search(word)) or _REPEATS.sub(r"\1", word) in self.words

    def restore(self, disguised: str) -> str:
        """The likeliest words behind ``disguised``, separated by spaces."""
        cost = self.cost
        beam = {" ": (0.0, " ")}
        before = ""
        for symbol in _LONG_REPEATS.sub(r"\1\1\1", disguised) + "\n":
            if symbol == "\n":
                readings = [(" ", 0.0)]
            elif _LETTER.match(symbol):
                readings = [(symbol, 0.0)] + ([("", REPEATED)] if symbol == before else [])
            else:
                readings = [("", LEFT_OUT), (" ", GAP)] + [(letter, AS_LETTER) for letter in RESEMBLES.get(symbol, "")]
            after: dict[str, tuple[float, str]] = {}
            for context, (spent, text) in beam.items():
                for letter, extra in readings:
                    if letter == "" or (letter == " " and context[-1] == " "):
                        total, now, read = spent + extra, context, text
                    else:
                        total, now, read = spent + extra + cost(context, letter), (context + letter)[-CONTEXT:], text + letter
                    if now not in after or total < after[now][0]:
                        after[now] = (total, read)
            beam = dict(sorted(after.items(), key=lambda state: state[1][0])[:BEAM]) if len(after) > BEAM else after
            before = symbol
        return min(beam.values())[1].strip()


def words_of(token: str, speller: Speller) -> list[str]:
    """The words that a lower-case run of characters without white space stands for."""
    core = token.rstrip(_EDGES).lstrip(_LEADING)
    if core.isalpha() and not speller.is_stretched(core):
        return [core]
    if not _LETTER.search(core):
        return []
    if len(_LONG_REPEATS.sub(r"\1\1\1", core)) > LONGEST:
        return re.findall(r"[^\W\d_]+", core)
    return speller.restore(core).split()


def evidence(words: Iterable[str]) -> list[str]:
    """Whole words, and beginnings of longer ones with a mark."""
    found = []
    for word in words:
        found.append(word)
        found += [word[:size] + "~" for size in BEGINNINGS if len(word) > size]
    return found


class Reader:
    """Finds the evidence in texts, and remembers what tokens stand for while it reads."""

    def __init__(self, speller: Speller, wanted: dict[str, float] | None = None):
        self.speller, self.wanted = speller, wanted
        #: Wanted beginnings, and the first letters of each; most words need no closer look.
        self.beginnings = {part[:-1]: part for part in wanted or () if part.endswith("~")}
        self.openings = {beginning[: BEGINNINGS[0]] for beginning in self.beginnings}
        #: Tokens that were seen before, without and with evidence.
        self.dull: set[str] = set()
        self.telling: dict[str, list[str]] = {}

    def _parts(self, words: list[str]) -> list[str]:
        if self.wanted is None:
            return evidence(words)
        found = [word for word in words if word in self.wanted]
        for word in words:
            if word[: BEGINNINGS[0]] in self.openings:
                found += [self.beginnings[word[:size]] for size in BEGINNINGS if len(word) > size and word[:size] in self.beginnings]
        return found

    def _evidence_in(self, token: str) -> list[str]:
        core = token if token.isalpha() else token.rstrip(_EDGES).lstrip(_LEADING)
        if core in self.dull:
            return []
        if core.isalpha() and (core in self.speller.words or not _REPEATS.search(core)):
            # A plain word stands for itself.
            if self.wanted is not None and core not in self.wanted and core[: BEGINNINGS[0]] not in self.openings:
                return []
            return self._parts([core])
        return self._parts(words_of(token, self.speller))

    def read(self, text: str | None) -> set[str]:
        """The distinct evidence in the restored text."""
        text = (text or "").lower()
        words = text.split()
        found: set[str] = set()
        for token in set(words) - self.dull:
            parts = self.telling.get(token)
            if parts is None:
                if len(self.dull) + len(self.telling) >= REMEMBERED:
                    self.dull.clear()
                    self.telling.clear()
                parts = self._evidence_in(token)
                if not parts:
                    self.dull.add(token)
                    continue
                self.telling[token] = parts
            found.update(parts)
        # Only texts with three single characters in a row can have a word with gaps.
        lengths = list(map(len, words))
        if lengths.count(1) >= 3 and b"\1\1\1" in bytes(map((1).__eq__, lengths)):
            for spaced in _SPACED.finditer(text):
                found.update(self._parts(self.speller.restore(spaced[0]).split()))
        return found


class Model:
    """What to look for in a text, and how much each piece of evidence weighs."""

    def __init__(self, speller: Speller, weights: dict[str, float], shift: float):
        self.speller, self.weights, self.shift = speller, weights, shift


def fit(read: DataFrame, parts: list[str], n_toxic: int, n: int) -> tuple[np.ndarray, float]:
    """Weights of ``parts`` and shift of a logistic regression on ``read`` (toxic, parts).

    Toxic and other documents weigh the same in sum.
    """
    weight = F.when(F.col("toxic") == 1, 0.5 / n_toxic).otherwise(0.5 / (n - n_toxic))
    vectors = CountVectorizerModel.from_vocabulary(parts, inputCol="parts", outputCol="features")
    rows = vectors.transform(read.withColumn("weight", weight)).select(F.col("toxic").cast("double").alias("label"), "weight", "features")
    fitted = LogisticRegression(weightCol="weight", regParam=PENALTY, standardization=False).fit(rows)
    return fitted.coefficients.toArray(), fitted.intercept


def _spelling(labelled: DataFrame) -> Speller:
    """A speller that knows the plain words of all labelled documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter[str] = Counter()
            for text in batch.column("text"):
                words.update((text.as_py() or "").lower().split())
            kept = [(core, n) for word, n in words.items() if (core := word.strip(_EDGES)).isalpha() and len(core) <= LONGEST]
            yield pa.RecordBatch.from_pydict({"word": pa.array([word for word, _ in kept], pa.string()), "n": pa.array([n for _, n in kept], pa.int64())})

    words = labelled.mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= SEEN)
    table = words.toArrow()
    return Speller(dict(sorted(zip(table["word"].to_pylist(), table["n"].to_pylist()))))


def learn(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> Model:
    """Fit speller and weights on every document that ``labels`` (doc_id, 0 or 1) has a label for."""
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic")).filter("toxic IS NOT NULL")
    given = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # Labels are a few bytes each, so they go to the texts and no text has to move.
    labelled = stored(given.join(F.broadcast(known), "doc_id").select("text", "toxic"), "toxicity-labelled")
    speller = _spelling(labelled)
    n, n_toxic = labelled.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    if not 0 < n_toxic < n:
        return Model(speller, {}, -math.inf)

    def counts(toxic: bool, wanted: dict[str, int] | None, least: int) -> dict[str, int]:
        """How many toxic or other documents hold each piece of evidence, if at least so many do."""

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader = Reader(speller, wanted)
            for batch in batches:
                found = Counter(chain.from_iterable(reader.read(text.as_py()) for text in batch.column("text")))
                yield pa.RecordBatch.from_pydict({"part": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

        own = labelled.filter((F.col("toxic") == 1) == toxic).select("text")
        found = own.mapInArrow(counted, "part string, n bigint").groupBy("part").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
        table = found.toArrow()
        return dict(zip(table["part"].to_pylist(), table["n"].to_pylist()))

    in_toxic = counts(True, None, LEAST)
    in_others = counts(False, in_toxic, 1)
    parts = sorted(part for part, held in in_toxic.items() if held >= LIFT * (n_toxic / n) * (held + in_others.get(part, 0)))
    if not parts:
        return Model(speller, {}, 0.0)
    telling = dict.fromkeys(parts, 0)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(speller, telling)
        for batch in batches:
            found = [sorted(reader.read(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "parts": pa.array(found, pa.list_(pa.string()))})

    read = stored(labelled.mapInArrow(listed, "toxic int, parts array<string>"), "toxicity-evidence")
    weights, shift = fit(read, parts, n_toxic, n)
    return Model(speller, dict(zip(parts, map(float, weights))), float(shift))


def score(text: Column | str, model: Model) -> Column:
    """How likely each text is toxic, from 0 to 1."""

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(model.speller, model.weights)
        for texts in batches:
            raw = [model.shift + sum(map(model.weights.__getitem__, sorted(reader.read(own.as_py())))) for own in texts]
            yield pa.array(np.exp(-np.logaddexp(0, -np.array(raw, float))))

    return F.arrow_udf(scored, "double").asNondeterministic()(text)
