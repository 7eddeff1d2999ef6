"""Scoring texts with a stupid-backoff model of word pairs counted in the corpus itself.

A pair of neighbouring words a b that the corpus holds at least MIN_COUNT times
scores log(count(a b) / count(a)); any other backs off to BACKOFF times the share
of b among all words.  A document's score is the mean over its words; the first
word always backs off.

Words and pairs are counted exactly, in tables partitioned by hash.  Only the counts of
frequent words, and of pairs of the most common ones, are held by every task; a fixed
share of all words bounds their number.

Words are runs of anything but space and U+0009..U+000D, A-Z in lower case.  A
null text or one without words has no score (null).
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from dumpscope.sinks.storage import stored

BACKOFF, MIN_COUNT = 0.4, 2
#: Tasks hold the counts of words that make up more than one in two to the power of this.
HELD_BITS = 20
#: They also hold the counts of pairs whose words both make up more than one in so many.
COMMON = 2_000
#: A pair of held words is one number: the first word's name in the upper bits.
KEY_BITS, KEY_MASK = 32, (1 << 32) - 1

#: Tasks read so many bytes of text at a time (more, where one text is longer).
BLOCK_BYTES = 1 << 19
#: Word hashes are polynomials of this number.
BASE = 0x9E3779B97F4A7C15


def _mixed(values: np.ndarray) -> np.ndarray:
    """A random-looking number for every number, different ones for different ones."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTES = np.arange(256)
_IN_WORD = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))
_WEIGHTS = _mixed(np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(BASE))


@functools.lru_cache(2)
def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def hash_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in texts that lie end to end in ``data``, and how many each text has."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    inside = _IN_WORD[data]
    goes_on = inside[:-1] & inside[1:]
    cuts = ends[(ends > 0) & (ends < len(data))]
    goes_on[cuts - 1] = False
    starts = np.flatnonzero(inside & ~np.append(False, goes_on))
    stops = np.flatnonzero(inside & ~np.append(goes_on, False)) + 1
    size = 1 << len(data).bit_length()
    sums = np.append(np.uint64(0), np.cumsum(_WEIGHTS[data] * _powers(BASE, size)[: len(data)]))
    # What a word adds to the sums, moved back to where all words start.
    hashes = _mixed((sums[stops] - sums[starts]) * _powers(pow(BASE, -1, 1 << 64), size)[starts])
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)


def read_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of all words and the places of their texts, a block of whole texts at a time."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, places, data = texts.buffers()
    places = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(places, places[first] + BLOCK_BYTES, "right")) - 1)
        hashes, sizes = hash_words(data[places[first] : places[last]], places[first + 1 : last + 1] - places[first])
        yield hashes, np.repeat(np.arange(first, last), sizes)
        first = last


class FrequentWords:
    """Counts of the most frequent words, which are named 1, 2, ... by falling count.

    Any other word is named by its hash.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = np.lexsort((hashes, -counts))
        self.logs = np.concatenate([np.zeros(1), np.log(counts[order])])
        places = np.argsort(hashes[order])
        # The last entry stands for no word, and ends every search.
        self.hashes = np.append(hashes[order][places], np.uint64(2**64 - 1))
        self.places = np.append(places + 1, -1)
        # Where the hashes with the same first bits start; few share them.
        bits = len(self.hashes).bit_length() + 2
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(self.hashes, np.arange(1 << bits, dtype=np.uint64) << self.shift)
        self.longest = int(np.diff(self.starts, append=len(self.hashes)).max())

    def names(self, hashes: np.ndarray) -> np.ndarray:
        at = self.starts[hashes >> self.shift]
        for _ in range(self.longest):
            at += self.hashes[at] < hashes
        return np.where(self.hashes[at] == hashes, self.places[at], hashes.view(np.int64))

    def read(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The names of all words and the places of their texts, a block of whole texts at a time."""
        for hashes, places in read_words(texts):
            yield self.names(hashes), places

    def are_held(self, names: np.ndarray) -> np.ndarray:
        return (names > 0) & (names < len(self.logs))

    def log_counts(self, names: np.ndarray) -> np.ndarray:
        """Logarithms of the counts, 0 for words that aren't held."""
        return self.logs[np.where(self.are_held(names), names, 0)]


def count_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): the hash of every word of the corpus and how often it occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, _ in read_words(batch.column(0)):
                words, n = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": pa.array(words.view(np.int64)), "n": pa.array(n.astype(np.int64))})

    return documents.select(text).mapInArrow(counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def pair_keys(names: np.ndarray, texts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and texts of the wanted pairs of neighbours; a pair lies within one text."""
    wanted = wanted & (texts[:-1] == texts[1:])
    return (names[:-1][wanted] << KEY_BITS) | names[1:][wanted], texts[:-1][wanted]


def common_pairs(names: np.ndarray, texts: np.ndarray, n_common: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and texts of the pairs of two of the ``n_common`` most frequent words."""
    common = (names > 0) & (names <= n_common)
    return pair_keys(names, texts, common[:-1] & common[1:])


def count_common_pairs(documents: DataFrame, frequent: FrequentWords, n_common: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and counts of known pairs of common words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, texts in frequent.read(batch.column(0)):
                pairs, n = np.unique(common_pairs(names, texts, n_common)[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs), "n": pa.array(n.astype(np.int64))})

    found = documents.select("text").mapInArrow(counted, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    table = found.filter(F.col("n") >= MIN_COUNT).toArrow().sort_by("pair")
    return table["pair"].to_numpy(), table["n"].to_numpy()


def held_score(text: Column | str, frequent: FrequentWords, n_common: int, pairs: tuple[np.ndarray, np.ndarray], backoff: float) -> Column:
    """A struct of n_words and the part of the score that needs only counts held by the task."""
    keys, counts = pairs
    gains = np.log(counts) - frequent.log_counts(keys >> KEY_BITS) - frequent.log_counts(keys & KEY_MASK) - backoff

    def scored(column: pa.Array) -> pa.Array:
        sizes, sums = np.zeros(len(column), np.int64), np.zeros(len(column))
        for names, texts in frequent.read(column):
            sizes += np.bincount(texts, minlength=len(column))
            sums += np.bincount(texts, frequent.log_counts(names) + backoff, len(column))
            found, texts = common_pairs(names, texts, n_common)
            at = np.searchsorted(keys, found)
            known = np.append(keys, -1)[at] == found
            sums += np.bincount(texts[known], gains[at[known]], len(column))
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(sums)], ["n_words", "score"])

    return F.arrow_udf(scored, "struct<n_words:bigint,score:double>").asNondeterministic()(text)


def _occurrences(documents: DataFrame, frequent: FrequentWords, fields: list[str], pick: Callable[..., tuple[np.ndarray, ...]]) -> DataFrame:
    """doc_id and ``fields``: one row for everything that ``pick`` finds in the names of the words.

    ``pick`` takes names and their texts, and returns the columns and, last, the text of each row.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, texts in frequent.read(batch.column(1)):
                *columns, texts = pick(names, texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(texts)), *map(pa.array, columns)], ["doc_id", *fields])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {kind}", *(f"{field} bigint" for field in fields)])
    return documents.select("doc_id", "text").mapInArrow(found, schema)


def score_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words and score (mean log score of a word) of every document.

    Rows that share a doc_id share the pairs and rare words of all of them.
    """
    given = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    counts = stored(count_words(given), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    backoff = float(np.log(BACKOFF / max(1, total)))
    held = counts.filter(F.col("n") * (1 << HELD_BITS) > total).toArrow()
    frequent = FrequentWords(held["word"].to_numpy().view(np.uint64), held["n"].to_numpy())
    n_common = int((held["n"].to_numpy() * COMMON > total).sum())
    common = count_common_pairs(given, frequent, n_common)

    def logs(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(frequent.log_counts(first.to_numpy()) + frequent.log_counts(second.to_numpy()))

    held_logs = F.arrow_udf(logs, "double")

    def summed(gains: DataFrame) -> DataFrame:
        """The sum of each document, stored, so that the many rows behind it leave the disk."""
        return stored(gains.groupBy("doc_id").agg(F.sum("gain").alias("gain")), "score-parts")

    def held_pairs(names: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, ...]:
        known, usual = frequent.are_held(names), (names > 0) & (names <= n_common)
        return pair_keys(names, texts, known[:-1] & known[1:] & ~(usual[:-1] & usual[1:]))

    pairs = _occurrences(given, frequent, ["pair"], held_pairs)
    pairs = pairs.withColumn("n", F.count("*").over(Window.partitionBy("pair"))).filter(F.col("n") >= MIN_COUNT)
    words = held_logs(F.shiftright("pair", KEY_BITS), F.col("pair").bitwiseAND(KEY_MASK))
    gains = summed(pairs.select("doc_id", (F.log("n") - words - F.lit(backoff)).alias("gain")))

    def other_words(names: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Words that aren't held, and their neighbours (0: none)."""
        joined = texts[:-1] == texts[1:]
        before, after = np.zeros_like(names), np.zeros_like(names)
        before[1:], after[:-1] = names[:-1] * joined, names[1:] * joined
        wanted = ~frequent.are_held(names)
        return names[wanted], before[wanted], after[wanted], texts[wanted]

    # All rows of a word meet in one task, which so knows its count and those of its pairs.  A pair
    # of two such words is counted with its first; the second only takes its own count off.
    words = _occurrences(given, frequent, ["word", "before", "after"], other_words).repartition("word")
    n, n_before, n_after = (F.count("*").over(Window.partitionBy("word", *side)) for side in ([], ["before"], ["after"]))
    words = words.select("doc_id", "before", "after", n.alias("n"), n_before.alias("n_before"), n_after.alias("n_after"))
    known_before = (F.col("before") != 0) & (F.col("n_before") >= MIN_COUNT)
    known_after = (F.col("after") != 0) & (F.col("n_after") >= MIN_COUNT)
    before_held = F.col("before").between(1, len(frequent.logs) - 1)
    gain = (
        F.log("n") * (1 - known_before.cast("int") - known_after.cast("int"))
        + F.when(known_before & before_held, F.log("n_before") - F.lit(backoff)).otherwise(0.0)
        + F.when(known_after, F.log("n_after") - F.lit(backoff)).otherwise(0.0)
        - held_logs(F.when(known_before, F.col("before")).otherwise(0), F.when(known_after, F.col("after")).otherwise(0))
    )
    gains = gains.unionAll(summed(words.select("doc_id", gain.alias("gain"))))

    gains = gains.groupBy(F.col("doc_id").alias("id")).agg(F.sum("gain").alias("gain"))
    own = given.select("doc_id", held_score("text", frequent, n_common, common, backoff).alias("own"))
    score = (F.col("own.score") + F.coalesce("gain", F.lit(0.0))) / F.nullif("own.n_words", F.lit(0))
    scored = own.join(gains, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    return scored.select("doc_id", F.col("own.n_words").alias("n_words"), score.alias("score"))
