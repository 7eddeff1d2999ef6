"""Finding benchmark passages in documents with a suffix automaton of the test items.

Texts become words: A-Z in lower case, every run of letters, digits and
non-ASCII characters one word.  A document word is *hit* if it lies in an
occurrence of ``window`` consecutive words of an item; an item with fewer words
counts as one window, an item without words as none.  The words of a document
run through one automaton of all items, which gives the longest match that ends
at each word.

A null text has no words and no hits.  Repeated items are both reported.  An item
without an id counts for hits like any other, but is missing from the list of items.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpscope.sinks.storage import stored
from dumpscope.sources.tables import unused_name

WINDOW = 13
#: A document is contaminated if at least one in so many of its words is hit.
WORDS_PER_HIT = 20
#: Words of items in one automaton; more items are searched block by block.
BLOCK_WORDS = 500_000

FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>,rest:string>"

_FOLD = bytes(
    code + 32 if 65 <= code <= 90 else code if 48 <= code <= 57 or 97 <= code <= 122 or code >= 128 else 32
    for code in range(256)
)


def fold(text: str | None) -> bytes:
    """The text in UTF-8 with words in lower case and a space for each other byte."""
    return (text or "").encode("utf-8").translate(_FOLD)


class SuffixAutomaton:
    """All runs of words of several sequences; ``length`` is the longest run of a state."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the runs up to ``state`` followed by ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: Iterable[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def matches(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, int]]:
        """(words read, state, longest match that ends there) after each word with a match."""
        follow, link, length, state, matched = self.next, self.link, self.length, 0, 0
        for end, word in enumerate(words, 1):
            while state and word not in follow[state]:
                state = link[state]
                matched = length[state]
            if word in follow[state]:
                state = follow[state][word]
                matched += 1
                yield end, state, matched


class ItemIndex:
    """Finds occurrences of the items' windows in a sequence of words."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW):
        split = [(item, words) for item, text in items if (words := text.split())]
        self.window = window
        self.automaton = SuffixAutomaton()
        for _, words in split:
            self.automaton.add(words)
        self.items: dict[int, set[str | None]] = defaultdict(set)
        self.short: dict[int, dict[int, set[str | None]]] = defaultdict(dict)
        for item, words in split:
            *_, (_, last, _) = self.automaton.matches(words)
            if len(words) < window:
                self.short[last].setdefault(len(words), set()).add(item)
            for _, state, matched in self.automaton.matches(words):
                if matched >= window:
                    self.items[self._of_window(state)].add(item)
        # Three words in a row at every step-th position: each window holds one such run whole.
        self.step = min([window, *(len(words) for _, words in split)]) - 2
        self.runs = {run for _, words in split for run in zip(words, words[1:], words[2:])}

    def _of_window(self, state: int) -> int:
        """The state of the last ``window`` words of a match that has at least as many."""
        while self.automaton.length[self.automaton.link[state]] >= self.window:
            state = self.automaton.link[state]
        return state

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words inside windows, and the items whose windows occur."""
        if self.step > 0 and self.runs.isdisjoint(zip(*(words[at :: self.step] for at in range(3)))):
            return [], set()
        spans, items = [], set()
        for end, state, matched in self.automaton.matches(words):
            if matched >= self.window:
                spans.append((end - self.window, end))
                items |= self.items[self._of_window(state)]
            while self.short and state > 0:
                for n, owners in self.short.get(state, {}).items():
                    if n <= matched:
                        spans.append((end - n, end))
                        items |= owners
                state = self.automaton.link[state]
        return spans, items - {None}


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    places = [word.span() for word in re.finditer(rb"[^ ]+", fold(text))]
    kept, at, data = [], 0, text.encode("utf-8")
    for start, end in spans:
        kept.append(data[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8")


@functools.lru_cache(maxsize=2)
def _index(items: tuple[tuple[str | None, bytes], ...], window: int) -> ItemIndex:
    return ItemIndex(list(items), window)


def _search(items: tuple[tuple[str | None, bytes], ...], window: int):
    """A function of (text, what earlier blocks found) that adds what occurs of ``items``."""

    def found_in(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = _index(items, window)
        for texts, before in batches:
            rows = []
            for text, old in zip(texts, before):
                text, old = text.as_py(), old.as_py()
                words = fold(text).split()
                spans, names = index.search(words)
                if old:
                    spans += [(span["start"], span["end"]) for span in old["spans"]]
                    names = names.union(old["items"])
                spans = merge_spans(spans)
                rows.append(
                    {
                        "n_words": len(words),
                        "spans": [{"start": start, "end": end} for start, end in spans],
                        "items": sorted(names),
                        "rest": cut_words(text, spans) if spans else None,
                    }
                )
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.array(
                rows,
                pa.struct(
                    [("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string())), ("rest", pa.string())]
                ),
            )

    return F.arrow_udf(found_in, FOUND).asNondeterministic()


def item_blocks(
    items: DataFrame, item_id: str = "item_id", text: str = "text", block_words: int = BLOCK_WORDS
) -> Iterator[tuple[tuple[str | None, bytes], ...]]:
    """The items in blocks of at most ``block_words`` words (or one item), read one by one."""
    block, n = [], 0
    for row in items.select(F.col(item_id).cast("string"), text).toLocalIterator():
        folded = fold(row[1])
        words = len(folded.split())
        if not words:
            continue
        if block and n + words > block_words:
            yield tuple(block)
            block, n = [], 0
        block.append((row[0], folded))
        n += words
    if block:
        yield tuple(block)


def find_items(
    documents: DataFrame,
    items: DataFrame,
    text: str = "text",
    into: str = "found",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add the struct ``into`` to each document: n_words, spans (word positions, end
    exclusive), items (sorted ids) and rest (the text without the spans; null if no span).

    ``items`` has item_id and text.  Test sets are small beside a corpus; however many
    items there are, one block at a time is read and searched, and what it adds is stored
    before the next.
    """
    documents = documents.withColumn(into, F.lit(None).cast(FOUND))
    blocks = item_blocks(items, block_words=block_words)
    block = next(blocks, ())
    while True:
        searched = documents.withColumn(into, _search(block, window)(F.col(text), F.col(into)))
        block = next(blocks, None)
        if block is None:
            return searched
        documents = stored(searched, "searched-documents")


def n_hit(found: str = "found") -> Column:
    return F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])


def contaminated(found: str = "found", words_per_hit: int = WORDS_PER_HIT) -> Column:
    """Whether any word is hit, and at least one in ``words_per_hit`` of all words."""
    return (n_hit(found) > 0) & (n_hit(found) * words_per_hit >= F.col(f"{found}.n_words"))


def remove_items(documents: DataFrame, items: DataFrame, text: str = "text", **limits) -> DataFrame:
    """Drop contaminated documents and cut the matching passages out of the others."""
    found = unused_name(documents, "found")
    searched = find_items(documents, items, text, found, **limits)
    return (
        searched.filter(~contaminated(found))
        .withColumn(text, F.coalesce(F.col(f"{found}.rest"), F.col(text)))
        .select(*documents.columns)
    )
