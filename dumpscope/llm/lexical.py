"""Ranked lexical search: the documents that share the most telling words with each of many queries.

Documents are first reduced to the words that some query holds.  Every task files its
documents in a prefix tree of these words, rarest first, so that documents with the
same rare words share a path.  Each node knows how often each word occurs at most, and
how short the shortest document is, below each of its branches.  That bounds the score
of all documents there, so a query follows the most promising branches first and leaves
out those that cannot reach its best documents so far.

A word is a run of letters and digits; only A-Z are lower-cased, and everything
beyond ASCII counts as a letter.  Texts without words, null ones included, are found by
no query and find nothing.  Documents without an id count towards the statistics, but
aren't ranked.  Rows that share an id are rows of their own.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from dumpscope.sinks.storage import stored

#: Queries that every task holds at once, about.
BLOCK = 1_000
#: Documents below a node that isn't divided further, forks above one, and words of documents in one tree, about.
LEAF, FORKS, TREE = 128, 100, 2_000_000
#: How much the length of a document matters, in percent.
LENGTH_PERCENT = 50

_WORD_BYTES = bytes(
    code + 32 if 65 <= code <= 90 else code if code >= 128 or chr(code).isalnum() else 32 for code in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(_WORD_BYTES).split()


def restricted_vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (number of words), words (numbers in the vocabulary) and times of every document."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, words, times = [], [], []
            for text in batch.column("text"):
                own = words_of(text.as_py())
                held = {vocabulary[word]: n for word, n in Counter(own).items() if word in vocabulary}
                sizes.append(len(own))
                words.append(list(held))
                times.append(list(held.values()))
            arrays = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(words, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n", "words", "times"])

    return documents.mapInArrow(counted, "doc_id bigint, n bigint, words array<int>, times array<int>")


class Weights:
    """What a word adds to the score of a document."""

    def __init__(self, n_documents: int, n_words: int, holding: np.ndarray):
        self.n_documents, self.n_words = n_documents, n_words
        self.rarity = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holding], np.int64)
        #: Places of the words when the rarest comes first.
        self.places = np.empty(len(holding), np.int64)
        self.places[np.lexsort((np.arange(len(holding)), holding))] = np.arange(len(holding))

    def lengths(self, sizes: np.ndarray) -> np.ndarray:
        """How long documents are in percent of the mean, as far as length matters."""
        return 100 - LENGTH_PERCENT + LENGTH_PERCENT * sizes * self.n_documents // max(1, self.n_words)

    def values(self, words: np.ndarray, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.rarity[words] * (1_000_000_000 * times // (1000 * times + 20 * lengths))


class Node:
    """Branches of the tree, or documents at its ends, with the words below each of them."""

    def __init__(self, starts: np.ndarray, words: np.ndarray, times: np.ndarray, lengths: np.ndarray, weights: Weights, branches: list[Node] | None, ids: np.ndarray):
        self.branches, self.ids = branches, ids
        self.starts, self.words, self.times, self.shortest = starts, words, times, lengths.min()
        self.values = weights.values(words, times, np.repeat(lengths, np.diff(starts)))

    def bounds(self, asked: np.ndarray) -> np.ndarray:
        """The highest score that each branch can hold; the score itself of a document."""
        sums = np.append(0, np.cumsum(self.values * asked[self.words]))
        return sums[self.starts[1:]] - sums[self.starts[:-1]]


class Tree:
    """A prefix tree of documents (ids, lengths, and the words and times from starts[i] to starts[i + 1])."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, starts: np.ndarray, words: np.ndarray, times: np.ndarray, weights: Weights):
        sizes = np.diff(starts)
        rows = np.repeat(np.arange(len(ids)), sizes)
        by_place = np.lexsort((weights.places[words], rows))
        words, times = words[by_place], times[by_place]
        places = weights.places[words].astype(">u4")
        keys = [places[start:end].tobytes() for start, end in zip(starts, starts[1:])]
        order = np.array(sorted(range(len(ids)), key=keys.__getitem__), np.int64)
        self.starts = np.append(0, np.cumsum(sizes[order]))
        entries = np.repeat(starts[order] - self.starts[:-1], sizes[order]) + np.arange(len(words))
        self.ids, self.lengths, self.words, self.times = ids[order], lengths[order], words[entries], times[entries]
        self.weights, self.maxima = weights, np.zeros(len(weights.rarity), np.int64)
        self.root = self._node(0, len(ids), 0, 0)

    def _node(self, low: int, high: int, depth: int, forks: int) -> Node:
        """The node of documents ``low`` to ``high``, which share their first ``depth`` words."""
        while high - low > LEAF and forks < FORKS:
            ends = self.starts[low:high] + depth
            there = ends < self.starts[low + 1 : high + 1]
            if not there.any():
                break  # copies as far as queries can tell
            following = np.where(there, self.words[np.minimum(ends, len(self.words) - 1)], -1)
            cuts = np.flatnonzero(np.diff(following)) + 1
            depth += 1
            if len(cuts):
                return self._inner(np.concatenate([[low], low + cuts, [high]]), depth, forks + 1)
        first, last = self.starts[low], self.starts[high]
        own = self.starts[low : high + 1] - first
        return Node(own, self.words[first:last], self.times[first:last], self.lengths[low:high], self.weights, None, self.ids[low:high])

    def _inner(self, edges: np.ndarray, depth: int, forks: int) -> Node:
        branches = [self._node(int(low), int(high), depth, forks) for low, high in zip(edges, edges[1:])]
        words, times = [], []
        for branch in branches:
            np.maximum.at(self.maxima, branch.words, branch.times)
            held = np.unique(branch.words)
            words.append(held)
            times.append(self.maxima[held])
            self.maxima[held] = 0
        starts = np.cumsum([0, *map(len, words)])
        shortest = np.array([branch.shortest for branch in branches])
        return Node(starts, np.concatenate(words), np.concatenate(times), shortest, self.weights, branches, edges)

    def search(self, asked: np.ndarray, best: Best) -> None:
        """Add the documents that may be among the best for a query."""
        open_ = [(self.root, np.iinfo(np.int64).max)]
        while open_:
            node, bound = open_.pop()
            if bound < best.least:
                continue
            bounds = node.bounds(asked)
            reached = np.flatnonzero(bounds >= best.least)
            if node.branches is None:
                best.add(bounds[reached], node.ids[reached])
            else:
                # the most promising branch is taken next
                reached = reached[np.argsort(bounds[reached], kind="stable")]
                open_ += [(node.branches[at], bounds[at]) for at in reached]


class Best:
    """The ``size`` highest scores above 0, and their documents; smaller ids first among equals."""

    def __init__(self, size: int):
        self.size, self.least = size, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(scores):
            scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
            order = np.lexsort((ids, -scores))[: self.size]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.size:
                self.least = int(self.scores[-1])


def _trees(batches: Iterator[pa.RecordBatch], weights: Weights) -> Iterator[Tree]:
    """Trees of all documents that hold a word of the vocabulary."""
    waiting, size = [], 0
    for batch in itertools.chain(batches, [None]):
        if batch is not None and batch.num_rows:
            waiting.append(batch)
            size += len(batch.column("words").flatten())
        if waiting and (batch is None or size >= TREE):
            table = pa.Table.from_batches(waiting).combine_chunks()
            words, times = (table[name].combine_chunks() for name in ("words", "times"))
            starts = np.append(0, np.cumsum(words.value_lengths().to_numpy()))
            lengths = weights.lengths(table["n"].to_numpy())
            yield Tree(table["doc_id"].to_numpy(), lengths, starts, words.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64), weights)
            waiting, size = [], 0


def _search_block(documents: DataFrame, asked: list[set[bytes]], size: int) -> DataFrame:
    """query (place in ``asked``), rank, doc_id and score of the best documents."""
    vocabulary = {word: at for at, word in enumerate(sorted(set().union(*asked)))}
    vectors = stored(restricted_vectors(documents, vocabulary), "query-words")
    n_documents, n_words = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    counts = vectors.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")).toArrow()
    holding[counts["word"].to_numpy()] = counts["n"].to_numpy()
    weights = Weights(n_documents, n_words, holding)
    queries = [np.array(sorted(vocabulary[word] for word in words), np.int64) for words in asked]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(size) for _ in queries]
        for tree in _trees(batches, weights):
            for words, best in zip(queries, found):
                mask = np.zeros(len(vocabulary), np.int64)
                mask[words] = 1
                tree.search(mask, best)
        for query, best in enumerate(found):
            arrays = [pa.array(np.full(len(best.ids), query)), pa.array(best.ids), pa.array(best.scores)]
            yield pa.RecordBatch.from_arrays(arrays, ["query", "doc_id", "score"])

    ranked = vectors.filter("doc_id IS NOT NULL AND size(words) > 0")
    found = ranked.mapInArrow(searched, "query bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def search(
    documents: DataFrame, queries: DataFrame, size: int = 50, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query: str = "text"
) -> DataFrame:
    """query_id, rank, doc_id and score of the ``size`` best documents for each query.

    Queries are taken in blocks of bounded size, and each block meets all documents.
    """
    given = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = stored(queries.select(F.col(query_id).alias("id"), F.col(query).alias("text")).withColumn("row", F.monotonically_increasing_id()), "queries")
    blocks = -(-asked.count() // BLOCK)
    found = []
    for block in range(blocks):
        own = asked.filter(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block)
        texts = own.select("row", "text").toArrow().to_pylist()
        words = [set(words_of(row["text"])) for row in texts]
        if any(words):
            rows = documents.sparkSession.createDataFrame(pa.table({"query": np.arange(len(texts)), "row": [row["row"] for row in texts]}))
            ranked = _search_block(given, words, size).join(rows, "query").join(own.select("row", "id"), "row")
            found.append(stored(ranked.select(F.col("id").alias(query_id), "rank", "doc_id", "score"), "ranked-documents"))
    if found:
        return functools.reduce(DataFrame.unionByName, found)
    empty = asked.filter("false").select(F.col("id").alias(query_id))
    return empty.select(query_id, *(F.lit(0).cast(kind).alias(name) for name, kind in (("rank", "int"), ("doc_id", "long"), ("score", "long"))))
