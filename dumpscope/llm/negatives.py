"""Hard negatives: vectors of another label that lie nearly as close to an anchor as its positives.

Pairs are ruled out by bounds before their inner product.  Each vector is cut into
segments, and the mean and deviation of each segment are kept.  In every segment the
product of two vectors is its size times the product of the means, give or take the
product of the deviations, so the sums bound the score.  Few long segments come
first, then more and shorter ones.  Vectors for which an anchor is still open are
multiplied with all anchors at once, which costs less than a product for each open pair.

Scores are exact: components are rounded down to whole numbers of 1/SCALE.  Higher
scores come first, and smaller ids among equal ones.

Rows without id, label or vector take no part, nor do those with a component that is
null or not finite, or so large that scores leave 64 bits.  Shorter vectors count as
filled up with zeros.  Rows that share an id are rows of their own, but never
partners of each other.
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

SCALE = 256
#: Segments per vector, from coarse to fine.
SEGMENTS = (4, 16)
#: Anchors that every task holds at once, about; pairs bounded and multiplied, and scores handed on, at a time.
BLOCK, BOUNDED, MULTIPLIED = 8_192, 1 << 20, 1 << 16
_NONE = np.iinfo(np.int64).min


def _whole_numbers(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One row of ``width`` whole numbers for each vector."""
    sizes = vectors.value_lengths().to_numpy()
    values = np.floor(SCALE * vectors.flatten().to_numpy().astype(float)).astype(np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[rows[places < width], places[places < width]] = values[places < width]
    return matrix


class Vectors:
    """Rows of whole numbers with their ids, labels, lengths and segment summaries."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, numbers: np.ndarray):
        self.ids, self.labels, self.numbers = ids, labels, numbers
        self.floats = numbers.astype(float)
        self.lengths = np.linalg.norm(self.floats, axis=1)
        self.summaries = [self._summary(count) for count in SEGMENTS]

    def _summary(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Mean and deviation of each segment, times the root of its size."""
        size = -(-self.numbers.shape[1] // count)
        padded = np.pad(self.numbers, ((0, 0), (0, size * count - self.numbers.shape[1]))).reshape(len(self.ids), count, size)
        return padded.mean(axis=2) * size**0.5, padded.std(axis=2) * size**0.5

    def __getitem__(self, rows: slice | np.ndarray) -> Vectors:
        part = object.__new__(Vectors)
        part.ids, part.labels, part.numbers = self.ids[rows], self.labels[rows], self.numbers[rows]
        part.floats, part.lengths = self.floats[rows], self.lengths[rows]
        part.summaries = [(means[rows], deviations[rows]) for means, deviations in self.summaries]
        return part


def products(rows: Vectors, anchors: Vectors) -> np.ndarray:
    """The exact inner product of every row with every anchor."""
    # No partial sum exceeds the product of the lengths, and floats hold whole numbers up to 2**53.
    if rows.lengths.max(initial=0) * anchors.lengths.max(initial=0) < 2.0**52:
        return rows.floats @ anchors.floats.T
    return rows.numbers @ anchors.numbers.T


def scored_pairs(
    rows: Vectors, anchors: Vectors, wanted: np.ndarray, least: np.ndarray, most: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, anchor and score of at least all wanted pairs that score from least to most of their anchor."""
    least, most = least.astype(float), most.astype(float)
    slack = 0.5 + 1e-9 * rows.lengths.max(initial=0) * anchors.lengths.max(initial=0)
    at, open_ = np.arange(len(rows.ids)), wanted
    for level in range(len(SEGMENTS)):
        (means, deviations), (anchor_means, anchor_deviations) = rows.summaries[level], anchors.summaries[level]
        middle, spread = means @ anchor_means.T, deviations @ anchor_deviations.T
        open_ = open_ & (middle + spread >= least - slack) & (middle - spread <= most + slack)
        left = open_.any(axis=1)
        rows, at, open_ = rows[left], at[left], open_[left]
    scores = products(rows, anchors)
    own, other = np.nonzero(open_ & (scores >= least) & (scores <= most))
    for start in range(0, len(own), MULTIPLIED):
        part = own[start : start + MULTIPLIED], other[start : start + MULTIPLIED]
        yield at[part[0]], part[1], scores[part].astype(np.int64)


class Best:
    """The ``size`` best (score, id) of each of ``n`` searches."""

    def __init__(self, n: int, size: int):
        self.size, self.least = size, np.full(n, _NONE)
        self.found = np.zeros((3, 0), np.int64)

    def add(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        better = score >= self.least[search]
        found = np.concatenate([self.found, np.stack([search, score, ids])[:, better]], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        first = np.searchsorted(found[0], found[0])
        place = np.arange(found.shape[1]) - first
        self.found = found[:, place < self.size]
        last = found[:, place == self.size - 1]
        self.least[last[0]] = last[1]


def _best_of_all(rows: DataFrame, width: int, search: Callable[[Iterator[Vectors]], Best], size: int) -> DataFrame:
    """(search, score, id, rank): the best of what ``search`` finds in each part of the rows."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            Vectors(batch.column("id").to_numpy(), batch.column("label").to_numpy(), _whole_numbers(batch.column("vector"), width))
            for batch in batches
        )
        yield pa.RecordBatch.from_arrays(list(map(pa.array, search(parts).found)), ["search", "score", "id"])

    found = rows.mapInArrow(searched, "search bigint, score bigint, id bigint")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def _parts(rows: Vectors, anchors: Vectors) -> Iterator[Vectors]:
    step = max(1, BOUNDED // max(1, len(anchors.ids)))
    return (rows[start : start + step] for start in range(0, len(rows.ids), step))


def _positives(anchors: Vectors, size: int, batches: Iterator[Vectors]) -> Best:
    best, highest = Best(len(anchors.ids), size), np.full(len(anchors.ids), np.inf)
    for batch in batches:
        for rows in _parts(batch, anchors):
            wanted = (rows.labels[:, None] == anchors.labels) & (rows.ids[:, None] != anchors.ids)
            for own, anchor, score in scored_pairs(rows, anchors, wanted, best.least, highest):
                best.add(anchor, score, rows.ids[own])
    return best


def _negatives(anchors: Vectors, floors: np.ndarray, ceilings: np.ndarray, size: int, batches: Iterator[Vectors]) -> Best:
    """Searches are numbered by anchor and positive; each has a lowest and a highest score (none: highest below lowest)."""
    n, positives = floors.shape
    best = Best(n * positives, size)
    exists = floors <= ceilings
    highest = np.where(exists, ceilings, _NONE).max(axis=1, initial=_NONE)
    for batch in batches:
        for rows in _parts(batch, anchors):
            wanted = (rows.labels[:, None] != anchors.labels) & (rows.ids[:, None] != anchors.ids) & exists.any(axis=1)
            open_from = np.maximum(floors, best.least.reshape(n, positives))
            lowest = np.where(exists, open_from, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
            for own, anchor, score in scored_pairs(rows, anchors, wanted, lowest, highest):
                pair, positive = np.nonzero((floors[anchor] <= score[:, None]) & (score[:, None] <= ceilings[anchor]))
                best.add(anchor[pair] * positives + positive, score[pair], rows.ids[own[pair]])
    return best


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    vec_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Each anchor's ``positives`` best rows of its own label are its positives.  For each of
    them come the ``negatives`` best rows of other labels that score from ``percent[0]`` to
    ``percent[1]`` percent of the positive's score.  Anchors are taken in blocks of bounded
    size; each block is held by every task and meets all rows.
    """
    named = vectors.select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"), is_anchor.alias("is_anchor")
    )
    # The length of a vector bounds its scores; it is null or infinite if a component is.
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + (SCALE * F.abs(x) + 1) ** 2)
    rows = named.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (length < 2.0**62))
    anchors = stored(rows.filter("is_anchor").drop("is_anchor").withColumn("row", F.monotonically_increasing_id()), "anchors")
    blocks = -(-anchors.count() // BLOCK)
    rows = rows.drop("is_anchor")
    found = []
    for block in range(blocks):
        own = anchors.filter(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not len(own):
            continue
        lists = own["vector"].combine_chunks()
        width = max(1, int(lists.value_lengths().to_numpy().max()))
        held = Vectors(own["id"].to_numpy(), own["label"].to_numpy(), _whole_numbers(lists, width))
        best = _best_of_all(rows, width, functools.partial(_positives, held, positives), positives).toArrow()
        anchor, place, score = (best[name].to_numpy() for name in ("search", "rank", "score"))
        floors, ceilings = np.ones((len(held.ids), positives), np.int64), np.zeros((len(held.ids), positives), np.int64)
        floors[anchor, place - 1] = -(-percent[0] * score // 100)
        ceilings[anchor, place - 1] = percent[1] * score // 100
        hard = _best_of_all(rows, width, functools.partial(_negatives, held, floors, ceilings, negatives), negatives)
        pairs = pa.table(
            {
                "search": anchor * positives + place - 1,
                "anchor_id": held.ids[anchor],
                "positive_id": best["id"],
                "positive_score": best["score"],
            }
        )
        pairs = vectors.sparkSession.createDataFrame(pairs)
        found.append(stored(hard.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(pairs, "search"), "negatives"))
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if not found:
        kinds = ", ".join(f"{name} {'int' if name == 'rank' else 'bigint'}" for name in columns)
        return vectors.sparkSession.createDataFrame([], kinds)
    return functools.reduce(DataFrame.unionByName, found).select(*columns)
