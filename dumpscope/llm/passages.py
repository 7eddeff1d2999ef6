"""Removing passages that an earlier document already has.

Texts are UTF-8 bytes.  A byte goes if some run of LENGTH bytes that covers it
also starts in a document with a smaller doc_id; what is removed elsewhere makes
no difference, and no run crosses two documents.

Every run of LENGTH bytes is filed under its anchor, the run of GRAM bytes in it
with the smallest hash, so equal runs have equal anchors.  Neighbouring runs
share an anchor and form a segment, and one row stands for each segment.  A
segment that an earlier document has in the same form goes whole.  A run that only
parts of two segments share reaches at least SIDE bytes to the left or to the right,
counted with the anchor.  So where different segments agree on one of these sides,
their single runs are compared.

A null or empty text keeps its (no) bytes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from dumpscope.sinks.storage import stored

LENGTH, GRAM = 50, 16
SIDE = GRAM + (LENGTH - GRAM + 1) // 2
#: One number tells where a segment starts, how many runs it has, and part of a hash of its left
#: and of its right side, from the lowest bits to the highest.
START_BITS, RUN_BITS, SIDE_BITS = 31, 6, 13

#: Bits of a position that break ties between equal hashes; windows are far shorter.
_PLACE_BITS = 24


@functools.cache
def _power(n: int) -> np.uint64:
    return np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64))


def run_hashes(data: bytes, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes, by doubling."""
    power = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    n, joined, length = 1, None, 0
    while True:
        if size & n:
            if joined is None:
                joined, length = power, n
            else:
                count = max(0, len(data) - length - n + 1)
                joined = joined[:count] * _power(n) + power[length : length + count]
                length += n
        if 2 * n > size:
            break
        count = max(0, len(power) - n)
        power = power[:count] * _power(n) + power[n : n + count]
        n *= 2
    mixed = (joined ^ (joined >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def segments(data: bytes) -> tuple[np.ndarray, ...]:
    """(anchor hash, segment hash, place and sides) of the segments of a text."""
    runs = len(data) - LENGTH + 1
    if runs < 1:
        return (np.zeros(0, np.int64),) * 3
    grams = run_hashes(data, GRAM)
    place = np.uint64((1 << _PLACE_BITS) - 1)
    least = (grams & ~place) | (np.arange(len(grams), dtype=np.uint64) & place)
    width, n = LENGTH - GRAM + 1, 1
    while 2 * n <= width:
        least = np.minimum(least[:-n], least[n:])
        n *= 2
    least = np.minimum(least[:runs], least[width - n : width - n + runs])
    at = np.arange(runs)
    anchors = at + (((least & place).astype(np.int64) - at) & int(place))
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    counts = np.diff(np.append(starts, runs))
    # The first and last run and the place of the anchor between them tell the whole segment.
    own = run_hashes(data, LENGTH)
    whole = own[starts] * _power(3) + own[starts + counts - 1] * _power(2) + (counts * LENGTH + anchors[starts] - starts).astype(np.uint64)
    # A side that the text cuts off is 0, like all others.
    sides = np.zeros(len(data) + SIDE, np.int64)
    sides[SIDE - GRAM : len(data) - GRAM + 1] = run_hashes(data, SIDE) >> np.uint64(64 - SIDE_BITS)
    own = anchors[starts]
    both = sides[own] | (sides[own + SIDE - GRAM] << SIDE_BITS)
    place = starts | (counts << START_BITS) | (both << (START_BITS + RUN_BITS))
    return grams[own].view(np.int64), whole.view(np.int64), place


def _lists(ends: list[int], columns: dict[str, np.ndarray]) -> pa.ListArray:
    rows = pa.StructArray.from_arrays([pa.array(column) for column in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *ends]), pa.int32()), rows)


def segments_of(text: Column | str) -> Column:
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [segments((own.as_py() or "").encode("utf-8")) for own in texts] or [segments(b"")]
            columns = dict(zip(("anchor", "segment", "place"), map(np.concatenate, zip(*found))))
            yield _lists([len(own[0]) for own in found][: len(texts)], columns)

    return F.arrow_udf(cut, "array<struct<anchor:bigint,segment:bigint,place:bigint>>").asNondeterministic()(text)


def runs_of(text: Column | str, wanted: Column | str) -> Column:
    """Hash and start of the single runs in the wanted segments (start, runs)."""

    def hashed(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        ends, hashes, starts = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for own, parts in zip(texts, wanted):
            at = np.concatenate([np.arange(part["start"], part["start"] + part["runs"]) for part in parts.as_py()])
            hashes.append(run_hashes(own.as_py().encode("utf-8"), LENGTH)[at].view(np.int64))
            starts.append(at.astype(np.int32))
            ends.append(len(at))
        return _lists(ends, {"run": np.concatenate(hashes), "start": np.concatenate(starts)})

    return F.arrow_udf(hashed, "array<struct<run:bigint,start:int>>").asNondeterministic()(text, wanted)


def remove(text: Column | str, repeated: Column | str) -> Column:
    """A struct of n_bytes, n_removed, n_spans and kept (the bytes left) after removing the
    runs in ``repeated`` (start, runs)."""

    def removed(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = []
        for own, parts in zip(texts, repeated):
            data = np.frombuffer((own.as_py() or "").encode("utf-8"), np.uint8)
            edges = np.zeros(len(data) + 1, np.int32)
            for part in parts.as_py() or ():
                edges[part["start"]] += 1
                edges[part["start"] + part["runs"] + LENGTH - 1] -= 1
            gone = np.cumsum(edges)[:-1] > 0
            spans = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
            rows.append({"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": spans, "kept": data[~gone].tobytes()})
        kinds = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
        return pa.array(rows, pa.struct(kinds))

    return F.arrow_udf(removed, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>").asNondeterministic()(
        text, repeated
    )


def _repeated_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, start, runs): runs of bytes that also start in an earlier document."""
    rows = documents.select("doc_id", F.explode(segments_of("text")).alias("s")).select("doc_id", "s.*")
    # all windows below lie within an anchor, so the rows move once
    rows = rows.repartition("anchor")
    by_segment = Window.partitionBy("anchor", "segment")

    def differs(side: Column) -> Column:
        """Whether another segment around the anchor looks the same on this side."""
        alike = Window.partitionBy("anchor", side)
        return F.min("segment").over(alike) < F.max("segment").over(alike)

    def bits(first: int, n: int) -> Column:
        return F.shiftright("place", first).bitwiseAND((1 << n) - 1)

    left = START_BITS + RUN_BITS
    filed = rows.select(
        "doc_id",
        bits(0, START_BITS).cast("int").alias("start"),
        bits(START_BITS, RUN_BITS).cast("int").alias("runs"),
        (F.min("doc_id").over(by_segment) < F.col("doc_id")).alias("repeated"),
        (differs(bits(left, SIDE_BITS)) | differs(bits(left + SIDE_BITS, SIDE_BITS))).alias("varied"),
    )
    filed = stored(filed.filter("repeated OR varied"), "segments")
    # Only the first document with a segment has to show its single runs.
    varied = filed.filter("varied AND NOT repeated").groupBy("doc_id").agg(F.collect_list(F.struct("start", "runs")).alias("wanted"))
    runs = documents.join(varied, "doc_id").select("doc_id", F.explode(runs_of("text", "wanted")).alias("r"))
    again = runs.select("doc_id", "r.*").withColumn("first", F.min("doc_id").over(Window.partitionBy("run")))
    single = stored(again.filter("first < doc_id").select("doc_id", "start", F.lit(1).alias("runs")), "repeated-runs")
    return filed.filter("repeated").select("doc_id", "start", "runs").unionAll(single)


def remove_repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept (the bytes left).

    ``doc_id`` must tell documents apart; of rows without one, nothing is removed.
    """
    given = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # Whole copies go first: a copy of an earlier document has nothing new to file.
    copies = given.select("doc_id", F.md5(F.encode("text", "UTF-8")).alias("digest"), F.octet_length("text").alias("size"))
    copies = copies.filter(F.col("size") >= LENGTH)
    firsts = copies.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = copies.join(firsts, "digest").filter("doc_id > first")
    copies = stored(copies.select("doc_id", F.lit(0).alias("start"), (F.col("size") - LENGTH + 1).cast("int").alias("runs")), "copies")
    others = given.filter("doc_id IS NOT NULL").join(copies.select("doc_id"), "doc_id", "left_anti")
    runs = copies.unionAll(_repeated_runs(others)).groupBy("doc_id").agg(F.collect_list(F.struct("start", "runs")).alias("repeated"))
    return given.join(runs, "doc_id", "left").select("doc_id", remove("text", "repeated").alias("r")).select("doc_id", "r.*")

