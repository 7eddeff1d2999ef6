"""Near-duplicate groups by HyperMinHash.

A text is the set of its five-word shingles (A-Z in lower case; words are runs
of anything but space and U+0009..U+000D); a text of fewer words is one shingle.
Shingles are hashed and dealt into REGISTERS buckets; a bucket keeps of its
smallest hash the number of leading zeros and the next MANTISSA bits.  Bands of
registers bring candidates together, the share of equal registers, corrected for
chance, estimates their similarity, and full shingle sets decide.

Texts with equal sets are one candidate.  The members of a band are compared with a
pivot and not with each other, first with any and then with the one that has most in
common with other texts.  Bands whose members are in one group are done.  So are members
with so many shingles of their own, found in no other text still open, that they can't
reach the limit with anyone.

What is left differs from the pivot.  If two sets are linked and not both linked with the
pivot, they share some of their differences from it, and how many follows from the sizes.
So only texts that share rare differences are still compared, and not all copies in a
large group.  No pair that shares a band stays undecided.

A text without words has an empty set and is linked with nothing.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from dumpscope.operators.components import connected_components
from dumpscope.sinks.storage import stored

SHINGLE_WORDS = 5
#: Links need an intersection of at least this many hundredths of the union.
MIN_PERCENT = 80

REGISTERS, MANTISSA = 128, 10
BANDS, ROWS = 25, 5
#: Standard errors below the limit at which an estimate still gets a full comparison.
SLACK = 5

_LOWER = bytes(code + 32 if 65 <= code <= 90 else code for code in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)

SKETCH = "struct<set_id:bigint,n:bigint,registers:binary>"


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the shingles."""
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode("utf-8").translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        joined = joined * _ODD + hashes[at : at + len(joined)]
    return np.unique(_mixed(joined))


@functools.cache
def _donors() -> np.ndarray:
    """A random order of all buckets for each bucket, to fill an empty one from."""
    return np.random.default_rng(7).random((REGISTERS, REGISTERS))


def registers(hashes: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of the smallest hash in each bucket.

    An empty bucket takes the register of the first filled one in its own random
    order, which keeps the chance of a match equal to the similarity.
    """
    bits = REGISTERS.bit_length() - 1
    buckets, first = np.unique(hashes >> np.uint64(64 - bits), return_index=True)
    # The rest of the hash as a fraction: its exponent counts the zeros.
    rest = ((hashes[first] << np.uint64(bits)) >> np.uint64(11)).astype(np.float64) + 0.5
    fraction, exponent = np.frexp(rest)
    filled = ((53 - exponent) << MANTISSA) + ((fraction * 2 - 1) * (1 << MANTISSA)).astype(np.int64)
    donors = _donors()[:, buckets].argmin(axis=1)
    donors[buckets] = np.arange(len(buckets))
    return filled[donors].astype("<u2")


def expected_matches(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Chance that a register of two unrelated sets of n and m shingles is equal."""
    zeros = np.arange(40)

    def chances(size: np.ndarray) -> np.ndarray:
        each = np.maximum(size, 1)[:, None] / REGISTERS
        return (1 - 2.0 ** -(zeros + 1)) ** each - (1 - 2.0**-zeros) ** each

    return (chances(n) * chances(m)).sum(axis=1) / (1 << MANTISSA)


def sketch(text: Column | str) -> Column:
    """A struct of set_id (hash of the shingle set), n (its size) and registers (null if empty)."""

    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from xxhash import xxh3_64_intdigest

        for texts in batches:
            sets = [shingles(text.as_py()) for text in texts]
            ids = np.fromiter((xxh3_64_intdigest(own.tobytes()) for own in sets), np.uint64, len(sets)).view(np.int64)
            packed = [registers(own).tobytes() if len(own) else None for own in sets]
            yield pa.StructArray.from_arrays(
                [pa.array(ids), pa.array([len(own) for own in sets], pa.int64()), pa.array(packed, pa.binary())],
                ["set_id", "n", "registers"],
            )

    return F.arrow_udf(sketched, SKETCH).asNondeterministic()(text)


def shingles_of(text: Column | str) -> Column:
    """The distinct shingle hashes of a text."""

    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shingles(text.as_py()).view(np.int64) for text in texts], pa.list_(pa.int64()))

    return F.arrow_udf(hashed, "array<bigint>")(text)


def band_keys(packed: Column | str) -> Column:
    """One hash for each band of registers."""

    def keyed(own: pa.Array) -> pa.Array:
        rows = np.frombuffer(b"".join(own.to_pylist()), "<u2").reshape(len(own), REGISTERS)[:, : BANDS * ROWS]
        rows = rows.reshape(len(own), BANDS, ROWS).astype(np.uint64)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
        for at in range(ROWS):
            keys = _mixed(keys * _ODD + rows[:, :, at])
        ends = pa.array(np.arange(0, BANDS * len(own) + 1, BANDS), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64)))

    return F.arrow_udf(keyed, "array<bigint>")(packed)


def may_be_similar(registers_a: Column, registers_b: Column, n_a: Column, n_b: Column, min_percent: int) -> Column:
    """Whether the estimated similarity is not clearly below the limit."""

    def judged(a: pa.Array, b: pa.Array, n: pa.Array, m: pa.Array) -> pa.Array:
        rows = [np.frombuffer(b"".join(own.to_pylist()), "<u2").reshape(len(own), REGISTERS) for own in (a, b)]
        n, m = n.to_numpy(), m.to_numpy()
        chance = expected_matches(n, m)
        estimate = ((rows[0] == rows[1]).mean(axis=1) - chance) / (1 - chance)
        limit = min_percent / 100
        error = np.sqrt(limit * (1 - limit) / np.minimum(REGISTERS, np.maximum(n, m)))
        return pa.array(estimate >= limit - SLACK * error)

    return F.arrow_udf(judged, "boolean")(registers_a, registers_b, n_a, n_b)


def are_similar(text_a: Column, text_b: Column, min_percent: int) -> Column:
    """Whether the full shingle sets reach the limit."""

    def judged(a: pa.Array, b: pa.Array) -> pa.Array:
        answers, last = [], (None, None)
        for one, other in zip(a, b):
            one = one.as_py()
            if one != last[0]:
                last = one, shingles(one)
            own = shingles(other.as_py())
            both = len(np.intersect1d(last[1], own, assume_unique=True))
            answers.append(100 * both >= min_percent * (len(last[1]) + len(own) - both))
        return pa.array(answers, pa.bool_())

    return F.arrow_udf(judged, "boolean")(text_a, text_b)


def differences(text: Column, other: Column) -> Column:
    """The shingle hashes that only one of two texts has."""

    def listed(a: pa.Array, b: pa.Array) -> pa.Array:
        found, last = [], (None, None)
        for one, other in zip(a, b):
            other = other.as_py()
            if other != last[0]:
                last = other, shingles(other)
            found.append(np.setxor1d(shingles(one.as_py()), last[1], assume_unique=True).view(np.int64))
        return pa.array(found, pa.list_(pa.int64()))

    return F.arrow_udf(listed, "array<bigint>")(text, other)


def near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_percent: int = MIN_PERCENT
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to) and kept (whether that is the document's own)."""
    given = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketched = given.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*")
    sketches = stored(sketched, "sketches")
    # One candidate for all texts with the same shingles, named by the smallest id.
    distinct = (
        sketches.filter("n > 0 AND doc_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("registers").alias("registers"))
    )
    distinct = stored(distinct, "shingle-sets")
    found = _groups(distinct, given, min_percent)
    named = distinct.join(found, "id", "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(named, "set_id", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def _groups(distinct: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """(id, component) of the candidates that have a link.

    A member of a band knows ``most``, the size that a set linked with its own can have.
    """
    keyed = distinct.select("id", "n", F.explode(band_keys("registers")).alias("band"))
    crowded = keyed.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1").select("band")
    members = keyed.join(crowded, "band").withColumns(
        {"component": F.col("id"), "most": _largest_partner(F.lit(0), min_percent)}
    )
    members = stored(members, "bands")
    # Every step reads texts, but only those that share a band.
    texts = stored(texts.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "texts")
    groups = distinct.select("id", F.col("id").alias("component")).limit(0)
    for _ in range(2):
        # The fewer shingles of its own a set has, the larger is ``most`` for its size.
        pivot = F.min(F.struct((-F.col("most") / F.col("n")).alias("order"), "id", "component", "n", "most")).alias("pivot")
        pivots = stored(members.groupBy("band").agg(pivot), "pivots")
        pairs = (
            members.join(pivots, "band")
            .filter("component <> pivot.component AND n <= pivot.most AND pivot.n <= most")
            .select(F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b"))
            .distinct()
        )
        groups = _joined(groups, stored(_similar(pairs, distinct, texts, min_percent), "links"))
        # Pivots have met all others of their band; a band whose members are all linked is done.
        pivots = pivots.select("band", F.col("pivot.id").alias("pivot"))
        left = members.join(pivots, "band").filter("id <> pivot").select("band", "id", "n").join(groups, "id", "left")
        left = stored(_undecided(left.withColumn("component", F.coalesce("component", "id"))), "bands")
        members = stored(_linkable(left, texts, min_percent), "bands")
        if members.isEmpty():
            return groups
    pairs = _sharing_differences(members.join(pivots, "band"), texts, min_percent)
    return _joined(groups, stored(_similar(pairs, distinct, texts, min_percent), "links"))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (id, component) after the groups that ``links`` (a, b) connect have become one."""
    if links.isEmpty():
        return groups
    return connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionAll(links))


def _sharing_differences(members: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that share enough differences from their pivot to be linked.

    Two sets of n and m shingles are linked if they differ in at most (n + m) * (100 -
    min_percent) / (100 + min_percent).  They differ in all that either of them differs
    in from the pivot, except for what they share of that.  So ``excess``, summed over
    both, says how much they must share.  With the rarest differences first, the first
    shared one must come early enough to leave room for the others.
    """
    whole, part = 100 + min_percent, 100 - min_percent
    near = members.select("id", "component", "n", "pivot").distinct()
    text_of = [texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"{x}_text")) for x in ("id", "pivot")]
    found = near.join(text_of[0], "id").join(text_of[1], "pivot").withColumn("found", differences(F.col("id_text"), F.col("pivot_text")))
    found = found.select("pivot", "id", "component", "found", F.size("found").alias("size"), (F.size("found") * whole - F.col("n") * part).alias("excess"))
    # Ids may repeat, so places are counted by row.
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "differences")
    # The least excess of a set in another group: the lowest, or the second group's for the group that has it.
    lowest = found.groupBy("pivot", "component").agg(F.min("excess").alias("low"))
    place = F.row_number().over(Window.partitionBy("pivot").orderBy("low", "component"))
    lowest = lowest.withColumn("place", place).filter("place <= 2").groupBy("pivot")
    lowest = lowest.agg(F.min_by("component", "place").alias("first"), F.min("low").alias("low"), F.max("low").alias("next"), F.count("*").alias("groups"))
    other = F.when(F.col("component") == F.col("first"), F.col("next")).otherwise(F.col("low"))
    shared = F.greatest(F.lit(1), F.ceil((F.col("excess") + other) / (2 * whole) - 1e-6))
    able = found.join(lowest.filter("groups = 2"), "pivot").withColumn("latest", F.col("size") - shared + 1).filter("latest > 0")
    each = able.select("row", "pivot", "id", "component", "size", "excess", "latest", F.explode("found").alias("shingle"))
    times = each.groupBy("pivot", "shingle").agg(
        F.count("*").alias("times"), (F.min("component") < F.max("component")).alias("common")
    )
    order = Window.partitionBy("row").orderBy("common", "times", "shingle")
    early = each.join(times, ["pivot", "shingle"]).withColumn("at", F.row_number().over(order)).filter("common AND at <= latest")
    early = stored(early.select("pivot", "shingle", "id", "component", "excess", (F.col("size") - F.col("at") + 1).alias("room")), "differences")
    one, two = early.alias("one"), early.alias("two")
    return (
        one.join(two, ["pivot", "shingle"])
        .filter("one.id < two.id AND one.component <> two.component")
        .filter(F.least("one.room", "two.room") * (2 * whole) >= F.col("one.excess") + F.col("two.excess"))
        .select(F.col("one.id").alias("a"), F.col("two.id").alias("b"))
        .distinct()
    )


def _undecided(members: DataFrame) -> DataFrame:
    """Members of the bands that still hold more than one group."""
    groups = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(groups.filter("low < high").select("band"), "band")


def _largest_partner(n_own: Column, min_percent: int) -> Column:
    """Size of the largest set that can be linked with one of n shingles, n_own of them in no other set."""
    return F.floor((F.col("n") - n_own) * (100 + min_percent) / min_percent + 1e-6) - F.col("n")


def _linkable(members: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """The members that may have a link in their band, with ``most``."""
    open_texts = texts.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id")
    found = open_texts.select("doc_id", F.explode(shingles_of("text")).alias("shingle"))
    lone = found.groupBy("shingle").agg(F.count("*").alias("times"), F.min("doc_id").alias("id")).filter("times = 1")
    lone = lone.groupBy("id").agg(F.count("*").alias("n_own"))
    most = _largest_partner(F.coalesce("n_own", F.lit(0)), min_percent)
    bounded = members.join(lone, "id", "left").withColumn("most", most).drop("n_own")
    smallest = members.groupBy("band").agg(F.min("n").alias("smallest"))
    return _undecided(bounded.join(smallest, "band").filter("smallest <= most").drop("smallest"))


def _similar(pairs: DataFrame, distinct: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the limit."""
    sides = [distinct.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}")) for x in "ab"]
    likely = (
        pairs.join(sides[0], "a")
        .join(sides[1], "b")
        .filter(may_be_similar(F.col("r_a"), F.col("r_b"), F.col("n_a"), F.col("n_b"), min_percent))
        .select("a", "b")
    )
    likely = stored(likely, "likely-pairs")
    text_of = [texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
    return (
        likely.join(text_of[0], "a")
        .join(text_of[1], "b")
        .filter(are_similar(F.col("text_a"), F.col("text_b"), min_percent))
        .select("a", "b")
    )
