"""Hard negatives against all inner products, on small made-up vectors."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from dumpscope.llm import negatives


def expected(rows, anchors):
    usable = [(own, label, [math.floor(256 * x) for x in vector]) for own, label, vector in rows
              if own is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    found = []
    for anchor, label, vector in usable:
        if anchor not in anchors:
            continue
        scores = sorted((-sum(map(int.__mul__, vector, other)), own, kind) for own, kind, other in usable if own != anchor)
        for score, positive, _ in [row for row in scores if row[2] == label][:5]:
            hard = [row for row in scores if row[2] != label and 50 * -score <= 100 * -row[0] <= 95 * -score][:3]
            found += [(anchor, positive, rank, own, -score, -low) for rank, (low, own, _) in enumerate(hard, 1)]
    return sorted(found)


def mined(spark, rows, anchors):
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").repartition(3)
    return sorted(map(tuple, negatives.hard_negatives(frame, F.col("vec_id").isin(anchors)).collect()))


def made_up_rows(seed, n=400, width=10):
    draw = random.Random(seed)
    single = lambda: round(draw.gauss(0, 0.4) * 64) / 64
    rows = [(at, draw.randrange(4), [single() for _ in range(width)]) for at in range(n)]
    common = rows[0][2]
    rows += [(n + at, at % 3, common) for at in range(60)]
    nan, inf = math.nan, math.inf
    odd = [None, [], [0.5], [nan] * width, [inf] + common[1:], [-inf] + common[1:], [None] + common[1:], common + [3.0]]
    return rows + [(2000 + at, 1, vector) for at, vector in enumerate(odd)] + [(3000, None, common)]


def test_hard_negatives(spark, monkeypatch):
    rows = made_up_rows(1)
    anchors = [0, 7, 50, 200, 399, 401, 430, 2001, 2002, 2003, 2007, 3000]
    want = expected(rows, anchors)
    assert len(want) > 50
    assert mined(spark, rows, anchors) == want
    # the same in several blocks of anchors and small steps
    monkeypatch.setattr(negatives, "BLOCK", 4)
    monkeypatch.setattr(negatives, "MULTIPLIED", 100)
    assert mined(spark, rows, anchors) == want


def test_nothing_to_mine(spark):
    assert mined(spark, made_up_rows(2)[:0], [0]) == []
    assert mined(spark, made_up_rows(2), [-1]) == []
    assert mined(spark, [(0, 1, [1.0]), (1, 1, [1.0])], [0]) == []


def vectors(numbers):
    return negatives.Vectors(np.arange(len(numbers)), np.zeros(len(numbers), int), np.array(numbers, np.int64))


def test_only_scores_in_range_are_handed_on():
    draw = np.random.default_rng(3)
    rows, anchors = vectors(draw.integers(-99, 99, (300, 20))), vectors(draw.integers(-99, 99, (7, 20)))
    wanted, least, most = draw.random((300, 7)) < 0.8, np.full(7, 20_000), np.full(7, 60_000)
    scores = rows.numbers @ anchors.numbers.T
    found = [pair for part in negatives.scored_pairs(rows, anchors, wanted, least, most) for pair in zip(*map(np.ndarray.tolist, part))]
    assert found == [(row, anchor, scores[row, anchor]) for row, anchor in np.argwhere(wanted & (scores >= least) & (scores <= most)).tolist()]
    assert 0 < len(found) < wanted.sum() / 2


def test_scores_beyond_the_precision_of_floats(spark):
    large = 2.0**19
    rows = [(0, 1, [large, 1.0]), (1, 1, [large, 1 / 256]), (2, 1, [large, 2 / 256]), (3, 2, [large / 2, 3 / 256]), (4, 2, [large / 2, 4 / 256])]
    assert mined(spark, rows, [0]) == expected(rows, [0]) != []
