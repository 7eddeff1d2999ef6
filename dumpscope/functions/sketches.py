"""Mergeable frequent-item summaries (Misra-Gries) computed per partition.

Each task reads its rows in Arrow batches and keeps at most ``k`` counters;
when a batch pushes it past ``k`` it subtracts the (k+1)-th largest counter
from all of them and drops the ones that fall to zero or below.  Summaries
from all tasks are merged in Spark by adding the counters per item and
applying the same reduction once more.  Every estimate undercounts by at
most ``N / (k + 1)`` for ``N`` items in total, and no item with more than
``N / (k + 1)`` occurrences is missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summaries(key: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            values = batch[key]
            total += len(values)
            counted = values.value_counts(dropna=True)
            counters = _reduce(counters.add(counted, fill_value=0).astype("int64"), k)
        # one extra row with a NULL item carries the number of rows of the task
        items = list(counters.index) + [None]
        yield pd.DataFrame({"item": items, "c": list(counters.values) + [total]})

    return run


def frequent_items(df: DataFrame, key: str, k: int) -> DataFrame:
    """item, n_est, error, total: Misra-Gries estimates for the values of ``key``.

    ``n_est`` is the merged counter plus half of the error bound, so it is
    within ``error / 2`` of the exact count for every item kept; ``total``
    is the number of rows.  NULL values are counted in ``total`` only.
    """
    merged = (
        df.select(F.col(key).cast("string").alias(key))
        .mapInPandas(_summaries(key, k), "item string, c long")
        .groupBy("item")
        .agg(F.sum("c").alias("c"))
    )
    is_item = F.col("item").isNotNull()
    # the row total, then the k+1 best items: every task keeps only these before the merge
    small = merged.orderBy(is_item, F.col("c").desc(), F.col("item").asc()).limit(k + 2)
    everything = Window.partitionBy(F.lit(1))
    small = (
        small.withColumn("total", F.max(F.when(~is_item, F.col("c"))).over(everything))
        .withColumn("n_items", F.count(F.when(is_item, 1)).over(everything))
        .withColumn(
            "cut",
            F.when(
                F.col("n_items") == k + 1, F.min(F.when(is_item, F.col("c"))).over(everything)
            ).otherwise(F.lit(0)),
        )
        .filter(is_item & (F.col("c") > F.col("cut")))
    )
    total = F.coalesce(F.col("total"), F.lit(0))
    error = total / F.lit(k + 1)
    return small.select(
        "item",
        (F.col("c") - F.col("cut") + error / 2).alias("n_est"),
        error.alias("error"),
        total.alias("total"),
    )
