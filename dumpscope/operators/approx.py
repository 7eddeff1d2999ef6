"""Approximate summaries with bounded memory per key.

Distinct counts use Spark's HLL sketches (``hll_sketch_agg``): a sketch is
exact while it holds few values and switches to a fixed-size register array
beyond that, so small groups stay exact and big ones cost a few kilobytes.
Frequent items use mergeable Misra-Gries summaries, and quantiles use
``percentile_approx``, all computed partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpscope.functions.sketches import frequent_items

# log2 of the HLL register count: 2^14 registers give about 0.8% relative
# standard error (the bound asked for is 5%); 2^16 give about 0.4% (bound 2%).
PAGE_SKETCH_LG_K = 14
TITLE_SKETCH_LG_K = 16
# Page counts up to this are exact.
EXACT_PAGES = 100
# Misra-Gries counters per summary: estimates are within N / 2001 of the truth.
FREQUENT_ITEM_COUNTERS = 2000


def approx_category_page_counts(pages: DataFrame, lg_k: int = PAGE_SKETCH_LG_K) -> DataFrame:
    """category, pages_est: estimated number of distinct pages listing each category."""
    page_id = F.concat_ws("\u0000", F.col("file_name"), F.col("record_no").cast("string"))
    rows = pages.select(page_id.alias("page"), F.explode(F.array_distinct("categories")).alias("category"))
    n = F.count(F.lit(1))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("page", lg_k))
    # each page gives a category one row, so small groups need no estimate
    return rows.groupBy("category").agg(
        F.when(n <= EXACT_PAGES, n).otherwise(estimate).cast("double").alias("pages_est")
    )


def approx_distinct_titles_by_wiki(pages: DataFrame, lg_k: int = TITLE_SKETCH_LG_K) -> DataFrame:
    """wiki, titles_est: estimated number of distinct titles per wiki."""
    return (
        pages.filter(F.col("title").isNotNull())
        .groupBy("wiki")
        .agg(
            # sketches ignore the empty string, so every title gets a prefix
            F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "title"), lg_k))
            .cast("double")
            .alias("titles_est")
        )
    )


def approx_page_age_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """wiki, p50, p90: approximate median and 90th percentile of age_days per wiki.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of at most 1/accuracy of the group's size.
    """
    q = F.percentile_approx("age_days", [0.5, 0.9], accuracy)
    return rows.groupBy("wiki").agg(q.alias("q")).select(
        "wiki", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def approx_heavy_categories(
    pages: DataFrame, share: float = 0.01, counters: int = FREQUENT_ITEM_COUNTERS
) -> DataFrame:
    """category, n_est: categories holding at least ``share`` of all occurrences.

    With ``counters`` Misra-Gries counters the estimate is within
    N / (counters + 1) / 2 of the exact count, and a category is reported when
    its estimate reaches ``share * N`` less that margin, so every category at
    or above the share is found and none far below it is.
    """
    occ = pages.select(F.explode("categories").alias("category"))
    est = frequent_items(occ, "category", counters)
    return est.filter(F.col("n_est") >= F.col("total") * share - F.col("error") / 2).select(
        F.col("item").alias("category"), "n_est"
    )


def approx_top_templates(
    rows: DataFrame, k: int = 20, counters: int = FREQUENT_ITEM_COUNTERS
) -> DataFrame:
    """template, n_est: the k most used templates by Misra-Gries estimate."""
    est = frequent_items(rows, "template", counters)
    return (
        est.orderBy(F.col("n_est").desc(), F.col("item").asc())
        .limit(k)
        .select(F.col("item").alias("template"), "n_est")
    )
