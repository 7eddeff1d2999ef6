"""Page ages at an as-of date, recency buckets and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpscope.functions.dates import age_days, recency_bucket, revision_date


def page_recency_rows(pages: DataFrame, as_of, rule: str = "ranges") -> DataFrame:
    """file_name, record_no, title, age_days, bucket (plus wiki when present).

    Pages need a title and a timestamp whose day is valid under the lenient
    day rule; the others are left out (they are listed by the rejects).
    """
    keep = ["wiki"] if "wiki" in pages.columns else []
    dated = pages.filter(F.col("title").isNotNull()).select(
        "file_name", "record_no", *keep, "title", revision_date(F.col("revision_ts")).alias("d")
    ).filter(F.col("d").isNotNull())
    age = age_days(F.col("d"), as_of)
    return dated.select(
        "file_name",
        "record_no",
        *keep,
        "title",
        age.alias("age_days"),
        recency_bucket(age, rule).alias("bucket"),
    )


def recency_buckets(pages: DataFrame, as_of) -> DataFrame:
    """title, age_days, bucket under the intended day ranges."""
    return page_recency_rows(pages, as_of, "ranges").select("title", "age_days", "bucket")


def recency_buckets_literal(pages: DataFrame, as_of) -> DataFrame:
    """title, age_days, bucket with five buckets matching single ages (60, 120, 180, 365, 730)."""
    return page_recency_rows(pages, as_of, "literal").select("title", "age_days", "bucket")


def recency_page_lists(rows: DataFrame) -> DataFrame:
    """bucket, titles: all titles of each bucket, repeats kept, sorted by code point.

    At most seven rows hold every title, so on a full dump write the long
    form (:func:`page_recency_rows`) or :func:`recency_bucket_counts` instead.
    """
    return rows.groupBy("bucket").agg(F.sort_array(F.collect_list("title")).alias("titles"))


def recency_bucket_counts(rows: DataFrame) -> DataFrame:
    """wiki, bucket, pages, plus one row per bucket with wiki NULL over all wikis."""
    return (
        rows.rollup("bucket", "wiki")
        .agg(F.count(F.lit(1)).alias("pages"), F.grouping_id().alias("_gid"))
        .filter(F.col("_gid") < 3)
        .select("wiki", "bucket", "pages")
    )


def category_recency_counts(pages: DataFrame, as_of) -> DataFrame:
    """category, bucket, pages: dated, titled pages listing a category, per bucket."""
    rows = pages.filter(F.col("title").isNotNull()).select(
        revision_date(F.col("revision_ts")).alias("d"),
        F.explode(F.array_distinct("categories")).alias("category"),
    ).filter(F.col("d").isNotNull())
    age = age_days(F.col("d"), as_of)
    return (
        rows.groupBy("category", recency_bucket(age, "ranges").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("pages"))
    )


def category_revision_span(pages: DataFrame) -> DataFrame:
    """category, first_day, last_day, pages over pages with a valid revision day."""
    rows = pages.select(
        revision_date(F.col("revision_ts")).alias("d"),
        F.explode(F.array_distinct("categories")).alias("category"),
    ).filter(F.col("d").isNotNull())
    return rows.groupBy("category").agg(
        F.min("d").alias("first_day"),
        F.max("d").alias("last_day"),
        F.count(F.lit(1)).alias("pages"),
    )
