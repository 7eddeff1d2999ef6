"""Title-level operators: inverted category index, duplicates, case conflicts, latest pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpscope.functions.text import folded_title

# A timestamp with an instant: yyyy-MM-ddTHH:mm:ss followed by Z or +hh:mm / -hh:mm.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def titled_categories(pages: DataFrame) -> DataFrame:
    """title, category: every category of every titled page, once per page."""
    titled = pages.filter(F.col("title").isNotNull())
    return titled.select("title", F.explode(F.array_distinct("categories")).alias("category"))


def category_title_index(pages: DataFrame) -> DataFrame:
    """category, titles: titles of the titled pages listing each category (once per page)."""
    listed = titled_categories(pages).groupBy("category")
    return listed.agg(F.sort_array(F.collect_list("title")).alias("titles"))


def in_slices(rows: DataFrame, key: str) -> DataFrame:
    """key, title, n, slice: how many rows hold each title, cut into slices in (key, title) order.

    Store the result before :func:`index_pages` reads it, so that every use sees the same slices.
    """
    counted = rows.groupBy(key, "title").agg(F.count(F.lit(1)).alias("n"))
    return counted.repartitionByRange(key, "title").withColumn("slice", F.spark_partition_id())


def index_pages(slices: DataFrame, key: str, size: int) -> DataFrame:
    """key, part, titles: an inverted index whose rows hold ``size`` sorted titles at most.

    Titles keep their repeats; only the last part of a key is shorter.  Running
    totals are taken slice by slice, so no task sees all titles of a frequent key.
    """
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        slices.groupBy(key, "slice")
        .agg(F.sum("n").alias("rows"))
        .select(key, "slice", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    )
    upto = F.sum("n").over(Window.partitionBy(key, "slice").orderBy("title"))
    placed = slices.withColumn("upto", upto).join(offsets, [key, "slice"]).select(
        key, "title", (F.col("offset") + F.col("upto") - F.col("n")).alias("start"), (F.col("offset") + F.col("upto")).alias("end")
    )
    # a repeated title may fill several parts
    first, last = F.floor(F.col("start") / size), F.floor((F.col("end") - 1) / size)
    cut = placed.select(key, "title", "start", "end", F.explode(F.sequence(first, last)).alias("at"))
    times = F.least("end", (F.col("at") + 1) * size) - F.greatest("start", F.col("at") * size)
    held = F.sort_array(F.collect_list(F.struct("title", times.cast("int").alias("times"))))
    return cut.groupBy(key, (F.col("at") + 1).alias("part")).agg(
        F.flatten(F.transform(held, lambda t: F.array_repeat(t["title"], t["times"]))).alias("titles")
    )


def duplicate_page_titles(pages: DataFrame) -> DataFrame:
    """wiki, title, pages, files: titles held by at least two pages of one wiki."""
    return (
        pages.filter(F.col("title").isNotNull())
        .groupBy("wiki", "title")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.sort_array(F.collect_set("file_name")).alias("files"),
        )
        .filter(F.col("pages") >= 2)
    )


def title_case_conflicts(pages: DataFrame) -> DataFrame:
    """wiki, folded, variants: raw titles of one wiki equal after NFC and lower case.

    Titles are made distinct per wiki before folding, so the Python helper
    sees each distinct title once.
    """
    distinct = pages.filter(F.col("title").isNotNull()).select("wiki", "title").distinct()
    return (
        distinct.withColumn("folded", folded_title("title"))
        .groupBy("wiki", "folded")
        .agg(F.sort_array(F.collect_list("title")).alias("variants"))
        .filter(F.size("variants") >= 2)
    )


def revision_instant(ts) -> F.Column:
    """UTC instant of a strict 'yyyy-MM-ddTHH:mm:ss' + 'Z' / offset timestamp, else NULL."""
    return F.when(ts.rlike(INSTANT_PATTERN), F.try_to_timestamp(ts, F.lit(INSTANT_FORMAT)))


def latest_pages(
    pages: DataFrame,
    files: DataFrame,
    per: tuple[str, ...] = ("wiki", "title"),
    columns: tuple[str, ...] = ("file_name", "record_no", "revision_ts", "categories", "crosslanguages"),
) -> DataFrame:
    """One current page per (wiki, title), or per other columns that include them, with its ``columns``.

    The winner has the greatest revision instant (pages without one lose),
    then the later dump date of its file (unlisted files count as earliest),
    then the greater file_name, then the greater record_no.  ``max_by`` is a
    partial aggregate, so each task keeps one candidate per key before the
    shuffle.
    """
    dates = files.select("file_name", "dump_date")
    ranked = pages.filter(F.col("title").isNotNull()).drop("dump_date").join(dates, "file_name", "left")
    instant = revision_instant(F.col("revision_ts"))
    key = F.struct(
        instant.isNotNull().alias("has_instant"),
        F.coalesce(instant, F.lit(0).cast("timestamp")).alias("instant"),
        F.col("dump_date").isNotNull().alias("listed"),
        F.coalesce(F.col("dump_date"), F.lit("0001-01-01").cast("date")).alias("dump_date"),
        F.col("file_name"),
        F.col("record_no"),
    )
    payload = F.struct(*(c for c in columns if c not in per))
    return (
        ranked.groupBy(*per)
        .agg(F.max_by(payload, key).alias("w"))
        .select(*per, "w.*")
        .select(*dict.fromkeys(["wiki", "title", *per, *columns]))
    )
