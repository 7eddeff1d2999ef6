"""Occurrence counts over the page table: categories, cross-language links, days.

All counts are occurrences unless stated otherwise: a category listed twice
on one page counts twice, a page with none adds nothing.  Keys are compared
byte-exact, and ``''`` is a key.  Every count is a plain ``groupBy`` whose
partial aggregation runs before the shuffle, so a hot key (one category may
hold a tenth of all occurrences) costs one partial row per task, not one row
per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpscope.functions.dates import revision_date, revision_day
from dumpscope.functions.text import trim_controls
from dumpscope.functions.xmlpage import fields_of
from dumpscope.operators.titles import revision_instant


def category_occurrences(pages: DataFrame, *keep: str) -> DataFrame:
    """One row per category element of every page (``explode``, not ``explode_outer``)."""
    return pages.select(*keep, F.explode("categories").alias("category"))


def crosslanguage_occurrences(pages: DataFrame, *keep: str) -> DataFrame:
    return pages.select(*keep, F.explode("crosslanguages").alias("crosslanguage"))


def page_categories(pages: DataFrame) -> DataFrame:
    """title, category: one row per category element of every page."""
    return category_occurrences(pages, "title")


def page_crosslanguages(pages: DataFrame) -> DataFrame:
    """title, crosslanguage: one row per cross-language element of every page."""
    return crosslanguage_occurrences(pages, "title")


def revision_days(pages: DataFrame) -> DataFrame:
    """title, revision_day for pages with a timestamp (text before the first 'T')."""
    return pages.filter(F.col("revision_ts").isNotNull()).select(
        "title", revision_day(F.col("revision_ts")).alias("revision_day")
    )


def category_counts(pages: DataFrame) -> DataFrame:
    """category, n: occurrences of each category over all pages."""
    return category_occurrences(pages).groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def crosslanguage_counts(pages: DataFrame) -> DataFrame:
    """crosslanguage, n: occurrences of each cross-language value over all pages."""
    return (
        crosslanguage_occurrences(pages)
        .groupBy("crosslanguage")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def crosslanguage_histogram(pages: DataFrame, mark: str = "]") -> DataFrame:
    """crosslanguage, bar: the mark repeated once per occurrence, unscaled.

    A bar grows with its count; on a full dump prefer :func:`crosslanguage_counts`.
    """
    return crosslanguage_counts(pages).select(
        "crosslanguage", F.repeat(F.lit(mark), F.col("n").cast("int")).alias("bar")
    )


def revision_day_counts(pages: DataFrame) -> DataFrame:
    """revision_day, n: pages per raw day text (before the first 'T'), unvalidated."""
    return (
        pages.filter(F.col("revision_ts").isNotNull())
        .groupBy(revision_day(F.col("revision_ts")).alias("revision_day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def revision_day_counts_by_wiki(pages: DataFrame) -> DataFrame:
    return (
        pages.filter(F.col("revision_ts").isNotNull())
        .groupBy("wiki", revision_day(F.col("revision_ts")).alias("revision_day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _with_totals(df: DataFrame, key: str, by: str) -> DataFrame:
    """Counts per (by, key) plus a row per key with ``by`` NULL, in one rollup."""
    return (
        df.rollup(key, by)
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid"))
        .filter(F.col("_gid") < 3)
        .select(by, key, "n")
    )


def category_counts_by_wiki(pages: DataFrame) -> DataFrame:
    """wiki, category, n, plus one row per category with wiki NULL over all wikis."""
    return _with_totals(category_occurrences(pages, "wiki"), "category", "wiki")


def crosslanguage_counts_by_wiki(pages: DataFrame) -> DataFrame:
    return (
        crosslanguage_occurrences(pages, "wiki")
        .groupBy("wiki", "crosslanguage")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def category_page_counts(pages: DataFrame) -> DataFrame:
    """category, pages, n: distinct pages listing a category, and its occurrences.

    Each page is reduced to its distinct categories with their repeat
    counts before the shuffle, so one aggregation gives both numbers.
    """
    per_page = pages.select(
        F.explode(
            F.transform(
                F.array_distinct("categories"),
                lambda c: F.struct(
                    c.alias("category"),
                    F.size(F.filter("categories", lambda x: x == c)).alias("k"),
                ),
            )
        ).alias("e")
    )
    return per_page.groupBy(F.col("e.category").alias("category")).agg(
        F.count(F.lit(1)).alias("pages"), F.sum("e.k").cast("long").alias("n")
    )


def crosslanguage_coverage_by_wiki(pages: DataFrame) -> DataFrame:
    """wiki, pages, linked_pages (non-empty link array), links (all elements)."""
    size = F.size("crosslanguages")
    return pages.groupBy("wiki").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum((size > 0).cast("long")).alias("linked_pages"),
        F.sum(size.cast("long")).alias("links"),
    )


def _lang_names(wikis: DataFrame) -> DataFrame:
    # the wiki list is a fixed, small table (one row per wiki); one name per code
    return wikis.groupBy("lang").agg(F.min("lang_name").alias("lang_name"))


def crosslanguage_language_names(pages: DataFrame, wikis: DataFrame) -> DataFrame:
    """crosslanguage, lang_name, n: counts labelled with the name of an exact wiki language code."""
    names = _lang_names(wikis)
    counts = crosslanguage_counts(pages)
    return counts.join(names, counts["crosslanguage"] == names["lang"], "left").select(
        "crosslanguage", "lang_name", "n"
    )


def crosslanguage_pair_counts(pages: DataFrame, wikis: DataFrame) -> DataFrame:
    """source_lang (language of the page's wiki), target (link value as parsed), n links."""
    langs = wikis.select("wiki", F.col("lang").alias("source_lang"))
    links = crosslanguage_occurrences(pages, "wiki").join(langs, "wiki", "left")
    return (
        links.groupBy("source_lang", F.col("crosslanguage").alias("target"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def uncategorized_pages_by_wiki(pages: DataFrame) -> DataFrame:
    """wiki, pages, uncategorized (pages with an empty categories array)."""
    return pages.groupBy("wiki").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum((F.size("categories") == 0).cast("long")).alias("uncategorized"),
    )


def top_categories(pages: DataFrame, k: int = 100) -> DataFrame:
    """rank, category, n: the k most used categories, ties by category.

    The limit is a distributed top-k (each task keeps its best k), so only
    k rows per task reach the final ranking.
    """
    top = category_counts(pages).orderBy(F.col("n").desc(), F.col("category").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("category").asc()))
    return top.select(rank.cast("int").alias("rank"), "category", "n")


def revision_month_counts(pages: DataFrame) -> DataFrame:
    """year, month, pages with year totals (month NULL) and a grand total (both NULL)."""
    dated = pages.select(revision_date(F.col("revision_ts")).alias("d")).filter(
        F.col("d").isNotNull()
    )
    return (
        dated.select(F.year("d").alias("year"), F.month("d").alias("month"))
        .rollup("year", "month")
        .agg(F.count(F.lit(1)).alias("pages"))
        .select(F.col("year").cast("int"), F.col("month").cast("int"), "pages")
    )


def category_count_changes(pages: DataFrame, files: DataFrame, d1, d2) -> DataFrame:
    """wiki, category, n1, n2, change between the pages of dumps dated d1 and d2.

    Pages belong to the dump date of their file in the manifest; pages of
    unlisted files are left out.
    """
    dated = files.select("file_name", "dump_date", F.col("wiki").alias("_wiki")).filter(
        F.col("dump_date").isin(F.lit(d1).cast("date"), F.lit(d2).cast("date"))
    )
    occ = (
        pages.select("file_name", "categories")
        .join(dated, "file_name")
        .select(
            F.col("_wiki").alias("wiki"),
            "dump_date",
            F.explode("categories").alias("category"),
        )
    )
    counts = occ.groupBy("wiki", "category").agg(
        F.sum((F.col("dump_date") == F.lit(d1).cast("date")).cast("long")).alias("n1"),
        F.sum((F.col("dump_date") == F.lit(d2).cast("date")).cast("long")).alias("n2"),
    )
    return counts.withColumn("change", F.col("n2") - F.col("n1"))


def category_first_seen(pages: DataFrame, files: DataFrame) -> DataFrame:
    """wiki, category, first_seen: the earliest dump date of the wiki's pages listing a category.

    Pages of unlisted files have no dump date and are left out.
    """
    dated = pages.join(files.select("file_name", "dump_date"), "file_name")
    listed = dated.select("wiki", "dump_date", F.explode(F.array_distinct("categories")).alias("category"))
    return listed.groupBy("wiki", "category").agg(F.min("dump_date").alias("first_seen"))


def crosslanguage_links(pages: DataFrame) -> DataFrame:
    """file_name, record_no, wiki, target_lang, target_title of every cross-language link.

    A value reads ``code:Title``; without a colon it is all language, and the title is NULL.
    """
    links = pages.select("file_name", "record_no", "wiki", F.explode("crosslanguages").alias("link"))
    colon = F.instr("link", ":")
    return links.select(
        "file_name",
        "record_no",
        "wiki",
        trim_controls(F.substring_index("link", ":", 1)).alias("target_lang"),
        F.when(colon > 0, trim_controls(F.col("link").substr(colon + 1, F.length("link")))).alias("target_title"),
    )


def crosslanguage_link_titles(links: DataFrame) -> DataFrame:
    """wiki, target_lang, links, titled_links and titles (distinct ones) of split links."""
    # counted per title first, so a much linked language is spread over its titles
    per_title = links.groupBy("wiki", "target_lang", "target_title").agg(F.count(F.lit(1)).alias("n"))
    titled = F.col("target_title").isNotNull()
    return per_title.groupBy("wiki", "target_lang").agg(
        F.sum("n").alias("links"),
        F.coalesce(F.sum(F.when(titled, F.col("n"))), F.lit(0)).alias("titled_links"),
        F.count("target_title").alias("titles"),
    )


def editor_revision_counts(records: DataFrame) -> DataFrame:
    """editor, revisions, first_at, last_at of revision records (xml); editor is NULL where none is named.

    Records that aren't well-formed are left out.  Times are UTC, and NULL if no
    revision of the editor has a full timestamp.
    """
    read = fields_of("xml", editor=("contributor", "username"), at=("timestamp",))
    revisions = records.select(read.alias("r")).filter("r.ok").select("r.editor", revision_instant(F.col("r.at")).alias("at"))
    utc = lambda at: F.convert_timezone(None, F.lit("UTC"), at.cast("timestamp_ntz"))
    return revisions.groupBy("editor").agg(
        F.count(F.lit(1)).alias("revisions"), utc(F.min("at")).alias("first_at"), utc(F.max("at")).alias("last_at")
    )
