"""End-to-end jobs over page bodies, page histories, revisions and raw files.

Like :mod:`dumpscope.plans.jobs`, each job takes the session and the folder of the
delivered tables and returns its result; :func:`raw_file_reports` takes the paths of
raw files instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpscope.operators import counts, infobox, links, markup, search
from dumpscope.operators.pages import articles, parse_pages
from dumpscope.operators.titles import latest_pages
from dumpscope.plans.jobs import DEFAULT_AS_OF, profile_counts, write_keyed_reports
from dumpscope.sinks import tables as stored_tables
from dumpscope.sinks.storage import new_work_dir, stored
from dumpscope.sources import tables as src
from dumpscope.sources.files import scan_lines, scan_tagged_records
from dumpscope.sources.records import END_TAG, START_TAG, frame_records

REVISION_TAGS = ("<revision>", "</revision>")


def page_bodies(spark: SparkSession, base: str) -> DataFrame:
    """All usable pages with their bodies."""
    return articles(frame_records(src.dump_segments(spark, base)))


def _linked_pages(spark: SparkSession, base: str) -> DataFrame:
    """wiki, title and link targets of the current page of each title."""
    files = src.dump_files(spark, base)
    targets = page_bodies(spark, base).withColumn("targets", links.link_targets("body"))
    pages = src.with_wiki(targets.drop("body", "categories", "crosslanguages"), files)
    return latest_pages(pages, files, columns=("targets",))


def page_link_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Rank the pages of each wiki by the links between them."""
    return links.page_link_ranks(_linked_pages(spark, base))


def wanted_pages(spark: SparkSession, base: str) -> DataFrame:
    """Titles that pages link to but no page of the wiki has, with the number of linking pages."""
    return links.wanted_pages(stored(_linked_pages(spark, base), "linked-pages"), src.wikis(spark, base))


def page_search_index(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write a full-text index of the current page of each title, and return it.

    :func:`dumpscope.operators.search.search` looks words up in it.
    """
    folder = out_dir or new_work_dir(spark, "page_search_index")
    files = src.dump_files(spark, base)
    pages = src.with_wiki(page_bodies(spark, base).drop("categories", "crosslanguages"), files)
    pages = stored(latest_pages(pages, files, columns=("body",)).select("wiki", "title", "body"), "current-bodies")
    search.write_index(search.index_rows(pages), folder)
    return spark.read.parquet(folder)


def crosslanguage_article_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group the articles of all languages that cross-language links join."""
    files = src.dump_files(spark, base)
    pages = parse_pages(frame_records(src.dump_segments(spark, base)), files)
    return links.article_groups(latest_pages(pages, files, columns=("crosslanguages",)), src.wikis(spark, base))


def page_version_history(
    spark: SparkSession, base: str, segments: str = "dump_segments", files: str = "dump_files", table_dir: str | None = None
) -> DataFrame:
    """Merge newly delivered dumps into the stored history of all pages; return it.

    ``segments`` and ``files`` name the tables with the dumps and their manifest.
    """
    folder = table_dir or new_work_dir(spark, "page_history")
    chunks = src.read_table(spark, base, segments, ["file_name", "seq", "content"])
    return stored_tables.merge_page_history(spark, chunks, src.read_table(spark, base, files, list(src.FILE_COLUMNS)), folder)


def guide_version_history(spark: SparkSession, base: str) -> DataFrame:
    """The page history of the guide wikis, whose pages return in later dumps."""
    return page_version_history(spark, base, "guide_segments", "guide_files")


def editor_revision_counts(spark: SparkSession, base: str, tags: tuple[str, str] = REVISION_TAGS) -> DataFrame:
    """Revisions of each editor, from records between revision tags."""
    return counts.editor_revision_counts(frame_records(src.dump_segments(spark, base), *tags))


def infobox_facts(spark: SparkSession, base: str) -> DataFrame:
    """Write the parameters of all extract lines' infoboxes as a table of facts, and return it."""
    return stored(markup.infobox_facts(src.infobox_lines(spark, base), src.dump_files(spark, base)), "infobox_facts")


def infobox_extract_build(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Make extract lines from the page bodies, and write them as text to the folder ``lines``.

    :func:`raw_file_reports` and :func:`dumpscope.sources.files.scan_lines` read these files.
    """
    folder = out_dir or new_work_dir(spark, "infobox_extract")
    markup.infobox_extract(page_bodies(spark, base)).write.mode("errorifexists").parquet(f"{folder}/table")
    extract = spark.read.parquet(f"{folder}/table")
    extract.select("line").write.mode("errorifexists").text(f"{folder}/lines")
    return extract


def markup_page_table(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write a page table whose categories and language links come from the page bodies, and return it.

    It has the form of :func:`dumpscope.sinks.tables.write_parsed`, so all page reports read it.
    """
    folder = out_dir or new_work_dir(spark, "markup_pages")
    languages = [row["lang"] for row in src.wikis(spark, base).select("lang").distinct().collect()]  # a short fixed list
    pages = src.with_wiki(markup.markup_pages(page_bodies(spark, base), languages), src.dump_files(spark, base))
    pages.write.mode("errorifexists").parquet(f"{folder}/part=pages")
    return stored_tables.read_parsed_pages(spark, folder)


def raw_file_reports(
    spark: SparkSession,
    dumps: str | list[str],
    extracts: str | list[str],
    start_tag: str = START_TAG,
    end_tag: str = END_TAG,
    as_of=DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Page and infobox reports straight from raw dump and extract files: report, key, n.

    Each report is also written as key-sorted text to its own folder under
    ``out_dir``; existing reports are never overwritten.
    """
    folder = out_dir or new_work_dir(spark, "raw_file_reports")
    pages = stored(parse_pages(scan_tagged_records(spark, dumps, start_tag, end_tag)), "raw-pages")
    lines = scan_lines(spark, extracts)
    reports = profile_counts(pages, as_of) | {
        "infobox_coverage": infobox.infobox_coverage(lines).select(F.col("label").alias("key"), "n"),
        "template": infobox.template_counts(infobox.template_rows(lines)).select(F.col("template").alias("key"), "n"),
    }
    return write_keyed_reports(spark, reports, folder)
