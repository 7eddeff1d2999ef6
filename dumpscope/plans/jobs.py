"""End-to-end jobs over a folder of delivered tables.

Each job takes a session and the folder holding the tables
(``dump_segments``, ``dump_files``, ``infobox_lines``, ``wikis``) and
returns its result as a DataFrame.  Jobs whose product is a file (text
reports, stored tables, quarantine) also write it, into a fresh folder under
the session's shared working folder unless ``out_dir`` is given; the
returned frame is then read back from what was written, so the work is done
once.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpscope.operators import approx, checks, counts, infobox, recency, relate, titles
from dumpscope.operators.pages import page_table, parse_pages, parse_records, rejects_from_parsed
from dumpscope.sinks import tables as stored
from dumpscope.sinks.reports import write_report
from dumpscope.sinks.storage import new_work_dir
from dumpscope.sources import tables as src
from dumpscope.sources.records import frame_records

# The as-of date used when a recency job is not given one: the last monthly dump date.
DEFAULT_AS_OF = dt.date(2024, 7, 1)
DEFAULT_RULE = "ranges"
# Titles that one row of a bounded index holds at most.
INDEX_ROW_TITLES = 100


# ------------------------------------------------------------------ inputs


def pages(spark: SparkSession, base: str) -> DataFrame:
    """The page table without the wiki column, framed and parsed on the fly."""
    return parse_pages(frame_records(src.dump_segments(spark, base)))


def wiki_pages(spark: SparkSession, base: str) -> DataFrame:
    """The page table with each page's wiki (joined from the manifest)."""
    return page_table(src.dump_segments(spark, base), src.dump_files(spark, base))


def template_rows_of(spark: SparkSession, base: str) -> DataFrame:
    """The extract rows naming a template, with the wiki of their file."""
    return infobox.template_rows(src.infobox_lines(spark, base), src.dump_files(spark, base))


def _stored(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once as Parquet and continue from the written copy."""
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def _report(spark, df, name, key, value, sep, out_dir) -> DataFrame:
    """Store a report's table once, write it as key-sorted text and continue from the stored copy."""
    folder = out_dir or new_work_dir(spark, name)
    result = _stored(spark, df, f"{folder}/result")
    write_report(result, f"{folder}/report", key, value, sep)
    return result


def _parsed_once(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """Frame and parse the dumps once into ``folder``: the page table and the quarantine.

    Report jobs over pages read the stored page table, so every record is
    parsed once and the unusable ones are written to the quarantine beside it.
    """
    stored.write_parsed(src.dump_segments(spark, base), src.dump_files(spark, base), f"{folder}/parsed")
    return stored.read_parsed_pages(spark, f"{folder}/parsed")


# --------------------------------------------------------- framing and parsing


def dump_records(spark: SparkSession, base: str) -> DataFrame:
    """file_name, record_no, xml: every <page> record of every delivered dump file."""
    return frame_records(src.dump_segments(spark, base))


def page_table_build(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Build (or extend) the stored page table and quarantine; return the page table."""
    folder = out_dir or new_work_dir(spark, "page_table")
    stored.build_page_table(
        spark, src.dump_segments(spark, base), src.dump_files(spark, base), folder
    )
    return stored.read_page_table(spark, folder)


def rejected_records(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the unusable records to a quarantine table and return them with their reason."""
    folder = out_dir or new_work_dir(spark, "rejected_records")
    rejects = rejects_from_parsed(parse_records(frame_records(src.dump_segments(spark, base))))
    return _stored(spark, rejects, f"{folder}/quarantine")


def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Unusable dump records per file and reason, to pick deliveries that need a new export."""
    rejects = rejects_from_parsed(parse_records(frame_records(src.dump_segments(spark, base))))
    return checks.reject_reason_counts(rejects)


def page_recency_rows(
    spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, rule: str = DEFAULT_RULE
) -> DataFrame:
    """Every dated, titled page with its age in days at ``as_of`` and its bucket under ``rule``."""
    return recency.page_recency_rows(pages(spark, base), as_of, rule).select(
        "file_name", "record_no", "title", "age_days", "bucket"
    )


# ---------------------------------------------------------------- reports


def category_count_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences per category over all usable pages; writes 'category,n' lines."""
    folder = out_dir or new_work_dir(spark, "category_count_report")
    p = _parsed_once(spark, base, folder)
    df = counts.category_counts(p)
    return _report(spark, df, "category_count_report", "category", "n", ",", folder)


def crosslanguage_count_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences per cross-language value over usable pages; writes 'value,n' lines."""
    folder = out_dir or new_work_dir(spark, "crosslanguage_count_report")
    p = _parsed_once(spark, base, folder)
    df = counts.crosslanguage_counts(p)
    return _report(spark, df, "crosslanguage_count_report", "crosslanguage", "n", ",", folder)


def crosslanguage_histogram_report(
    spark: SparkSession, base: str, out_dir: str | None = None
) -> DataFrame:
    """Each cross-language value's count drawn as a bar of ']'; writes 'value,bar' lines."""
    folder = out_dir or new_work_dir(spark, "crosslanguage_histogram_report")
    p = _parsed_once(spark, base, folder)
    df = counts.crosslanguage_histogram(p)
    return _report(spark, df, "crosslanguage_histogram_report", "crosslanguage", "bar", ",", folder)


def revision_day_count_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Pages per raw revision day (text before 'T'); writes 'day,n' lines."""
    folder = out_dir or new_work_dir(spark, "revision_day_count_report")
    p = _parsed_once(spark, base, folder)
    df = counts.revision_day_counts(p)
    return _report(spark, df, "revision_day_count_report", "revision_day", "n", ",", folder)


def recency_page_list_report(
    spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Titles per age bucket under the intended day ranges; writes 'bucket,titles' lines."""
    folder = out_dir or new_work_dir(spark, "recency_page_list_report")
    rows = recency.page_recency_rows(_parsed_once(spark, base, folder), as_of, "ranges")
    df = recency.recency_page_lists(rows)
    return _report(spark, df, "recency_page_list_report", "bucket", "titles", ",", folder)


def recency_page_list_literal_report(
    spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Titles per age bucket with the single-day middle buckets; writes 'bucket,titles' lines."""
    folder = out_dir or new_work_dir(spark, "recency_page_list_literal_report")
    rows = recency.page_recency_rows(_parsed_once(spark, base, folder), as_of, "literal")
    df = recency.recency_page_lists(rows)
    return _report(spark, df, "recency_page_list_literal_report", "bucket", "titles", ",", folder)


def infobox_coverage_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Extract lines with a named infobox, with a nameless one, and all lines; writes 'label<TAB>n'."""
    df = infobox.infobox_coverage(src.infobox_lines(spark, base))
    return _report(spark, df, "infobox_coverage_report", "label", "n", "\t", out_dir)


def template_page_index_report(
    spark: SparkSession, base: str, out_dir: str | None = None
) -> DataFrame:
    """Titles of the extract lines naming each template; writes 'template<TAB>titles'."""
    df = infobox.template_page_index(infobox.template_rows(src.infobox_lines(spark, base)))
    return _report(spark, df, "template_page_index_report", "template", "titles", "\t", out_dir)


def dump_profile_reports(
    spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Category, cross-language, revision-day and recency counts from one parse.

    The dumps are framed and parsed once into a stored page table (its
    quarantine holds the unusable records, written once); the four reports
    are then computed from the stored pages and each is written to its own
    folder.  Returns report, key, n for all four.
    """
    folder = out_dir or new_work_dir(spark, "dump_profile_reports")
    p = _parsed_once(spark, base, folder)
    return write_keyed_reports(spark, profile_counts(p, as_of), folder)


def profile_counts(p: DataFrame, as_of) -> dict[str, DataFrame]:
    """key, n of the category, cross-language, revision-day and recency reports over a page table."""
    return {
        "category": counts.category_counts(p).select(F.col("category").alias("key"), "n"),
        "crosslanguage": counts.crosslanguage_counts(p).select(F.col("crosslanguage").alias("key"), "n"),
        "revision_day": counts.revision_day_counts(p).select(F.col("revision_day").alias("key"), "n"),
        "recency": recency.page_recency_rows(p, as_of, "ranges")
        .groupBy(F.col("bucket").alias("key"))
        .agg(F.count(F.lit(1)).alias("n")),
    }


def write_keyed_reports(spark: SparkSession, parts: dict[str, DataFrame], folder: str) -> DataFrame:
    """Store all reports (key, n) as one table of report, key, n, and write each as text to its own folder."""
    tagged = [df.select(F.lit(name).alias("report"), "key", "n") for name, df in parts.items()]
    union = functools.reduce(DataFrame.unionByName, tagged)
    result = _stored(spark, union, f"{folder}/result")
    for name in parts:
        write_report(
            result.filter(F.col("report") == name), f"{folder}/{name}", "key", "n", ","
        )
    return result


# ------------------------------------------------------------ page counts


def category_counts_by_wiki(spark, base):
    """Category occurrences per wiki, plus a wiki-NULL total row per category."""
    return counts.category_counts_by_wiki(wiki_pages(spark, base))


def category_page_counts(spark, base):
    """Distinct pages listing each category next to its occurrence count."""
    return counts.category_page_counts(pages(spark, base))


def crosslanguage_counts_by_wiki(spark, base):
    """Cross-language value occurrences per wiki of the linking page."""
    return counts.crosslanguage_counts_by_wiki(wiki_pages(spark, base))


def crosslanguage_coverage_by_wiki(spark, base):
    """Pages, pages with at least one cross-language link, and links, per wiki."""
    return counts.crosslanguage_coverage_by_wiki(wiki_pages(spark, base))


def crosslanguage_language_names(spark, base):
    """Cross-language counts labelled with the language name of an exact wiki code."""
    return counts.crosslanguage_language_names(pages(spark, base), src.wikis(spark, base))


def crosslanguage_pair_counts(spark, base):
    """Links from each wiki's language to each cross-language value."""
    return counts.crosslanguage_pair_counts(wiki_pages(spark, base), src.wikis(spark, base))


def uncategorized_pages_by_wiki(spark, base):
    """Pages and pages without any category, per wiki."""
    return counts.uncategorized_pages_by_wiki(wiki_pages(spark, base))


def top_categories(spark, base, k: int = 100):
    """The k most used categories, ranked by occurrences then by name."""
    return counts.top_categories(pages(spark, base), k)


def revision_day_counts_by_wiki(spark, base):
    """Pages per wiki and raw revision day."""
    return counts.revision_day_counts_by_wiki(wiki_pages(spark, base))


def revision_month_counts(spark, base):
    """Pages per revision year and month with year totals and a grand total."""
    return counts.revision_month_counts(pages(spark, base))


def _dump_date_range(files: DataFrame):
    """The oldest and newest dump date of the manifest's page dumps."""
    row = files.filter(F.col("kind") == "pages").agg(
        F.min("dump_date").alias("d1"), F.max("dump_date").alias("d2")
    ).first()
    return row["d1"], row["d2"]


def category_count_changes(spark, base, d1=None, d2=None):
    """Category occurrences per wiki between dumps d1 and d2 (default: oldest and newest)."""
    files = src.dump_files(spark, base)
    if d1 is None or d2 is None:
        lo, hi = _dump_date_range(files)
        d1 = d1 or lo
        d2 = d2 or hi
    compared = files.filter(F.col("dump_date").isin(F.lit(d1).cast("date"), F.lit(d2).cast("date")))
    segments = src.dump_segments(spark, base).join(compared.select("file_name"), "file_name", "left_semi")
    return counts.category_count_changes(parse_pages(frame_records(segments)), files, d1, d2)


def category_first_seen(spark, base):
    """The dump date at which each category first appears in each wiki."""
    return counts.category_first_seen(wiki_pages(spark, base), src.dump_files(spark, base))


def crosslanguage_link_titles(spark, base, out_dir: str | None = None):
    """Links and linked titles per wiki and target language; writes the split links as a table."""
    folder = out_dir or new_work_dir(spark, "crosslanguage_link_titles")
    links = _stored(spark, counts.crosslanguage_links(wiki_pages(spark, base)), f"{folder}/links")
    return counts.crosslanguage_link_titles(links)


def recency_bucket_counts(spark, base, as_of=DEFAULT_AS_OF, rule: str = DEFAULT_RULE):
    """Pages per wiki and age bucket, plus wiki-NULL totals per bucket."""
    rows = recency.page_recency_rows(wiki_pages(spark, base), as_of, rule)
    return recency.recency_bucket_counts(rows)


def category_recency_counts(spark, base, as_of=DEFAULT_AS_OF):
    """Dated, titled pages listing each category, per age bucket."""
    return recency.category_recency_counts(pages(spark, base), as_of)


def category_revision_span(spark, base):
    """Earliest and latest valid revision date among each category's pages."""
    return recency.category_revision_span(pages(spark, base))


def category_title_index(spark, base):
    """Titles of the titled pages carrying each category (inverted index)."""
    return titles.category_title_index(pages(spark, base))


def category_title_index_pages(spark, base, size: int = INDEX_ROW_TITLES):
    """The category index in rows of at most ``size`` titles."""
    return _index_pages(spark, titles.titled_categories(pages(spark, base)), "category", size)


def template_page_index_pages(spark, base, size: int = INDEX_ROW_TITLES):
    """The template index in rows of at most ``size`` titles."""
    rows = infobox.template_rows(src.infobox_lines(spark, base))
    return _index_pages(spark, rows, "template", size)


def _index_pages(spark: SparkSession, rows: DataFrame, key: str, size: int) -> DataFrame:
    slices = _stored(spark, titles.in_slices(rows, key), new_work_dir(spark, f"{key}-titles"))
    return titles.index_pages(slices, key, size)


def duplicate_page_titles(spark, base):
    """Titles held by several pages of one wiki, with the files holding them."""
    return titles.duplicate_page_titles(wiki_pages(spark, base))


def title_case_conflicts(spark, base):
    """Titles of one wiki equal after Unicode NFC and lower-casing."""
    return titles.title_case_conflicts(wiki_pages(spark, base))


# ----------------------------------------------------------- stored tables


def category_count_merge(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Merge newly delivered dump files into stored category totals; return the totals."""
    folder = state_dir or new_work_dir(spark, "category_totals")
    return stored.merge_category_totals(spark, src.dump_segments(spark, base), folder)


def page_latest_revision(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Upsert pages of newly delivered dumps into the latest-page table; return it."""
    folder = table_dir or new_work_dir(spark, "latest_pages")
    return stored.upsert_latest_pages(
        spark, src.dump_segments(spark, base), src.dump_files(spark, base), folder
    )


# --------------------------------------------------------------- infobox


def infobox_template_rows(spark, base):
    """Title and template of every extract line naming a template (the long form)."""
    return template_rows_of(spark, base)


def nameless_infobox_lines(spark, base):
    """Extract lines whose infobox names no template, for editors to fix."""
    return infobox.nameless_infobox_lines(src.infobox_lines(spark, base))


def template_counts(spark, base):
    """Extract lines naming each template."""
    return infobox.template_counts(infobox.template_rows(src.infobox_lines(spark, base)))


def template_counts_by_wiki(spark, base):
    """Template use per wiki, plus wiki-NULL totals per template."""
    return infobox.template_counts_by_wiki(template_rows_of(spark, base))


def infobox_coverage_by_wiki(spark, base):
    """The infobox coverage counts split by wiki."""
    return infobox.infobox_coverage_by_wiki(src.infobox_lines(spark, base), src.dump_files(spark, base))


def template_name_variants(spark, base):
    """Template names spelled several ways that differ only in case, '_' or white space."""
    return infobox.template_name_variants(infobox.template_rows(src.infobox_lines(spark, base)))


def infobox_line_quality(spark, base):
    """Per extract file: lines, NULL and blank lines, lines without an infobox, longest line."""
    return infobox.infobox_line_quality(src.infobox_lines(spark, base))


def dump_file_check(spark, base, out_dir: str | None = None):
    """Check deliveries against the manifest and write the check table."""
    df = checks.dump_file_check(
        src.dump_files(spark, base),
        src.read_table(spark, base, "dump_segments", ["file_name", "seq"]),
        src.read_table(spark, base, "infobox_lines", ["file_name", "line_no"]),
    )
    folder = out_dir or new_work_dir(spark, "dump_file_check")
    return _stored(spark, df, f"{folder}/check")


# -------------------------------------------------- pages joined to infoboxes


def orphan_infobox_lines(spark, base):
    """Extract rows whose title matches no page of the same wiki."""
    return relate.orphan_infobox_lines(template_rows_of(spark, base), wiki_pages(spark, base))


def pages_without_infobox(spark, base):
    """Titles of dump pages that no extract line names, per wiki."""
    return relate.pages_without_infobox(wiki_pages(spark, base), template_rows_of(spark, base))


def template_category_counts(spark, base):
    """Pages carrying each (template, category) pair, matching extract rows to pages by title."""
    return relate.template_category_counts(wiki_pages(spark, base), template_rows_of(spark, base))


def template_suggestion(spark, base, out_dir: str | None = None):
    """Suggest templates for pages without an infobox.

    The model reads the page table three times (training pairs, the pages
    to label, their categories), so the pages are parsed once into a stored
    table first.
    """
    folder = out_dir or new_work_dir(spark, "template_suggestion")
    return relate.template_suggestion(_parsed_once(spark, base, folder), template_rows_of(spark, base))


# ------------------------------------------------------------- approximate


def approx_category_page_counts(spark, base):
    """Estimated distinct pages per category from HLL sketches (exact for small counts)."""
    return approx.approx_category_page_counts(pages(spark, base))


def approx_distinct_titles_by_wiki(spark, base):
    """Estimated distinct titles per wiki from HLL sketches."""
    return approx.approx_distinct_titles_by_wiki(wiki_pages(spark, base))


def approx_page_age_quantiles(spark, base, as_of=DEFAULT_AS_OF):
    """Approximate median and 90th percentile of page age per wiki."""
    return approx.approx_page_age_quantiles(recency.page_recency_rows(wiki_pages(spark, base), as_of))


def approx_heavy_categories(spark, base):
    """Categories holding at least 1% of all occurrences, from Misra-Gries summaries."""
    return approx.approx_heavy_categories(pages(spark, base))


def approx_top_templates(spark, base):
    """The twenty most used templates, from Misra-Gries summaries."""
    return approx.approx_top_templates(infobox.template_rows(src.infobox_lines(spark, base)))
