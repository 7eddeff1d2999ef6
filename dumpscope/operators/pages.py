"""The page table and its rejects, from framed page records.

One parse per record produces both outputs: usable pages go to the page
table and every record that some report cannot use goes to the rejects with
the first reason that applies, in this order:

``malformed_xml``      not well-formed XML 1.0 (no page row)
``missing_revision``   no direct ``revision`` child (no page row)
``missing_timestamp``  the first revision has no ``timestamp`` (page kept)
``missing_title``      no ``title`` child (page kept)
``bad_date``           the timestamp gives no valid day (page kept)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpscope.functions.dates import revision_date
from dumpscope.functions.xmlpage import MALFORMED, MISSING_REVISION, OK, parsed_article, parsed_page
from dumpscope.sources.records import frame_records
from dumpscope.sources.tables import with_wiki

REASONS = ("malformed_xml", "missing_revision", "missing_timestamp", "missing_title", "bad_date")

PAGE_COLUMNS = (
    "file_name", "record_no", "wiki", "title", "revision_ts", "categories", "crosslanguages",
)


def parse_records(records: DataFrame) -> DataFrame:
    """Records (file_name, record_no, xml) with their parsed fields and reject reason.

    Columns: file_name, record_no, xml, status, title, revision_ts,
    categories, crosslanguages, reason (NULL for records every report can use).
    """
    parsed = records.select("file_name", "record_no", "xml", parsed_page("xml").alias("p"))
    reason = (
        F.when(F.col("p.status") == MALFORMED, F.lit("malformed_xml"))
        .when(F.col("p.status") == MISSING_REVISION, F.lit("missing_revision"))
        .when(F.col("p.revision_ts").isNull(), F.lit("missing_timestamp"))
        .when(F.col("p.title").isNull(), F.lit("missing_title"))
        .when(revision_date(F.col("p.revision_ts")).isNull(), F.lit("bad_date"))
    )
    return parsed.select(
        "file_name",
        "record_no",
        "xml",
        F.col("p.status").alias("status"),
        F.col("p.title").alias("title"),
        F.col("p.revision_ts").alias("revision_ts"),
        F.coalesce(F.col("p.categories"), F.array().cast("array<string>")).alias("categories"),
        F.coalesce(F.col("p.crosslanguages"), F.array().cast("array<string>")).alias(
            "crosslanguages"
        ),
        reason.alias("reason"),
    )


def pages_from_parsed(parsed: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Usable pages: every well-formed record with a revision, with its wiki."""
    pages = parsed.filter(F.col("status") == OK).select(
        "file_name", "record_no", "title", "revision_ts", "categories", "crosslanguages"
    )
    if files is None:
        return pages
    return with_wiki(pages, files).select(*PAGE_COLUMNS)


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    """Records that some report cannot use, with the first reason that applies."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "record_no", "reason", "xml"
    )


def parse_pages(records: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Usable pages of framed records (file_name, record_no, xml), parsed once."""
    return pages_from_parsed(parse_records(records), files)


def page_table(segments: DataFrame, files: DataFrame) -> DataFrame:
    """Frame and parse dump chunks into the page table (file_name, record_no, wiki, ...)."""
    return pages_from_parsed(parse_records(frame_records(segments)), files)


def articles(records: DataFrame) -> DataFrame:
    """Usable pages of framed records with their ``body`` (NULL if the first revision has no text).

    The wiki is left to be added once the body has served, so that no join moves it.
    """
    parsed = records.select("file_name", "record_no", parsed_article("xml").alias("p"))
    return parsed.filter(F.col("p.status") == OK).select("file_name", "record_no", "p.*").drop("status")


def rejected_records(segments: DataFrame) -> DataFrame:
    """Frame and parse dump chunks and list the unusable records with their reason."""
    return rejects_from_parsed(parse_records(frame_records(segments)))


def page_and_reject_rows(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Pages and rejects of parsed records as one frame, in a single pass.

    Each record gives a 'pages' row when it is a page and a 'quarantine' row
    when it has a reject reason (a page with a missing title or a bad date
    gives both).  Columns: the page columns, reason, xml and part.  Writing
    this one frame partitioned by ``part`` stores both tables while every
    record is framed and parsed once.
    """
    ok = F.col("status") == OK
    text = "string"
    entries = F.array(
        F.when(ok, F.struct(F.lit("pages").alias("part"), F.lit(None).cast(text).alias("reason"),
                            F.lit(None).cast(text).alias("xml"))),
        F.when(F.col("reason").isNotNull(), F.struct(F.lit("quarantine").alias("part"),
                                                      F.col("reason").alias("reason"),
                                                      F.col("xml").alias("xml"))),
    )
    # only rejects keep their text, so the join below never moves that of usable pages
    slim = parsed.withColumn("xml", F.when(F.col("reason").isNotNull(), F.col("xml")))
    rows = with_wiki(slim, files).select(*PAGE_COLUMNS, F.explode(entries).alias("e")).filter(
        F.col("e").isNotNull()
    )
    as_page = F.col("e.part") == "pages"
    return rows.select(
        "file_name",
        "record_no",
        *[F.when(as_page, F.col(c)).alias(c) for c in PAGE_COLUMNS[2:]],
        F.col("e.reason").alias("reason"),
        F.col("e.xml").alias("xml"),
        F.col("e.part").alias("part"),
    )
