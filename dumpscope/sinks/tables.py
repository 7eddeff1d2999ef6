"""Stored tables kept current across runs: page table + quarantine, category totals, latest pages, page history.

Every job here is restartable.  Work is recorded only after its output is
committed, and a rerun redoes unrecorded work into fresh folders instead of
appending twice, so a job killed at any point (executor or driver) neither
loses nor repeats a file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from dumpscope.operators.pages import (
    PAGE_COLUMNS,
    page_and_reject_rows,
    pages_from_parsed,
    parse_records,
)
from dumpscope.operators.titles import latest_pages
from dumpscope.sinks.storage import path_exists, read_marker, write_marker
from dumpscope.sources.records import frame_records

PAGE_SCHEMA = (
    "file_name string, record_no bigint, wiki string, title string, revision_ts string,"
    " categories array<string>, crosslanguages array<string>"
)
REJECT_SCHEMA = "file_name string, record_no bigint, reason string, xml string"
RUN_MARKS_SCHEMA = "file_name string, chunks bigint, run string"


def _file_marks(segments: DataFrame) -> DataFrame:
    """Per delivered dump file: how many distinct chunks it has (repeats do not change it)."""
    return segments.select("file_name", "seq").distinct().groupBy("file_name").agg(
        F.count(F.lit(1)).alias("chunks")
    )


def _new_run(spark: SparkSession, segments: DataFrame, table_dir: str):
    """What a run has to read: (version, run folder, earlier marks, marks of changed files).

    A mark tells which run last read a file, and how many chunks it had then.  A file
    is read again when that number changes, so late chunks count as if read whole.
    """
    current = read_marker(spark, table_dir)
    marks = _marks(spark, table_dir)
    version = (current[0] if current else 0) + 1
    run = f"v={version:010d}-{uuid.uuid4().hex}"
    changed = _file_marks(segments).join(marks.select("file_name", "chunks"), ["file_name", "chunks"], "left_anti")
    changed.withColumn("run", F.lit(run)).write.mode("errorifexists").parquet(f"{table_dir}/{run}/changed")
    return version, run, marks, spark.read.schema(RUN_MARKS_SCHEMA).parquet(f"{table_dir}/{run}/changed")


def _end_run(spark: SparkSession, table_dir: str, version: int, run: str, marks: DataFrame, changed: DataFrame) -> None:
    """Store the marks of all files and make the run current."""
    kept = marks.join(changed.select("file_name"), "file_name", "left_anti")
    kept.unionByName(changed).write.mode("errorifexists").parquet(f"{table_dir}/{run}/marks")
    write_marker(spark, table_dir, version, run)


def _marks(spark: SparkSession, table_dir: str) -> DataFrame:
    current = read_marker(spark, table_dir)
    if current is None:
        return spark.createDataFrame([], RUN_MARKS_SCHEMA)
    return spark.read.schema(RUN_MARKS_SCHEMA).parquet(f"{table_dir}/{current[1]}/marks")


def _current_rows(spark: SparkSession, table_dir: str, part: str, schema: str) -> DataFrame:
    """The rows of ``part`` that the last run to read each file wrote."""
    return _rows_of_runs(spark, table_dir, _marks(spark, table_dir), part, schema)


def _rows_of_runs(spark: SparkSession, table_dir: str, marks: DataFrame, part: str, schema: str) -> DataFrame:
    """The rows of ``part`` of each file in ``marks``, as its run wrote them."""
    runs = [row["run"] for row in marks.select("run").distinct().collect()]
    written = [run for run in runs if path_exists(spark, f"{table_dir}/data/{run}/part={part}")]
    if not written:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(f"{schema}, v string").option("basePath", f"{table_dir}/data")
    rows = stored.parquet(*(f"{table_dir}/data/{run}/part={part}" for run in written))
    if len(runs) > 1:
        latest = marks.select("file_name", F.substring("run", 3, 100).alias("v"))
        rows = rows.join(latest, ["file_name", "v"], "left_semi")
    return rows.select(*spark.createDataFrame([], schema).columns)


# ---------------------------------------------------------------- page table


def build_page_table(spark: SparkSession, segments: DataFrame, files: DataFrame, table_dir: str) -> int:
    """Frame and parse every dump file that is new or has other chunks than before.

    One job writes the pages and rejects of all these files into the run's own
    folder; the table is, of each file, what the last run to read it wrote.  A
    run that dies leaves the table as it was, and the next one redoes its files.
    Returns the number of files read.
    """
    version, run, marks, changed = _new_run(spark, segments, table_dir)
    n_changed = changed.count()
    if n_changed:
        # a first run reads everything
        given = segments.join(changed, "file_name", "left_semi") if version > 1 else segments
        write_parsed(given, files, f"{table_dir}/data/{run}")
        _end_run(spark, table_dir, version, run, marks, changed)
    return n_changed


def write_parsed(segments: DataFrame, files: DataFrame, path: str) -> None:
    """Frame and parse ``segments`` once and write pages and rejects under ``path``.

    One job writes both: ``path/part=pages`` holds the page table and
    ``path/part=quarantine`` the unusable records with their reason.
    """
    parsed = parse_records(frame_records(segments))
    page_and_reject_rows(parsed, files).write.partitionBy("part").mode("errorifexists").parquet(path)



def read_parsed_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages written by :func:`write_parsed` (empty if there were none)."""
    if not path_exists(spark, f"{path}/part=pages"):
        return spark.createDataFrame([], PAGE_SCHEMA)
    return spark.read.schema(PAGE_SCHEMA).parquet(f"{path}/part=pages").select(*PAGE_COLUMNS)


def read_page_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored page table."""
    return _current_rows(spark, table_dir, "pages", PAGE_SCHEMA)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored rejected records."""
    return _current_rows(spark, table_dir, "quarantine", REJECT_SCHEMA)


# ----------------------------------------------------------- category totals

TOTALS_SCHEMA = "category string, n bigint"
FILE_COUNTS_SCHEMA = "file_name string, category string, n bigint"
RUN_COUNTS_SCHEMA = "file_name string, category string, n bigint, run string"


def merge_category_totals(spark: SparkSession, segments: DataFrame, state_dir: str) -> DataFrame:
    """Merge the category counts of new or changed dump files into stored totals.

    A file is (re)counted when its number of distinct chunks differs from the
    one recorded at its last merge, so reruns add nothing and a file whose
    chunks arrive over several runs ends up counted as if read whole: the
    totals receive the difference between the file's new and previous
    counts.  Each run writes the counts of its changed files, the per-file
    marks (which run last counted each file) and the totals; it reads back
    only the runs that last counted the files it recounts, so a run costs
    what changed, not everything merged so far.  Returns the current totals
    (category, n).
    """
    current = read_marker(spark, state_dir)
    base = f"{state_dir}/{current[1]}" if current else None

    def old(name, schema):
        if base is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{base}/{name}")

    marks_old = old("marks", RUN_MARKS_SCHEMA)
    totals_old = old("totals", TOTALS_SCHEMA)

    marks_now = _file_marks(segments)
    changed = marks_now.join(marks_old.select("file_name", "chunks"), ["file_name", "chunks"], "left_anti")

    v = (current[0] if current else 0) + 1
    folder = f"v={v:010d}-{uuid.uuid4().hex}"
    target = f"{state_dir}/{folder}"

    # counts of the changed files only, stored with this run
    seg = segments.join(changed.select("file_name"), "file_name", "left_semi")
    pages = pages_from_parsed(parse_records(frame_records(seg)))
    fresh = (
        pages.select("file_name", F.explode("categories").alias("category"))
        .groupBy("file_name", "category")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("run", F.lit(folder))
    )
    fresh.write.mode("errorifexists").parquet(f"{target}/fresh")
    fresh = spark.read.schema(RUN_COUNTS_SCHEMA).parquet(f"{target}/fresh")

    # a changed file's previous counts live in the run that last counted it;
    # only those runs' folders are read (one name per run, not per file)
    changed_names = changed.select("file_name")
    earlier = marks_old.join(changed_names, "file_name", "left_semi")
    runs = [r["run"] for r in earlier.select("run").distinct().collect()]
    if runs:
        # rows carry the run that wrote them, so a file counted in several
        # earlier runs contributes only the counts of its latest one
        retracted = (
            spark.read.schema(RUN_COUNTS_SCHEMA)
            .parquet(*[f"{state_dir}/{run}/fresh" for run in runs])
            .join(earlier.select("file_name", "run"), ["file_name", "run"], "left_semi")
        )
    else:
        retracted = spark.createDataFrame([], RUN_COUNTS_SCHEMA)
    delta = fresh.select("category", "n").unionByName(
        retracted.select("category", (-F.col("n")).alias("n"))
    )
    totals = (
        totals_old.unionByName(delta)
        .groupBy("category")
        .agg(F.sum("n").cast("long").alias("n"))
        .filter(F.col("n") != 0)
    )
    marks_old.join(changed_names, "file_name", "left_anti").unionByName(
        marks_now.join(changed_names, "file_name", "left_semi").withColumn("run", F.lit(folder))
    ).write.mode("errorifexists").parquet(f"{target}/marks")
    totals.write.mode("errorifexists").parquet(f"{target}/totals")
    write_marker(spark, state_dir, v, folder)
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{target}/totals")


def read_category_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    current = read_marker(spark, state_dir)
    if current is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{state_dir}/{current[1]}/totals")


# -------------------------------------------------------------- latest pages


def upsert_latest_pages(
    spark: SparkSession, segments: DataFrame, files: DataFrame, table_dir: str
) -> DataFrame:
    """Upsert the pages of new or changed dump files into a table keyed by (wiki, title).

    A run writes the best page per (wiki, title) of each file it reads, and
    readers choose among the files.  So a file that changes can also lose a
    title to another one, and a run costs what changed.  A rerun over the same
    files changes nothing.  Returns the current table.
    """
    version, run, marks, changed = _new_run(spark, segments, table_dir)
    if not changed.isEmpty():
        given = segments.join(changed, "file_name", "left_semi") if version > 1 else segments
        fresh = pages_from_parsed(parse_records(frame_records(given)), files)
        best = latest_pages(fresh, files, per=("wiki", "title", "file_name"))
        best.write.mode("errorifexists").parquet(f"{table_dir}/data/{run}/part=best")
        _end_run(spark, table_dir, version, run, marks, changed)
    return read_latest_pages(spark, files, table_dir)


def read_latest_pages(spark: SparkSession, files: DataFrame, table_dir: str) -> DataFrame:
    return latest_pages(_current_rows(spark, table_dir, "best", PAGE_SCHEMA), files)


# -------------------------------------------------------------- page history

HISTORY_SCHEMA = (
    "wiki string, title string, version bigint, valid_from date, valid_to date,"
    " revision_ts string, categories array<string>, crosslanguages array<string>"
)


def merge_page_history(spark: SparkSession, segments: DataFrame, files: DataFrame, table_dir: str) -> DataFrame:
    """Merge new or changed dump files into the stored history of every page; return the history.

    A run writes the best page per (wiki, title) of each listed file it reads.  Then
    it writes the history of the wikis of these files anew, from what all dumps say
    about them, so dumps may arrive in any order; other wikis keep theirs.  Without
    new or changed files nothing is written.
    """
    segments = segments.join(files.select("file_name"), "file_name", "left_semi")
    version, run, marks, changed = _new_run(spark, segments, table_dir)
    if not changed.isEmpty():
        given = segments.join(changed, "file_name", "left_semi") if version > 1 else segments
        fresh = pages_from_parsed(parse_records(frame_records(given)), files)
        best = latest_pages(fresh, files, per=("wiki", "title", "file_name"))
        best.write.mode("errorifexists").parquet(f"{table_dir}/data/{run}/part=best")
        now = marks.join(changed.select("file_name"), "file_name", "left_anti").unionByName(changed)
        touched = changed.select("file_name").join(files, "file_name").select("wiki").distinct()
        seen = _rows_of_runs(spark, table_dir, now, "best", PAGE_SCHEMA).join(touched, "wiki", "left_semi")
        page_versions(seen, files).write.mode("errorifexists").parquet(f"{table_dir}/{run}/history")
        earlier = _history_runs(spark, table_dir).join(touched, "wiki", "left_anti")
        earlier.unionByName(touched.withColumn("run", F.lit(run))).write.mode("errorifexists").parquet(f"{table_dir}/{run}/wikis")
        _end_run(spark, table_dir, version, run, marks, changed)
    return read_page_history(spark, table_dir)


def page_versions(pages: DataFrame, files: DataFrame) -> DataFrame:
    """The versions of each title, from its pages in dumps of several dates.

    One page stands for each dump date.  A version lasts until a later dump has the
    title with another revision time, categories or links; dumps without the title
    change nothing.
    """
    dated = latest_pages(pages, files, per=("wiki", "title", "dump_date"))
    by_date = Window.partitionBy("wiki", "title").orderBy("dump_date")
    state = F.struct("revision_ts", "categories", "crosslanguages")
    begun = dated.withColumn("before", F.lag(state).over(by_date)).filter(F.col("before").isNull() | ~state.eqNullSafe(F.col("before")))
    return begun.select(
        "wiki",
        "title",
        F.row_number().over(by_date).cast("long").alias("version"),
        F.col("dump_date").alias("valid_from"),
        F.lead("dump_date").over(by_date).alias("valid_to"),
        "revision_ts",
        "categories",
        "crosslanguages",
    )


def _history_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """wiki, run: which run last wrote the history of each wiki."""
    current = read_marker(spark, table_dir)
    if current is None:
        return spark.createDataFrame([], "wiki string, run string")
    return spark.read.schema("wiki string, run string").parquet(f"{table_dir}/{current[1]}/wikis")


def read_page_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored history."""
    runs = _history_runs(spark, table_dir)
    names = [row["run"] for row in runs.select("run").distinct().collect()]
    if not names:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    rows = spark.read.schema(HISTORY_SCHEMA).parquet(*(f"{table_dir}/{name}/history" for name in names))
    if len(names) == 1:
        return rows
    written_by = F.regexp_extract(F.col("_metadata.file_path"), "/(v=[^/]+)/history/", 1)
    return rows.withColumn("run", written_by).join(runs, ["wiki", "run"], "left_semi").drop("run")
