"""Streaming jobs: each processes every file now in its source folder and returns its result.

Dump streams read Parquet files of ``dump_segments`` rows, extract streams
files of ``infobox_lines`` rows, in the order the files arrived, up to
``files_per_batch`` in one micro-batch.  Calling a job again with the same
``state_dir`` resumes from its saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpscope.functions.dates import revision_day
from dumpscope.operators.titles import revision_instant
from dumpscope.streaming.dumps import run_dump_stream
from dumpscope.streaming.lines import run_coverage_stream, run_template_count_stream


def _category(pages: DataFrame) -> DataFrame:
    return pages.select(F.explode("categories").alias("key")).groupBy("key").agg(
        F.count(F.lit(1)).alias("n")
    )


def _crosslanguage(pages: DataFrame) -> DataFrame:
    return pages.select(F.explode("crosslanguages").alias("key")).groupBy("key").agg(
        F.count(F.lit(1)).alias("n")
    )


def _revision_day(pages: DataFrame) -> DataFrame:
    return (
        pages.filter(F.col("revision_ts").isNotNull())
        .groupBy(revision_day(F.col("revision_ts")).alias("key"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def category_counts_stream(spark: SparkSession, source_dir: str, files: DataFrame, state_dir: str, files_per_batch: int = 1):
    """category, n: occurrences over the records framed from settled chunks so far."""
    state = run_dump_stream(spark, source_dir, files, state_dir, {"category": _category}, files_per_batch=files_per_batch)
    return state.totals("category").select(F.col("key").alias("category"), "n")


def crosslanguage_counts_stream(spark: SparkSession, source_dir: str, files: DataFrame, state_dir: str, files_per_batch: int = 1):
    state = run_dump_stream(spark, source_dir, files, state_dir, {"crosslanguage": _crosslanguage}, files_per_batch=files_per_batch)
    return state.totals("crosslanguage").select(F.col("key").alias("crosslanguage"), "n")


def revision_day_counts_stream(spark: SparkSession, source_dir: str, files: DataFrame, state_dir: str, files_per_batch: int = 1):
    """revision_day, n: pages per raw day, however old the revision (nothing is dropped as late)."""
    state = run_dump_stream(spark, source_dir, files, state_dir, {"revision_day": _revision_day}, files_per_batch=files_per_batch)
    return state.totals("revision_day").select(F.col("key").alias("revision_day"), "n")


def rejected_records_stream(spark: SparkSession, source_dir: str, files: DataFrame, state_dir: str, files_per_batch: int = 1):
    """The quarantine: every unusable record framed from settled chunks, with its reason."""
    return run_dump_stream(spark, source_dir, files, state_dir, files_per_batch=files_per_batch).rejects()


def page_table_stream(spark: SparkSession, source_dir: str, files: DataFrame, state_dir: str, files_per_batch: int = 1):
    """The current page table, one row per (wiki, title), upserted batch by batch."""
    return run_dump_stream(spark, source_dir, files, state_dir, keep_latest=True, files_per_batch=files_per_batch).latest_pages(files)


def infobox_coverage_stream(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1):
    return run_coverage_stream(spark, source_dir, state_dir, files_per_batch)


def template_counts_stream(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1):
    return run_template_count_stream(spark, source_dir, state_dir, files_per_batch)


def revision_counts_windowed(
    spark: SparkSession,
    pages_dir: str,
    state_dir: str,
    window: str = "1 hour",
    lateness: str = "30 days",
    files_per_batch: int = 1,
) -> DataFrame:
    """Revisions per hour of revision time over a stream of page-table files.

    The event time is the revision instant (pages without one are skipped).
    A window is closed and emitted once the watermark, the latest instant
    seen less ``lateness``, passes its end; rows arriving later than that
    are dropped, as Structured Streaming does for late data.  Output rows
    (window_start, window_end, revisions) are appended to a Parquet sink.
    """
    schema = (
        "file_name string, record_no bigint, wiki string, title string, revision_ts string,"
        " categories array<string>, crosslanguages array<string>"
    )
    pages = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pages_dir)
        .select(revision_instant(F.col("revision_ts")).alias("at"))
        .filter(F.col("at").isNotNull())
    )
    counts = (
        pages.withWatermark("at", lateness)
        .groupBy(F.window("at", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("revisions"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "revisions",
        )
    )
    out = f"{state_dir.rstrip('/')}/windows"
    query = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/_checkpoint_windows")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("window_start timestamp, window_end timestamp, revisions bigint").parquet(out)
