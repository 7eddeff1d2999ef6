"""Keep infobox line results current while extract lines arrive as a stream.

Lines are deduplicated on ``(file_name, line_no)`` by Structured Streaming's
own state store, so a line delivered again in a later micro-batch is
counted once, and the counts are a streaming aggregation written in
complete mode.  Spark's checkpoint under ``state_dir`` holds the offsets and
the state, so a restarted job resumes without losing or repeating lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpscope.sinks.storage import commit_text, hadoop_fs
from dumpscope.functions.text import trim_controls
from dumpscope.operators.infobox import (
    TEMPLATE_PATTERN,
    TOTAL,
    WITH_TEMPLATE,
    WITHOUT_TEMPLATE,
    is_nameless,
)

LINE_SCHEMA = "file_name string, line_no bigint, line string, loaded_at timestamp_ntz"


def _lines(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .dropDuplicates(["file_name", "line_no"])
    )


def coverage_counts(lines: DataFrame) -> DataFrame:
    """label, n over a (streaming) frame of distinct lines."""
    label = F.when(is_nameless(F.col("line")), F.lit(WITHOUT_TEMPLATE)).otherwise(F.lit(WITH_TEMPLATE))
    return (
        lines.select(F.explode(F.array(label, F.lit(TOTAL))).alias("label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def template_counts(lines: DataFrame) -> DataFrame:
    """template, n over a (streaming) frame of distinct lines."""
    return (
        lines.filter(F.col("line").rlike(TEMPLATE_PATTERN))
        .select(trim_controls(F.regexp_extract("line", TEMPLATE_PATTERN, 2)).alias("template"))
        .groupBy("template")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _run(spark, counts: DataFrame, state_dir: str, name: str) -> DataFrame:
    out = f"{state_dir.rstrip('/')}/{name}"

    def publish(df: DataFrame, batch_id: int) -> None:
        # complete mode: each micro-batch carries the whole current result;
        # a fresh folder per attempt, then a create-once marker naming it
        if _exists(spark, f"{out}/_published/{batch_id:012d}"):
            return
        folder = f"batch={batch_id:012d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{out}/{folder}")
        commit_text(spark, f"{out}/_published/{batch_id:012d}", folder)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/_checkpoint_{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_result(spark, out, counts.schema)


def _exists(spark, path: str) -> bool:
    fs, hpath, _ = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def latest_result(spark: SparkSession, out: str, schema) -> DataFrame:
    """The result published by the newest committed micro-batch under ``out``."""
    fs, hpath, jvm = hadoop_fs(spark, f"{out}/_published")
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath)) if fs.exists(hpath) else []
    if not names:
        return spark.createDataFrame([], schema)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{out}/_published/{names[-1]}"))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        folder = reader.readLine().strip()
    finally:
        stream.close()
    return spark.read.schema(schema).parquet(f"{out}/{folder}")


def run_coverage_stream(spark, source_dir, state_dir, files_per_batch: int = 1) -> DataFrame:
    """Infobox coverage counts over every line file now in ``source_dir``."""
    return _run(spark, coverage_counts(_lines(spark, source_dir, files_per_batch)), state_dir, "coverage")


def run_template_count_stream(spark, source_dir, state_dir, files_per_batch: int = 1) -> DataFrame:
    """Per-template line counts over every line file now in ``source_dir``."""
    return _run(spark, template_counts(_lines(spark, source_dir, files_per_batch)), state_dir, "templates")
