"""Reading the delivered tables.

Every job takes a base folder holding one Parquet dataset per table
(``dump_segments``, ``infobox_lines``, ``dump_files``, ``wikis``) and reads
only the columns it needs, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_COLUMNS = ("file_name", "seq", "content", "loaded_at")
LINE_COLUMNS = ("file_name", "line_no", "line", "loaded_at")
FILE_COLUMNS = ("file_name", "wiki", "kind", "dump_date", "declared_rows", "listed_at")
WIKI_COLUMNS = ("wiki", "lang", "lang_name", "native_name", "direction")


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under ``base``: ``name.parquet`` if present, else ``name``."""
    candidate = os.path.join(base, f"{name}.parquet")
    if "://" in base or os.path.exists(candidate):
        return candidate
    return os.path.join(base, name)


def read_table(spark: SparkSession, base: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    if columns:
        df = df.select(*columns)
    return df


def dump_segments(spark: SparkSession, base: str) -> DataFrame:
    """The chunked XML dump text: file_name, seq, content (loaded_at pruned)."""
    return read_table(spark, base, "dump_segments", ["file_name", "seq", "content"])


def infobox_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "infobox_lines", ["file_name", "line_no", "line"])


def dump_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dump_files", list(FILE_COLUMNS))


def wikis(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "wikis", list(WIKI_COLUMNS))


def file_wiki(file_name_col: str = "file_name"):
    """Fallback wiki of a file that the manifest does not list: its name up to the first '-'."""
    return F.substring_index(F.col(file_name_col), "-", 1)


def with_wiki(df: DataFrame, files: DataFrame) -> DataFrame:
    """Attach ``wiki`` to rows keyed by ``file_name``.

    The manifest has one row per file, so the join never multiplies rows.
    Spark decides between a broadcast and a shuffle join from the measured
    size of the manifest (adaptive execution re-checks it at run time), so a
    manifest that grows past the broadcast threshold falls back to a
    sort-merge join instead of being shipped to every task.
    """
    manifest = files.select("file_name", F.col("wiki").alias("_listed_wiki"))
    return (
        df.join(manifest, "file_name", "left")
        .withColumn("wiki", F.coalesce(F.col("_listed_wiki"), file_wiki()))
        .drop("_listed_wiki")
    )


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to be no column of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
