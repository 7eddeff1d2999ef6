"""From raw documents to token ids: the steps that prepare a training corpus.

Each stage takes the session, the documents that the one before it kept, and the
folder of the tables, and returns documents with the same columns; the last one
adds token ids.  Between stages, documents are written to the shared folder, so a
lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpscope.llm import bpe, decontaminate, neardup, quality, queries, secrets
from dumpscope.sinks.storage import stored
from dumpscope.sources.tables import read_table, unused_name


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.keep_prose(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document, by doc_id, of every group of near duplicates.

    Rows have a stored key of their own, because ids may be missing or repeated.
    """
    row, columns = unused_name(docs, "row"), docs.columns
    docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = neardup.near_duplicates(docs, row).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = groups.join(docs.select(row, "doc_id"), row).groupBy("component_id").agg(F.min_by(row, order).alias(row))
    return docs.join(first, row, "left_semi").select(*columns)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents, and cut single benchmark passages out of the others."""
    return _measured(decontaminate.remove_items(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"])))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark."""
    network = secrets.train(docs)
    return _measured(docs.withColumn("text", secrets.mask("text", secrets.scan("text", network))))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every document."""
    return docs.withColumn("token_ids", bpe.encode("text", queries.vocabulary()))


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, if they have it, of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality rules", keep_prose),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", remove_benchmarks),
    ("secrets", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
