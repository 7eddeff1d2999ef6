"""The corpus operators applied to whole tables.

Each function takes the session and the folder of the tables ``documents``,
``conversations``, ``pages`` and ``benchmark``, and returns one row per document,
page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpscope.llm import bpe, decontaminate, language, lexical, lm, neardup, passages, quality, secrets, toxicity
from dumpscope.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def vocabulary(folder: str | None = None) -> list[bytes]:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules of every document, and whether the rules keep it."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    order = quality.order_rules(documents, quality.STYLE_RULES)
    text, words = F.col("text"), F.col("words")
    counted = documents.withColumn("words", quality.words(text)).select(
        "doc_id",
        "text",
        F.size(words).cast("long").alias("n_words"),
        quality.word_chars(words).alias("word_chars"),
        quality.n_symbols(text).alias("n_symbols"),
        quality.n_dup_lines(text).alias("n_dup_lines"),
        quality.n_repeat_words(words).alias("n_repeat_words"),
    )
    n_words = F.col("n_words")
    failed = quality.is_short(n_words) | quality.is_repetitive(n_words, F.col("n_repeat_words"))
    rule = F.when(failed, "base").otherwise(quality.first_rejection("text", quality.STYLE_RULES, order))
    return counted.withColumn("base_failed", failed).withColumn("kept", rule.isNull()).drop("text")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern and the places of all findings."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    network = secrets.train(documents)
    found = documents.select("doc_id", secrets.scan("text", network).alias("found"))

    def listed(spans):
        place = F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]))
        return F.array_join(place, ",")

    def of_kind(kind):
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long")

    by_pattern = F.filter("found", lambda span: span["kind"] != "model")
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in secrets.KINDS),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to, as digests."""
    pieces = vocabulary()
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    encoded = documents.select("doc_id", bpe.encode("text", pieces).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode("ids", pieces).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of the labelled ones."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    samples = language.learn(documents.filter(~held_out))
    predicted = documents.select("doc_id", held_out.alias("held_out"), language.predict("text", samples).alias("found"))
    return predicted.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.rejected").alias("rejected"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    items = read_table(spark, folder, "benchmark", ["item_id", "text"])
    found = decontaminate.find_items(documents, items).select("doc_id", "found")
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        decontaminate.n_hit().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same text, and the one of each to keep."""
    return neardup.near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]), min_percent=85)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well a word-pair model of all documents predicts each of them."""
    return lm.score_documents(read_table(spark, folder, "documents", ["doc_id", "text"]))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    removed = passages.remove_repeated_passages(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return removed.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learnt from two thirds of the labelled ones."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"])
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = toxicity.learn(documents, labels.filter(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    return lexical.search(documents, read_table(spark, folder, "benchmark", ["item_id", "text"]), size=50)
