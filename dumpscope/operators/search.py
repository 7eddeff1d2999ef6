"""A full-text index of page bodies with ready-made relevance weights (BM25)."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpscope.functions.text import by_slices
from dumpscope.sinks.storage import stored

# A longest run of letters, marks and numbers.
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# How soon repeats of a term stop adding weight, and how much a page's length counts.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def fold(text: str | None) -> str:
    """Lower case in Unicode NFC form, whatever case and composition ``text`` has; empty for None."""
    # Some letters have a composed form in lower case only, so composing comes last, too.
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", text or "").lower())


def terms(text: Column | str) -> Column:
    """All terms of a text in order, repeats included; NULL has none."""
    folded = by_slices(lambda texts: pa.array(map(fold, texts), pa.string()))
    return F.regexp_extract_all(F.arrow_udf(folded, "string").asNondeterministic()(text), F.lit(TERM_PATTERN), 0)


def term_counts(pages: DataFrame) -> DataFrame:
    """wiki, title, length and counts (term, occurrences) of ``pages`` (wiki, title, body), one row per page.

    The length is the number of terms, repeats included.  Sorted, equal terms stand in a
    run, so every page is counted by itself and a task never collects the terms of many pages.
    """
    sized = pages.select("wiki", "title", F.sort_array(terms("body")).alias("terms")).withColumn("length", F.size("terms"))
    starts = F.transform("terms", lambda term, at: F.when(~term.eqNullSafe(F.get("terms", at - 1)), at))
    sized = sized.withColumn("starts", F.filter(starts, F.isnotnull))

    def run(start: Column, number: Column) -> Column:
        end = F.coalesce(F.get("starts", number + 1), "length")
        return F.struct(F.get("terms", start).alias("term"), (end - start).cast("long").alias("occurrences"))

    return sized.select("wiki", "title", "length", F.transform("starts", run).alias("counts"))


def index_rows(pages: DataFrame) -> DataFrame:
    """wiki, term, title, occurrences, weight of ``pages`` (wiki, title, body), one row per wiki and title.

    The weights of a page's terms add up to its relevance for a search.  Nothing is left
    out as too common, rare, short or long.
    """
    counted = stored(term_counts(pages), "term-counts")
    wikis = counted.groupBy("wiki").agg(F.count(F.lit(1)).alias("pages"), F.avg("length").alias("usual_length"))
    rows = counted.select("wiki", "title", "length", F.inline("counts"))
    spread = rows.groupBy("wiki", "term").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (F.col("pages") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("usual_length")
    weight = rarity * (1 + SATURATION) * F.col("occurrences") / (F.col("occurrences") + SATURATION * length)
    # A task looks its rows up in its share of the different terms, instead of sorting them; there are few wikis.
    return (
        rows.join(spread.hint("shuffle_hash"), ["wiki", "term"])
        .join(F.broadcast(wikis), "wiki")
        .select("wiki", "term", "title", "occurrences", weight.alias("weight"))
    )


def write_index(rows: DataFrame, path: str) -> None:
    """Write an index in order of wiki and term, so that a search skips all files and pages of Parquet without its terms."""
    order = ["wiki", "term", "title"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)


def search(index: DataFrame, wiki: str, query: str) -> DataFrame:
    """title and relevance of the pages of a wiki that hold any term of ``query``."""
    # The few words of one query are split here, so that the scan can skip by them.
    spark = index.sparkSession
    wanted = spark.range(1).select(F.array_distinct(F.regexp_extract_all(F.lit(fold(query)), F.lit(TERM_PATTERN), 0))).first()[0]
    found = index.filter((F.col("wiki") == wiki) & F.col("term").isin(wanted))
    return found.groupBy("title").agg(F.sum("weight").alias("relevance"))
