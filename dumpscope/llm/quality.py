"""Quality rules as a short-circuit cascade of native column expressions.

Every rule rejects a text that is not prose: too short, mostly repeated, full of
symbols, in capitals, or made of tokens without letters.  Before a run, each
rule is timed on a sample of the documents and its share of rejections counted;
rules then run in order of rejections per second, and a text stops at the first
rule that rejects it.  The order changes the cost and the reported rule, never
which texts are kept.

Words are runs of characters other than space and U+0009..U+000D.  A null text
has no words and is rejected as short.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = Callable[[Column], Column]

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
SAMPLE_DOCUMENTS = 2_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+"))


def word_chars(own: Column) -> Column:
    return F.aggregate(own, F.lit(0).cast("long"), lambda n, word: n + F.length(word))


def n_symbols(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long")


def n_repeat_words(own: Column) -> Column:
    """Words inside runs of three words that occur twice or more."""

    def in_runs(hashes: Column) -> Column:
        runs = F.transform(
            F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))),
            lambda word, at: F.xxhash64(word, hashes[at + 1], hashes[at + 2]),
        )
        return let(runs, lambda all_runs: F.when(F.size(F.array_distinct(all_runs)) < F.size(all_runs), covered(all_runs)))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        starts = let(
            placed,
            lambda rows: F.sort_array(
                F.transform(
                    F.filter(
                        rows,
                        lambda row, at: row["run"].eqNullSafe(F.get(rows, at - 1)["run"])
                        | row["run"].eqNullSafe(F.get(rows, at + 1)["run"]),
                    ),
                    lambda row: row["at"],
                )
            ),
        )
        widths = let(
            starts,
            lambda places: F.transform(
                places, lambda place, at: F.least(F.lit(3), F.coalesce(F.get(places, at + 1) - place, F.lit(3)))
            ),
        )
        return F.aggregate(widths, F.lit(0), lambda n, width: n + width)

    hashes = F.transform(own, lambda word: F.xxhash64(word))
    return F.coalesce(let(hashes, in_runs), F.lit(0)).cast("long")


def is_short(n_words: Column, least: int = 50) -> Column:
    return n_words < least


def is_repetitive(n_words: Column, n_repeat: Column) -> Column:
    return 100 * n_repeat > 50 * n_words


#: Rules on style: each says whether it rejects a text.
STYLE_RULES: dict[str, Rule] = {
    "symbols": lambda text: 10 * n_symbols(text) > 3 * F.size(words(text)),
    "capitals": lambda text: 10 * F.regexp_count(text, F.lit(r"\p{Lu}")) > 3 * F.length(text),
    "unlettered": lambda text: let(
        words(text), lambda own: 10 * F.size(F.filter(own, lambda word: word.rlike(r"\p{L}"))) < 7 * F.size(own)
    ),
}
RULES: dict[str, Rule] = {
    "short": lambda text: is_short(F.size(words(text))),
    "repetitive": lambda text: let(words(text), lambda own: is_repetitive(F.size(own), n_repeat_words(own))),
    **STYLE_RULES,
}


def order_rules(documents: DataFrame, rules: dict[str, Rule], text: str = "text") -> list[str]:
    """Names of the rules by rejections per second on about SAMPLE_DOCUMENTS documents."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count()))
    sample = documents.select(F.col(text).alias("text")).sample(share, seed=1).cache()
    sample.count()
    worth = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule(F.col("text")))).first()[0]
        worth[name] = rejected / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda name: (-worth[name], name))


def first_rejection(text: Column | str, rules: dict[str, Rule], order: list[str]) -> Column:
    """The name of the first rule that rejects a text; null if none does."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    (first, *rest) = order
    cascade = F.when(rules[first](text), first)
    for name in rest:
        cascade = cascade.when(rules[name](text), name)
    return cascade


def keep_prose(documents: DataFrame, text: str = "text", rules: dict[str, Rule] = RULES) -> DataFrame:
    """The documents that no rule rejects."""
    return documents.filter(first_rejection(text, rules, order_rules(documents, rules, text)).isNull())
