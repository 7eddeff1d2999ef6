"""Operators that relate infobox extract rows to dump pages by (wiki, title).

Titles are matched byte-exact: no case folding, trimming or Unicode
normalisation.  Both sides are reduced to distinct keys before they meet,
so a title repeated across dumps or extract lines never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _titled(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("title").isNotNull())


def orphan_infobox_lines(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Template rows whose title matches no page of the same wiki."""
    keys = _titled(pages).select("wiki", "title").distinct()
    return rows.join(keys, ["wiki", "title"], "left_anti").select(
        "file_name", "line_no", "wiki", "title", "template"
    )


def pages_without_infobox(pages: DataFrame, rows: DataFrame) -> DataFrame:
    """Distinct (wiki, title) of titled pages that no template row names."""
    named = rows.select("wiki", "title").distinct()
    return _titled(pages).select("wiki", "title").distinct().join(
        named, ["wiki", "title"], "left_anti"
    )


def _page_templates(pages: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per (page, template) for pages whose (wiki, title) an extract row names."""
    named = rows.select("wiki", "title", "template").distinct()
    return _titled(pages).select(
        "wiki", "title", "file_name", "record_no", "categories"
    ).join(named, ["wiki", "title"])


def template_category_counts(pages: DataFrame, rows: DataFrame) -> DataFrame:
    """template, category, pages: distinct matching pages per template and category."""
    return (
        _page_templates(pages, rows)
        .select("template", F.explode(F.array_distinct("categories")).alias("category"))
        .groupBy("template", "category")
        .agg(F.count(F.lit(1)).alias("pages"))
    )


def category_template_votes(pages: DataFrame, rows: DataFrame) -> DataFrame:
    """category, template, weight: each category's most associated template.

    Learned from pages that carry an infobox: for every category, the
    template found on most of its pages (ties by template name), weighted by
    the share of the category's infobox pages that carry it.
    """
    pairs = template_category_counts(pages, rows)
    per_category = pairs.groupBy("category").agg(
        F.max_by(F.col("template"), F.struct(F.col("pages"), F.col("template"))).alias("template"),
        F.max("pages").alias("top"),
        F.sum("pages").alias("all_pages"),
    )
    return per_category.select(
        "category", "template", (F.col("top") / F.col("all_pages")).alias("weight")
    )


def template_suggestion(pages: DataFrame, rows: DataFrame) -> DataFrame:
    """wiki, title, template, score, votes: a suggested template per page without one.

    Each category of a page without an infobox votes for its most
    associated template with that association's weight; the template with
    the highest total wins (ties by template name), ``score`` is its share
    of the page's total vote weight and ``votes`` the number of categories
    backing it.  Pages none of whose categories was seen on an infobox page
    get no suggestion.
    """
    votes = category_template_votes(pages, rows)
    targets = pages_without_infobox(pages, rows)
    cats = (
        _titled(pages)
        .select("wiki", "title", F.explode(F.array_distinct("categories")).alias("category"))
        .distinct()
        .join(targets, ["wiki", "title"], "left_semi")
    )
    scored = (
        cats.join(votes, "category")
        .groupBy("wiki", "title", "template")
        .agg(F.sum("weight").alias("w"), F.count(F.lit(1)).alias("votes"))
    )
    return scored.groupBy("wiki", "title").agg(
        F.max_by(
            F.struct("template", "w", "votes"), F.struct(F.col("w"), F.col("votes"), F.col("template"))
        ).alias("best"),
        F.sum("w").alias("all_w"),
    ).select(
        "wiki",
        "title",
        F.col("best.template").alias("template"),
        (F.col("best.w") / F.col("all_w")).alias("score"),
        F.col("best.votes").cast("long").alias("votes"),
    )
