"""Links between pages: ranks, wanted pages, and articles of all languages on one subject."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpscope.functions.text import trim_controls
from dumpscope.operators.components import connected_components
from dumpscope.sinks.storage import stored

# '[[', the linked title, and what ends it: ']]', the '|' before a label or the '#' before a section.
LINK_PATTERN = r"\[\[([^\[\]|#]+)(?:\]\]|\||#)"

# The share of a page's rank that it hands on to the pages it links to.
DAMPING = 0.85
# Ranks are followed along links until a page would gain less than this, next to a page without links to it, which has 1.
PRECISION = 1e-11


def link_targets(body: Column | str) -> Column:
    """The distinct titles that a page body links to, trimmed; a NULL body has none."""
    body = F.coalesce(F.col(body) if isinstance(body, str) else body, F.lit(""))
    found = F.regexp_extract_all(body, F.lit(LINK_PATTERN), 1)
    return F.array_distinct(F.transform(found, trim_controls))


def page_link_ranks(pages: DataFrame) -> DataFrame:
    """wiki, title, links_in, links_out, rank of ``pages`` (wiki, title, targets), one row per wiki and title.

    A link counts if its target is the title of another page of the wiki.  A page's
    rank is the chance to meet a reader there who follows a random link with
    probability DAMPING, and else, or where there is no link, opens any page of the
    wiki.  The ranks of a wiki add up to 1.

    Whatever a page gets without links is the same for all pages of a wiki.  So one
    unit starts on every page and flows along the links, losing its share at each
    step, until nothing worth counting moves; a page's rank is its part of all that
    has arrived.  Each step joins what still moves with the links, which carry
    numbers instead of titles, and is stored.
    """
    nodes = stored(pages.select(F.monotonically_increasing_id().alias("id"), "wiki", "title", "targets"), "linked-pages")
    named = nodes.select("wiki", "title", F.col("id").alias("to"))
    links = (
        nodes.select("id", "wiki", F.explode("targets").alias("title"))
        .join(named, ["wiki", "title"])
        .filter("id <> to")
        .select("id", "to")
    )
    links = stored(links, "links")
    links_out = links.groupBy("id").agg(F.count(F.lit(1)).alias("links_out"))
    links_in = links.groupBy(F.col("to").alias("id")).agg(F.count(F.lit(1)).alias("links_in"))
    shares = stored(links.join(links_out, "id").select("id", "to", (DAMPING / F.col("links_out")).alias("share")), "link-shares")

    moving = nodes.select("id", F.lit(1.0).alias("amount"))
    arrived = [moving]
    while True:
        moved = shares.join(moving, "id").groupBy(F.col("to").alias("id")).agg(F.sum(F.col("amount") * F.col("share")).alias("amount"))
        moving = stored(moved, "rank-step")
        most = moving.agg(F.max("amount")).first()[0]
        if most is None:
            break
        arrived.append(moving)
        if most < PRECISION:
            break
    amounts = functools.reduce(DataFrame.unionByName, arrived).groupBy("id").agg(F.sum("amount").alias("amount"))
    ranked = stored(nodes.select("id", "wiki", "title").join(amounts, "id"), "page-amounts")
    totals = ranked.groupBy("wiki").agg(F.sum("amount").alias("total"))
    return (
        ranked.join(totals, "wiki")
        .join(links_in, "id", "left")
        .join(links_out, "id", "left")
        .select(
            "wiki",
            "title",
            F.coalesce("links_in", F.lit(0)).alias("links_in"),
            F.coalesce("links_out", F.lit(0)).alias("links_out"),
            (F.col("amount") / F.col("total")).alias("rank"),
        )
    )


def wanted_pages(pages: DataFrame, wikis: DataFrame) -> DataFrame:
    """wiki, target, pages: linked titles that no page of the wiki has, and how many pages link to each.

    Targets that name a category or a language of ``wikis`` are no pages.
    """
    languages = [row["lang"] for row in wikis.select("lang").distinct().collect()]  # a short fixed list
    target = F.col("target")
    prefix = F.substring_index(F.regexp_replace(target, "^:", ""), ":", 1)
    elsewhere = F.regexp_replace(target, "^:", "").contains(":") & prefix.isin("Category", *languages)
    counted = (
        pages.select("wiki", F.explode("targets").alias("target"))
        .filter((target != "") & ~elsewhere)
        .groupBy("wiki", "target")
        .agg(F.count(F.lit(1)).alias("pages"))
    )
    return counted.join(pages.select("wiki", F.col("title").alias("target")), ["wiki", "target"], "left_anti")


def article_groups(pages: DataFrame, wikis: DataFrame) -> DataFrame:
    """lang, title, group_lang, group_title, members: articles joined by cross-language links.

    ``pages`` (wiki, title, crosslanguages) link to other articles by values such as
    ``de:Titel``; other values are ignored.  Articles joined by any chain of links,
    whatever their direction, form a group, which is named after its smallest article.
    """
    value = F.col("value")
    links = (
        pages.join(wikis.select("wiki", "lang"), "wiki")
        .select("lang", "title", F.explode("crosslanguages").alias("value"))
        .filter(value.contains(":"))
        .select(
            F.struct("lang", "title").alias("a"),
            F.struct(
                trim_controls(F.substring_index(value, ":", 1)).alias("lang"),
                trim_controls(F.expr("substr(value, instr(value, ':') + 1)")).alias("title"),
            ).alias("b"),
        )
        .filter("b.lang <> '' AND b.title <> ''")
    )
    links = stored(links.distinct(), "article-links")
    # Ranges of articles get rising numbers, so the smallest number names the smallest article.
    articles = links.select("a").union(links.select("b")).distinct().select("a.lang", "a.title")
    articles = articles.repartitionByRange("lang", "title").sortWithinPartitions("lang", "title")
    articles = stored(articles.withColumn("id", F.monotonically_increasing_id()), "articles")
    numbers = articles.select(F.struct("lang", "title").alias("article"), "id")
    pairs = (
        links.join(numbers.select(F.col("article").alias("a"), F.col("id").alias("from")), "a")
        .join(numbers.select(F.col("article").alias("b"), F.col("id").alias("to")), "b")
        .select(F.col("from").alias("a"), F.col("to").alias("b"))
    )
    groups = connected_components(stored(pairs, "article-pairs"))
    # an article that only links to itself is in no pair of different articles
    placed = articles.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    members = placed.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    heads = articles.select(F.col("id").alias("component"), F.col("lang").alias("group_lang"), F.col("title").alias("group_title"))
    return placed.join(members.join(heads, "component"), "component").select("lang", "title", "group_lang", "group_title", "members")
