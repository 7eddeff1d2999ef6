"""What stands in wiki markup: infoboxes with their fields, categories and language links."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpscope.functions.text import by_slices, trim_controls
from dumpscope.operators.infobox import INFOBOX_PATTERN, TEMPLATE_PATTERN, distinct_lines
from dumpscope.sources.tables import with_wiki

INFOBOX_START = "{{Infobox"

# '[[', the prefix, ':' and the name, up to ']]' or the '|' before a label: group 1 is the prefix, group 2 the name.
PREFIXED_LINK_PATTERN = r"\[\[([^\[\]|:]*):([^\[\]|]+)(?:\]\]|\|)"
CATEGORY_PREFIX = "Category"

_BRACES = re.compile(r"\{\{|\}\}")
_FIELD_MARKS = re.compile(r"\{\{|\}\}|\[\[|\]\]|\|")
_EDGE_CONTROL = "".join(map(chr, range(0x21)))


def find_infobox(body: str | None) -> str | None:
    """The first infobox of a page body with its nested templates, or None if there is none that closes."""
    start = (body or "").find(INFOBOX_START)
    depth = 0
    for mark in _BRACES.finditer(body, start) if start >= 0 else ():
        depth += 1 if mark[0] == "{{" else -1
        if depth == 0:
            return body[start : mark.end()]
    return None


def infobox_fields(infobox: str) -> dict[str, str]:
    """Field names and values of a text that starts with an infobox; the last of repeated fields counts.

    A ``|`` outside nested templates and links starts a field, which needs a ``=``.
    An infobox that never closes ends with the text.
    """
    depth, starts, end = 0, [], len(infobox)
    for mark in _FIELD_MARKS.finditer(infobox):
        if mark[0] == "|":
            if depth == 1:
                starts.append(mark.start())
        else:
            depth += 1 if mark[0] in ("{{", "[[") else -1
            if depth == 0:
                end = mark.start()
                break
    pieces = (infobox[start + 1 : stop].partition("=") for start, stop in zip(starts, [*starts[1:], end]))
    return {name.strip(_EDGE_CONTROL): value.strip(_EDGE_CONTROL) for name, found, value in pieces if found}


def _infobox(body: Column | str) -> Column:
    return F.arrow_udf(by_slices(lambda bodies: pa.array(map(find_infobox, bodies), pa.string())), "string")(body)


def _fields(infobox: Column | str) -> Column:
    def read(infoboxes: list[str]) -> pa.Array:
        found = [[{"field": field, "value": value} for field, value in infobox_fields(text).items()] for text in infoboxes]
        return pa.array(found, pa.list_(pa.struct([("field", pa.string()), ("value", pa.string())])))

    return F.arrow_udf(by_slices(read), "array<struct<field:string,value:string>>")(infobox)


def infobox_facts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """file_name, line_no, field, wiki, title, template, value: the parameters of each extract line's infobox.

    Title and template are those of :func:`dumpscope.operators.infobox.template_rows`,
    and so is the infobox, if a line holds several.
    """
    rows = distinct_lines(
        lines.filter(F.col("line").rlike(TEMPLATE_PATTERN)),
        title=trim_controls(F.regexp_extract("line", TEMPLATE_PATTERN, 1)),
        template=trim_controls(F.regexp_extract("line", TEMPLATE_PATTERN, 2)),
        fields=_fields(F.regexp_extract("line", INFOBOX_PATTERN, 1)),
    )
    facts = rows.select("file_name", "line_no", "title", "template", F.explode("fields").alias("f"))
    facts = with_wiki(facts, files)
    return facts.select("file_name", "line_no", "f.field", "wiki", "title", "template", "f.value")


def infobox_extract(articles: DataFrame) -> DataFrame:
    """file_name, record_no, line: an extract line for each titled page whose body has an infobox.

    Line breaks become spaces, and a title with a comma is quoted.
    """
    found = articles.filter(F.col("title").isNotNull() & F.col("body").contains(INFOBOX_START)).select(
        "file_name", "record_no", "title", _infobox("body").alias("infobox")
    )
    on_one_line = lambda text: F.regexp_replace(text, r"[\r\n]+", " ")
    title = F.when(F.col("title").contains(","), F.concat(F.lit('"'), "title", F.lit('"'))).otherwise(F.col("title"))
    line = F.concat(on_one_line(title), F.lit(',"'), on_one_line("infobox"), F.lit('"'))
    return found.filter(F.col("infobox").isNotNull()).select("file_name", "record_no", line.alias("line"))


def markup_pages(articles: DataFrame, languages: list[str]) -> DataFrame:
    """Pages with the categories and language links of their body's markup.

    Of links such as ``[[Category:X]]`` and ``[[de:Titel]]``, in their order and with
    repeats, categories are the names, and cross-language values the language codes.
    """
    body = F.coalesce("body", F.lit(""))
    found = [F.regexp_extract_all(body, F.lit(PREFIXED_LINK_PATTERN), group) for group in (1, 2)]
    links = F.arrays_zip(found[0].alias("prefix"), found[1].alias("name"))

    def of(column: Column, wanted, part: str) -> Column:
        return F.transform(F.filter(column, lambda link: wanted(link["prefix"])), lambda link: trim_controls(link[part]))

    linked = articles.select("file_name", "record_no", "title", "revision_ts", links.alias("links"))
    return linked.select(
        "file_name",
        "record_no",
        "title",
        "revision_ts",
        of(F.col("links"), lambda prefix: prefix == CATEGORY_PREFIX, "name").alias("categories"),
        of(F.col("links"), lambda prefix: prefix.isin(languages), "prefix").alias("crosslanguages"),
    )
