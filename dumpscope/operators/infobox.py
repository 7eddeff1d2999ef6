"""Infobox extract lines: coverage, template rows, template index and profiles.

An extract line is normally ``Title,{{Infobox name|...}}`` or
``Title,"{{Infobox name | ...}}"``; no CSV rules apply.  A line delivered
twice arrives as two identical rows, so every operator first reduces each line
to the few values it needs and then keeps one row per ``(file_name, line_no)``:
the text of the lines is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpscope.functions.text import trim_controls
from dumpscope.sources.tables import with_wiki

# Coverage labels, exactly as the coverage report prints them.
WITH_TEMPLATE = "Pages with Templates"
WITHOUT_TEMPLATE = "Pages Without Templates"
TOTAL = "Total Number of pages that have Infobox"

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = r" \t\n\x0B\f\r"

# A nameless infobox: '{{Infobox|', or '{{Infoboxl' + one white-space
# character + one character that is not an ASCII letter, digit, '_' or '+'.
NAMELESS_PATTERN = r"\{\{Infobox\||\{\{Infoboxl[" + _WS + r"][^A-Za-z0-9_+]"

# The first comma followed by an optional '"', '{{Infobox', one white-space
# character or '+', and a run of name characters (ASCII letters, digits,
# '_', white space): group 1 is the title, group 2 the template.
TEMPLATE_PATTERN = (
    r'(?s)^(.*?),"?\{\{Infobox[' + _WS + r'+]([A-Za-z0-9_' + _WS + r']+)'
)

# The same rule, with the infobox and all that follows it as group 1.
INFOBOX_PATTERN = r'(?s)^.*?,"?(\{\{Infobox[' + _WS + r'+][A-Za-z0-9_' + _WS + r'].*)$'


def distinct_lines(lines: DataFrame, **values: Column) -> DataFrame:
    """file_name, line_no and the given ``values`` of each line, once per line."""
    return lines.select(
        "file_name", "line_no", *(value.alias(name) for name, value in values.items())
    ).distinct()


def is_nameless(line_col) -> F.Column:
    """True when the line holds a nameless infobox; a NULL line counts as empty."""
    return F.coalesce(line_col, F.lit("")).rlike(NAMELESS_PATTERN)


def classify_infoboxes(lines: DataFrame) -> DataFrame:
    """line, has_template: False when the line holds a nameless infobox, else True."""
    return lines.select("line", (~is_nameless(F.col("line"))).alias("has_template"))


def _label_rows(df: DataFrame, *keys: str) -> DataFrame:
    """From per-group (total, without) counts to one row per label with lines."""
    labels = F.array(
        F.struct(F.lit(WITH_TEMPLATE).alias("label"), (F.col("total") - F.col("without")).alias("n")),
        F.struct(F.lit(WITHOUT_TEMPLATE).alias("label"), F.col("without").alias("n")),
        F.struct(F.lit(TOTAL).alias("label"), F.col("total").alias("n")),
    )
    return (
        df.select(*keys, F.explode(labels).alias("r"))
        .select(*keys, "r.label", F.col("r.n").cast("long").alias("n"))
        .filter(F.col("n") > 0)
    )


def infobox_coverage(lines: DataFrame) -> DataFrame:
    """label, n: lines with a named infobox, lines with a nameless one, and all lines."""
    counts = distinct_lines(lines, nameless=is_nameless(F.col("line"))).agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.col("nameless").cast("long")).alias("without"),
    )
    return _label_rows(counts)


def infobox_coverage_by_wiki(lines: DataFrame, files: DataFrame) -> DataFrame:
    """wiki, label, n: the coverage counts split by the wiki of each extract file."""
    per_file = distinct_lines(lines, nameless=is_nameless(F.col("line"))).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.col("nameless").cast("long")).alias("without"),
    )
    per_wiki = with_wiki(per_file, files).groupBy("wiki").agg(
        F.sum("total").alias("total"), F.sum("without").alias("without")
    )
    return _label_rows(per_wiki, "wiki")


def nameless_infobox_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no, line: every non-NULL line whose infobox names no template."""
    line = F.col("line")
    return distinct_lines(lines.filter(line.isNotNull() & is_nameless(line)), line=line)


def template_rows(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """file_name, line_no, [wiki,] title, template for every line naming a template."""
    rows = distinct_lines(
        lines.filter(F.col("line").rlike(TEMPLATE_PATTERN)),
        title=trim_controls(F.regexp_extract("line", TEMPLATE_PATTERN, 1)),
        template=trim_controls(F.regexp_extract("line", TEMPLATE_PATTERN, 2)),
    )
    if files is None:
        return rows
    return with_wiki(rows, files).select("file_name", "line_no", "wiki", "title", "template")


def extract_templates(lines: DataFrame) -> DataFrame:
    """title, template of every distinct line naming a template (see :func:`template_rows`)."""
    return template_rows(lines).select("title", "template")


def template_page_index(rows: DataFrame) -> DataFrame:
    """template, titles: the inverted index from template to titles, sorted, repeats kept.

    Titles are gathered with partial aggregation before the shuffle, but a
    popular template still ends up as one row holding all of its titles; on
    a full dump write :func:`template_rows` or :func:`template_counts` instead.
    """
    return rows.groupBy("template").agg(F.sort_array(F.collect_list("title")).alias("titles"))


def template_counts(rows: DataFrame) -> DataFrame:
    """template, n: the number of template rows naming each template."""
    return rows.groupBy("template").agg(F.count(F.lit(1)).alias("n"))


def template_counts_by_wiki(rows: DataFrame) -> DataFrame:
    """wiki, template, n, plus one row per template with wiki NULL over all wikis."""
    return (
        rows.rollup("template", "wiki")
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid"))
        .filter(F.col("_gid") < 3)
        .select("wiki", "template", "n")
    )


def fold_template(c) -> F.Column:
    """Lower-case, '_' as space, white-space runs as one space, trimmed."""
    return F.trim(F.regexp_replace(F.translate(F.lower(c), "_", " "), r"\s+", " "))


def template_name_variants(rows: DataFrame) -> DataFrame:
    """folded, variants, n: folded names covering at least two raw spellings."""
    per_raw = rows.groupBy("template").agg(F.count(F.lit(1)).alias("k"))
    return (
        per_raw.groupBy(fold_template(F.col("template")).alias("folded"))
        .agg(
            F.sort_array(F.collect_list("template")).alias("variants"),
            F.sum("k").alias("n"),
        )
        .filter(F.size("variants") >= 2)
    )


def infobox_line_quality(lines: DataFrame) -> DataFrame:
    """Per extract file: lines, null_lines, blank_lines, no_infobox, max_chars."""
    line = F.col("line")
    present = line.isNotNull()
    profile = distinct_lines(
        lines,
        missing=~present,
        blank=present & (trim_controls(line) == ""),
        boxless=present & ~line.contains("{{Infobox"),
        chars=F.length(line),
    )
    return profile.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("missing").alias("null_lines"),
        F.count_if("blank").alias("blank_lines"),
        F.count_if("boxless").alias("no_infobox"),
        F.coalesce(F.max("chars"), F.lit(0)).cast("long").alias("max_chars"),
    )
