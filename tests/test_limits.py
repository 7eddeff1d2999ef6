"""Inputs at the edge of what the rules allow: far years, namespaces, odd white space, unfinished runs."""

import datetime

import pytest
from pyspark.sql import functions as F

from dumpscope.functions.dates import age_days, revision_date
from dumpscope.functions.xmlpage import parse_page
from dumpscope.operators.approx import approx_category_page_counts, approx_distinct_titles_by_wiki
from dumpscope.operators.infobox import extract_templates, infobox_line_quality
from dumpscope.sinks.storage import commit_text, path_exists, read_marker, write_marker

AS_OF = "2024-07-01"
DAY = datetime.date(2024, 7, 1).toordinal()


@pytest.mark.parametrize(
    ("timestamp", "age"),
    [
        ("0001-01-01T00:00:00Z", DAY - 1),
        ("0000-01-01", DAY + 365),  # year 0 has 366 days
        ("9999-12-31T23:59:59Z", DAY - datetime.date.max.toordinal()),
        ("10000-01-01", DAY - datetime.date.max.toordinal() - 1),
        ("2024-07-0500", 1 - 500),
        ("2023-19-01", 0),  # July of the next year
    ],
)
def test_days_have_no_bounds(spark, timestamp, age):
    row = spark.range(1).select(age_days(revision_date(F.lit(timestamp)), AS_OF)).first()
    assert row[0] == age


def test_elements_in_a_namespace_do_not_count():
    body = '<category xmlns="u">a</category><category>b</category><x:y>c</x:y>'
    status, _, _, categories, _ = parse_page(f"<page><title>t</title><revision>{body}</revision></page>")
    assert (status, categories) == ("ok", ["b"])
    assert parse_page('<page><revision xmlns="u"/></page>')[0] == "missing_revision"


def test_only_control_characters_and_spaces_are_trimmed(spark):
    lines = spark.createDataFrame(
        [("f", 1, " abc \x85,{{Infobox film|"), ("f", 2, " \x85"), ("f", 3, " \t")], "file_name string, line_no long, line string"
    )
    assert [tuple(row) for row in extract_templates(lines).collect()] == [("abc \x85", "film")]
    assert infobox_line_quality(lines).first()["blank_lines"] == 1


def test_small_groups_are_exact_and_empty_titles_count(spark):
    pages = spark.range(20_000).select(
        F.lit("f").alias("file_name"),
        F.col("id").alias("record_no"),
        F.lit("").alias("title"),
        F.lit("w").alias("wiki"),
        F.array(*[F.floor(F.col("id") / 100).cast("string")] * 2).alias("categories"),
    )
    assert {row[1] for row in approx_category_page_counts(pages).collect()} == {100.0}
    assert approx_distinct_titles_by_wiki(pages).first()["titles_est"] == 1.0


def test_a_marker_is_whole_or_absent(spark, scratch_dir):
    write_marker(spark, scratch_dir, 1, "v=1")
    with pytest.raises(FileExistsError):
        commit_text(spark, f"{scratch_dir}/_current/{1:010d}", "v=other")
    assert read_marker(spark, scratch_dir) == (1, "v=1")
    assert not path_exists(spark, f"{scratch_dir}/_current/{2:010d}")
