"""Physical plans: one parse per record, partial aggregation, pruned scans, one text exchange."""

import re

import pytest

from dumpscope.operators import counts, infobox
from dumpscope.operators.pages import page_table
from dumpscope.sources import tables as src
from dumpscope.sources.records import frame_records
from tests.conftest import data_dir


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    # cached frames from other tests would replace parts of these plans
    spark.catalog.clearCache()


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_parse_and_partial_aggregation(spark):
    base = data_dir("sf0.001")
    pages = page_table(src.dump_segments(spark, base), src.dump_files(spark, base))
    text = plan(counts.category_counts(pages))
    assert text.count("ArrowEvalPython") == 1
    # a hot category is counted per task before the shuffle on category
    assert re.search(r"HashAggregate\(keys=\[category#\d+\], functions=\[partial_count", text)


def test_scan_reads_only_needed_columns(spark):
    base = data_dir("sf0.001")
    text = plan(frame_records(src.dump_segments(spark, base)))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", text))
    assert schemas and all("loaded_at" not in s for s in schemas)
    lines = plan(infobox.template_counts(infobox.template_rows(src.infobox_lines(spark, base))))
    assert all("loaded_at" not in s for s in re.findall(r"ReadSchema: (struct<[^>]*>)", lines))


def test_chunk_text_is_shuffled_once_after_dropping_copies(spark):
    base = data_dir("sf0.001")
    text = plan(frame_records(src.dump_segments(spark, base)))
    # every exchange of chunk text is the same (file, block) exchange, fed by a
    # partial set aggregation that drops repeated deliveries before the shuffle
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    text_exchanges = [e for e in exchanges if "blk" in e and "kseq" not in e]
    assert text_exchanges
    assert re.search(r"Exchange hashpartitioning\(file_name#\d+, blk#\d+L?, \d+\).*\n\s*\+- ObjectHashAggregate\(keys=\[file_name#\d+, blk#\d+L?\], functions=\[partial_collect_set", text)


def test_pages_and_rejects_are_written_from_one_parse(spark):
    from dumpscope.operators.pages import page_and_reject_rows, parse_records

    base = data_dir("sf0.001")
    rows = page_and_reject_rows(
        parse_records(frame_records(src.dump_segments(spark, base))), src.dump_files(spark, base)
    )
    assert plan(rows).count("ArrowEvalPython") == 1


def test_infobox_text_is_not_shuffled(spark):
    lines = src.infobox_lines(spark, data_dir("sf0.001"))
    for df in (infobox.infobox_coverage(lines), infobox.template_rows(lines), infobox.infobox_line_quality(lines)):
        optimized = df._jdf.queryExecution().optimizedPlan().toString()
        # every aggregation groups and returns reduced values, never the line itself
        assert not re.search(r"Aggregate \[[^\n]*\bline#", optimized)


def test_frequent_items_are_read_from_one_pass(spark):
    from dumpscope.functions.sketches import frequent_items

    rows = spark.range(100).selectExpr("cast(id % 7 as string) AS item")
    assert plan(frequent_items(rows, "item", 3)).count("MapInPandas") == 1
