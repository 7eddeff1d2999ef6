"""Jobs killed half way resume without losing or repeating anything."""

import os

import pytest
from pyspark.sql import functions as F

from dumpscope.operators.counts import category_counts
from dumpscope.operators.pages import page_table
from dumpscope.sinks import tables as stored
from dumpscope.streaming import dumps
from dumpscope.streaming import jobs as streams
from tests.test_stored import PAGES_A, PAGES_B, SEG, chunks, manifest


class Stop(RuntimeError):
    """A simulated crash, made up for the test."""


def test_page_table_resumes_an_interrupted_run(spark, scratch_dir, monkeypatch):
    seg = spark.createDataFrame(chunks("enwiki-1.xml", PAGES_A) + chunks("dewiki-2.xml", PAGES_B), SEG)
    files = manifest(spark)
    table = os.path.join(scratch_dir, "pages")
    real = stored.write_parsed

    def crash_after_writing(*args, **kwargs):
        real(*args, **kwargs)
        raise Stop("killed before the run was made current")

    monkeypatch.setattr(stored, "write_parsed", crash_after_writing)
    with pytest.raises(Stop):
        stored.build_page_table(spark, seg, files, table)
    monkeypatch.setattr(stored, "write_parsed", real)
    assert stored.build_page_table(spark, seg, files, table) == 2  # both files are redone
    got = sorted(map(tuple, stored.read_page_table(spark, table).collect()), key=repr)
    assert got == sorted(map(tuple, page_table(seg, files).collect()), key=repr)


def test_stream_resumes_after_a_batch_dies_before_its_commit(spark, scratch_dir, monkeypatch):
    a = chunks("enwiki-1.xml", PAGES_A, 31)
    b = chunks("dewiki-2.xml", PAGES_B, 31)
    source = os.path.join(scratch_dir, "source")
    for i, rows in enumerate([a[:9] + b[:4], a[9:] + b[4:9], b[9:] + a[:3]]):
        spark.createDataFrame(rows, SEG).withColumn(
            "loaded_at", F.lit(f"2024-03-0{i + 1} 00:00:00").cast("timestamp_ntz")
        ).coalesce(1).write.mode("append").parquet(source)
    state = os.path.join(scratch_dir, "state")
    files = manifest(spark)
    real = dumps.DumpStreamState.commit
    calls = {"n": 0}

    def commit_twice_then_crash(self, batch_id, folders):
        calls["n"] += 1
        if calls["n"] == 2:
            raise Stop("killed before the batch was committed")
        real(self, batch_id, folders)

    monkeypatch.setattr(dumps.DumpStreamState, "commit", commit_twice_then_crash)
    with pytest.raises(Exception):
        streams.category_counts_stream(spark, source, files, state)
    monkeypatch.setattr(dumps.DumpStreamState, "commit", real)
    got = streams.category_counts_stream(spark, source, files, state)
    want = category_counts(page_table(spark.createDataFrame(a + b, SEG), files))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_category_merge_resumes_after_a_run_dies_before_its_marker(spark, scratch_dir, monkeypatch):
    from dumpscope.sinks import tables as tables_module
    from tests.test_stored import model_counts

    a = chunks("enwiki-1.xml", PAGES_A)
    b = chunks("dewiki-2.xml", PAGES_B)
    state = os.path.join(scratch_dir, "totals")
    stored.merge_category_totals(spark, spark.createDataFrame(a + b[:4], SEG), state)
    real = tables_module.write_marker

    def crash(*args, **kwargs):
        raise Stop("killed before the run was marked current")

    monkeypatch.setattr(tables_module, "write_marker", crash)
    with pytest.raises(Stop):
        stored.merge_category_totals(spark, spark.createDataFrame(a + b, SEG), state)
    monkeypatch.setattr(tables_module, "write_marker", real)
    got = stored.merge_category_totals(spark, spark.createDataFrame(a + b, SEG), state)
    assert sorted(tuple(r) for r in got.collect()) == model_counts(a + b)
