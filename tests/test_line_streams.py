"""Infobox line streams and the windowed revision counts, on small made-up deliveries."""

import os

from pyspark.sql import functions as F

from dumpscope.operators import infobox
from dumpscope.streaming import jobs as streams

LINES = "file_name string, line_no long, line string"

# made-up extract lines, delivered in three files; some lines arrive again later
FIRST = [("en-1.txt", 1, "A,{{Infobox film|x}}"), ("en-1.txt", 2, "B,{{Infobox|x}}"), ("en-1.txt", 3, None)]
SECOND = [("en-1.txt", 2, "B,{{Infobox|x}}"), ("en-1.txt", 4, 'C,"{{Infobox film | y}}"'), ("de-2.txt", 1, "")]
THIRD = [("en-1.txt", 4, 'C,"{{Infobox film | y}}"'), ("de-2.txt", 2, "D,{{Infobox Ort}}"), ("en-1.txt", 1, "A,{{Infobox film|x}}")]


def deliver(spark, folder, batches, schema, ts_col="loaded_at"):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).withColumn(
            ts_col, F.lit(f"2024-03-0{i + 1} 00:00:00").cast("timestamp_ntz")
        ).coalesce(1).write.mode("append").parquet(folder)


def test_line_streams_count_each_line_once(spark, scratch_dir):
    source = os.path.join(scratch_dir, "lines")
    deliver(spark, source, [FIRST, SECOND, THIRD], LINES)
    everything = spark.createDataFrame(FIRST + SECOND + THIRD, LINES)
    got = streams.infobox_coverage_stream(spark, source, os.path.join(scratch_dir, "s1"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, infobox.infobox_coverage(everything).collect()))
    got = streams.template_counts_stream(spark, source, os.path.join(scratch_dir, "s2"))
    want = infobox.template_counts(infobox.template_rows(everything))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


PAGES = (
    "file_name string, record_no long, wiki string, title string, revision_ts string,"
    " categories array<string>, crosslanguages array<string>"
)


def page(no, ts):
    return ("en-1.xml", no, "enwiki", f"T{no}", ts, [], [])


def test_windowed_counts_close_windows_and_drop_late_rows(spark, scratch_dir):
    source = os.path.join(scratch_dir, "pages")
    batches = [
        [page(1, "2024-05-01T10:05:00Z"), page(2, "2024-05-01T10:55:00Z"), page(3, "2024-05-01T11:10:00Z")],
        [page(4, "2024-06-10T12:00:00Z"), page(5, "bad"), page(6, "2024-05-01T10:30:00+01:00")],
        # far older than the watermark (newest instant minus the lateness): dropped
        [page(7, "2024-01-01T00:00:00Z"), page(8, "2024-07-20T00:00:00Z")],
        [page(9, "2024-07-21T00:00:00Z")],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, PAGES).coalesce(1).write.mode("append").parquet(source)
    out = streams.revision_counts_windowed(spark, source, os.path.join(scratch_dir, "state"), lateness="30 days")
    got = {(str(r["window_start"]), r["revisions"]) for r in out.collect()}
    # 10:xx UTC holds pages 1, 2 and 6 (09:30 UTC is in the 09:00 window)
    assert ("2024-05-01 10:00:00", 2) in got
    assert ("2024-05-01 09:00:00", 1) in got
    assert ("2024-05-01 11:00:00", 1) in got
    assert all(not s.startswith("2024-01-01") for s, _ in got)
