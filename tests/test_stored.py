"""Stored tables and streams: reruns add nothing, late chunks count as if read whole."""

import collections
import os

from pyspark.sql import functions as F

from dumpscope.operators.counts import category_counts
from dumpscope.operators.pages import page_table
from dumpscope.operators.titles import latest_pages
from dumpscope.sinks import tables as stored
from dumpscope.streaming import jobs as streams
from tests.brute import files_text, frame_text, parse_record

SEG = "file_name string, seq int, content string"
FILES = "file_name string, wiki string, kind string, dump_date date, declared_rows long, listed_at timestamp"

# made-up dump text: two files, pages cut across chunks, a repeated title
PAGES_A = "".join(
    f"<page><title>T{i % 4}</title><revision><timestamp>2024-0{1 + i % 5}-1{i % 9}T10:00:00Z</timestamp>"
    f"<category>c{i % 3}</category><category>c{i % 3}</category><crosslanguage>de</crosslanguage>"
    f"</revision></page>\n"
    for i in range(12)
)
PAGES_B = "<mediawiki>" + PAGES_A.replace("c", "k") + "<page><title>bad &nbsp;</title></page></mediawiki>"


def chunks(name, text, size=37):
    return [(name, i // size, text[i : i + size]) for i in range(0, len(text), size)]


def manifest(spark):
    return spark.createDataFrame(
        [("enwiki-1.xml", "enwiki", "pages", None, None, None), ("dewiki-2.xml", "dewiki", "pages", None, None, None)],
        FILES,
    ).withColumn("dump_date", F.lit("2024-03-01").cast("date"))


def model_counts(rows):
    occ = collections.Counter()
    for text in files_text(rows).values():
        for xml in frame_text(text):
            status, _, _, cats, _ = parse_record(xml)
            if status == "ok":
                occ.update(cats)
    return sorted(occ.items())


def test_category_merge_over_runs(spark, scratch_dir):
    a = chunks("enwiki-1.xml", PAGES_A)
    b = chunks("dewiki-2.xml", PAGES_B)
    state = os.path.join(scratch_dir, "totals")
    # run 1: all of file A and the first half of file B
    first = a + b[: len(b) // 2]
    stored.merge_category_totals(spark, spark.createDataFrame(first, SEG), state)
    # run 2: the same again (a rerun) plus nothing new
    stored.merge_category_totals(spark, spark.createDataFrame(first + first[:3], SEG), state)
    # run 3: everything
    got = stored.merge_category_totals(spark, spark.createDataFrame(a + b, SEG), state)
    assert sorted(tuple(r) for r in got.collect()) == model_counts(a + b)
    # file B grows again and a new file C arrives in pieces, so one run recounts
    # B (counted before in two runs) and C (counted in one) together
    c = chunks("enwiki-3.xml", PAGES_A.replace("c", "q"))
    stored.merge_category_totals(spark, spark.createDataFrame(a + b[:-2] + c[:5], SEG), state)
    got = stored.merge_category_totals(spark, spark.createDataFrame(a + b + c, SEG), state)
    assert sorted(tuple(r) for r in got.collect()) == model_counts(a + b + c)
    a, b = a + c, b
    # and a rerun of everything leaves it unchanged
    again = stored.merge_category_totals(spark, spark.createDataFrame(a + b, SEG), state)
    assert sorted(tuple(r) for r in again.collect()) == model_counts(a + b)
    assert sorted(tuple(r) for r in stored.read_category_totals(spark, state).collect()) == model_counts(a + b)


def test_page_table_and_latest_pages(spark, scratch_dir):
    seg = spark.createDataFrame(chunks("enwiki-1.xml", PAGES_A) + chunks("dewiki-2.xml", PAGES_B), SEG)
    files = manifest(spark)
    table = os.path.join(scratch_dir, "pages")
    assert stored.build_page_table(spark, seg, files, table) == 2
    assert stored.build_page_table(spark, seg, files, table) == 0  # nothing new
    want = page_table(seg, files)
    assert sorted(map(tuple, stored.read_page_table(spark, table).collect()), key=repr) == sorted(
        map(tuple, want.collect()), key=repr
    )
    assert stored.read_quarantine(spark, table).filter(F.col("reason") == "malformed_xml").count() == 1
    latest_dir = os.path.join(scratch_dir, "latest")
    stored.upsert_latest_pages(spark, seg, files, latest_dir)
    got = stored.upsert_latest_pages(spark, seg, files, latest_dir)  # a rerun changes nothing
    assert sorted(map(tuple, stored.read_latest_pages(spark, files, latest_dir).collect()), key=repr) == sorted(
        map(tuple, got.collect()), key=repr
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        map(tuple, latest_pages(want, files).collect()), key=repr
    )


def test_chunk_stream_counts_settled_chunks_once(spark, scratch_dir):
    a = chunks("enwiki-1.xml", PAGES_A, 29)
    b = chunks("dewiki-2.xml", PAGES_B, 29)
    lost = b[5]  # a chunk that never arrives: file B is settled only up to it
    arrivals = [a[::2] + b[:3], a[1::2] + a[:2], b[3:5] + b[6:], b[:4]]
    source = os.path.join(scratch_dir, "source")
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, SEG).withColumn(
            "loaded_at", F.lit(f"2024-03-0{i + 1} 00:00:00").cast("timestamp_ntz")
        ).coalesce(1).write.mode("append").parquet(source)
    state = os.path.join(scratch_dir, "state")
    files = manifest(spark)
    got = streams.category_counts_stream(spark, source, files, state)
    settled = a + b[:5]
    assert sorted(tuple(r) for r in got.collect()) == model_counts(settled)
    assert lost not in settled
    # running again with the same state adds nothing
    again = streams.category_counts_stream(spark, source, files, state)
    assert sorted(tuple(r) for r in again.collect()) == model_counts(settled)
    # the settled pages equal the batch page table of the settled chunks
    want = page_table(spark.createDataFrame(settled, SEG), files)
    from dumpscope.streaming.dumps import DumpStreamState

    pages = DumpStreamState(spark, state).pages()
    assert sorted(map(tuple, pages.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_late_chunk_is_read_and_can_cost_a_file_its_title(spark, scratch_dir):
    # made-up dumps: the late chunk closes the newer page before its revision
    title, rest = "<page><title>T</title>", "<revision><timestamp>2024-0{}-01T00:00:00Z</timestamp></revision></page>"
    early = [("enwiki-1.xml", 0, title + rest.format(1)), ("enwiki-2.xml", 0, title), ("enwiki-2.xml", 2, rest.format(5))]
    files = manifest(spark)
    table, latest = os.path.join(scratch_dir, "pages"), os.path.join(scratch_dir, "latest")
    for rows, winner in ((early, "enwiki-2.xml"), (early + [("enwiki-2.xml", 1, "</page>")], "enwiki-1.xml")):
        seg = spark.createDataFrame(rows, SEG)
        assert stored.build_page_table(spark, seg, files, table) > 0
        want = page_table(seg, files)
        assert sorted(map(str, stored.read_page_table(spark, table).collect())) == sorted(map(str, want.collect()))
        assert [row["file_name"] for row in stored.upsert_latest_pages(spark, seg, files, latest).collect()] == [winner]
    assert [row["reason"] for row in stored.read_quarantine(spark, table).collect()] == ["missing_revision"]
