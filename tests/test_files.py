"""Reading raw files: lines and tag-delimited records, in parallel."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dumpscope.operators import counts, infobox, recency
from dumpscope.operators.pages import pages_from_parsed, parse_records
from dumpscope.plans.articles import raw_file_reports
from dumpscope.sources.files import scan_lines, scan_tagged_records
from tests.brute import frame_text

# made-up dump text: a root element, junk between records, two records on one line
XML = (
    "<mediawiki>\n<siteinfo/>\n"
    + "".join(
        f"<page><title>P{i}</title><revision><timestamp>2024-06-2{i % 9}T00:00:00Z</timestamp>"
        f"<category>c{i % 3}</category></revision></page>" + ("junk\n" if i % 2 else "")
        for i in range(300)
    )
    + "<page id=\"9\">not a record</page>\n</mediawiki>\n"
)


def test_scan_tagged_records_matches_sequential_scan(spark, scratch_dir):
    path = os.path.join(scratch_dir, "dump")
    os.makedirs(path)
    with open(os.path.join(path, "enwiki-1.xml"), "w", encoding="utf-8") as f:
        f.write(XML)
    # small splits force records across split boundaries
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4099")
    try:
        got = sorted(r["xml"] for r in scan_tagged_records(spark, path).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted(frame_text(XML))
    records = scan_tagged_records(spark, path).withColumn("record_no", F.lit(0).cast("long"))
    pages = pages_from_parsed(parse_records(records))
    assert pages.count() == 300
    assert counts.page_categories(pages).count() == 300
    assert recency.recency_buckets(pages, "2024-07-01").filter("bucket = 'Most Recent'").count() == 300


def test_scan_lines_and_classify(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines")
    os.makedirs(path)
    with open(os.path.join(path, "enwiki-1.txt"), "w", encoding="utf-8") as f:
        f.write("A,{{Infobox film|x}}\n\nB,{{Infobox|x}}\n")
    lines = scan_lines(spark, path)
    got = sorted((r["line"], r["has_template"]) for r in infobox.classify_infoboxes(lines).collect())
    assert got == [("", True), ("A,{{Infobox film|x}}", True), ("B,{{Infobox|x}}", False)]


def test_scan_tagged_records_reads_compressed_files(spark, scratch_dir):
    import gzip

    path = os.path.join(scratch_dir, "gz")
    os.makedirs(path)
    with gzip.open(os.path.join(path, "enwiki-1.xml.gz"), "wt", encoding="utf-8") as f:
        f.write(XML)
    got = sorted(r["xml"] for r in scan_tagged_records(spark, path).collect())
    assert got == sorted(frame_text(XML))


def test_open_records_and_other_tags_for_any_split(spark, scratch_dir):
    path = os.path.join(scratch_dir, "tags")
    os.makedirs(path)
    # made-up text: records open at the end of a file, an end tag cut short, an empty file, and lines of all kinds
    texts = {
        "a.xml": "<rev>1</rev>\r\n x<rev>2<rev>3</rev></rev>\n\n<rev>open",
        "b.xml": "<rev>\u00e9\u4e2d</rev>" * 400 + "<rev>cut</rev",
        "c.xml": "",
        "d.xml": "\n" * 50 + "<rev>" + "long " * 2000 + "</rev>",
        "e.xml": "no record",
    }
    for name, text in texts.items():
        with open(os.path.join(path, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    want = sorted((name, at, xml) for name, text in texts.items() for at, xml in enumerate(frame_text(text, "<rev>", "</rev>"), 1))
    for size in ("13", "1009", "134217728"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = scan_tagged_records(spark, path, "<rev>", "</rev>").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert sorted((os.path.basename(name), at, xml) for name, at, xml in got) == want


def test_reports_from_raw_files(spark, scratch_dir):
    for name, text in (("dump.xml", XML + "<page><title>open</title><revision><category>c0</category></revision>"), ("extract.txt", "A,{{Infobox film|x}}\r\n\r\nB,{{Infobox|x}}\nC,{{Infobox film}}")):
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    out = os.path.join(scratch_dir, "reports")
    paths = (os.path.join(scratch_dir, "dump.xml"), os.path.join(scratch_dir, "extract.txt"))
    found = {(row["report"], row["key"]): row["n"] for row in raw_file_reports(spark, *paths, out_dir=out).collect()}
    assert {key: n for (report, key), n in found.items() if report == "category"} == {"c0": 100, "c1": 100, "c2": 100}
    assert sum(n for (report, _), n in found.items() if report == "revision_day") == 300
    assert {key: n for (report, key), n in found.items() if report == "recency"} == {"Most Recent": 300}
    assert {key: n for (report, key), n in found.items() if report == "template"} == {"film": 2}
    assert found["infobox_coverage", infobox.TOTAL] == 4 and found["infobox_coverage", infobox.WITHOUT_TEMPLATE] == 1
    assert [row["value"] for row in spark.read.text(f"{out}/category").collect()] == ["c0,100", "c1,100", "c2,100"]
    with pytest.raises(AnalysisException):
        raw_file_reports(spark, *paths, out_dir=out)
