"""Written reports, and counts by wiki, over small tables with values worked out by hand."""

import os

import pytest

from dumpscope.operators import checks, counts, recency
from dumpscope.plans import jobs
from dumpscope.sinks.reports import write_report

# made-up dump text: two usable pages and one that isn't well-formed
DUMP = (
    "<page><title>A</title><revision><timestamp>2024-06-30T10:00:00Z</timestamp>"
    "<category>x</category><category>x</category><category>b</category><crosslanguage>de</crosslanguage></revision></page>"
    "<page><title>B</title><revision><timestamp>2024-06-30T11:00:00Z</timestamp><category>x</category></revision></page>"
    "<page><title>C</page>"
)
PAGES = "wiki string, title string, revision_ts string, categories array<string>, crosslanguages array<string>"


def written(folder):
    names = sorted(name for name in os.listdir(folder) if name.startswith("part-"))
    return "".join(open(os.path.join(folder, name), encoding="utf-8").read() for name in names)


def test_profile_reports_are_written_as_sorted_text(spark, scratch_dir):
    base, out = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "out")
    spark.createDataFrame([("enwiki-1.xml", 0, DUMP)], "file_name string, seq int, content string").write.parquet(
        f"{base}/dump_segments"
    )
    spark.createDataFrame(
        [], "file_name string, wiki string, kind string, dump_date date, declared_rows long, listed_at timestamp"
    ).write.parquet(f"{base}/dump_files")
    got = jobs.dump_profile_reports(spark, base, out_dir=out)
    rows = {(row["report"], row["key"], row["n"]) for row in got.collect() if row["report"] != "recency"}
    assert rows == {("category", "b", 1), ("category", "x", 3), ("crosslanguage", "de", 1), ("revision_day", "2024-06-30", 2)}
    assert written(f"{out}/category") == "b,1\nx,3\n"
    assert written(f"{out}/revision_day") == "2024-06-30,2\n"


def test_a_report_is_never_overwritten(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    index = spark.createDataFrame([("b", ["t", "u"]), ("a", ["v"])], "template string, titles array<string>")
    write_report(index, path, "template", "titles")
    assert written(path) == "a\tv\nb\tt,u\n"
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_report(index, path, "template", "titles")
    assert written(path) == "a\tv\nb\tt,u\n"


def test_counts_by_wiki(spark):
    pages = spark.createDataFrame(
        [("w", "A", "2024-01-01T0", [], ["de", "de"]), ("w", "B", "2024-01-01", [], ["fr"]), ("v", None, None, [], ["de"])], PAGES
    )
    assert set(map(tuple, counts.crosslanguage_counts_by_wiki(pages).collect())) == {("w", "de", 2), ("w", "fr", 1), ("v", "de", 1)}
    assert list(map(tuple, counts.revision_day_counts_by_wiki(pages).collect())) == [("w", "2024-01-01", 2)]
    aged = spark.createDataFrame([("w", "new"), ("w", "new"), ("v", "new"), ("v", "old")], "wiki string, bucket string")
    assert set(map(tuple, recency.recency_bucket_counts(aged).collect())) == {
        ("w", "new", 2), ("v", "new", 1), ("v", "old", 1), (None, "new", 3), (None, "old", 1)
    }
    rejects = spark.createDataFrame([("f", "bad_date"), ("f", "bad_date"), ("g", "missing_title")], "file_name string, reason string")
    assert set(map(tuple, checks.reject_reason_counts(rejects).collect())) == {("f", "bad_date", 2), ("g", "missing_title", 1)}
