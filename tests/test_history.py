"""The stored page history: dumps in any order, late and changed files, reruns."""

import datetime as dt
import itertools
import os

import pytest

from dumpscope.plans.articles import page_version_history
from dumpscope.sinks import tables as stored
from dumpscope.sources import tables as src
from tests.brute import page_model
from tests.conftest import data_dir
from tests.test_articles import instant

SEGMENTS = "file_name string, seq int, content string"
FILES = "file_name string, wiki string, dump_date date"


def versions(segments, files):
    """The history from all pages at once; files: {file_name: (wiki, dump_date)}."""
    best = {}
    for page in page_model(segments, {name: own[0] for name, own in files.items()}):
        if page["status"] == "ok" and page["title"] is not None and page["file_name"] in files:
            place = (page["wiki"], page["title"]), files[page["file_name"]][1]
            key = (instant(page["revision_ts"]) or dt.datetime.min, page["file_name"], page["record_no"])
            state = (page["revision_ts"], page["categories"], page["crosslanguages"])
            best[place] = max(best.get(place, (key, state)), (key, state), key=lambda row: row[0])
    found = []
    for title, dated in itertools.groupby(sorted(best, key=lambda place: place), key=lambda place: place[0]):
        begun = []
        for place in dated:
            if not begun or begun[-1][1] != best[place][1]:
                begun.append((place[1], best[place][1]))
        ends = [date for date, _ in begun[1:]] + [None]
        found += [(*title, at, date, end, *state) for at, ((date, state), end) in enumerate(zip(begun, ends), 1)]
    return sorted(found, key=str)


def rows_of(history):
    return sorted(map(tuple, history.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_of_delivered_dumps(spark, scale, scratch_dir):
    base = data_dir(scale)
    segments = [tuple(row) for row in src.read_table(spark, base, "guide_segments", ["file_name", "seq", "content"]).collect()]
    files = {row["file_name"]: (row["wiki"], row["dump_date"]) for row in src.read_table(spark, base, "guide_files").collect()}
    folder = os.path.join(scratch_dir, "history")
    found = rows_of(page_version_history(spark, base, "guide_segments", "guide_files", folder))
    assert found == versions(segments, files)
    assert any(row[2] > 1 for row in found)


def test_dumps_in_any_order(spark, scratch_dir):
    page = "<page><title>{}</title><revision><timestamp>2024-01-0{}T00:00:00Z</timestamp><category>{}</category></revision></page>"
    # made-up dumps of two wikis: a title that returns to an earlier state, one that pauses, one without changes
    texts = {
        "a-1": page.format("T", 1, "x") + page.format("U", 1, "x") + page.format("V", 1, "x"),
        "a-2": page.format("T", 2, "y") + page.format("V", 1, "x"),
        "a-3": page.format("T", 1, "x") + page.format("U", 1, "z") + page.format("V", 1, "x"),
        "a-3b": page.format("T", 3, "w"),
        "b-2": page.format("T", 1, "x") + "<page><title>bad</title></page>",
        "unlisted": page.format("T", 9, "q"),
    }
    listed = {name: (name[0], dt.date(2024, int(name[2]), 1)) for name in texts if name != "unlisted"}
    files = spark.createDataFrame([(name, *own) for name, own in listed.items()], FILES)
    segments = [(name, at, text[at * 40 : at * 40 + 40]) for name, text in texts.items() for at in range(len(text) // 40 + 1)]
    want = versions(segments, listed)
    assert [row[2:5] for row in want if row[:2] == ("a", "T")] == [(1, dt.date(2024, 1, 1), dt.date(2024, 2, 1)), (2, dt.date(2024, 2, 1), dt.date(2024, 3, 1)), (3, dt.date(2024, 3, 1), None)]
    for run, order in enumerate((["a-3", "b-2", "a-1", "a-2", "a-3b"], ["a-2", "a-3b", "a-3", "unlisted", "a-1", "b-2"])):
        folder = os.path.join(scratch_dir, str(run))
        for at in range(1, len(order) + 1):
            # the first delivery of each file lacks its last chunk, which comes with the next one
            given = [row for row in segments if row[0] in order[: at - 1] or (row[0] == order[at - 1] and row[1] < len(texts[row[0]]) // 40)]
            stored.merge_page_history(spark, spark.createDataFrame(given, SEGMENTS), files, folder)
        everything = spark.createDataFrame([row for row in segments if row[0] in order], SEGMENTS)
        assert rows_of(stored.merge_page_history(spark, everything, files, folder)) == want
        marker = stored.read_marker(spark, folder)
        assert rows_of(stored.merge_page_history(spark, everything.union(everything), files, folder)) == want
        assert stored.read_marker(spark, folder) == marker
    assert stored.merge_page_history(spark, everything.limit(0), files, os.path.join(scratch_dir, "none")).collect() == []
