"""Infobox rules on hand-written lines, and the infobox jobs against their SQL restatement."""

import duckdb
import pytest

from dumpscope.operators import infobox
from dumpscope.plans import jobs

# made-up extract lines: line, nameless?, (title, template) or None
LINES = [
    ('A,"{{Infobox film | x=1}}"', False, ("A", "film")),
    ("B,{{Infobox film festival|x=1}}", False, ("B", "film festival")),
    ("C,{{Infobox|x=1}}", True, None),
    ("D,{{Infobox |x=1}}", False, None),
    ("E,{{Infobox  |x=1}}", False, ("E", "")),
    ("F,{{Infobox+sci-fi}}", False, ("F", "sci")),
    ("G,{{Infobox café}}", False, ("G", "caf")),
    ('"H, Jr.","{{Infobox person}}"', False, ('"H, Jr."', "person")),
    ("I,{{infobox film}}", False, None),
    ("J,{{Infoboxl |x=1}}", True, None),
    ("K, {{Infobox film}}", False, None),
    ("L,{{Infobox film}},{{Infobox book}}", False, ("L", "film")),
    ("M,{{Infobox film}} {{Infobox|x=1}}", True, ("M", "film")),
    ("N,no box", False, None),
    ("", False, None),
    (None, False, None),
    ("O,{{Infobox\tplace}}\r", False, ("O", "place")),
    ("P,{{Infoboxl x}}", False, None),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("f-1.txt", i + 1, line) for i, (line, _, _) in enumerate(LINES)]
    rows.append(("f-1.txt", 1, LINES[0][0]))  # a repeated delivery
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_nameless_and_coverage(lines):
    got = {r["line_no"] for r in infobox.nameless_infobox_lines(lines).collect()}
    want = {i + 1 for i, (line, nameless, _) in enumerate(LINES) if nameless and line is not None}
    assert got == want
    cov = {r["label"]: r["n"] for r in infobox.infobox_coverage(lines).collect()}
    without = sum(1 for _, nameless, _ in LINES if nameless)
    assert cov == {
        infobox.WITH_TEMPLATE: len(LINES) - without,
        infobox.WITHOUT_TEMPLATE: without,
        infobox.TOTAL: len(LINES),
    }


def test_template_rows(lines):
    got = {r["line_no"]: (r["title"], r["template"]) for r in infobox.template_rows(lines).collect()}
    want = {i + 1: t for i, (_, _, t) in enumerate(LINES) if t is not None}
    assert got == want


def test_extract_templates(lines):
    got = sorted(tuple(r) for r in infobox.extract_templates(lines).collect())
    assert got == sorted(t for _, _, t in LINES if t is not None)


def test_empty_input_gives_no_coverage_rows(spark):
    empty = spark.createDataFrame([], "file_name string, line_no long, line string")
    assert infobox.infobox_coverage(empty).count() == 0


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v
