"""The full-text index, against a sequential version over whole tables."""

import collections
import itertools
import math
import re
import unicodedata

import pytest

from dumpscope.operators import search
from dumpscope.plans import articles
from tests.conftest import data_dir
from tests.test_articles import Tables


def brute_terms(body):
    text = unicodedata.normalize("NFC", unicodedata.normalize("NFC", body or "").lower())
    runs = itertools.groupby(text, lambda letter: unicodedata.category(letter)[0] in "LMN")
    return ["".join(run) for in_term, run in runs if in_term]


def brute_index(pages):
    """{(wiki, term, title): (occurrences, weight)} of {(wiki, title): body}."""
    counted = {page: collections.Counter(brute_terms(body)) for page, body in pages.items()}
    found = {}
    for wiki in {wiki for wiki, _ in pages}:
        own = {title: terms for (place, title), terms in counted.items() if place == wiki}
        usual = sum(terms.total() for terms in own.values()) / len(own)
        holders = collections.Counter(term for terms in own.values() for term in terms)
        for title, terms in own.items():
            for term, f in terms.items():
                rarity = math.log(1 + (len(own) - holders[term] + 0.5) / (holders[term] + 0.5))
                weight = rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * terms.total() / usual))
                found[wiki, term, title] = (f, pytest.approx(weight))
    return found


def as_found(rows):
    rows = rows.collect()
    found = {tuple(row[:3]): tuple(row[3:]) for row in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_index_of_whole_tables(spark, scale, tmp_path):
    pages = {place: page[6] for place, page in Tables(spark, scale).latest().items()}
    index = articles.page_search_index(spark, data_dir(scale), str(tmp_path / "index"))
    assert as_found(index) == brute_index(pages)


def test_odd_bodies_and_search(spark, tmp_path):
    pages = {
        ("a", "composed"): "Café [[café|CAFÉ]] x²",
        ("a", "capital"): "H̱ ẖ ẖ",
        ("a", "missing"): None,
        ("a", "empty"): "",
        ("a", "marks only"): " -- || \n",
        ("a", "\U00010400"): "\U00010400\U00010428 tea " + "tea " * 5_000,
        ("b", "composed"): "tea",
        ("c", "silent"): None,
    }
    rows = spark.createDataFrame([(*place, body) for place, body in pages.items()], "wiki string, title string, body string")
    search.write_index(search.index_rows(rows), str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    expected = brute_index(pages)
    assert as_found(index) == expected
    assert expected["a", "café", "composed"][0] == expected["a", "ẖ", "capital"][0] == 3
    assert search.index_rows(rows.limit(0)).count() == 0

    found = {row["title"]: row["relevance"] for row in search.search(index, "a", "CAFÉ, tea; tea?").collect()}
    assert found == {"composed": expected["a", "café", "composed"][1], "\U00010400": expected["a", "tea", "\U00010400"][1]}
    assert search.search(index, "a", " ?").count() == 0


def test_pages_are_counted_one_by_one(spark):
    rows = spark.createDataFrame([("a", "one", "tea Tea x"), ("a", "two", None)], "wiki string, title string, body string")
    counted = search.term_counts(rows)
    assert {row["title"]: (row["length"], sorted(map(tuple, row["counts"]))) for row in counted.collect()} == {
        "one": (3, [("tea", 2), ("x", 1)]),
        "two": (0, []),
    }
    # nothing gathers or sorts the terms of all pages of a task
    physical = counted._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Aggregate|Exchange|Sort |Generate", physical)
    lost = rows.union(spark.createDataFrame([(None, "three", "tea")], rows.schema))
    assert sorted(row[:3] for row in search.index_rows(lost).collect()) == [("a", "tea", "one"), ("a", "x", "one")]
    weighted = search.index_rows(rows)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in weighted and "SortMergeJoin" not in weighted
