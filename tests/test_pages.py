"""The page table and page-based reports against a plain-Python model of the rules."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from dumpscope.functions.xmlpage import parse_page
from dumpscope.operators import approx, counts, recency, titles
from dumpscope.operators.pages import pages_from_parsed, parse_records, rejects_from_parsed
from dumpscope.sources import tables as src
from dumpscope.sources.records import frame_records
from tests.brute import bucket, day_date, day_number, page_model, parse_record
from tests.conftest import data_dir

AS_OF = dt.date(2024, 7, 1)

# made-up page records covering the parsing rules
CASES = [
    "<page><title>A</title><revision><category>A</category><category>A</category></revision></page>",
    '<page><title>A</title><revision><category k="v">A</category></revision></page>',
    "<page><title>A</title><revision><category/><category>  </category></revision></page>",
    "<page><title>A</title><revision><category>\n\t A \n</category></revision></page>",
    "<page><title>A</title><revision><category>&#160;A</category></revision></page>",
    "<page><title>A</title><revision><category>R&amp;D</category></revision></page>",
    "<page><title>A</title><revision><category><![CDATA[a<b]]></category></revision></page>",
    "<page><title>A</title><revision><category>A<b>x</b>B</category></revision></page>",
    "<page><title>A</title><revision><x><category>no</category></x><category>yes</category></revision></page>",
    "<page><title>A</title><revision><category>A</category></revision><revision><category>B</category></revision></page>",
    "<page><title>A</title><revision><category>A</category><text>&nbsp;</text></revision></page>",
    "<page><title>A</title><revision><Category>B</Category><category>C</category></revision></page>",
    "<page><title>A</title><revision/></page>",
    "<page><title>A</title></page>",
    "<page><revision><timestamp>2024-01-01T00:00:00Z</timestamp></revision></page>",
    "<page><title>A</title><revision><timestamp>x</timestamp><text>a & b</text></revision></page>",
    "<page><title>A</title><revision><text>unclosed</revision></page>",
    "<page><title> Té \n</title><title>B</title><revision><crosslanguage> de </crosslanguage>"
    "<crosslanguage>de:X</crosslanguage><crosslanguage/></revision></page>",
]


@pytest.mark.parametrize("xml", CASES)
def test_parser_matches_tree_model(xml):
    assert parse_page(xml) == parse_record(xml)


@pytest.mark.parametrize("ts", ["2024-02-30", "2023-2-3", "2024-01-15T23:30:00-08:00", "unknown", "",
                                "2024-13-01", "2024-00-10", "0000-01-01", "10000-01-01", "2024-01-00x", " 2024-01-01"])
def test_day_rule(spark, ts):
    from dumpscope.functions.dates import revision_date

    first = F.lit("0001-01-01").cast("date")
    got = spark.range(1).select((F.datediff(revision_date(F.lit(ts)), first) + 1).alias("d")).first()["d"]
    assert got == day_number(ts)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(request, spark):
    base = data_dir(request.param)
    seg = src.dump_segments(spark, base)
    files = src.dump_files(spark, base)
    manifest = {r["file_name"]: r["wiki"] for r in files.collect()}
    model = page_model([tuple(r) for r in seg.collect()], manifest)
    parsed = parse_records(frame_records(seg)).cache()
    return dict(
        spark=spark, parsed=parsed, pages=pages_from_parsed(parsed, files).cache(),
        model=model, model_pages=[m for m in model if m["status"] == "ok"],
    )


def rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


def test_page_table(world):
    want = sorted(
        ((m["file_name"], m["record_no"], m["wiki"], m["title"], m["revision_ts"],
          tuple(m["categories"]), tuple(m["crosslanguages"]))
         for m in world["model_pages"]), key=repr
    )
    assert rows(world["pages"]) == want


def test_parse_pages_of_records(spark):
    from dumpscope.operators.pages import parse_pages

    # made-up records: one page, one malformed record
    records = spark.createDataFrame(
        [("a-1.xml", 1, CASES[0]), ("a-1.xml", 2, CASES[10])], "file_name string, record_no long, xml string"
    )
    got = [tuple(r) for r in parse_pages(records).collect()]
    assert got == [("a-1.xml", 1, "A", None, ["A", "A"], [])]


def test_rejects_and_law(world):
    want = sorted(((m["file_name"], m["record_no"], m["reason"], m["xml"]) for m in world["model"] if m["reason"]), key=repr)
    assert rows(rejects_from_parsed(world["parsed"])) == want
    # every record is a page or a reject for malformed XML / missing revision
    n_pages = world["pages"].count()
    n_hard = sum(1 for m in world["model"] if m["reason"] in ("malformed_xml", "missing_revision"))
    assert n_pages + n_hard == len(world["model"])


def test_category_and_link_counts(world):
    mp = world["model_pages"]
    cat = collections.Counter(c for m in mp for c in m["categories"])
    assert rows(counts.category_counts(world["pages"])) == sorted(cat.items(), key=repr)
    cl = collections.Counter(c for m in mp for c in m["crosslanguages"])
    assert rows(counts.crosslanguage_counts(world["pages"])) == sorted(cl.items(), key=repr)
    bars = rows(counts.crosslanguage_histogram(world["pages"]))
    assert bars == sorted(((k, "]" * v) for k, v in cl.items()), key=repr)
    pages_per = collections.Counter(c for m in mp for c in set(m["categories"]))
    assert rows(counts.category_page_counts(world["pages"])) == sorted(
        ((k, pages_per[k], v) for k, v in cat.items()), key=repr
    )


def test_by_wiki_totals(world):
    mp = world["model_pages"]
    per = collections.Counter((m["wiki"], c) for m in mp for c in m["categories"])
    tot = collections.Counter(c for m in mp for c in m["categories"])
    want = sorted([(w, c, n) for (w, c), n in per.items()] + [(None, c, n) for c, n in tot.items()],
                  key=repr)
    got = sorted(rows(counts.category_counts_by_wiki(world["pages"])), key=repr)
    assert got == want


def test_revision_days_and_months(world):
    mp = world["model_pages"]
    days = collections.Counter(m["revision_ts"].split("T", 1)[0] for m in mp if m["revision_ts"] is not None)
    assert rows(counts.revision_day_counts(world["pages"])) == sorted(days.items(), key=repr)
    dates = [day_date(m["revision_ts"]) for m in mp]
    dates = [d for d in dates if d is not None]
    months = collections.Counter()
    for d in dates:
        months[(d.year, d.month)] += 1
        months[(d.year, None)] += 1
        months[(None, None)] += 1
    got = sorted(rows(counts.revision_month_counts(world["pages"])), key=repr)
    assert got == sorted(((y, mo, n) for (y, mo), n in months.items()), key=repr)


@pytest.mark.parametrize("rule", ["ranges", "literal"])
def test_recency(world, rule):
    mp = [m for m in world["model_pages"] if m["title"] is not None and day_date(m["revision_ts"])]
    want = sorted(
        ((m["file_name"], m["record_no"], m["title"], (AS_OF - day_date(m["revision_ts"])).days,
          bucket((AS_OF - day_date(m["revision_ts"])).days, rule))
         for m in mp), key=repr
    )
    rec = recency.page_recency_rows(world["pages"], AS_OF, rule)
    assert rows(rec.select("file_name", "record_no", "title", "age_days", "bucket")) == want
    lists = collections.defaultdict(list)
    for r in want:
        lists[r[4]].append(r[2])
    assert rows(recency.recency_page_lists(rec)) == sorted(((b, tuple(sorted(t))) for b, t in lists.items()), key=repr)


def test_titles(world):
    mp = [m for m in world["model_pages"] if m["title"] is not None]
    groups = collections.defaultdict(list)
    for m in mp:
        groups[(m["wiki"], m["title"])].append(m["file_name"])
    want = sorted(((w, t, len(fs), tuple(sorted(set(fs)))) for (w, t), fs in groups.items() if len(fs) >= 2), key=repr)
    assert rows(titles.duplicate_page_titles(world["pages"])) == want


def test_approx_bounds(world):
    mp = world["model_pages"]
    exact = collections.Counter(c for m in mp for c in set(m["categories"]))
    for cat, est in rows(approx.approx_category_page_counts(world["pages"])):
        n = exact[cat]
        assert (est == n) if n <= 100 else abs(est - n) <= 0.05 * n
    occ = collections.Counter(c for m in mp for c in m["categories"])
    total = sum(occ.values())
    heavy = dict(rows(approx.approx_heavy_categories(world["pages"])))
    for c, n in occ.items():
        if n >= 0.01 * total:
            assert c in heavy
        if n < 0.005 * total:
            assert c not in heavy
    for c, est in heavy.items():
        assert abs(est - occ[c]) <= 0.001 * total


def test_per_row_operators(world):
    mp = world["model_pages"]
    assert rows(counts.page_categories(world["pages"])) == sorted(
        ((m["title"], c) for m in mp for c in m["categories"]), key=repr
    )
    assert rows(counts.page_crosslanguages(world["pages"])) == sorted(
        ((m["title"], c) for m in mp for c in m["crosslanguages"]), key=repr
    )
    assert rows(counts.revision_days(world["pages"])) == sorted(
        ((m["title"], m["revision_ts"].split("T", 1)[0]) for m in mp if m["revision_ts"] is not None), key=repr
    )
    dated = [m for m in mp if m["title"] is not None and day_date(m["revision_ts"])]
    for rule, fn in (("ranges", recency.recency_buckets), ("literal", recency.recency_buckets_literal)):
        want = sorted(
            ((m["title"], (AS_OF - day_date(m["revision_ts"])).days,
              bucket((AS_OF - day_date(m["revision_ts"])).days, rule)) for m in dated), key=repr
        )
        assert rows(fn(world["pages"], AS_OF)) == want
