"""Remaining page, relation and approximate operators against plain-Python versions."""

import collections
import datetime as dt
import math
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from dumpscope.operators import approx, counts, infobox, recency, relate, titles
from dumpscope.operators.pages import pages_from_parsed, parse_records
from dumpscope.sources import tables as src
from dumpscope.sources.records import frame_records
from tests.brute import bucket, day_date, page_model
from tests.conftest import data_dir

AS_OF = dt.date(2024, 7, 1)
TRIM = "".join(chr(c) for c in range(0x21))
PATTERN = re.compile(r'^(.*?),"?\{\{Infobox[ \t\n\x0b\f\r+]([A-Za-z0-9_ \t\n\x0b\f\r]+)', re.S)


def rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


def srt(it):
    return sorted(it, key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(request, spark):
    base = data_dir(request.param)
    seg = src.dump_segments(spark, base)
    files = src.dump_files(spark, base)
    fl = {r["file_name"]: r for r in files.collect()}
    model = [m for m in page_model([tuple(r) for r in seg.collect()], {f: r["wiki"] for f, r in fl.items()})
             if m["status"] == "ok"]
    lines = {}
    for r in src.infobox_lines(spark, base).collect():
        lines[(r["file_name"], r["line_no"])] = r["line"]
    trows = []
    for (f, no), line in lines.items():
        m = PATTERN.match(line) if line is not None else None
        if m:
            wiki = fl[f]["wiki"] if f in fl else f.split("-", 1)[0]
            trows.append((f, no, wiki, m.group(1).strip(TRIM), m.group(2).strip(TRIM)))
    pages = pages_from_parsed(parse_records(frame_records(seg)), files).cache()
    trows_df = infobox.template_rows(src.infobox_lines(spark, base), files).cache()
    return dict(pages=pages, model=model, files=files, fl=fl, trows=trows, trows_df=trows_df,
                wikis=src.wikis(spark, base))


def test_template_rows_model(world):
    assert rows(world["trows_df"]) == srt(world["trows"])


def test_relations(world):
    titled = [m for m in world["model"] if m["title"] is not None]
    page_keys = {(m["wiki"], m["title"]) for m in titled}
    row_keys = {(w, t) for _, _, w, t, _ in world["trows"]}
    assert rows(relate.orphan_infobox_lines(world["trows_df"], world["pages"])) == srt(
        r for r in world["trows"] if (r[2], r[3]) not in page_keys
    )
    assert rows(relate.pages_without_infobox(world["pages"], world["trows_df"])) == srt(page_keys - row_keys)
    templates = collections.defaultdict(set)
    for _, _, w, t, tpl in world["trows"]:
        templates[(w, t)].add(tpl)
    tc = collections.Counter()
    for m in titled:
        for tpl in templates.get((m["wiki"], m["title"]), ()):
            for c in set(m["categories"]):
                tc[(tpl, c)] += 1
    assert rows(relate.template_category_counts(world["pages"], world["trows_df"])) == srt(
        (t, c, n) for (t, c), n in tc.items()
    )


def test_template_suggestion_model(world):
    titled = [m for m in world["model"] if m["title"] is not None]
    templates = collections.defaultdict(set)
    for _, _, w, t, tpl in world["trows"]:
        templates[(w, t)].add(tpl)
    pair = collections.Counter()
    for m in titled:
        for tpl in templates.get((m["wiki"], m["title"]), ()):
            for c in set(m["categories"]):
                pair[(c, tpl)] += 1
    best = {}
    for (c, tpl), n in pair.items():
        cur = best.get(c)
        if cur is None or (n, tpl) > (cur[1], cur[0]):
            best[c] = (tpl, n)
    total = collections.Counter()
    for (c, _), n in pair.items():
        total[c] += n
    votes = {c: (tpl, n / total[c]) for c, (tpl, n) in best.items()}
    targets = {(m["wiki"], m["title"]) for m in titled} - set(templates)
    cats = collections.defaultdict(set)
    for m in titled:
        if (m["wiki"], m["title"]) in targets:
            cats[(m["wiki"], m["title"])].update(m["categories"])
    want = {}
    for key, cs in cats.items():
        score = collections.defaultdict(lambda: [0.0, 0])
        for c in cs:
            if c in votes:
                tpl, w = votes[c]
                score[tpl][0] += w
                score[tpl][1] += 1
        if score:
            tpl, (w, k) = max(score.items(), key=lambda kv: (kv[1][0], kv[1][1], kv[0]))
            want[key] = (tpl, w / sum(v[0] for v in score.values()), k)
    got = {(r["wiki"], r["title"]): (r["template"], r["score"], r["votes"])
           for r in relate.template_suggestion(world["pages"], world["trows_df"]).collect()}
    assert set(got) == set(want)
    for k, (tpl, score, n) in want.items():
        assert got[k][0] == tpl and math.isclose(got[k][1], score, rel_tol=1e-9) and got[k][2] == n


def test_titles_and_latest(world):
    titled = [m for m in world["model"] if m["title"] is not None]
    folded = collections.defaultdict(set)
    for m in titled:
        folded[(m["wiki"], unicodedata.normalize("NFC", m["title"]).lower())].add(m["title"])
    assert rows(titles.title_case_conflicts(world["pages"])) == srt(
        (w, f, tuple(sorted(v))) for (w, f), v in folded.items() if len(v) >= 2
    )

    def instant(ts):
        if ts is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})", ts):
            return None
        try:
            return dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
        except ValueError:
            return None

    best = {}
    for m in titled:
        i = instant(m["revision_ts"])
        d = world["fl"][m["file_name"]]["dump_date"] if m["file_name"] in world["fl"] else None
        key = (i is not None, i.timestamp() if i else 0, d is not None, d or dt.date(1, 1, 1), m["file_name"], m["record_no"])
        k = (m["wiki"], m["title"])
        if k not in best or key > best[k][0]:
            best[k] = (key, m)
    want = srt((w, t, m["file_name"], m["record_no"], m["revision_ts"], tuple(m["categories"]),
                tuple(m["crosslanguages"])) for (w, t), (_, m) in best.items())
    assert rows(titles.latest_pages(world["pages"], world["files"])) == want


def test_by_wiki_reports(world):
    mp = world["model"]
    per = collections.defaultdict(lambda: [0, 0, 0, 0])
    for m in mp:
        p = per[m["wiki"]]
        p[0] += 1
        p[1] += bool(m["crosslanguages"])
        p[2] += len(m["crosslanguages"])
        p[3] += not m["categories"]
    assert rows(counts.crosslanguage_coverage_by_wiki(world["pages"])) == srt(
        (w, a, b, c) for w, (a, b, c, _) in per.items()
    )
    assert rows(counts.uncategorized_pages_by_wiki(world["pages"])) == srt(
        (w, a, d) for w, (a, _, _, d) in per.items()
    )
    langs = {r["wiki"]: r["lang"] for r in world["wikis"].collect()}
    pairs = collections.Counter((langs.get(m["wiki"]), c) for m in mp for c in m["crosslanguages"])
    assert rows(counts.crosslanguage_pair_counts(world["pages"], world["wikis"])) == srt(
        (a, b, n) for (a, b), n in pairs.items()
    )
    names = {r["lang"]: r["lang_name"] for r in world["wikis"].collect()}
    cl = collections.Counter(c for m in mp for c in m["crosslanguages"])
    assert rows(counts.crosslanguage_language_names(world["pages"], world["wikis"])) == srt(
        (c, names.get(c), n) for c, n in cl.items()
    )
    occ = collections.Counter(c for m in mp for c in m["categories"])
    top = sorted(occ.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    assert [tuple(r) for r in counts.top_categories(world["pages"]).orderBy("rank").collect()] == [
        (i + 1, c, n) for i, (c, n) in enumerate(top)
    ]


def test_category_dates_and_buckets(world):
    mp = world["model"]
    span = {}
    rb = collections.Counter()
    for m in mp:
        d = day_date(m["revision_ts"])
        if d is None:
            continue
        for c in set(m["categories"]):
            lo, hi, n = span.get(c, (d, d, 0))
            span[c] = (min(lo, d), max(hi, d), n + 1)
            if m["title"] is not None:
                rb[(c, bucket((AS_OF - d).days, "ranges"))] += 1
    assert rows(recency.category_revision_span(world["pages"])) == srt(
        (c, lo, hi, n) for c, (lo, hi, n) in span.items()
    )
    assert rows(recency.category_recency_counts(world["pages"], AS_OF)) == srt(
        (c, b, n) for (c, b), n in rb.items()
    )
    files = world["files"]
    dates = sorted({r["dump_date"] for r in world["fl"].values() if r["kind"] == "pages"})
    d1, d2 = dates[0], dates[-1]
    ch = collections.defaultdict(lambda: [0, 0])
    for m in mp:
        f = world["fl"].get(m["file_name"])
        if f is None or f["dump_date"] not in (d1, d2):
            continue
        for c in m["categories"]:
            ch[(f["wiki"], c)][0] += f["dump_date"] == d1
            ch[(f["wiki"], c)][1] += f["dump_date"] == d2
    assert rows(counts.category_count_changes(world["pages"], files, d1, d2)) == srt(
        (w, c, a, b, b - a) for (w, c), (a, b) in ch.items()
    )


def test_approx_titles_ages_templates(world):
    mp = world["model"]
    titles_per = collections.defaultdict(set)
    for m in mp:
        if m["title"] is not None:
            titles_per[m["wiki"]].add(m["title"])
    for w, est in rows(approx.approx_distinct_titles_by_wiki(world["pages"])):
        assert abs(est - len(titles_per[w])) <= 0.02 * len(titles_per[w])
    ages = collections.defaultdict(list)
    for m in mp:
        d = day_date(m["revision_ts"])
        if m["title"] is not None and d is not None:
            ages[m["wiki"]].append((AS_OF - d).days)
    rec = recency.page_recency_rows(world["pages"], AS_OF)
    for w, p50, p90 in rows(approx.approx_page_age_quantiles(rec)):
        a = sorted(ages[w])
        for v, q in ((p50, 0.5), (p90, 0.9)):
            assert v in a
            assert abs(sum(1 for x in a if x <= v) / len(a) - q) <= 0.01 + 1 / len(a)
    exact = collections.Counter(t for *_, t in world["trows"])
    total = len(world["trows"])
    got = dict(rows(approx.approx_top_templates(world["trows_df"])))
    assert len(got) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for t, n in exact.items():
        if n > twentieth + 0.002 * total:
            assert t in got
    for t, est in got.items():
        assert abs(est - exact[t]) <= 0.001 * total


def test_index_pages_hold_every_title_in_order(spark):
    from dumpscope.operators.titles import in_slices, index_pages

    titles = [f"t{i * 7 % 50:02}" for i in range(40)] + ["t07"] * 25 + ["", "é"]
    rows = spark.createDataFrame([("a", t) for t in titles] + [("", "x")], "category string, title string")
    slices = in_slices(rows.repartition(5), "category")
    got = {(r["category"], r["part"]): r["titles"] for r in index_pages(slices, "category", 10).collect()}
    want = sorted(titles)
    assert got.pop(("", 1)) == ["x"]
    assert got == {("a", i + 1): want[i * 10 : i * 10 + 10] for i in range(-(-len(want) // 10))}


def test_first_seen_dates_and_split_links(spark):
    import datetime as dt

    from dumpscope.operators import counts

    pages = spark.createDataFrame(
        [
            ("new", 0, "w", ["c", "c", ""], ["de:A", " de : A:b", "de", ":"]),
            ("old", 0, "w", ["c"], []),
            ("unlisted", 0, "w", ["c", "d"], ["de:A"]),
        ],
        "file_name string, record_no long, wiki string, categories array<string>, crosslanguages array<string>",
    )
    old, new = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    files = spark.createDataFrame([("new", new), ("old", old)], "file_name string, dump_date date")
    assert set(map(tuple, counts.category_first_seen(pages, files).collect())) == {("w", "c", old), ("w", "", new)}
    links = counts.crosslanguage_links(pages)
    assert set(map(tuple, counts.crosslanguage_link_titles(links).collect())) == {("w", "de", 4, 3, 2), ("w", "", 1, 1, 1)}
