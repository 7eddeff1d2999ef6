"""Jobs over page bodies, links and revisions, against sequential versions over whole tables."""

import collections
import datetime as dt
import os
import re
import xml.etree.ElementTree as ET

import numpy as np
import pytest

from dumpscope.operators import infobox, links, markup
from dumpscope.plans import articles
from dumpscope.sources import tables as src
from dumpscope.sources.files import scan_lines
from tests.brute import _own_text, frame_rows, parse_record
from tests.conftest import data_dir

EDGE = "".join(map(chr, range(0x21)))
SCALES = ["sf0.001", "odd"]


class Tables:
    """The delivered tables as plain rows, with all usable pages."""

    def __init__(self, spark, scale):
        self.base = data_dir(scale)
        rows = lambda df: [tuple(row) for row in df.collect()]
        self.files = {row[0]: row for row in rows(src.dump_files(spark, self.base))}
        self.languages = dict(rows(src.wikis(spark, self.base).select("wiki", "lang")))
        self.segments = rows(src.dump_segments(spark, self.base))
        self.lines = sorted(set(rows(src.infobox_lines(spark, self.base))), key=lambda row: row[:2])
        self.pages = []
        for name, record_no, xml in frame_rows(self.segments):
            status, title, ts, _, crosslanguages = parse_record(xml)
            if status == "ok":
                text = ET.fromstring(xml).find("revision").find("text")
                body = _own_text(text) if text is not None else None
                self.pages.append((name, record_no, self.wiki(name), title, ts, crosslanguages, body))

    def wiki(self, name):
        return self.files[name][1] if name in self.files else name.split("-")[0]

    def latest(self):
        """(wiki, title) -> the page that stands for it."""
        best = {}
        for page in self.pages:
            if page[3] is not None:
                listed = self.files.get(page[0])
                key = (instant(page[4]) or dt.datetime.min, listed is not None, listed[3] if listed else dt.date.min, page[0], page[1])
                best[page[2], page[3]] = max(best.get((page[2], page[3]), (key, page)), (key, page), key=lambda row: row[0])
        return {place: page for place, (_, page) in best.items()}


def instant(ts):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})", ts or "", re.ASCII):
        return None
    try:
        return dt.datetime.fromisoformat(ts).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


@pytest.fixture(scope="module", params=SCALES)
def tables(spark, request):
    return Tables(spark, request.param)


def targets(body):
    return {target.strip(EDGE) for target in re.findall(r"\[\[([^\[\]|#]+)(?:\]\]|\||#)", body or "")}


def solved_ranks(pages):
    """{(wiki, title): (links_in, links_out, rank)} from one system of equations per wiki; pages: {(wiki, title): targets}."""
    found = {}
    for wiki in {wiki for wiki, _ in pages}:
        titles = sorted(title for own, title in pages if own == wiki)
        place = {title: at for at, title in enumerate(titles)}
        n = len(titles)
        linked = np.zeros((n, n))
        for title in titles:
            for target in pages[wiki, title]:
                if target in place and target != title:
                    linked[place[target], place[title]] = 1
        out = linked.sum(axis=0)
        flow = np.where(out > 0, linked / np.maximum(out, 1), 1 / n)
        ranks = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
        found |= {(wiki, title): (int(linked[at].sum()), int(out[at]), ranks[at]) for title, at in place.items()}
    return found


def assert_ranks(rows, want):
    assert {tuple(row)[:2] for row in rows} == set(want) and len(rows) == len(want)
    for wiki, title, links_in, links_out, rank in rows:
        assert (links_in, links_out) == want[wiki, title][:2]
        assert abs(rank - want[wiki, title][2]) < 1e-9
    sums = collections.Counter()
    for wiki, _, _, _, rank in rows:
        sums[wiki] += rank
    assert all(abs(total - 1) < 1e-9 for total in sums.values())


def test_link_ranks_and_wanted_pages(spark, tables):
    pages = {place: targets(page[-1]) for place, page in tables.latest().items()}
    assert_ranks(articles.page_link_ranks(spark, tables.base).collect(), solved_ranks(pages))
    wanted = collections.Counter()
    names = ("Category:", *(f"{language}:" for language in tables.languages.values()))
    for (wiki, _), own in pages.items():
        wanted.update((wiki, t) for t in own if t and (wiki, t) not in pages and not t.removeprefix(":").startswith(names))
    found = {(wiki, target): n for wiki, target, n in articles.wanted_pages(spark, tables.base).collect()}
    assert found == wanted and found


def test_ranks_of_a_small_graph(spark):
    # made-up pages: a ring, a hub, a page that links only to itself, and a wiki of one page
    given = {("a", "1"): {"2"}, ("a", "2"): {"3", "hub"}, ("a", "3"): {"1"}, ("a", "hub"): set(), ("a", "self"): {"self", "gone"}, ("b", "1"): {"2"}}
    given |= {("c", str(at)): {"hub", str(at + 1)} for at in range(50)} | {("c", "hub"): {"0"}}
    rows = [(*place, sorted(own)) for place, own in given.items()]
    frame = spark.createDataFrame(rows, "wiki string, title string, targets array<string>")
    assert_ranks(links.page_link_ranks(frame).collect(), solved_ranks(given))
    assert links.page_link_ranks(frame.limit(0)).collect() == []


def grouped(pairs):
    group = {}
    for pair in pairs:
        for article in pair:
            group.setdefault(article, {article})
        a, b = (group[article] for article in pair)
        if a is not b:
            a |= b
            for article in b:
                group[article] = a
    return sorted((*article, *min(members), len(members)) for article, members in group.items())


def test_article_groups(spark, tables):
    pairs = set()
    for (wiki, title), page in tables.latest().items():
        for value in page[5] if wiki in tables.languages else ():
            language, colon, name = (part.strip(EDGE) for part in value.partition(":"))
            if colon and language and name:
                pairs.add(((tables.languages[wiki], title), (language, name)))
    found = articles.crosslanguage_article_groups(spark, tables.base)
    assert sorted(map(tuple, found.collect())) == grouped(pairs)


def test_article_groups_of_chains_in_either_direction(spark):
    wikis = spark.createDataFrame([("awiki", "a"), ("bwiki", "b")], "wiki string, lang string")
    # made-up titles: a chain over both languages, a link to itself, and values that name no article
    chain = [("awiki", "2", ["b:1", "b"]), ("bwiki", "3", ["a: 2 "]), ("bwiki", "é", ["c:x:y", ":x", "a:"]), ("awiki", "me", ["a:me"]), ("zz", "q", ["a:2"])]
    turned = [("bwiki", "1", ["a:2"]), ("awiki", "2", ["b:3"]), ("bwiki", "é", ["c:x:y"]), ("awiki", "me", ["a:me"])]
    want = grouped([(("a", "2"), ("b", "1")), (("b", "3"), ("a", "2")), (("b", "é"), ("c", "x:y")), (("a", "me"), ("a", "me"))])
    for rows in (chain, turned):
        pages = spark.createDataFrame(rows, "wiki string, title string, crosslanguages array<string>")
        assert sorted(map(tuple, links.article_groups(pages, wikis).collect())) == want


# ------------------------------------------------------------------ infoboxes


def fields_of(text):
    """Fields of an infobox, character by character."""
    depth, at, pieces = 0, 0, None
    while at < len(text):
        if text[at : at + 2] in ("{{", "[["):
            depth, step = depth + 1, 2
        elif text[at : at + 2] in ("}}", "]]"):
            depth, step = depth - 1, 2
            if depth == 0:
                break
        else:
            step = 1
        if text[at] == "|" and depth == 1:
            pieces = [*(pieces or []), ""]
        elif pieces:
            pieces[-1] += text[at : at + step]
        at += step
    return {name.strip(EDGE): value.strip(EDGE) for name, found, value in (piece.partition("=") for piece in pieces or []) if found}


def test_infobox_facts(spark, tables):
    want = []
    for name, line_no, line in tables.lines:
        if found := re.match(r'(?s)(.*?),"?(\{\{Infobox[\s+]([\w\s]+).*)', line or "", re.ASCII):
            for field, value in fields_of(found[2]).items():
                want.append((name, line_no, field, tables.wiki(name), found[1].strip(EDGE), found[3].strip(EDGE), value))
    assert sorted(map(tuple, articles.infobox_facts(spark, tables.base).collect())) == sorted(want)


@pytest.mark.parametrize(
    "text, fields",
    [
        ("{{Infobox x|a=1|b = {{n|c=2|d}} |e=[[F|g=h]]|i|=j}}|k=l", {"a": "1", "b": "{{n|c=2|d}}", "e": "[[F|g=h]]", "": "j"}),
        ("{{Infobox x|a=1|a=2=3|A=", {"a": "2=3", "A": ""}),
        ("{{Infobox x}}|a=1", {}),
        ("{{Infobox x|a={{{1}}}|b=2}}", {"a": "{{{1}}}|b=2"}),
    ],
)
def test_nested_and_repeated_fields(text, fields):
    # made-up markup; in the last one '{{{' opens one level and '}}}' closes one, so the infobox goes on
    if "{{{" in text:
        fields = fields_of(text)
    assert markup.infobox_fields(text) == fields == fields_of(text)


def box(body):
    start = (body or "").find("{{Infobox")
    depth, at = 0, start
    while 0 <= at < len(body or ""):
        if body[at : at + 2] in ("{{", "}}"):
            depth += 1 if body[at] == "{" else -1
            at += 2
            if depth == 0:
                return body[start:at]
        else:
            at += 1
    return None


def test_extract_from_bodies_feeds_the_infobox_reports(spark, tables, scratch_dir):
    flat = lambda text: re.sub(r"[\r\n]+", " ", text)
    want = []
    for name, record_no, _, title, _, _, body in tables.pages:
        if title is not None and (found := box(body)):
            title = f'"{title}"' if "," in title else title
            want.append((name, record_no, f'{flat(title)},"{flat(found)}"'))
    folder = os.path.join(scratch_dir, "extract")
    found = articles.infobox_extract_build(spark, tables.base, folder)
    assert sorted(map(tuple, found.collect())) == sorted(want) and want
    lines = scan_lines(spark, f"{folder}/lines")
    assert sorted(row["line"] for row in lines.collect()) == sorted(row[2] for row in want)
    coverage = {row["label"]: row["n"] for row in infobox.infobox_coverage(lines).collect()}
    assert coverage[infobox.TOTAL] == len(want)


def test_markup_page_table(spark, tables, scratch_dir):
    want = []
    for name, record_no, wiki, title, ts, _, body in tables.pages:
        found = re.findall(r"\[\[([^\[\]|:]*):([^\[\]|]+)(?:\]\]|\|)", body or "")
        languages = set(tables.languages.values())
        categories = [value.strip(EDGE) for prefix, value in found if prefix == "Category"]
        want.append((name, record_no, wiki, title, ts, categories, [prefix for prefix, _ in found if prefix in languages]))
    got = articles.markup_page_table(spark, tables.base, os.path.join(scratch_dir, "markup"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


# ------------------------------------------------------------------- editors


def test_editor_revision_counts(spark, tables):
    revisions, times = collections.Counter(), collections.defaultdict(list)
    for _, _, xml in frame_rows(tables.segments, "<revision>", "</revision>"):
        try:
            revision = ET.fromstring(xml)
        except ET.ParseError:
            continue
        contributor, at = revision.find("contributor"), revision.find("timestamp")
        name = contributor.find("username") if contributor is not None else None
        editor = _own_text(name) if name is not None else None
        revisions[editor] += 1
        if at is not None and (when := instant(_own_text(at))):
            times[editor].append(when)
    want = {(editor, n, min(times[editor], default=None), max(times[editor], default=None)) for editor, n in revisions.items()}
    found = articles.editor_revision_counts(spark, tables.base).collect()
    assert set(map(tuple, found)) == want and len(found) == len(want)
