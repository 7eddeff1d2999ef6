"""Plain-Python versions of the framing and parsing rules, used as test oracles."""

from __future__ import annotations

from xml.parsers import expat


def files_text(rows):
    """rows of (file_name, seq, content) -> {file_name: text} from distinct chunks in seq order."""
    chunks = {}
    for f, s, c in rows:
        chunks[(f, s)] = c
    files = {}
    for (f, s) in sorted(chunks):
        files.setdefault(f, []).append(chunks[(f, s)])
    return {f: "".join(cs) for f, cs in files.items()}


def frame_text(text, start="<page>", end="</page>"):
    """Sequential scan: a record runs from a start tag to the first end tag after it."""
    out = []
    pos = 0
    while True:
        s = text.find(start, pos)
        if s < 0:
            return out
        e = text.find(end, s + len(start))
        if e < 0:
            return out
        out.append(text[s : e + len(end)])
        pos = e + len(end)


def frame_rows(rows, start="<page>", end="</page>"):
    out = []
    for f, t in files_text(rows).items():
        for i, x in enumerate(frame_text(t, start, end), 1):
            out.append((f, i, x))
    return sorted(out)


# ---------------------------------------------------------------- page model

import datetime as _dt
import re as _re
import xml.etree.ElementTree as _ET

_TRIM = "".join(chr(c) for c in range(0x21))


def _own_text(e):
    return ((e.text or "") + "".join(c.tail or "" for c in e)).strip(_TRIM)


def parse_record(xml):
    """(status, title, revision_ts, categories, crosslanguages) with ElementTree."""
    try:
        root = _ET.fromstring(xml)
    except _ET.ParseError:
        return ("malformed_xml", None, None, None, None)
    t = root.find("title")
    title = _own_text(t) if t is not None else None
    rev = root.find("revision")
    if rev is None:
        return ("missing_revision", title, None, None, None)
    ts = rev.find("timestamp")
    return (
        "ok",
        title,
        _own_text(ts) if ts is not None else None,
        [_own_text(c) for c in rev.findall("category")],
        [_own_text(c) for c in rev.findall("crosslanguage")],
    )


def day_number(ts):
    """Lenient day rule as a day count (0001-01-01 is 1): y-m-d before the 'T', overflowing months and days carried."""
    m = _re.match(r"^(\d+)-(\d+)-(\d+)", (ts or "").split("T", 1)[0])
    if not m:
        return None
    y, mo, d = (int(g) for g in m.groups())
    y, mo = divmod(y * 12 + mo - 1, 12)
    # the calendar repeats every 400 years of 146,097 days, so any year maps into Python's range
    cycles, y = divmod(y, 400)
    return _dt.date(400 + y, mo + 1, 1).toordinal() + (cycles - 1) * 146097 + d - 1


def day_date(ts):
    """The same day as a date, for days that Python's dates can hold."""
    n = day_number(ts)
    return None if n is None else _dt.date.fromordinal(n)


def page_model(segment_rows, manifest):
    """All records with parse results, wiki and reject reason; manifest: {file_name: wiki}."""
    out = []
    for f, no, xml in frame_rows(segment_rows):
        status, title, ts, cats, cls = parse_record(xml)
        if status != "ok":
            reason = status
        elif ts is None:
            reason = "missing_timestamp"
        elif title is None:
            reason = "missing_title"
        elif day_number(ts) is None:
            reason = "bad_date"
        else:
            reason = None
        out.append(
            dict(
                file_name=f, record_no=no, xml=xml, status=status, title=title,
                revision_ts=ts, categories=cats, crosslanguages=cls, reason=reason,
                wiki=manifest.get(f, f.split("-", 1)[0]),
            )
        )
    return out


def bucket(age, rule):
    if 0 <= age < 60:
        return "Most Recent"
    steps = [("Two Months old", 60, 120), ("Four Months old", 120, 180), ("Six Months old", 180, 365),
             ("One Year", 365, 730), ("Two years", 730, 1826)]
    for label, lo, hi in steps:
        if (rule == "ranges" and lo <= age < hi) or (rule == "literal" and age == lo):
            return label
    return "Not known"
