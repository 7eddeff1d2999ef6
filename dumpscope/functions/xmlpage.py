"""Reading the few fields a report needs out of one ``<page>`` record.

Spark's built-in XML reader matches element names case-insensitively on a
default session and merges names that differ only by namespace, while page
records must be read strictly: well-formed XML 1.0 only, exact and
case-sensitive element names, only direct children, and only the first
revision.  This module is the small per-record helper that does that with
the standard library's expat parser (a streaming C parser; no tree is
built, so a large page body costs one pass).  Spark runs it as an
Arrow-batched UDF inside the distributed job.
"""

from __future__ import annotations

from collections.abc import Callable
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from dumpscope.functions.text import by_slices

# Characters trimmed from both ends of a value: U+0000 through U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

OK = "ok"
MALFORMED = "malformed_xml"
MISSING_REVISION = "missing_revision"

TEXTS = pa.list_(pa.string())
PARSED = {"status": pa.string(), "title": pa.string(), "revision_ts": pa.string(), "categories": TEXTS, "crosslanguages": TEXTS}


class _Page:
    """Expat callbacks that keep the fields of one page record."""

    __slots__ = (
        "depth", "title", "has_revision", "in_first_revision", "timestamp",
        "categories", "crosslanguages", "capture_depth", "capture", "target", "namespaces",
        "with_body", "body",
    )

    def __init__(self, with_body=False):
        self.with_body = with_body
        self.body = None
        self.depth = 0
        self.title = None
        self.has_revision = False
        self.in_first_revision = False
        self.timestamp = None
        self.categories = []
        self.crosslanguages = []
        self.capture_depth = 0
        self.capture = None
        self.target = None
        # default namespace at each depth; only elements in none are matched
        self.namespaces = [""]

    def start(self, name, attrs):
        self.depth += 1
        self.namespaces.append(attrs.get("xmlns", self.namespaces[-1]))
        if self.namespaces[-1]:
            return
        if self.depth == 2:
            if name == "title" and self.title is None:
                self._begin("title")
            elif name == "revision" and not self.has_revision:
                self.has_revision = True
                self.in_first_revision = True
        elif self.depth == 3 and self.in_first_revision:
            if name == "category":
                self._begin("category")
            elif name == "crosslanguage":
                self._begin("crosslanguage")
            elif name == "timestamp" and self.timestamp is None:
                self._begin("timestamp")
            elif name == "text" and self.with_body and self.body is None:
                self._begin("body")

    def _begin(self, target):
        self.target = target
        self.capture = []
        self.capture_depth = self.depth

    def text(self, data):
        # only the element's own text: text inside child elements is deeper
        if self.capture is not None and self.depth == self.capture_depth:
            self.capture.append(data)

    def end(self, _name):
        if self.capture is not None and self.depth == self.capture_depth:
            value = "".join(self.capture).strip(TRIM_CHARS)
            if self.target == "title":
                self.title = value
            elif self.target == "timestamp":
                self.timestamp = value
            elif self.target == "body":
                self.body = value
            elif self.target == "category":
                self.categories.append(value)
            else:
                self.crosslanguages.append(value)
            self.capture = None
            self.target = None
        if self.depth == 2 and self.in_first_revision:
            self.in_first_revision = False
        self.depth -= 1
        self.namespaces.pop()


def _parses(xml: str | None, handler) -> bool:
    """Feed a record to ``handler``; False if it is missing or not well-formed XML 1.0."""
    if xml is None:
        return False
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = handler.start
    parser.EndElementHandler = handler.end
    parser.CharacterDataHandler = handler.text
    try:
        parser.Parse(xml, True)
    except expat.ExpatError:
        return False
    return True


def parse_page(xml: str | None, with_body: bool = False):
    """Return (status, title, revision_ts, categories, crosslanguages) for one record.

    ``status`` is ``ok``, ``malformed_xml`` (not well-formed XML 1.0, an
    undeclared entity included) or ``missing_revision`` (the root has no
    direct ``revision`` child; an empty ``<revision/>`` counts as present).
    A value is the element's own text with entities and CDATA decoded and
    child elements left out, trimmed of U+0000..U+0020; an empty element
    gives ``''``.  ``with_body`` adds the first revision's first ``text``.
    """
    page = _Page(with_body)
    if not _parses(xml, page):
        found = (MALFORMED, None, None, None, None)
    elif not page.has_revision:
        found = (MISSING_REVISION, page.title, None, None, None)
    else:
        found = (OK, page.title, page.timestamp, page.categories, page.crosslanguages)
    return (*found, page.body if found[0] == OK else None) if with_body else found


def _read_udf(read: Callable[[str | None], tuple], fields: dict[str, pa.DataType]):
    """A function of a column of records that gives a struct of ``fields``, one for each value that ``read`` returns.

    It counts as non-deterministic, so that the optimizer neither pushes filters through
    it nor copies it into several projections: each record is read once.
    """
    names = {pa.string(): "string", pa.bool_(): "boolean", TEXTS: "array<string>"}
    schema = ",".join(f"{name}:{names[kind]}" for name, kind in fields.items())

    def structs(records: list[str | None]) -> pa.Array:
        columns = zip(zip(*map(read, records)), fields.values())
        return pa.StructArray.from_arrays([pa.array(own, kind) for own, kind in columns], names=list(fields))

    return F.arrow_udf(by_slices(structs), f"struct<{schema}>").asNondeterministic()


def parsed_page(xml: Column | str) -> Column:
    """:func:`parse_page` of a column of records."""
    return _read_udf(parse_page, PARSED)(xml)


def parsed_article(xml: Column | str) -> Column:
    """Like :func:`parsed_page`, with the page's body."""
    return _read_udf(lambda record: parse_page(record, with_body=True), PARSED | {"body": pa.string()})(xml)


class _Fields:
    """Expat callbacks that keep the value at the end of each path of first direct children."""

    def __init__(self, paths: list[tuple[str, ...]]):
        self.paths = paths
        self.values: list[str | None] = [None] * len(paths)
        self.open: list[list[str] | None] = [None] * len(paths)
        # steps of each path that were met, and of these, how many are still open
        self.met = [0] * len(paths)
        self.inside = [0] * len(paths)
        self.namespaces = [""]

    def start(self, name, attrs):
        above = len(self.namespaces) - 2
        self.namespaces.append(attrs.get("xmlns", self.namespaces[-1]))
        if self.namespaces[-1] or above < 0:
            return
        for at, path in enumerate(self.paths):
            if self.inside[at] == self.met[at] == above < len(path) and path[above] == name:
                self.met[at] = self.inside[at] = above + 1
                if above + 1 == len(path):
                    self.open[at] = []

    def text(self, data):
        for at, path in enumerate(self.paths):
            if self.open[at] is not None and len(self.namespaces) == len(path) + 2:
                self.open[at].append(data)

    def end(self, _name):
        self.namespaces.pop()
        for at in range(len(self.paths)):
            if self.inside[at] and self.inside[at] == len(self.namespaces) - 1:
                self.inside[at] -= 1
                if self.open[at] is not None:
                    self.values[at] = "".join(self.open[at]).strip(TRIM_CHARS)
                    self.open[at] = None


def read_fields(xml: str | None, paths: list[tuple[str, ...]]) -> list[str | None] | None:
    """The value at each path below the root, or None for a record that isn't well-formed.

    A path names the first direct child to enter at each level; values are as in
    :func:`parse_page`, and missing elements give None.
    """
    fields = _Fields(paths)
    return fields.values if _parses(xml, fields) else None


def fields_of(xml: Column | str, **paths: tuple[str, ...]) -> Column:
    """A struct of ``ok`` (whether the record is well-formed) and the value at each of ``paths``."""

    def read(record: str | None) -> tuple:
        values = read_fields(record, list(paths.values()))
        return (values is not None, *(values or [None] * len(paths)))

    return _read_udf(read, {"ok": pa.bool_()} | dict.fromkeys(paths, pa.string()))(xml)
