"""Small per-value text helpers."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Values of an Arrow batch that are Python objects at once.
SLICE = 128


# U+0000 through U+0020.
_EDGE_CONTROL = "".join(map(chr, range(0x21)))


def trim_controls(text: Column | str) -> Column:
    """``text`` without control characters and spaces at both ends."""
    return F.btrim(text, F.lit(_EDGE_CONTROL))


def by_slices(read: Callable[[list], pa.Array]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """A function of Arrow batches from one of short lists, whose results leave at once.

    A batch may hold thousands of long texts, so it should be in memory only as it came.
    """

    def slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for at in range(0, len(values), SLICE):
                yield read(values[at : at + SLICE].to_pylist())

    return slices


def fold_title(title: str | None) -> str | None:
    """Unicode NFC form, then Unicode lower case."""
    if title is None:
        return None
    return unicodedata.normalize("NFC", title).lower()


def folded_title(title: Column | str) -> Column:
    """:func:`fold_title` of a column (Spark SQL has no Unicode normalisation)."""
    return F.arrow_udf(by_slices(lambda titles: pa.array(map(fold_title, titles), pa.string())), "string")(title)
