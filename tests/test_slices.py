"""Python sees long texts a few at a time, however many an Arrow batch holds."""

from unittest.mock import MagicMock

import pyarrow as pa

from dumpscope.functions.text import SLICE, by_slices, folded_title
from dumpscope.functions.xmlpage import fields_of, parsed_article
from dumpscope.llm import bpe


def test_results_leave_before_the_next_texts_are_read():
    seen = []

    def read(texts):
        seen.append(len(texts))
        return pa.array(texts, pa.string())

    given = [[str(at) for at in range(3 * SLICE + 1)], [], ["x", None]]
    results = by_slices(read)(pa.array(own, pa.string()) for own in given)
    assert next(results).to_pylist() == given[0][:SLICE] and seen == [SLICE]
    assert [text for own in results for text in own.to_pylist()] == given[0][SLICE:] + ["x", None]
    assert max(seen) == SLICE


def test_rows_keep_their_own_results(spark):
    page = "<page><title>T{0}</title><revision><text>b{0}</text><category>c</category></revision></page>"
    rows = spark.createDataFrame([(at, page.format(at) if at % 5 else None) for at in range(5 * SLICE)], "id long, xml string")
    found = rows.coalesce(1).select(
        "id", parsed_article("xml").alias("p"), fields_of("xml", body=("revision", "text")).alias("f"), folded_title("xml").alias("t")
    )
    for row in found.collect():
        if row.id % 5:
            assert (row.p.status, row.p.title, row.p.body, row.p.categories, row.f.body) == ("ok", f"T{row.id}", f"b{row.id}", ["c"], f"b{row.id}")
            assert row.t == page.format(row.id).lower()
        else:
            assert (row.p.status, row.p.title, row.f.ok, row.t) == ("malformed_xml", None, False, None)


def test_token_ids_and_their_bytes_leave_in_short_slices(monkeypatch):
    made = MagicMock()
    monkeypatch.setattr(bpe.F, "arrow_udf", made)
    vocabulary = [bytes([value]) for value in range(256)]
    bpe.encode("text", vocabulary)
    bpe.decode("ids", vocabulary)
    encode, decode = (call.args[0] for call in made.call_args_list)
    texts = [f"text {at}" for at in range(3 * SLICE)]
    ids = list(encode(iter([pa.array(texts)])))
    read = list(decode(iter(ids)))
    assert [len(own) for own in ids] == [len(own) for own in read] == [SLICE] * 3
    assert [text.decode() for own in read for text in own.to_pylist()] == texts
