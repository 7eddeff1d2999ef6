import random

import pytest

from dumpscope.sources.records import frame_records
from dumpscope.sources.tables import dump_segments
from tests.brute import files_text, frame_rows
from tests.conftest import data_dir

SCHEMA = "file_name string, seq int, content string"


def rechunk(texts, size):
    rows = []
    for f, t in texts.items():
        for i in range(0, max(len(t), 1), size):
            rows.append((f, i // size, t[i : i + size]))
    return rows


def run(spark, rows, **kw):
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in frame_records(df, **kw).collect())


EDGE_TEXTS = {
    # made-up dump text covering framing edge cases
    "a-1.xml": "<mediawiki><page><title>A</title></page>junk<page><title>B</title></page></mediawiki>",
    "b-1.xml": "<page>one</page><page>two</page>  <page id=\"3\">x</page><page>four",
    "c-1.xml": "<page><page>nested</page>tail</page><page><![CDATA[</page>]]></page>",
    "d-1.xml": "",
    "e-1.xml": "no records here </page> <page> </page></page><<page>>x</page>",
    "f-1.xml": "<page>" + "long body " * 500 + "</page>" + "<page>short</page>",
}


@pytest.mark.parametrize("size", [1, 6, 7, 13, 4096])
@pytest.mark.parametrize("block", [1, 3, 1024])
def test_edge_cases_any_chunking(spark, size, block):
    rows = rechunk(EDGE_TEXTS, size)
    expected = frame_rows(rows)
    assert run(spark, rows, block_chunks=block) == expected


def test_repeats_missing_chunks_and_order(spark):
    rows = rechunk(EDGE_TEXTS, 9)
    rnd = random.Random(7)
    rows = [r for r in rows if not (r[0] == "f-1.xml" and r[1] == 100)]  # a lost chunk
    rows = rows + rnd.sample(rows, 20)  # repeated deliveries
    rnd.shuffle(rows)
    assert run(spark, rows, block_chunks=4) == frame_rows(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_delivered_tables_match_sequential_scan(spark, scale):
    seg = dump_segments(spark, data_dir(scale))
    rows = [tuple(r) for r in seg.collect()]
    expected = frame_rows(rows)
    got = sorted(tuple(r) for r in frame_records(seg).collect())
    assert got == expected
    # a different cut of the same text and a small block size give the same records
    texts = files_text(rows)
    assert run(spark, rechunk(texts, 997), block_chunks=3) == expected


# made-up fragments that make tags, near-tags and junk when strung together
PIECES = ["<page>", "</page>", "<pa", "ge>", "</pa", "<page id=\"1\">", "x", "yz ", "\n", "<", ">", "/", "é"]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_texts_and_cuts(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for f in range(30):
        text = "".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 400)))
        size = rnd.randint(6, 40)
        cut = [(f"f{f}.xml", i // size, text[i : i + size]) for i in range(0, len(text), size)]
        if cut and rnd.random() < 0.3:
            cut.pop(rnd.randrange(len(cut)))  # a lost chunk
        cut += rnd.sample(cut, min(len(cut), rnd.randint(0, 3)))  # repeated deliveries
        rows += cut
    rnd.shuffle(rows)
    assert run(spark, rows, block_chunks=rnd.choice([1, 2, 3, 7, 1024])) == frame_rows(rows)


def test_many_empty_chunks_inside_a_tag(spark):
    text = "<page>one</page><page>two</page>"
    for cut in range(len(text) + 1):
        rows = [("a", 0, text[:cut]), *(("a", at, "") for at in range(1, 21)), ("a", 21, text[cut:])]
        if cut % 5 == 3 or "<" in text[max(0, cut - 2) : cut]:
            assert run(spark, rows, block_chunks=4) == frame_rows(rows)
