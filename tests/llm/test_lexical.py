"""Ranked search against scores of all documents, on small made-up corpora."""

import math
import random
import re
from collections import Counter

import pytest

from dumpscope.llm import lexical

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(documents, queries, size):
    counts = [(at, Counter(words(text))) for at, text in documents if words(text)]
    n, total = len(counts), sum(sum(own.values()) for _, own in counts)
    holding = Counter(word for _, own in counts for word in own)
    found = []
    for query, text in queries:
        scores = []
        for at, own in counts:
            m = 50 + 50 * sum(own.values()) * n // total
            parts = (
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[word] + 1))) * (10**9 * own[word] // (1000 * own[word] + 20 * m))
                for word in set(words(text)) if own[word]
            )
            if score := sum(parts):
                scores.append((-score, at))
        found += [(query, rank, at, -score) for rank, (score, at) in enumerate(sorted(scores)[:size], 1)]
    return sorted(found, key=str)


def corpus(seed):
    draw = random.Random(seed)
    vocabulary = [f"W{at}" for at in range(60)] + ["Été", "été", "ß", "x_y", "don't", "3,4"]
    word = lambda: vocabulary[int(len(vocabulary) * draw.random() ** 2)]
    texts = [" ".join(word() for _ in range(draw.randrange(1, 60))) for _ in range(500)]
    texts += [texts[0]] * 40 + [texts[1] + f" W{at}" for at in range(59)]
    texts += [None, "", "  !? ", "w1 " * 5000, " ".join(vocabulary) * 30]
    queries = [(f"q{at}", " ".join(word() for _ in range(draw.randrange(1, 15)))) for at in range(30)]
    queries += [("copy", texts[0]), ("none", None), ("empty", ""), ("unknown", "zzz"), (None, "W3 W59"), ("q0", "w50")]
    return list(enumerate(texts)), queries


@pytest.mark.parametrize("leaf, forks", [(lexical.LEAF, lexical.FORKS), (3, 100), (1, 2)])
def test_ranked_search(spark, monkeypatch, leaf, forks):
    monkeypatch.setattr(lexical, "LEAF", leaf)
    monkeypatch.setattr(lexical, "FORKS", forks)
    monkeypatch.setattr(lexical, "BLOCK", 20)
    documents, queries = corpus(leaf)
    given = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id string, text string")
    found = lexical.search(given, asked, size=10)
    assert sorted(map(tuple, found.collect()), key=str) == expected(documents, queries, 10)


def test_empty_tables(spark):
    given = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert [tuple(row)[:3] for row in lexical.search(given, asked).collect()] == [("q", 1, 1)]
    assert lexical.search(given.limit(0), asked).collect() == []
    assert lexical.search(given, asked.limit(0)).collect() == []
