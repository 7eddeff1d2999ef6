"""Operators that compare documents with each other, against brute force on small made-up corpora."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dumpscope.llm import lm, neardup, passages
from dumpscope.operators import components
from dumpscope.operators.components import connected_components


def corpus(seed=3):
    """Texts with exact copies, near copies in chains, shared passages and odd rows."""
    draw = random.Random(seed)
    fresh = lambda n: [f"w{draw.randrange(4000)}" for _ in range(n)]
    texts = [None, "", " \n", "one", "One", "one two", "é" * 60, "é" * 60]
    shared = fresh(25)
    for _ in range(12):
        words = fresh(draw.randrange(5, 300))
        for _ in range(draw.randrange(1, 9)):
            if draw.random() < 0.7 and len(words) > 60:
                words = list(words)
                words[draw.randrange(len(words))] = fresh(1)[0]
            texts.append(" ".join(words))
        texts.append(" ".join(fresh(40) + shared + fresh(10)))
    draw.shuffle(texts)
    return texts


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def edited_copies(seed=11):
    """Copies of one text with up to six changed words, of which many just miss the limit."""
    draw = random.Random(seed)
    base = [f"w{draw.randrange(4000)}" for _ in range(150)]
    texts = []
    for at in range(150):
        words = list(base)
        for _ in range(at % 7):
            words[draw.randrange(len(words))] = f"x{draw.randrange(40)}"
        texts.append(" ".join(words[: 150 - at % 11]))
    draw.shuffle(texts)
    return texts


def test_copies_with_four_fifths_in_common_are_near_duplicates(spark):
    words = [f"w{at}" for at in range(104)]
    # Three changed words far apart leave 85 of 115 shingles, two leave 90 of 110.
    texts = [" ".join(f"x{at}" if at in changed else word for at, word in enumerate(words)) for changed in ((), (30, 70))]
    texts.append(" ".join(f"y{at}" if at in (20, 50, 80) else word for at, word in enumerate(words)))
    found = neardup.near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()
    assert [row["kept"] for row in found] == [True, False, True]


@pytest.mark.parametrize("texts", [corpus(), edited_copies()], ids=["mixed", "edited copies"])
def test_near_duplicate_groups(spark, texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, own in enumerate(sets):
        for b in range(a):
            if own and 100 * len(own & sets[b]) >= 85 * len(own | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if name == high else name for name in group]
    found = neardup.near_duplicates(frame(spark, texts), min_percent=85).orderBy("doc_id").collect()
    assert [tuple(row) for row in found] == [(at, len(own), group[at], group[at] == at) for at, own in enumerate(sets)]
    assert neardup.near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_texts_that_just_miss_the_limit_are_settled_in_few_rounds(spark, monkeypatch):
    rounds, compare = [], neardup._similar
    monkeypatch.setattr(neardup, "_similar", lambda *given: rounds.append(1) or compare(*given))
    neardup.near_duplicates(frame(spark, edited_copies()), min_percent=95)
    assert len(rounds) <= 3


def test_copies_that_just_miss_the_limit_are_not_all_compared(spark, monkeypatch):
    draw = random.Random(13)
    texts = []
    for at in range(600):
        words = [f"w{place}" for place in range(150)]
        for place in draw.sample(range(150), 1 + at % 4):
            words[place] = f"x{at}"
        texts.append(" ".join(words))
    compared, compare = [], neardup._similar
    monkeypatch.setattr(neardup, "_similar", lambda pairs, *given: compared.append(pairs.count()) or compare(pairs, *given))
    neardup.near_duplicates(frame(spark, texts))
    assert sum(compared) <= 20 * len(texts)


def test_a_star_is_left_as_it_is_after_one_pass(spark, monkeypatch):
    passes, write = [], components.stored
    monkeypatch.setattr(components, "stored", lambda *given: passes.append(1) or write(*given))
    links = spark.createDataFrame([(1, at) for at in range(2, 9)], "a long, b long")
    assert sorted(map(tuple, components.connected_components(links).collect())) == [(at, 1) for at in range(2, 9)]
    assert len(passes) == 1


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(at, at + 1) for at in range(30)] + [(100, at) for at in range(101, 140)] + [(5, 5)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {at: 0 for at in range(1, 31)} | {at: 100 for at in range(101, 140)}


def test_repeated_passages(spark):
    texts = corpus(5)
    seen, expected = set(), []
    for at, text in enumerate(texts):
        data = (text or "").encode()
        runs = [data[start : start + 50] for start in range(len(data) - 49)]
        gone = {place for start, run in enumerate(runs) if run in seen for place in range(start, start + 50)}
        seen.update(runs)
        kept = bytes(byte for place, byte in enumerate(data) if place not in gone)
        expected.append((at, len(data), len(gone), sum(place - 1 not in gone for place in gone), kept))
    found = passages.remove_repeated_passages(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(*row[:4], bytes(row[4])) for row in found] == expected


@pytest.mark.parametrize("held_bits", [lm.HELD_BITS, 8, 0], ids=["all words held", "some words held", "no word held"])
def test_language_model_scores(spark, monkeypatch, held_bits):
    monkeypatch.setattr(lm, "HELD_BITS", held_bits)
    texts = corpus(7)
    # So many different words that a table of fixed width would mix up some of them.
    texts += [" ".join(f"rare{at}" for at in range(start, start + 20_000)) for start in (0, 20_000, 40_000, 0)] + ["of the " * 99]
    words = [(text or "").lower().split() for text in texts]
    single = Counter(word for own in words for word in own)
    pairs = Counter(pair for own in words for pair in zip(own, own[1:]))
    total = sum(single.values())
    for row in lm.score_documents(frame(spark, texts)).collect():
        own = words[row["doc_id"]]
        if not own:
            assert row["score"] is None
            continue
        score = math.log(0.4 * single[own[0]] / total)
        for a, b in zip(own, own[1:]):
            score += math.log(pairs[a, b] / single[a] if pairs[a, b] >= 2 else 0.4 * single[b] / total)
        assert row["n_words"] == len(own)
        assert abs(row["score"] - score / len(own)) < 1e-9


def test_words_are_hashed_alike_wherever_they_stand():
    texts = ["", None, "a\tb", "B  a\x0b", " ", "naïve É é", "ba", "x" * 9_000, None, "a" + " b" * 9_000 + " É"] * 99
    column = pa.array(["cut off", *texts]).slice(1)
    words = [(own or "").encode().lower().split() for own in texts]
    found = list(lm.read_words(column))
    hashes, places = (np.concatenate(part).tolist() for part in zip(*found))
    assert len(found) > 1
    assert places == [at for at, own in enumerate(words) for _ in own]
    named = set(zip(hashes, (word for own in words for word in own)))
    assert len(named) == len(dict(named)) == len({word for own in words for word in own})
    assert list(lm.read_words(pa.array([], pa.string()))) == []
