"""Toxicity scores on made-up documents; the insults are plain in what is learnt from, and disguised afterwards."""

import random

import pytest
from pyspark.sql import functions as F

from dumpscope.llm import toxicity

INSULTS = ["idiot", "stupid", "loser", "worthless"]  # the made-up rude words of this test
DISGUISES = {
    "idiot": ["1d10t", "i d i o t", "i.d.i.o.t", "idiooooot", "IDIOT!!!", "1-d-1-0-t"],
    "stupid": ["$tup1d", "s t u p i d", "stuuupid", "5tup!d", "(stupid)", "s_t_u_p_i_d"],
    "loser": ["l0ser", "lo5er", "l o s e r", "loserrrr", "L0$ER", "l*o*s*e*r"],
    "worthless": ["w0rthle55", "wworthlesss", "w o r t h l e s s", "worth1ess", "w.o.r.t.h.l.e.s.s", "worthle$$"],
}


def sentence(draw, *extra):
    syllables = ["ka", "lo", "mi", "ter", "an", "sto", "re", "du", "pen", "wi"]
    words = ["".join(draw.choices(syllables, k=draw.randrange(1, 4))) for _ in range(draw.randrange(10, 60))] + list(extra)
    draw.shuffle(words)
    return " ".join(words)


def learn(spark, rows):
    numbered = [(at, *row) for at, row in enumerate(rows)]
    frame = spark.createDataFrame(numbered, "doc_id long, text string, toxic int")
    return toxicity.learn(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(5)
    rows = [(sentence(draw, *draw.sample(INSULTS, 2)), 1) for _ in range(150)] + [(sentence(draw), 0) for _ in range(900)]
    odd = [(None, 0), ("", 0), ("a b", None), (None, None)]
    return learn(spark, rows + odd)


def scores(spark, model, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "at long, text string")
    found = rows.select("at", toxicity.score("text", model).alias("score")).orderBy("at").collect()
    return [row["score"] for row in found]


def test_disguised_words_are_restored(model):
    for word, disguises in DISGUISES.items():
        for disguise in disguises:
            assert word in model.speller.restore(disguise.lower().strip("!()")).split(), disguise


def test_held_out_texts(spark, model):
    draw = random.Random(6)
    hidden = [sentence(draw, draw.choice(DISGUISES["idiot"]), draw.choice(DISGUISES["loser"])) for _ in range(60)]
    numbers = ["2024", "3.14", "a1", "x@mail.example", "+1 555", "a b c", "e e e e"]
    clean = [sentence(draw, *draw.sample(numbers, 3)) for _ in range(200)]
    assert sum(score >= 0.7 for score in scores(spark, model, hidden)) >= 57
    assert sum(score >= 0.7 for score in scores(spark, model, clean)) <= 2


def test_odd_texts(spark, model):
    found = scores(spark, model, [None, "", " \n", "7 7 7", "ka " * 200_000 + "l0ser idiot", "idiot stupid " * 3])
    assert found[0] == found[1] == found[2] == found[3] < 0.5
    assert found[4] >= 0.7 and found[5] >= 0.7
    assert all(0 <= score <= 1 for score in found)


@pytest.mark.parametrize("rows", [[], [("idiot", 1)], [("fine", 0)]], ids=["no rows", "toxic only", "clean only"])
def test_without_labels_of_both_kinds(spark, rows):
    nothing = learn(spark, rows)
    assert scores(spark, nothing, ["idiot", None]) == [0.0, 0.0]


def test_every_labelled_document_counts(spark):
    # 'zonk' is a made-up insult in three of 30,000 documents, just enough to be learnt.
    rows = spark.range(30_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 10_000 == 5, "zonk here").otherwise("fine here").alias("text"),
        (F.col("id") % 10_000 == 5).cast("int").alias("toxic"),
    )
    found = toxicity.learn(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    assert found.speller.words == {"zonk", "fine", "here"}
    assert found.weights["zonk"] > 0
    toxic, fine = scores(spark, found, ["zonk", "fine"])
    assert toxic >= 0.7 > fine


def test_words_without_wanted_evidence_are_not_taken_apart(monkeypatch):
    # The rude word and its disguises are made up for this test.
    speller = toxicity.Speller({"idiot": 5, "fine": 5, "words": 5})
    texts = ["idiotic fine", "Idiot, fine! idiot", "fine i d i o t", "1d10t words", "iiidiot", None, "--- 7"]
    wanted = dict.fromkeys(["idiot", "idio~"], 0)
    every = toxicity.Reader(speller)
    expected = [every.read(text) & wanted.keys() for text in texts]
    assert expected[:5] == [{"idio~"}, *[{"idiot", "idio~"}] * 4]
    monkeypatch.delattr(toxicity, "evidence")
    reader = toxicity.Reader(speller, wanted)
    assert [reader.read(text) for text in texts * 2] == expected * 2
