"""Secret scans: patterns against plain regular expressions, and the network on random keys. No key here is real."""

import random
import re
import string

import pytest

from dumpscope.llm import secrets

LETTERS, DIGITS = string.ascii_letters, string.digits


def rows_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def prose(draw, n=40):
    syllables = ["ka", "lo", "mi", "ter", "an", "sto", "re", "du", "pen", "wi", "Gra", "UN"]
    words = ["".join(draw.choices(syllables, k=draw.randrange(1, 9))) for _ in range(n)]
    return " ".join([*words, f"{draw.randrange(2000, 2030)}-01-{draw.randrange(10, 28)}", f"www.{words[0]}.example/{words[1]}"])


def plain_spans(text):
    found = [(*m.span(), "assign") for m in re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.ASCII) if len(m[1]) >= 12]
    found += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found, key=lambda span: (span[0], ["assign", "access", "hex"].index(span[2])))


def test_patterns_equal_plain_expressions():
    draw = random.Random(3)
    parts = ["password", "PassWd", "apikey", "api_key", "ſecret", "Token", "AKIA", "AKIAKIA", "=", ":", "'", '"', " ", "  ", "\n", "é", "-", "deadbeef", "0123456789", "ABCDEFGH", "x", "K"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(1, 14)))
        assert secrets.pattern_spans(text) == plain_spans(text), text


def test_a_text_is_searched_once_for_long_tokens(monkeypatch):
    searched, pattern = [], secrets.CANDIDATE

    class Counted:
        def finditer(self, text):
            searched.append(text)
            return pattern.finditer(text)

    monkeypatch.setattr(secrets, "CANDIDATE", Counted())
    text = "an ordinaryandlongword and 0123456789abcdef0"  # made up for this test
    assert [shown for _, shown in secrets.labelled_tokens(text)] == [0, 1]
    assert searched == [text]


@pytest.fixture(scope="module")
def network(spark):
    draw = random.Random(4)
    found = [f"{prose(draw)} password={''.join(draw.choices(LETTERS + DIGITS, k=20))} {prose(draw)}" for _ in range(100)]
    return secrets.train(rows_of(spark, found + [prose(draw) for _ in range(900)]))


def test_every_long_token_is_an_example(spark):
    many = 45_000
    texts = spark.range(many).selectExpr("concat('a wordnumber', id, ' and wordnumber', id, ' and') AS text")
    assert secrets.examples(texts).filter("shown = 0").count() >= many


def model_spans(spark, network, texts):
    rows = rows_of(spark, texts).select("doc_id", secrets.scan("text", network).alias("spans")).orderBy("doc_id").collect()
    return [[(span["start"], span["end"]) for span in row["spans"] if span["kind"] == "model"] for row in rows]


@pytest.mark.parametrize("characters, length", [(LETTERS + DIGITS, 24), (LETTERS + DIGITS + "+/", 40), (string.ascii_uppercase + "234567", 32), (LETTERS + DIGITS + ".", 48)])
def test_keys_of_known_and_unknown_forms(spark, network, characters, length):
    draw = random.Random(length)
    keys = ["k" + "".join(draw.choices(characters, k=length - 2)) + "Z" for _ in range(200)]
    found = model_spans(spark, network, [f"they left {key} there" for key in keys])
    assert sum((10, 10 + length) in spans for spans in found) >= 180


def test_ordinary_texts_stay_clean(spark, network):
    draw = random.Random(9)
    assert sum(map(len, model_spans(spark, network, [prose(draw) for _ in range(300)]))) <= 3


def test_rest_of_a_partly_known_token(spark, network):
    key = "aK9xQ2mWz7RtB4cYpL8vNs3D"
    text = f"https://h.example/hook/0123456789abcdef/{key}"
    (spans,) = model_spans(spark, network, [text])
    assert any(start <= text.index(key) and end == len(text) for start, end in spans)
    assert key not in rows_of(spark, [text]).select(secrets.mask("text", secrets.scan("text", network))).first()[0]


def test_missing_and_empty_texts_have_no_secrets(spark, network):
    assert model_spans(spark, network, [None, "", " "]) == [[], [], []]
