"""Stages of the corpus pipeline on small made-up tables."""

import corpus_pipeline
from dumpscope.llm import decontaminate


def test_missing_and_repeated_ids_lose_only_copies(spark):
    one, two, three, four = (" ".join(f"{name}{at}" for at in range(60)) for name in "abcd")
    rows = [(None, one), (None, two), (7, three), (7, three), (8, four), (8, one), (3, two), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(7, three), (8, four), (8, one), (3, two), (None, None)], key=str)


def test_columns_with_names_that_the_stages_use_stay(spark):
    texts = [" ".join(f"{name}{at}" for at in range(60)) for name in "ab"]
    rows = [(at, text, at, f"f{at}", at, "g") for at, text in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long, found string, _row int, _found string")
    items = spark.createDataFrame([("q", "some other words")], "item_id string, text string")
    kept = decontaminate.remove_items(corpus_pipeline.keep_one_of_each(spark, docs, ""), items)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == rows[:2]
