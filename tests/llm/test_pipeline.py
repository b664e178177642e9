"""What each stage of the corpus pipeline keeps, on made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from pricecast.llm.language import judge_languages

WORDS = [a + b + c for a in ("ba", "ko", "mi", "tu") for b in ("ra", "ne", "lo") for c in ("s", "nd", "x", "")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 80) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, *rows):
    return spark.createDataFrame([(i, t, "xx", "a", None if t is None else len(t)) for i, t in rows], SCHEMA)


def kept(stage, spark, docs):
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    return sorted((r["doc_id"] or 0, r["text"]) for r in found.collect())


def test_documents_without_a_language_go(spark):
    docs = documents(spark, (1, prose(1)), (2, "12 34 ²"), (3, None), (4, ""), (None, prose(2)))
    assert kept(pipeline.keep_known_languages, spark, docs) == [(0, prose(2)), (1, prose(1))]
    assert judge_languages(["² ½ _ 7"], {"xx": prose(1)}) == [("und", 0.0)]


def test_repeated_lines_go_and_the_rest_stays(spark):
    docs = documents(spark, (1, f"{prose(1)}\n{prose(2)}"), (2, f"{prose(3)}\n{prose(2)}"), (3, prose(1)))
    found = pipeline.remove_repeated_lines(spark, docs, "").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["text"], r["n_chars"]) for r in found] == [(1, docs.first()["text"], len(docs.first()["text"])), (2, prose(3), len(prose(3)))]


def test_one_of_each_group_stays_whatever_the_ids(spark):
    # 1 stands for two unrelated texts; three rows without an id hold two texts; 4 and 5 are copies.
    docs = documents(spark, (1, prose(1)), (1, prose(2)), (None, prose(3)), (None, prose(3)), (None, prose(4)), (4, prose(5)), (5, prose(5)), (6, prose(6)), (6, prose(6)))
    found = kept(pipeline.keep_one_of_each_group, spark, docs)
    assert sorted(t for _, t in found) == sorted(prose(i) for i in range(1, 7))
    assert found == kept(pipeline.keep_one_of_each_group, spark, docs.repartition(5))


def test_mixing_repeats_whole_documents(spark):
    docs = documents(spark, *((i, prose(i, 9)) for i in range(300)))
    found = kept(pipeline.mix, spark, docs)
    assert 200 < len(found) < 400 and set(found) <= {(i, prose(i, 9)) for i in range(300)}


def test_packing_places_every_document(spark):
    docs = documents(spark, *((i, prose(i, 500)) for i in range(12)))
    found = pipeline.pack(spark, docs, "")
    assert found.select("doc_id").distinct().count() == 12
    assert found.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 2048


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_take_an_empty_table(spark, name, stage):
    assert stage(spark, documents(spark, (1, "x")).limit(0), "").collect() == []
