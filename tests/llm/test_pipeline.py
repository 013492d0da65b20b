"""The stages of the corpus pipeline, each on small tables."""

import os
import random

import pytest

import corpus_pipeline


def made_up(draw, words, count=60):
    return " ".join(draw.choices(words, k=count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up texts; "grox" stands for a toxic word.
    path, draw = str(tmp_path_factory.mktemp("tables")), random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    docs = [(i, made_up(draw, words) + (" grox" * 3 if i % 10 == 0 else ""), "aa", "site") for i in range(400)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_filters(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.without_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 10}
    foreign = spark.createDataFrame([(900, "zyxw vuts rqpo " * 30, None, None), (901, None, None, None)], docs.schema)
    kept = corpus_pipeline.with_known_language(spark, docs.unionByName(foreign), folder)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and not ids & {900, 901} and len(ids) > 390


def test_one_row_of_each_text_stays(spark, folder):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    one, other, third = (made_up(draw, words, 80) for _ in range(3))
    rows = [(1, one), (2, one), (2, one), (None, other), (None, other), (3, None), (4, "")]
    kept = corpus_pipeline.without_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()
    assert sorted((r.text or "", r.doc_id or 0) for r in kept) == sorted([(one, 1), (other, 0), ("", 3)])
    rows = [(1, one), (2, one + " more"), (2, other), (3, third), (None, other + " more")]
    kept = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()
    assert sorted(r.text for r in kept) == sorted([one, other, third, other + " more"])


def test_all_stages(spark, folder):
    assert "TOKENIZER_DIR" in os.environ
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() > 350 and packed.where("doc_id % 10 = 0").count() == 0


def test_an_empty_table(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
