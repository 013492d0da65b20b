import os
import random

from pyspark.sql import functions as F

from comptoir.llm import language, toxicity


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 5 == 0
    models = language.fitted(docs.where(~held_out))
    rows = language.predicted_languages(docs.where(held_out), models, ["doc_id", "lang"]).select("record.*", "lang_pred", "score", "rejected").collect()
    known = [r for r in rows if r.lang is not None]
    assert sum(r.lang == r.lang_pred for r in known) >= 0.99 * len(known)
    assert sum(r.rejected for r in known) <= 0.01 * len(known)
    assert all(0 <= r.score <= 1 for r in rows)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 !?", "x"), (4, "qxzj wvkq " * 60, "x"), (5, "the " * 50_000, "x")], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in language.predicted_languages(odd, models, odd.columns).select("record.doc_id", "lang_pred", "rejected", F.col("score").alias("sure")).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[1].sure == 0
    assert [got[i].rejected for i in range(1, 5)] == [True] * 4


def test_probabilities_of_a_language_sum_to_one(spark):
    docs = spark.createDataFrame([(1, "abba cab", "a"), (2, "cc dab", "b")], "doc_id long, text string, lang string")
    models = language.fitted(docs)
    seen = language.letters("abba cab")[3:6]
    context = sum(int(c) << 16 * (3 - k) for k, c in enumerate(seen))
    import numpy as np

    total = np.exp(-models.costs(np.uint64(context) | np.arange(1 << 16, dtype=np.uint64)).astype(float)).sum(axis=0)
    assert np.allclose(total, 1, atol=1e-3)


def made_up_texts(letters, count, seed):
    """Made-up texts of words from the given letters."""
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(40)) for _ in range(count)]


def test_a_rare_language_is_learned(spark):
    rows = [(text, "common") for text in made_up_texts("abcde", 3000, 1)] + [(text, "rare") for text in made_up_texts("aaaaaeee", 12, 2)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    found = language.predicted_languages(docs, language.fitted(docs, sample=60), ["lang"]).select("record.lang", "lang_pred").collect()
    assert all(r.lang == r.lang_pred for r in found)
    assert language._shares([3000, 12, 100], 60) == [24 / 3000, 1, 24 / 100]


def test_usual_entropies_do_not_depend_on_the_order_of_rows(spark):
    rows = [(text, "a") for text in made_up_texts("abc", 300, 3)] + [(text, "b") for text in made_up_texts("defghijklmnopqrstuvwxyz", 300, 4)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    one, other = (language.fitted(docs.coalesce(1).sortWithinPartitions(order), sample=200) for order in (F.asc("doc_id"), F.desc("doc_id")))
    assert one.usual.tolist() == other.usual.tolist() and one.limit == other.limit


def test_severity_follows_the_grades(spark):
    # Made-up labels: "vlim" stands for a mild word, "grox" for a severe one.
    draw = random.Random(5)
    rows = []
    for i in range(1200):
        grade = draw.choice([0, 0, 0, 1, 2])
        words = [f"w{draw.randrange(500)}" for _ in range(draw.randint(5, 60))] + {0: [], 1: ["vlim"], 2: ["grox", "vlim"]}[grade]
        draw.shuffle(words)
        rows.append((i, " ".join(words), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = toxicity.fitted(docs.drop("grade"), docs.drop("text"))
    found = {r.doc_id: r for r in toxicity.predicted_severity(docs, model).select("record.doc_id", "grade", "expected_severity", "toxic").collect()}
    assert sum(found[i].grade == grade for i, _, grade in rows) > 0.97 * len(rows)
    mean = [sum(found[i].expected_severity for i, _, g in rows if g == grade) / sum(g == grade for _, _, g in rows) for grade in range(3)]
    assert mean[0] < 0.3 < 0.7 < mean[1] < 1.4 < mean[2]
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "grox"), (3, "a " * 100_000 + "grox vlim")], "doc_id long, text string")
    assert {r.doc_id: r.toxic for r in toxicity.predicted_severity(odd, model).select("record.doc_id", "toxic").collect()} == {1: False, 2: False, None: True, 3: True}


def test_toxic_documents_of_the_table(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 5 == 0
    model = toxicity.fitted(docs, labels.where(~held_out))
    found = toxicity.predicted_severity(docs.where(held_out), model).select("record.doc_id", F.col("toxic").alias("found")).join(labels, "doc_id").collect()
    assert sum(r.found for r in found if r.toxic) >= 0.85 * sum(r.toxic for r in found)
    assert sum(r.found for r in found if not r.toxic) <= 0.01 * len(found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert language.fitted(docs.limit(0)) is None
    assert [tuple(r)[1:] for r in language.predicted_languages(docs, language.fitted(docs)).collect()] == [("und", 0.0, True)]
