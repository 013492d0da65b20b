import hashlib
import os

import pytest

import corpus_pipeline
from comptoir.llm.content_sort import content_groups

EXACT_GROUPS = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups(spark, keep):
    rows = [(i, "often") for i in range(500)] + [(600, None), (601, ""), (602, " "), (603, "Often"), (604, "é" * 100_000), (605, "é" * 100_000), (606, "é"), (607, "é"), (607, "é")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as body", "2 as hash", "3 as keep_id")
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    choose = {"smallest": min, "largest": max}[keep]
    expected = sorted((i, choose(ids), len(ids), i == choose(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids)
    result = content_groups(df, keep)
    assert sorted(tuple(r) for r in result.drop("record").collect()) == expected
    assert result.select("record.*").columns == df.columns


def test_one_row_of_each_text_stays(spark):
    rows = [(None, "often")] * 300 + [(7, "often"), (5, "often"), (5, "often")] + [(1, "a"), (1, "a"), (2, "a"), (None, "b"), (None, "b"), (None, "c"), (3, "c"), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as place")
    kept = corpus_pipeline.without_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.select("doc_id", "text").collect()} == {(5, "often"), (1, "a"), (None, "b"), (3, "c"), (4, None)}
    assert kept.count() == 5


def test_no_rows(spark):
    assert content_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_table(spark, data_root):
    import duckdb

    path = os.path.join(data_root, "sf0.01", "documents.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    got = content_groups(spark.read.parquet(path), "largest").drop("record").collect()
    assert sorted(tuple(r) for r in got) == sorted(con.execute(EXACT_GROUPS).fetchall())
