import os
import random
import re

import pyarrow as pa
import pytest

from comptoir.llm import minhash

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes(rows, percent):
    """Components by comparing every pair."""
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    held = {}
    for i, own in enumerate(sets):
        for s in own:
            held.setdefault(s, []).append(i)
    for i, own in enumerate(sets):
        near = {j for s in own for j in held[s] if j > i}
        for j in near:
            shared = len(own & sets[j])
            if 100 * shared >= percent * (len(own) + len(sets[j]) - shared):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return {doc_id: (len(sets[i]), smallest[find(i)]) for i, (doc_id, _) in enumerate(rows)}


def found(df):
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


@pytest.mark.parametrize("percent", [80, 85])
def test_classes_equal_those_of_all_pairs(spark, percent, monkeypatch):
    draw = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "one two three"), (6, "one  two\nthree"), (7, "x " * 3000), (8, "a b")]
    for family in range(12):
        text = draw.choices(words, k=draw.randint(3, 200))
        for _ in range(draw.choice([1, 2, 40])):
            text = [draw.choice(words) if draw.random() < 0.005 else w for w in text]
            rows.append((len(rows), " ".join(text)))
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as component", "1 as band")
    assert found(minhash.near_duplicates(df, percent)) == classes(rows, percent)
    monkeypatch.setattr(minhash, "BLOCK_ROWS", 7)
    assert found(minhash.near_duplicates(df, percent)) == classes(rows, percent)


def test_documents_table(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    assert found(minhash.near_duplicates(df, 85)) == classes([tuple(r) for r in df.collect()], 85)


def test_no_rows_and_no_ids(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = minhash.near_duplicates(spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b")], "doc_id long, text string")).collect()
    assert len(rows) == 3


def test_long_texts_hash_as_short_ones(monkeypatch):
    texts = pa.array(["alpha Beta gamma " * 50, "", "délta " * 40, "x" * 300 + " y"])
    whole, first = minhash.word_hashes(texts)
    monkeypatch.setattr(minhash, "WINDOW", 64)
    monkeypatch.setattr(minhash, "_powers", {})
    cut, starts = minhash.word_hashes(texts)
    assert (whole == cut).all() and (first == starts).all() and first.tolist() == [0, 150, 150, 190, 192]


def test_texts_under_one_id_keep_their_own_links(spark):
    one, other, alone = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(1, one), (1, other), (2, one + " x"), (3, other + " y"), (3, alone), (4, other + " y"), (4, other + " y")]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [(1, 56, 1), (1, 56, 1), (2, 57, 1), (3, 56, 3), (3, 57, 1), (4, 57, 1), (4, 57, 1)]
