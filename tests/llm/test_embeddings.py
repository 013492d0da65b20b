import numpy as np

from comptoir.llm.embeddings import near_embeddings


def test_links_and_classes_equal_those_of_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(4)
    vectors, labels = [], []
    for family in range(60):
        centre = draw.normal(size=16)
        for _ in range([1, 3, 40][family % 3]):
            vectors.append(centre + 0.22 * draw.normal(size=16)), labels.append(family % 4)
    vectors, labels = vectors + [vectors[5]] * 50 + [vectors[0]], labels + [labels[5]] * 50 + [labels[0] + 1]      # copies, and one of another label
    rows = [(i, v.tolist(), int(l)) for i, (v, l) in enumerate(zip(vectors, labels))]
    count = len(rows)
    rows += [(count, None, 1), (count + 1, [0.0] * 16, 1), (count + 2, [float("nan")] * 16, 1), (count + 3, rows[0][1], None), (count + 4, [1.0], 0), (count + 5, [None] * 16, 0)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels) == np.array(labels)[:, None])
    classes = np.arange(count)
    while (lower := np.where(near, classes, count).min(axis=1)).tolist() != classes.tolist():
        classes = lower
    expected = {i: (int(near[i].sum()) - 1, int(classes[i])) for i in range(count)} | {count + k: (0, count + k) for k in range(6)}
    # Three vectors of two numbers, two of them alike.
    rows += [(count + 6, [1.0, 2.0], 1), (count + 7, [3.0, 5.9], 1), (count + 8, [1.0, -2.0], 1)]
    expected |= {count + 6: (1, count + 6), count + 7: (1, count + 6), count + 8: (0, count + 8)}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as cell")
    for block in (2048, 16):
        monkeypatch.setattr("comptoir.llm.embeddings.BLOCK_ROWS", block)
        got = {r.vec_id: (r.n_links, r.component_id) for r in near_embeddings(df, recall=1.0).collect()}
        assert got == expected


def test_no_usable_vectors(spark):
    df = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert [tuple(r) for r in near_embeddings(df).collect()] == [(1, 0, 1, True)]
    assert near_embeddings(df.limit(0)).count() == 0
