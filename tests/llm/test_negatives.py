"""Hard negatives against scores of all rows."""

import math
import random

from pyspark.sql import functions as F

from comptoir.llm import negatives


def by_hand(rows):
    best = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        best[vec_id] = min(best.get(vec_id, row), row)
    order = lambda found: sorted(found, key=lambda x: (-x[0], x[1]))
    for anchor, (label, vector) in best.items():
        if anchor % 5:
            continue
        scores = [(sum(a * b for a, b in zip(vector, v)), i, own) for i, (own, v) in best.items() if len(v) == len(vector) and i != anchor]
        for p, positive, _ in order(s for s in scores if s[2] == label)[:5]:
            fit = order(s for s in scores if s[2] != label and 50 * p <= 100 * s[0] <= 95 * p)
            for rank, (n, i, _) in enumerate(fit[:3], 1):
                yield anchor, positive, rank, i, p, n


def test_negatives_are_those_of_all_rows(spark, monkeypatch):
    for name, value in (("ROWS", 40), ("ANCHORS", 10), ("STEP", 2)):
        monkeypatch.setattr(negatives, name, value)
    draw = random.Random(4)
    shape = lambda c: [c * x for x in (0.3, -0.2, 0.1, 0.25, 0.0)]
    rows = [(i, [x + draw.choice([0, 0.1, -0.05, 0.02]) for x in shape(draw.choice([1, 0.8, -1]))], draw.choice([1, 1, 1, 2, 3])) for i in range(300)]
    rows += [(i, [0.5, 0.25], i % 2) for i in range(300, 320)] + [(20, [0.1] * 5, 0), rows[30]]
    rows += [(400, None, 1), (405, [0.1], None), (410, [0.1, None], 1), (415, [math.nan] * 5, 1), (420, [math.inf] * 5, 1), (None, [0.1] * 5, 1), (425, [], 1), (430, [0.0] * 5, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as block", "2 as row")
    got = negatives.hard_negatives(df, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(by_hand(rows))


def test_no_rows(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), F.lit(True)).count() == 0
