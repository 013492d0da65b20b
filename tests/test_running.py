"""Two-level running sums equal a plain per-key cumulative sum, also for a hot key over many buckets."""

import pandas as pd
from pyspark.sql import functions as F

from comptoir.operators.running import running_sum


def test_running_sum_matches_pandas(spark):
    rows = []
    for i in range(3000):
        key = 1 if i % 3 else (i % 7)          # key 1 holds two thirds of the rows
        rows.append((key, i // 50, i, (i * 37) % 11 - 5))
    df = spark.createDataFrame(rows, "k int, day int, id int, v int")
    out = running_sum(df, ["k"], [F.col("day"), F.col("id")], "v", bucket=F.col("day"), out="run",
                      row_number="pos").toPandas()
    ref = pd.DataFrame(rows, columns=["k", "day", "id", "v"]).sort_values(["k", "day", "id"])
    ref["run"] = ref.groupby("k")["v"].cumsum()
    ref["pos"] = ref.groupby("k").cumcount() + 1
    merged = out.merge(ref, on=["k", "day", "id", "v"], suffixes=("", "_ref"))
    assert len(merged) == len(rows)
    assert (merged["run"] == merged["run_ref"]).all()
    assert (merged["pos"] == merged["pos_ref"]).all()


def test_running_sum_exclusive_and_global(spark):
    df = spark.createDataFrame([(d, i, 1) for d in range(5) for i in range(4)], "d int, i int, v int")
    out = running_sum(df, [], [F.col("d"), F.col("i")], "v", bucket=F.col("d"), out="before", inclusive=False)
    got = sorted((r["d"], r["i"], r["before"]) for r in out.collect())
    assert got == [(d, i, d * 4 + i) for d in range(5) for i in range(4)]
