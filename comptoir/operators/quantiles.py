"""Exact medians without holding every value in one aggregation buffer.

``median`` in Spark keeps a counter per distinct value in a single buffer, which
for a global median over millions of distinct doubles means millions of entries
in one task.  Here an approximate quantile first brackets the two middle ranks
(its rank error is at most n / accuracy), then one pass counts the values below
the bracket and sorts only the distinct values inside it, at most ~4n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_median(df: DataFrame, col: str, alias: str | None = None, accuracy: int = 10000,
                 upper: bool = False) -> DataFrame:
    """One-row frame with the exact median of ``col`` (NULL if empty).

    For an even count it is the mean of the two middle values, or the upper one with ``upper``.
    """
    d = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    q = 2.0 / accuracy
    bounds = d.agg(F.percentile_approx("x", [max(0.0, 0.5 - q), min(1.0, 0.5 + q)], accuracy).alias("b"))
    per_value = d.groupBy("x").agg(F.count(F.lit(1)).alias("c")).crossJoin(F.broadcast(bounds))   # one-row frame
    inside = F.col("x").between(F.col("b")[0], F.col("b")[1])
    agg = per_value.agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(F.col("x") < F.col("b")[0], F.col("c"))), F.lit(0)).alias("below"),
        F.sort_array(F.collect_list(F.when(inside, F.struct("x", "c")))).alias("mid"))

    def at(rank: Column) -> Column:
        start = F.struct(F.col("below").alias("seen"), F.lit(None).cast("double").alias("x"))
        return F.aggregate("mid", start, lambda acc, m: F.struct(
            (acc["seen"] + m["c"]).alias("seen"),
            F.when((acc["seen"] < rank) & (acc["seen"] + m["c"] >= rank), m["x"]).otherwise(acc["x"]).alias("x")))["x"]

    high = at(F.floor(F.col("n") / 2) + 1)
    middle = high if upper else (at(F.floor((F.col("n") - 1) / 2) + 1) + high) / 2
    return agg.select(F.when(F.col("n") > 0, middle).alias(alias or col))
