"""The bracketed exact median equals the plain median, for odd and even counts and heavy ties."""

import random
import statistics

from comptoir.operators.quantiles import exact_median


def test_exact_median_matches_statistics(spark):
    rng = random.Random(3)
    for n in (1, 2, 3, 10, 1001, 4000):
        values = [rng.choice([rng.random() * 100, float(rng.randint(0, 5))]) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
        got = exact_median(df, "v", accuracy=100).first()[0]
        assert abs(got - statistics.median(values)) < 1e-9, n


def test_exact_median_empty(spark):
    df = spark.createDataFrame([], "v double")
    assert exact_median(df, "v").first()[0] is None
