"""Running sums that do not put a whole partition key (or the whole table) in one task.

A plain ``sum().over(partitionBy(k).orderBy(t))`` sorts every row of a key in
one task; for a hot key (the best-selling product, the busiest branch) or for a
global running balance that task holds a large share of the data.  The two-level
form splits each key into ordered buckets (for instance calendar days):

1. totals per (key, bucket) — a small aggregate;
2. prefix sums over the buckets of each key — a window over the small aggregate;
3. a local running sum inside each (key, bucket), plus the bucket's offset.

Step 3 is partitioned on (key, bucket), so a hot key is spread over as many tasks
as it has buckets.  ``bucket`` must be monotone with the order columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column | str,
                bucket: Column, out: str = "running", row_number: str | None = None,
                inclusive: bool = True) -> DataFrame:
    """Adds ``out`` = running sum of ``value`` within ``keys`` in ``order``.

    With ``inclusive`` the row's own value is included, else the sum of the rows
    strictly before it.  ``row_number`` optionally names a 1-based position column.
    """
    value = F.col(value) if isinstance(value, str) else value
    keys = list(keys)
    bkeys = keys + ["_bucket"]
    b = df.withColumn("_bucket", bucket).withColumn("_value", value)
    totals = b.groupBy(*bkeys).agg(F.sum("_value").alias("_bsum"), F.count(F.lit(1)).alias("_bcnt"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *bkeys,
        F.coalesce(F.sum("_bsum").over(before), F.lit(0)).alias("_off"),
        F.coalesce(F.sum("_bcnt").over(before), F.lit(0)).alias("_coff"),
    )
    frame_end = Window.currentRow if inclusive else -1
    local = Window.partitionBy(*bkeys).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    res = b.join(offsets, bkeys).withColumn(
        out, F.col("_off") + F.coalesce(F.sum("_value").over(local), F.lit(0)))
    if row_number:
        pos = Window.partitionBy(*bkeys).orderBy(*order)
        res = res.withColumn(row_number, F.col("_coff") + F.row_number().over(pos))
    return res.drop("_bucket", "_value", "_off", "_coff")


def sums_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], values: dict[str, Column], bucket: Column) -> DataFrame:
    """Adds for each of ``values`` its sum over the rows strictly before, all in one pass of the same two levels."""
    bkeys = [*keys, "_bucket"]
    b = df.select("*", bucket.alias("_bucket"), *(value.alias(f"_{name}") for name, value in values.items()))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    local = Window.partitionBy(*bkeys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = b.groupBy(*bkeys).agg(*(F.sum(f"_{name}").alias(f"_sum_{name}") for name in values))
    offsets = totals.select(*bkeys, *(F.coalesce(F.sum(f"_sum_{name}").over(before), F.lit(0)).alias(f"_sum_{name}") for name in values))
    return b.join(offsets, bkeys).select(
        *df.columns, *((F.col(f"_sum_{name}") + F.coalesce(F.sum(f"_{name}").over(local), F.lit(0))).alias(name) for name in values))


def running_min(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: str, bucket: Column,
                out: str) -> DataFrame:
    """Adds ``out`` = lowest ``value`` of the rows before within ``keys`` in ``order``, in the same two levels."""
    bkeys = [*keys, "_bucket"]
    b = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    lows = b.groupBy(*bkeys).agg(F.min(value).alias("_low")).select(*bkeys, F.min("_low").over(before).alias("_before"))
    local = Window.partitionBy(*bkeys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return b.join(lows, bkeys).withColumn(out, F.least("_before", F.min(value).over(local))).drop("_bucket", "_before")


def numbered(df: DataFrame, keys: Sequence[str], out: str, buckets: int = 1024) -> DataFrame:
    """Adds ``out`` = 1, 2, 3 … without gaps, the same for the same rows; ``keys`` must tell the rows apart."""
    return running_sum(df, [], list(keys), F.lit(1), F.pmod(F.xxhash64(*keys), F.lit(buckets)), out)
