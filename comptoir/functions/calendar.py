"""Calendar context of a day for West-African retail demand.

Flags: Tabaski season (all of June and 1–10 July), rainy season (June to
September), back to school (1–20 September), pay week (day of month ≥ 25), and the
expected extra trade of the day in percent (Friday 20, Saturday 35).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRIDAY_UPLIFT = 20.0
SATURDAY_UPLIFT = 35.0


def calendar_flags(df: DataFrame, day_col: str = "day") -> DataFrame:
    """Adds the calendar flags of ``day_col`` (a date column)."""
    d = F.col(day_col)
    month, dom, dow = F.month(d), F.dayofmonth(d), F.weekday(d)
    return df.select(
        d.alias("day"),
        ((month == 6) | ((month == 7) & (dom <= 10))).alias("tabaski_season"),
        month.isin(6, 7, 8, 9).alias("rainy_season"),
        ((month == 9) & (dom <= 20)).alias("back_to_school"),
        (dom >= 25).alias("pay_week"),
        F.when(dow == 5, F.lit(SATURDAY_UPLIFT)).when(dow == 4, F.lit(FRIDAY_UPLIFT))
        .otherwise(F.lit(0.0)).alias("day_uplift"),
    )
