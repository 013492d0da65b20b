"""Demand that follows the calendar: weekdays, trend, the year's waves and holidays, fitted together.

A series is fitted by least squares over all its days, those without a sale included.  All series share the
calendar, so the products of calendar columns are added up once for the whole window, and a series' own are the
difference of two such sums.  What is left to read of a series is its sale days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.session import held, ship_library

# Demand moves in the week before a holiday and on the day after it.
DAYS_BEFORE, DAYS_AFTER = 7, 1
FIXED_HOLIDAYS = {"new_year": (1, 1), "labour_day": (5, 1), "independence": (8, 5), "all_saints": (11, 1), "christmas": (12, 25)}
LUNAR_HOLIDAYS = {"ramadan": (9, 1), "end_of_ramadan": (10, 1), "tabaski": (12, 10)}     # month and day of the Islamic year
HOLIDAYS = [*FIXED_HOLIDAYS, *LUNAR_HOLIDAYS]

WAVES = 3                    # of a year, a half and a third of a year
YEAR = 365.25
#: Days from which on a series is long enough for each column of the calendar.
TREND_FROM, HOLIDAYS_FROM, WAVES_FROM = 14, 30, 365
LONG_ENOUGH = np.array([0] * 7 + [TREND_FROM] + [HOLIDAYS_FROM] * len(HOLIDAYS) + [WAVES_FROM] * 2 * WAVES)
SERIES_AT_ONCE = 1000


def _lunar_date(year: int, month: int, day: int) -> dt.date:
    """Civil date of a day of the tabular Islamic calendar: months of 30 and 29 days, 11 leap days in 30 years."""
    days = 354 * (year - 1) + (11 * year + 3) // 30 + 29 * (month - 1) + month // 2 + day
    return dt.date(622, 7, 18) + dt.timedelta(days=days)


def holidays(first: int, last: int) -> list[tuple[str, dt.date]]:
    """Public holidays of the years from ``first`` to ``last``."""
    fixed = [(name, dt.date(year, *day)) for year in range(first, last + 1) for name, day in FIXED_HOLIDAYS.items()]
    lunar = [(name, _lunar_date(year, *day)) for year in range((first - 622) * 33 // 32, (last - 621) * 33 // 32 + 2) for name, day in LUNAR_HOLIDAYS.items()]
    return fixed + [(name, day) for name, day in lunar if first <= day.year <= last]


def calendar(first: dt.date, days: int) -> np.ndarray:
    """One row for each day from ``first`` on, in the columns of ``LONG_ENOUGH``."""
    at = np.arange(days)
    weekday = (first.weekday() + at[:, None]) % 7 == np.arange(7)
    near = np.zeros((days, len(HOLIDAYS)))
    for name, day in holidays(first.year, (first + dt.timedelta(days=days + DAYS_BEFORE)).year):
        place = (day - first).days
        near[max(place - DAYS_BEFORE, 0):max(place + DAYS_AFTER + 1, 0), HOLIDAYS.index(name)] = 1
    angle = 2 * np.pi * (first.timetuple().tm_yday + at[:, None]) / YEAR * np.arange(1, WAVES + 1)
    return np.column_stack([weekday, at / YEAR, near, np.sin(angle), np.cos(angle)]).astype(float)


def expected(x: np.ndarray, first: np.ndarray, last: np.ndarray, starts: np.ndarray, day: np.ndarray, sold: np.ndarray, ahead: int) -> np.ndarray:
    """Demand of each series on the ``ahead`` days after its last one.

    ``x`` is the calendar; a series runs from row ``first`` to ``last`` of it, and its sale days and what was sold begin
    at its place in ``starts``.
    """
    length = last - first + 1
    sums = np.concatenate([np.zeros((1, x.shape[1], x.shape[1])), np.cumsum(x[:, :, None] * x[:, None, :], axis=0)])
    products = sums[last + 1] - sums[first]
    used = (length[:, None] >= LONG_ENOUGH) & (np.einsum("sii->si", products) > 1e-9)
    products *= used[:, :, None] & used[:, None, :]
    # A trace of shrinkage settles columns that a short series can't tell apart; unused ones come out as 0.
    products += np.eye(x.shape[1]) * np.where(used, 1e-7 * length[:, None], 1)[:, None, :]
    totals = np.add.reduceat(x[day] * sold[:, None], starts) * used
    effect = np.linalg.solve(products, totals[:, :, None])[:, :, 0]
    mean = np.add.reduceat(sold, starts) / length
    effect[:, :7] = np.where(used[:, :7], effect[:, :7], mean[:, None])      # weekdays that the series never saw
    future = x[last[:, None] + np.arange(1, ahead + 1)]
    return np.maximum(np.einsum("shp,sp->sh", future, effect), 0)


def _forecasts(origin: dt.date, days: int, week: int, ahead: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x = calendar(origin, days + ahead)
        for whole in batches:
            for at in range(0, whole.num_rows, SERIES_AT_ONCE):
                batch = whole.slice(at, SERIES_AT_ONCE)
                first, last = (batch[c].to_numpy() for c in ("first_day", "last_day"))
                sales = batch["sales"].flatten()
                counts = np.diff(batch["sales"].offsets.to_numpy())
                found = expected(x, first, last, np.cumsum(counts) - counts, sales.field("day").to_numpy(), sales.field("q").to_numpy(), ahead)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in ("product_id", "branch_id")), pa.array(found[:, :week].sum(1)), pa.array(found.sum(1)),
                     pa.array((last - first + 1).astype(np.int32))], ["product_id", "branch_id", "f7", "f30", "n"])
    return run


def calendar_forecasts(daily: DataFrame, shortest: int, week: int, ahead: int) -> DataFrame:
    """Expected demand of each series in the ``week`` and the ``ahead`` days after its last sale, and its length ``n``.

    ``daily`` has the quantity ``q`` of each ``product_id``, ``branch_id`` and ``day``.  Series of fewer than
    ``shortest`` days are left out.  Shorter series follow fewer columns of the calendar (see ``LONG_ENOUGH``).
    """
    spark = daily.sparkSession
    ship_library(spark)
    number = F.unix_date("day")
    series = held(daily.groupBy(F.col("product_id").cast("long"), F.col("branch_id").cast("long")).agg(
        F.min(number).alias("first_day"), F.max(number).alias("last_day"),
        F.collect_list(F.struct(number.alias("day"), F.col("q").cast("double").alias("q"))).alias("sales"))     # one entry a day at most
        .filter(F.col("last_day") - F.col("first_day") + 1 >= shortest))
    origin, end = series.agg(F.min("first_day"), F.max("last_day")).first()
    origin, end = origin or 0, end or 0
    moved = series.select("product_id", "branch_id", *((F.col(c) - origin).alias(c) for c in ("first_day", "last_day")),
                          F.transform("sales", lambda s: F.struct((s["day"] - origin).alias("day"), s["q"].alias("q"))).alias("sales"))
    return moved.mapInArrow(_forecasts(dt.date(1970, 1, 1) + dt.timedelta(days=origin), end - origin + 1, week, ahead),
                            "product_id long, branch_id long, f7 double, f30 double, n int")
