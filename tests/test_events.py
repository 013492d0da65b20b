"""Holidays in the demand forecast, repeats in the running stock, and jobs that meet new rows."""

import datetime as dt
import os
import shutil
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from comptoir.plans import basket, catalog, features, seasons, segments
from comptoir.streaming import jobs


def test_holiday_dates():
    days = dict((f"{name} {day.year}", day) for name, day in seasons.holidays(2024, 2025))
    assert days["christmas 2024"] == dt.date(2024, 12, 25)
    for name, known in (("tabaski 2024", dt.date(2024, 6, 16)), ("tabaski 2025", dt.date(2025, 6, 6)), ("end_of_ramadan 2025", dt.date(2025, 3, 30))):
        assert abs((days[name] - known).days) <= 1


def test_a_holiday_peak_comes_back(spark):
    """Sales that treble around Christmas, on top of weekdays, a trend and a wave; days without a sale are missing."""
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=k) for k in range(710)]
    ahead = [days[-1] + dt.timedelta(days=h) for h in range(1, 31)]
    peak = lambda d: d.month == 12 and 18 <= d.day <= 26

    def usual(p, d):
        return {1: 10, 2: 10, 3: (5 if d.weekday() == 6 else 20) + 0.02 * (d - days[0]).days, 4: 12 * (d.weekday() != 5)}[p]

    sold = lambda p, d: usual(p, d) + 20 * (p != 2 and peak(d))
    daily = spark.createDataFrame([(p, 1, d, float(sold(p, d))) for p in (1, 2, 3, 4) for d in days if sold(p, d)], "product_id int, branch_id long, day date, q double")
    got = {r.product_id: (r.f7, r.f30, r.n) for r in seasons.calendar_forecasts(daily, 3, 7, 30).collect()}
    for p in (1, 2, 3, 4):
        assert got[p] == pytest.approx((sum(sold(p, d) for d in ahead[:7]), sum(sold(p, d) for d in ahead), 710), rel=1e-3)
    x = seasons.calendar(days[0], 740)
    at, q = np.arange(710), np.array([float(sold(1, d)) for d in days])
    each = dict(zip(ahead, seasons.expected(x, np.array([0]), np.array([709]), np.array([0]), at, q, 30)[0] / 10))
    assert all(abs(factor - (3 if peak(d) else 1)) < 0.01 for d, factor in each.items())


def test_short_series_follow_weekdays_only(spark):
    first = dt.date(2024, 3, 4)
    rows = [(1, 1, first + dt.timedelta(days=k), q) for k, q in ((0, 7), (2, 5), (4, 3))]
    daily = spark.createDataFrame(rows + [(2, 1, first, 1)], "product_id long, branch_id long, day date, q long")
    row = seasons.calendar_forecasts(daily, 3, 7, 30).collect()
    assert len(row) == 1 and row[0].n == 5 and row[0].f7 == pytest.approx(7 + 5 + 3 + 2 * 3)      # two weekdays unseen: the mean
    assert seasons.calendar_forecasts(daily.limit(0), 3, 7, 30).count() == 0


def test_a_late_repeat_of_a_movement_is_ignored(spark, tmp_path):
    folder = tmp_path / "stock_movements.parquet"
    folder.mkdir()
    at = dt.datetime(2024, 5, 1)
    batches = [[(1, 10, at)], [(2, 1, at + dt.timedelta(days=3))], [(3, -20, at + dt.timedelta(days=9))], [(1, 10, at), (4, 5, at + dt.timedelta(days=10))]]
    for k, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "movement_id long, quantity int, created_at timestamp").selectExpr("movement_id", "7L as product_id", "1L as branch_id", "quantity", "created_at")
        df.coalesce(1).write.parquet(str(tmp_path / f"part{k}"))
        part = next(f for f in os.listdir(tmp_path / f"part{k}") if f.endswith(".parquet"))
        shutil.copy(tmp_path / f"part{k}" / part, folder / f"{k}.parquet")
        os.utime(folder / f"{k}.parquet", (time.time() - 100 + k, time.time() - 100 + k))
    row = jobs.running_stock_stream(spark, str(tmp_path), max_files=1).collect()
    assert [tuple(r)[:5] for r in row] == [(7, 1, -4, 4, True)]


@pytest.mark.parametrize("job", [features.fs_transaction_features, segments.customer_cohorts, segments.churn_risk, basket.market_basket_pairs])
def test_jobs_see_rows_added_between_two_calls(spark, sf001, tmp_path, job):
    for name in ("tickets", "ticket_lines", "products", "customers", "branches", "customer_payments"):
        rows = spark.read.parquet(os.path.join(sf001, name + ".parquet"))
        if name in ("tickets", "ticket_lines"):
            rows.where("sale_id % 2 = 0").write.parquet(str(tmp_path / (name + ".parquet")))
        else:
            rows.write.parquet(str(tmp_path / (name + ".parquet")))
    first = sorted(map(str, job(spark, str(tmp_path)).collect()))
    for name in ("tickets", "ticket_lines"):
        spark.read.parquet(os.path.join(sf001, name + ".parquet")).where("sale_id % 2 = 1").write.mode("append").parquet(str(tmp_path / (name + ".parquet")))
    second = sorted(map(str, job(spark, str(tmp_path)).collect()))
    assert first != second and second == sorted(map(str, job(spark, sf001).collect()))


def test_till_catalogue_is_up_to_date_in_any_zone(spark, sf001, tmp_path, monkeypatch):
    for zone in ("America/New_York", "Asia/Tokyo"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        root = str(tmp_path / zone.replace("/", "-"))
        catalog.incremental_catalog_sync(spark, sf001, root=root)
        newest = spark.read.parquet(os.path.join(sf001, "products.parquet")).agg(F.max("updated_at").cast("string")).first()[0]
        again = catalog.incremental_catalog_sync(spark, sf001, root=root)
        assert again.agg(F.max("since_used").cast("string"), F.count_if("changed")).first() == (newest, 0)
    monkeypatch.undo()
    time.tzset()
