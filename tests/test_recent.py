"""Features carried from hour to hour against those computed from the whole tables."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comptoir.plans import pipeline
from comptoir.plans.features import transaction_features
from comptoir.plans.recent import recent_transaction_features
from comptoir.sources import store
from comptoir.sources.tables import Tables


def _same(got, want):
    got, want = ({tuple(r)[:7]: tuple(r)[7:] for r in df.collect()} for df in (got, want))
    assert got.keys() == want.keys()
    assert all(gaps == pytest.approx(want[sale], abs=1e-9) for sale, gaps in got.items())
    return len(want)


def _shop(spark, source, tickets):
    """A shop whose server holds only ``tickets``."""
    folder = tempfile.mkdtemp(prefix="comptoir-hour-")
    tickets.write.parquet(os.path.join(folder, "tickets.parquet"))
    os.symlink(os.path.join(source, "ticket_lines.parquet"), os.path.join(folder, "ticket_lines.parquet"))
    return folder


def test_runs_read_only_what_is_new(spark, sf001, monkeypatch):
    monkeypatch.setattr(store, "of_source", lambda dataset, _: dataset)      # one shop, seen at three hours
    root, tickets = tempfile.mkdtemp(prefix="comptoir-recent-"), Tables(spark, sf001).tickets
    hours = ["2024-12-20 10:00:00", "2024-12-20 18:00:00", "2024-12-27 09:00:00"]
    # Some sales of the first hour are cancelled or change their amount before the second one.
    edited = (F.col("sale_id") % 10 == 3) & F.col("created_at").between("2024-12-10", "2024-12-19") & (F.col("updated_at") < hours[0])
    later = tickets.withColumn("status", F.when(edited & (F.col("sale_id") % 20 == 3), "ANNULEE").otherwise(F.col("status"))).withColumn(
        "total", F.when(edited, F.col("total") + 1000).otherwise(F.col("total")).cast("decimal(12,2)")).withColumn(
        "updated_at", F.when(edited, F.lit("2024-12-20 12:00:00").cast("timestamp")).otherwise(F.col("updated_at")))
    read, last = [], "2000-01-01"
    for hour, state in zip(hours, (tickets, later, later)):
        there = state.filter(F.col("updated_at") < hour)
        shop = _shop(spark, sf001, there)
        assert _same(recent_transaction_features(spark, shop, hour, root), transaction_features(spark, shop, hour)) > 100
        meta = store.commits(spark, root, "recent_sales").orderBy(F.desc("version")).first()["meta"]
        read.append((json.loads(meta)["tickets_read"], there.filter(F.col("updated_at") >= last).count()))
        last = json.loads(meta)["seen"]
    assert read[0][0] < read[0][1] and all(n == new for n, new in read[1:]) and 0 < read[1][0] < read[0][0] / 2
    assert _same(recent_transaction_features(spark, shop, hours[0], root), transaction_features(spark, shop, hours[0]))


def test_no_sales(spark, sf001):
    root = tempfile.mkdtemp(prefix="comptoir-recent-")
    shop = _shop(spark, sf001, Tables(spark, sf001).tickets.limit(0))
    for _ in range(2):
        assert recent_transaction_features(spark, shop, warehouse=root).collect() == []
        rows = pipeline.anomaly_hourly_scoring(spark, shop, warehouse=root)
        assert rows.columns == ["sale_id", "branch_id", "score", "created_at"] and rows.collect() == []
