"""Order plans, backtests, discount advice and searches equal plain Python over the rows they start from."""

import datetime as dt
import math
import os
import re
import tempfile
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from comptoir.plans import catalog, forecast, offline, stock
from comptoir.sources import store
from comptoir.sources.tables import Tables


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="comptoir-store-")


def test_backtest_forecasts_as_of_the_cutoff(spark, sf001, root):
    cutoff = dt.datetime(2024, 12, 2)
    # The same shop without the tickets from the cutoff on: its plain forecast is the one to judge.
    past = tempfile.mkdtemp(prefix="comptoir-past-")
    t = Tables(spark, sf001)
    t.tickets.filter(F.col("created_at") < F.lit("2024-12-02").cast("timestamp")).write.parquet(os.path.join(past, "tickets.parquet"))
    for name in ("ticket_lines", "products", "stock_levels"):
        os.symlink(os.path.join(sf001, name + ".parquet"), os.path.join(past, name + ".parquet"))
    made = forecast.demand_forecast(spark, past, as_of=cutoff).collect()
    days = {(r["product_id"], r["branch_id"]): r["last"] for r in forecast.demand_daily_series(spark, past, as_of=cutoff)
            .groupBy("product_id", "branch_id").agg(F.max("day").alias("last")).collect()}
    sold = defaultdict(int)
    rows = (t.ticket_lines.dropDuplicates(["line_id"]).join(t.tickets.filter("status = 'VALIDEE'"), "sale_id")
            .filter("quantity IS NOT NULL").select("product_id", "branch_id", F.to_date("created_at").alias("day"), "quantity"))
    for r in rows.collect():
        last = days.get((r["product_id"], r["branch_id"]))
        if last and last < r["day"] <= last + dt.timedelta(days=30):
            sold[r["product_id"], r["branch_id"]] += r["quantity"]
    errors = [(m["forecast_30d"] - sold[m["product_id"], m["branch_id"]], sold[m["product_id"], m["branch_id"]]) for m in made]
    total = {r["algorithm"]: r for r in forecast.forecast_backtest(spark, sf001, root=root).collect()}["ALL"]
    assert total["series"] == len(errors) > 100
    assert total["mae"] == pytest.approx(sum(abs(e) for e, _ in errors) / len(errors))
    assert total["rmse"] == pytest.approx(math.sqrt(sum(e * e for e, _ in errors) / len(errors)))
    shares = [abs(e) / a for e, a in errors if a > 0]
    assert total["mape"] == pytest.approx(sum(shares) / len(shares))
    stored = store.read_current(spark, root, "model_registry", "registry").filter("is_active").first()
    assert stored["model_type"] == "DEMAND_FORECAST" and '"mae"' in stored["metrics_json"]


def test_order_plan(spark, sf001, root):
    need, branches = defaultdict(int), defaultdict(int)
    for r in forecast.restock_alerts(spark, sf001).filter("alerte_rupture AND quantite_recommandee > 0").collect():
        need[r["product_id"]] += round(r["quantite_recommandee"] * 100)
        branches[r["product_id"]] += 1
    latest = {}
    for r in Tables(spark, sf001).reception_lines.filter("status = 'VALIDEE' AND received_at < '2025-01-01'").orderBy(
            "received_at", "reception_line_id").collect():
        latest[r["product_id"]] = (r["supplier_id"], r["unit_purchase_price"])
    plan = forecast.restock_order_plan(spark, sf001, root=root).collect()
    assert {r["product_id"] for r in plan} == set(need)
    for r in plan:
        assert (r["quantity"], r["branches"]) == (-(-need[r["product_id"]] // 100), branches[r["product_id"]])
        assert r["supplier_id"] == latest.get(r["product_id"], (None,))[0]
        assert r["cost"] == r["quantity"] * r["unit_price"]
        if r["supplier_id"]:
            assert r["unit_price"] == latest[r["product_id"]][1]


def _sound(text):
    words = []
    for w in text.lower().split():
        w = re.sub("[^a-z]", "", unicodedata.normalize("NFD", w))
        for a, b in (("eau|au", "o"), ("ai|ei", "e"), ("ph", "f"), ("qu", "k"), ("c(?=[eiy])", "s"), ("c", "k"), ("y", "i"),
                     ("z", "s"), ("h", ""), (r"(.)\1+", r"\1")):
            w = re.sub(a, b, w)
        words.append(w)
    return "".join(words)


@pytest.mark.parametrize("q", ["marto", " VISSÉRIE ", "siman", "ssiment", "123", ""])
def test_sound_search(spark, sf001, q):
    text = {r["product_id"] for r in catalog.product_search(spark, sf001, q=q).collect()}
    want = {r["product_id"]: "TEXT" if r["product_id"] in text else "SOUND"
            for r in Tables(spark, sf001).products.filter("is_active").collect()
            if r["product_id"] in text or (_sound(q) and _sound(q) in _sound(r["name"]))}
    assert {r["product_id"]: r["matched_by"] for r in catalog.product_sound_search(spark, sf001, q=q).collect()} == want


def test_stored_offline_rows_match_the_report_and_are_stored_once(spark, sf001, root):
    rows = offline.offline_sync_stored_rows(spark, sf001, root=root).collect()
    report = {r["offline_uuid"]: r for r in offline.offline_sync_ingest(spark, sf001, root + "-alone").filter(
        "status IN ('VALIDEE', 'EN_CONFLIT')").collect()}
    assert {r["offline_uuid"] for r in rows} == set(report)
    assert all((r["status"], r["sale_total"]) == (report[r["offline_uuid"]]["status"], report[r["offline_uuid"]]["sale_total"]) for r in rows)
    assert len({r["line_id"] for r in rows}) == len({r["movement_id"] for r in rows}) == len(rows)
    assert len({(r["offline_uuid"], r["sale_id"]) for r in rows}) == len({r["sale_id"] for r in rows}) == len(report)
    t = Tables(spark, sf001)
    assert min(r["sale_id"] for r in rows) > t.tickets.agg(F.max("sale_id")).first()[0]
    again = offline.offline_sync_stored_rows(spark, sf001, root=root).collect()
    assert sorted(again) == sorted(rows)
    assert store.read_all(spark, store.of_source("offline_ingest", sf001), "ticket_lines", root=root).count() == len(rows)


def test_count_movements_are_stored_once(spark, sf001, root):
    rows = stock.stock_count_movements(spark, sf001, root=root).count()
    stock.stock_count_movements(spark, sf001, root=root)
    assert store.read_all(spark, "stock_count_movements", root=root).count() == rows
    after = store.read_current(spark, root, "stock_after_counts", "rows")
    assert after.count() == Tables(spark, sf001).stock_levels.count()


def test_transfers_of_a_branch(spark, sf001):
    whole = stock.transfers_for_branch(spark, sf001).collect()
    part = {r["transfer_id"]: r["direction"] for r in stock.transfers_for_branch(spark, sf001, branch_id=2).collect()}
    ends = {r["transfer_id"]: (r["source_branch_id"] == 2, r["destination_branch_id"] == 2) for r in whole}
    names = {(True, True): "BOTH", (True, False): "OUT", (False, True): "IN"}
    assert part == {k: names[v] for k, v in ends.items() if any(v)}
