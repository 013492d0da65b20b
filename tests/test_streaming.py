"""Streams give the batch result whatever the micro-batch boundaries, and a restart counts nothing twice."""

import datetime as dt
import os
import random
import shutil
import tempfile
import time
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from comptoir.plans import offline
from comptoir.sources.tables import SHOP_TABLES, Tables
from comptoir.streaming import dashboard, jobs


@pytest.fixture(scope="module")
def split_dir(spark, sf001):
    """A copy of the sf0.01 tables where the streamed tables are split in arrival order into several files."""
    root = tempfile.mkdtemp(prefix="comptoir-stream-test-")
    t = Tables(spark, sf001)
    for name in SHOP_TABLES:
        src = t.path(name)
        if name in ("tickets", "ticket_lines", "stock_movements", "offline_syncs"):
            order = {"tickets": "updated_at", "ticket_lines": "line_no", "stock_movements": "created_at", "offline_syncs": "received_at"}[name]
            df = t.table(name).withColumn("_part", F.ntile(4).over(Window.orderBy(order)))
            out = os.path.join(root, name + ".parquet")
            # four files written one after the other, each a contiguous range of arrival time
            for part in range(1, 5):
                (df.filter(F.col("_part") == part).drop("_part").coalesce(1).sortWithinPartitions(order)
                 .write.mode("append").parquet(out))
                time.sleep(1.1)
        else:
            shutil.copy(src, os.path.join(root, name + ".parquet"))
    return root


def test_daily_revenue_stream_equals_batch(spark, split_dir):
    got = jobs.daily_revenue_stream(spark, split_dir, max_files=1)
    t = Tables(spark, split_dir)
    late = F.col("updated_at") > F.col("created_at") + F.expr("INTERVAL 24 HOURS")
    want = t.tickets.filter(F.col("status") == "VALIDEE").groupBy("branch_id", F.to_date("created_at").alias("day")).agg(
        F.sum("total").cast("decimal(22,2)").alias("revenue"), F.count(F.lit(1)).alias("sales_count"),
        F.count_if(late).alias("late_rows"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_live_dashboard_equals_the_whole_tables(spark, split_dir, monkeypatch):
    """Lines arrive before and after their tickets; the stream stops half-way and goes on."""
    monkeypatch.setattr(dashboard, "insights", lambda *_, **__: spark.range(1).withColumnRenamed("id", "alerts_stock"))
    out = tempfile.mkdtemp(prefix="comptoir-stream-out-")
    query = dashboard.run_live_dashboard(spark, split_dir, out, os.path.join(out, "checkpoint"), max_files=1)
    while not dashboard.read_live_dashboard(spark, out).count() and query.isActive:
        time.sleep(0.2)
    query.stop()
    dashboard.run_live_dashboard(spark, split_dir, out, os.path.join(out, "checkpoint"), max_files=1).awaitTermination()
    got = {r.branch_id: r for r in dashboard.read_live_dashboard(spark, out).collect()}
    t = Tables(spark, split_dir)
    price = {r.product_id: r.purchase_price for r in t.products.collect()}
    tickets = [r for r in t.tickets.collect() if r.status == "VALIDEE"]
    now = max(r.created_at for r in tickets)
    lines = {r.line_id: r for r in t.ticket_lines.collect()}
    cost = {}
    for r in lines.values():
        if r.quantity is not None and r.product_id in price:
            cost[r.sale_id] = cost.get(r.sale_id, 0) + r.quantity * price[r.product_id]
    for branch in {r.branch_id for r in tickets} | {None}:
        own = [r for r in tickets if branch in (None, r.branch_id)]
        month = [r for r in own if (r.created_at.year, r.created_at.month) == (now.year, now.month)]
        day = [r for r in month if r.created_at.date() == now.date()]
        revenue, monthly = sum(r.total for r in day), sum(r.total for r in month)
        margin = (monthly - sum(cost.get(r.sale_id, 0) for r in month)) * 100 / monthly if monthly else 0
        half_up = lambda x: float(Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP))
        assert tuple(got.pop(branch)) == (branch, now, revenue, len(day), half_up(revenue / len(day) if day else 0), monthly, len(month), half_up(margin))
    assert not got


def test_live_dashboard_joins_a_micro_batch_once(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(dashboard, "insights", lambda *_, **__: spark.range(1).withColumnRenamed("id", "alerts_stock"))
    query = dashboard.run_live_dashboard(spark, sf001, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    t = Tables(spark, sf001)
    costed = t.ticket_lines.filter("quantity is not null").join(t.products, "product_id").select("line_id").distinct().count()
    kept = sum(s["numRowsUpdated"] for p in query.recentProgress for s in p["stateOperators"] if s["operatorName"] == "symmetricHashJoin")
    assert kept == t.tickets.filter("status = 'VALIDEE'").count() + costed
    assert all(s["numRowsTotal"] <= 0 for s in query.lastProgress["stateOperators"])            # not counted
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", None) is None


def test_restart_does_not_double_count(spark, split_dir):
    out = tempfile.mkdtemp(prefix="comptoir-stream-out-")
    ckpt = os.path.join(out, "checkpoint")
    jobs.run_hourly_cashier_revenue(spark, split_dir, os.path.join(out, "o"), ckpt, max_files=2).awaitTermination()
    first = sorted(map(tuple, jobs.read_hourly_cashier_revenue(spark, os.path.join(out, "o")).collect()))
    jobs.run_hourly_cashier_revenue(spark, split_dir, os.path.join(out, "o"), ckpt, max_files=2).awaitTermination()
    again = sorted(map(tuple, jobs.read_hourly_cashier_revenue(spark, os.path.join(out, "o")).collect()))
    assert first == again and len(first) > 0


def test_running_stock_stream_equals_batch(spark, split_dir):
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.running_stock_stream(spark, split_dir, max_files=1).collect()}
    t = Tables(spark, split_dir)
    mv = t.stock_movements.dropDuplicates(["movement_id"]).toPandas().sort_values(["created_at", "movement_id"])
    for (p, b), grp in mv.groupby(["product_id", "branch_id"]):
        run = grp["quantity"].cumsum()
        neg = (run < 0).any()
        assert got[(p, b)][:3] == (int(run.iloc[-1]), len(grp), bool(neg)), (p, b)
    assert len(got) == mv.groupby(["product_id", "branch_id"]).ngroups


def test_many_stock_positions_share_their_state(spark, tmp_path):
    draw = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    rows = [(k, draw.randrange(2500), draw.randrange(4), draw.randint(-9, 10), start + dt.timedelta(minutes=k // 3)) for k in range(40_000)]
    folder = tmp_path / "stock_movements.parquet"
    folder.mkdir()
    for k, part in enumerate((rows[:20_000], rows[20_000:] + rows[:50])):      # the second file repeats old movements
        frame = pd.DataFrame(draw.sample(part, len(part)), columns=["movement_id", "product_id", "branch_id", "quantity", "created_at"])
        frame["created_at"] = frame["created_at"].dt.tz_localize("UTC")
        frame.to_parquet(folder / f"{k}.parquet", coerce_timestamps="us")
        os.utime(folder / f"{k}.parquet", (time.time() - 100 + k, time.time() - 100 + k))
    want = {}
    for _, product, branch, quantity, at in rows:
        stock, count, _, first = want.get((product, branch), (0, 0, False, None))
        first = first or (at if stock + quantity < 0 else None)
        want[product, branch] = (stock + quantity, count + 1, first is not None, first)
    out = str(tmp_path / "out")
    query = jobs.run_running_stock(spark, str(tmp_path), out, str(tmp_path / "checkpoint"), max_files=1)
    query.awaitTermination()
    found = jobs.read_running_stock(spark, out).withColumn("first_negative_at", F.col("first_negative_at").cast("string")).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == {k: (*v[:3], v[3] and str(v[3])) for k, v in want.items()}
    values = {s["operatorName"]: s["numRowsTotal"] for s in query.lastProgress["stateOperators"]}
    assert values.pop("dedupe") == len(rows)
    assert max(values.values()) <= jobs.POSITION_GROUPS < len(want)


def test_offline_stream_equals_batch(spark, split_dir):
    got = sorted(map(tuple, jobs.offline_sync_stream(spark, split_dir, max_files=1).select(
        "offline_uuid", "attempt", "status", "sale_total").collect()))
    want = sorted(map(tuple, offline.offline_sync_ingest(spark, split_dir, tempfile.mkdtemp(prefix="comptoir-batch-")).select(
        "offline_uuid", "attempt", "status", "sale_total").collect()))
    assert got == want


def test_offline_stream_restart_with_new_files(spark, split_dir):
    """Half of the deliveries arrive, the stream stops, the rest arrives, the stream restarts from its checkpoint."""
    staged = tempfile.mkdtemp(prefix="comptoir-stream-staged-")
    for name in SHOP_TABLES:
        if name != "offline_syncs":
            src = os.path.join(split_dir, name + ".parquet")
            dst = os.path.join(staged, name + ".parquet")
            (shutil.copytree if os.path.isdir(src) else shutil.copy)(src, dst)
    src_dir = os.path.join(split_dir, "offline_syncs.parquet")
    parts = sorted((f for f in os.listdir(src_dir) if f.endswith(".parquet")),
                   key=lambda f: os.path.getmtime(os.path.join(src_dir, f)))
    dst_dir = os.path.join(staged, "offline_syncs.parquet")
    os.makedirs(dst_dir)
    out = tempfile.mkdtemp(prefix="comptoir-stream-out-")
    ckpt = os.path.join(out, "checkpoint")
    for chunk in (parts[:2], parts[2:]):
        for f in chunk:
            shutil.copy(os.path.join(src_dir, f), os.path.join(dst_dir, f))
            time.sleep(1.1)
        jobs.run_offline_sync(spark, staged, os.path.join(out, "o"), ckpt, max_files=1).awaitTermination()
    got = sorted(map(tuple, jobs.read_offline_sync(spark, os.path.join(out, "o")).select(
        "offline_uuid", "attempt", "status", "sale_total").collect()))
    want = sorted(map(tuple, offline.offline_sync_ingest(spark, split_dir, tempfile.mkdtemp(prefix="comptoir-batch-")).select(
        "offline_uuid", "attempt", "status", "sale_total").collect()))
    assert got == want


def test_neighbouring_products_share_their_stock_value(spark, tmp_path):
    """Sales of two products in one shelf, of which one came without a time; the second micro-batch goes on from the first."""
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    big = 2 ** 53 + 1                                          # a double can't hold it
    payload = lambda uuid, received, *lines, customer=None: (uuid, 1, 7, customer, None, None, None, received, 1, list(lines))
    batches = [
        [payload("a", at, (10, 3)), payload("a", at, (10, 3)), payload("b", None, (11, 2), (11, 2)), payload("stored", at, (10, 1)),
         payload("c", at, (10, 1), (999_999, 1), customer=big)],
        [payload("b", at, (11, 2)), payload("d", at, (10, 2)), payload("e", at, (12, 1)), payload("f", at)]]
    schema = ("offline_uuid string, branch_id long, cashier_id long, customer_id long, payment_type string, discount_rate int, "
              "created_at_local timestamp, received_at timestamp, attempt int, lines array<struct<product_id: long, quantity: int>>")
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    save("tickets", [("stored",), (None,)], "offline_uuid string")
    save("customers", [(big, "SIMPLE")], "customer_id long, customer_type string")
    spark.range(2_000).selectExpr("id as product_id", "true as is_active", "cast(2 as decimal(12,2)) as simple_price",
                                  "cast(1 as decimal(12,2)) as technician_price").write.parquet(str(tmp_path / "products.parquet"))
    spark.range(2_000).selectExpr("id as product_id", "1L as branch_id", "if(id = 12, null, 5) as quantity").write.parquet(str(tmp_path / "stock_levels.parquet"))
    folder = tmp_path / "offline_syncs.parquet"
    folder.mkdir()
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"part{k}"))
        part = next(f for f in os.listdir(tmp_path / f"part{k}") if f.endswith(".parquet"))
        shutil.copy(tmp_path / f"part{k}" / part, folder / f"{k}.parquet")
        os.utime(folder / f"{k}.parquet", (time.time() - 100 + k, time.time() - 100 + k))
    out = str(tmp_path / "out")
    query = jobs.run_offline_sync(spark, str(tmp_path), out, str(tmp_path / "checkpoint"), max_files=1)
    query.awaitTermination()
    found = sorted((r.offline_uuid, r.status) for r in jobs.read_offline_sync(spark, out).collect())
    assert found == [("a", "DEJA_SYNCHRONISE"), ("a", "VALIDEE"), ("b", "DEJA_SYNCHRONISE"), ("b", "VALIDEE"), ("c", "VALIDEE"),
                     ("d", "EN_CONFLIT"), ("e", "EN_CONFLIT"), ("f", "ERREUR"), ("stored", "DEJA_SYNCHRONISE")]
    decided = spark.read.parquet(os.path.join(out, "decided"))
    assert decided.filter("first and offline_uuid = 'c'").first().customer_id == big
    stock, uuids = (s["numRowsTotal"] for s in query.lastProgress["stateOperators"])
    assert uuids == 7 and stock <= 2_000 / jobs.SHELF + 1
