"""Ordered replays equal a plain sequential loop over the same events."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comptoir.operators.folds import ordered_fold
from comptoir.plans import replay
from comptoir.plans.replay import CREDIT_SALE_STATUSES, credit_limit_acceptance, online_stock_acceptance
from comptoir.sources.tables import Tables


@pytest.fixture(scope="module")
def one_hot_key(spark, sf001):
    """The same tables with three quarters of the sales and payments at one customer and one branch."""
    t, folder = Tables(spark, sf001), tempfile.mkdtemp(prefix="comptoir-hot-")
    customer, branch = t.customers.agg(F.min("customer_id")).first()[0], t.stock_levels.agg(F.min("branch_id")).first()[0]

    def moved(table, key, column, value):
        return table.withColumn(column, F.when((F.xxhash64(key) % 4 != 0) & F.col(column).isNotNull(), F.lit(value)).otherwise(F.col(column)))

    for name, rows in {
        "tickets": moved(moved(t.tickets, "sale_id", "customer_id", customer), "sale_id", "branch_id", branch),
        "customer_payments": moved(t.customer_payments, "payment_id", "customer_id", customer),
        "customers": t.customers.withColumn("credit_limit", F.when(F.col("customer_id") == customer, F.lit(200000)).otherwise(F.col("credit_limit")).cast("decimal(12,2)")),
        "ticket_lines": t.ticket_lines, "stock_levels": t.stock_levels,
    }.items():
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(params=["sf001", "one_hot_key"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_credit_limit_replay(spark, tables):
    t = Tables(spark, tables)
    limits = {r[0]: r[1] for r in t.customers.select("customer_id", "credit_limit").collect()}
    sales = t.tickets.filter((F.col("payment_type") == "CREDIT") & F.col("customer_id").isNotNull()
                             & F.col("refund_of_sale_id").isNull() & F.col("status").isin(*CREDIT_SALE_STATUSES)
                             ).select("customer_id", "created_at", "sale_id", "total", "channel").collect()
    pays = t.customer_payments.filter((F.col("status") == "PAID") & F.col("paid_date").isNotNull()).select(
        "customer_id", "paid_date", "payment_id", "amount").collect()
    events = [(s[0], s[1].replace(tzinfo=None), 1, s[2], s[3], s[4]) for s in sales]
    events += [(p[0], dt.datetime.combine(p[1], dt.time()), 0, p[2], p[3], None) for p in pays]
    events.sort(key=lambda e: (e[0], e[1], e[2], e[3]))
    want, bal, cur = {}, Decimal(0), None
    for cust, _, kind, ident, amount, channel in events:
        if cust != cur:
            cur, bal = cust, Decimal(0)
        if kind == 0:
            bal = max(Decimal(0), bal - amount)
            continue
        lim = limits.get(cust, Decimal(0))
        ok = not (channel == "ONLINE" and lim > 0 and bal + amount > lim)
        after = bal + amount if ok else bal
        want[ident] = (bal, ok, after)
        bal = after
    got = {r["sale_id"]: (r["balance_before"], r["accepted"], r["balance_after"])
           for r in credit_limit_acceptance(spark, tables).collect()}
    assert got == want
    assert {v[1] for v in want.values()} == {True, False}


@pytest.mark.parametrize("replayed", [0, 1000, 10**9])
def test_online_stock_replay(spark, tables, replayed, monkeypatch):
    monkeypatch.setattr(replay, "REPLAYED", replayed)
    t = Tables(spark, tables)
    opening = {(r[0], r[1]): r[2] for r in t.stock_levels.select("branch_id", "product_id", "quantity").collect()}
    sales = t.tickets.filter((F.col("channel") == "ONLINE") & F.col("refund_of_sale_id").isNull()
                             & F.col("status").isin("VALIDEE", "AVOIR_EMIS")).select(
        "sale_id", "branch_id", "created_at").collect()
    lines = t.ticket_lines.dropDuplicates(["line_id"]).filter(
        F.col("product_id").isNotNull() & F.col("quantity").isNotNull()).select("sale_id", "product_id", "quantity").collect()
    need = {}
    for s, p, q in lines:
        need.setdefault(s, {}).setdefault(p, 0)
        need[s][p] += q
    want, stock = {}, {}
    for sid, br, _ in sorted(sales, key=lambda r: (r[1], r[2], r[0])):
        cur = stock.setdefault(br, {})
        n = need.get(sid, {})
        short = sum(1 for p, q in n.items() if q > cur.get(p, opening.get((br, p), 0)))
        if short == 0:
            for p, q in n.items():
                cur[p] = cur.get(p, opening.get((br, p), 0)) - q
        want[sid] = (short == 0, short)
    got = {r["sale_id"]: (r["accepted"], r["shortfall_products"]) for r in online_stock_acceptance(spark, tables).collect()}
    assert got == want


def test_stock_that_comes_back(spark):
    """Lines of a negative quantity give stock; a sale waits for what they may bring."""
    lines = [(s, 1, dt.datetime(2024, 1 + s // 5, 1 + s), p, q, 5) for s, p, q in
             [(1, 1, 4), (2, 1, 3), (3, 1, -6), (3, 2, 9), (4, 1, 4), (5, 2, -8), (6, 2, 9), (6, 1, 1), (7, 2, 4), (8, 1, -3), (9, 1, 3)]]
    df = spark.createDataFrame(lines, "sale_id long, branch_id long, created_at timestamp, product_id long, needed long, opening long")
    for replayed in (0, 10**9):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(replay, "REPLAYED", replayed)
            assert {r.sale_id for r in replay.served_sales(df).collect()} == {1, 5, 6, 7, 8, 9}


def test_only_undecided_lines_are_replayed(spark, monkeypatch):
    """Stock that falls one piece short leaves one line undecided; the many served before it don't go to the replay."""
    replayed = []

    def fold(df, *args):
        replayed.extend(df.select("sale_id", "left").collect())
        return ordered_fold(df, *args)

    monkeypatch.setattr(replay, "ordered_fold", fold)
    lines = [(s, 1, dt.datetime(2024, 1 + s // 20, 1 + s % 20), 1, 1, 49) for s in range(50)]
    df = spark.createDataFrame(lines, "sale_id long, branch_id long, created_at timestamp, product_id long, needed long, opening long")
    assert {r.sale_id for r in replay.served_sales(df).collect()} == set(range(49))
    assert replayed == [(49, 0)]
