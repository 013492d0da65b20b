"""Accounts, costs and transfers against plain loops over the same rows."""

import datetime as dt
import json
import math
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comptoir.plans import credit, features, forecast, registry, valuation
from comptoir.sources import store
from comptoir.sources.tables import Tables


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="comptoir-accounts-")


def test_account_statement(spark, sf001):
    t = Tables(spark, sf001)
    entries = [(r.customer_id, dt.datetime.combine(r.paid_date, dt.time()), 0, r.payment_id, "PAYMENT", r.amount)
               for r in t.customer_payments.collect() if r.status == "PAID" and r.paid_date]
    for r in t.tickets.filter("payment_type = 'CREDIT' AND customer_id IS NOT NULL").collect():
        if r.refund_of_sale_id is None and r.status in ("VALIDEE", "EN_CONFLIT", "AVOIR_EMIS"):
            entries.append((r.customer_id, r.created_at.replace(tzinfo=None), 1, r.sale_id, "SALE", r.total))
        elif r.refund_of_sale_id is not None and r.status == "AVOIR_EMIS":
            entries.append((r.customer_id, r.updated_at.replace(tzinfo=None), 2, r.sale_id, "REFUND", r.total))
    owed, want = {}, {}
    for customer, at, _, key, kind, amount in sorted(entries):
        before = owed.get(customer, Decimal(0))
        owed[customer] = before + amount if kind == "SALE" else max(Decimal(0), before - amount)
        want[kind, key] = (customer, at, amount, owed[customer] - before, owed[customer])
    rows = credit.customer_account_statement(spark, sf001).collect()
    assert {(r.entry_type, r.entry_id): (r.customer_id, r.at, r.amount, r.applied, r.balance) for r in rows} == want
    assert len(rows) == len(want) and {k for k, _ in want} == {"SALE", "REFUND", "PAYMENT"}


@pytest.mark.parametrize("units", [3, 10_000])
def test_first_units_in_are_the_first_out(spark, sf001, root, units, monkeypatch):
    monkeypatch.setattr(valuation, "UNITS", units)
    t, price = Tables(spark, sf001), {}
    lots = [r for r in t.reception_lines.collect() if r.status == "VALIDEE" and r.received_at and r.quantity > 0]
    for r in sorted(lots, key=lambda r: (r.received_at, r.reception_line_id)):
        price.setdefault(r.product_id, []).extend([r.unit_purchase_price] * r.quantity)
    usual = {r.product_id: r.purchase_price for r in t.products.collect()}
    sold = t.tickets.filter("status = 'VALIDEE'").select("sale_id", "created_at").join(t.ticket_lines.dropDuplicates(["line_id"]), "sale_id")
    next_unit, want = {}, {}
    for r in sorted(sold.filter("product_id IS NOT NULL AND quantity > 0").collect(), key=lambda r: (r.created_at, r.line_id)):
        at = next_unit.get(r.product_id, 0)
        next_unit[r.product_id] = at + r.quantity
        own = price.get(r.product_id, [])[at:at + r.quantity]
        missing = r.quantity - len(own)
        want[r.line_id] = (r.sale_id, r.product_id, r.quantity, sum(own, Decimal(0)) + missing * usual.get(r.product_id, 0), missing)
    rows = valuation.fifo_cost_of_sales(spark, sf001, root=root).collect()
    assert {r.line_id: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)
    left = {r.product_id: (r.quantity, r.value) for r in store.read_current(spark, root, "stock_value_fifo", "rows").collect()}
    assert left == {p: (len(own[next_unit.get(p, 0):]), sum(own[next_unit.get(p, 0):], Decimal(0))) for p, own in price.items()}


def test_transfers_serve_the_largest_need_from_the_largest_surplus(spark, sf001, root):
    t = Tables(spark, sf001)
    alerts = {(r.product_id, r.branch_id): r.quantite_recommandee for r in forecast.restock_alerts(spark, sf001).collect() if r.alerte_rupture}
    demand = {(r.product_id, r.branch_id): math.ceil(r.forecast_30d) for r in forecast.demand_forecast(spark, sf001, root=root).collect()}
    threshold = {r.product_id: r.min_stock_threshold for r in t.products.collect()}
    active = {r.branch_id: r.is_active for r in t.branches.collect()}
    needs, surplus, want = {}, {}, {}
    for (p, b), n in alerts.items():
        if active.get(b) and math.ceil(n) > 0:
            needs.setdefault(p, []).append((-math.ceil(n), b))
    for r in t.stock_levels.collect():
        spare = r.quantity - max(threshold[r.product_id], demand.get((r.product_id, r.branch_id), 0))
        if spare > 0 and r.branch_id in active and (r.product_id, r.branch_id) not in alerts:
            surplus.setdefault(r.product_id, []).append((-spare, r.branch_id))
    for p, own in needs.items():
        give = [[-n, b] for n, b in sorted(surplus.get(p, []))]
        for n, b in sorted(own):
            n = -n
            while n and give:
                moved = min(n, give[0][0])
                want[p, give[0][1], b] = moved
                n, give[0][0] = n - moved, give[0][0] - moved
                if not give[0][0]:
                    give.pop(0)
    rows = forecast.branch_transfer_plan(spark, sf001, root=root).collect()
    assert {tuple(r)[:3]: r.quantity for r in rows} == want and len(rows) == len(want) > 0
    drafts = store.read_current(spark, root, "planned_transfers", "rows").collect()
    assert len(drafts) == len(rows) and len({r.transfer for r in drafts}) == len({k[1:] for k in want})


def test_scores_know_only_what_was_known_that_day(spark, sf001, root):
    t, today = Tables(spark, sf001), dt.date(2025, 1, 1)
    customers = {r.customer_id: r.created_at for r in t.customers.collect()}
    payments, of_sale, bought = {}, {}, {}
    for r in t.customer_payments.filter("status <> 'CANCELLED'").collect():
        payments.setdefault(r.customer_id, []).append((r.due_date, r.paid_date))
        of_sale.setdefault(r.sale_id, []).append((r.due_date, r.paid_date))
    sales = t.tickets.filter("payment_type = 'CREDIT' AND status = 'VALIDEE'").collect()
    for r in sales:
        bought.setdefault(r.customer_id, []).append(r.created_at.date())
    got = {r.sale_id: r for r in credit.credit_score_backtest(spark, sf001, root=root).collect()}
    scored = 0
    for r in sales:
        own, day = of_sale.get(r.sale_id, []), r.created_at.date()
        if r.customer_id not in customers or not own or any((today - due).days <= 30 for due, _ in own):
            continue
        row = got.pop(r.sale_id)
        assert row.paid_late == any(paid is None or (paid - due).days > 30 for due, paid in own)
        delays = [max(0, ((paid if paid and paid < day else day) - due).days) for due, paid in payments.get(r.customer_id, []) if due < day or paid and paid < day]
        assert (row.customer_id, row.history) == (r.customer_id, len(delays))
        if len(delays) < 3:
            assert row.credit_score is None and row.risk_level is None
            continue
        whole = (dt.datetime.combine(day, dt.time()) - customers[r.customer_id]).days
        often = sum(d < day for d in bought[r.customer_id]) / max(whole / 30, 1 / 30)
        score = 70 * (1 - sum(d > 30 for d in delays) / len(delays)) + 20 * max(0, 1 - sum(delays) / len(delays) / 90) + 10 * min(1, often)
        assert abs(row.credit_score - score) < 0.05 + 1e-9, (row, score)
        scored += 1
    assert not got and scored > 50
    levels = store.read_current(spark, root, "credit_score_quality", "rows").collect()
    assert {r.risk_level for r in levels} <= {None, "ELEVE", "MOYEN", "FAIBLE"} and sum(r.sales for r in levels) >= scored


def test_latest_predictions_and_listings(spark, sf001):
    """The newest run of each entity and branch; pages of them and of the audit log."""
    t = Tables(spark, sf001)
    newest = {}
    for r in t.predictions.collect():
        if r.entity_id is not None:
            key = (r.prediction_type, r.entity_type, r.entity_id, json.loads(r.payload_json).get("branch_id"))
            newest[key] = max(newest.get(key, (r.created_at, r.prediction_id)), (r.created_at, r.prediction_id))
    rows = registry.latest_prediction_per_entity(spark, sf001).filter("entity_id IS NOT NULL").collect()
    assert {(r.prediction_type, r.entity_type, r.entity_id, r.branch_id): (r.created_at, r.prediction_id) for r in rows} == newest and len(rows) == len(newest)
    payload = {r.prediction_id: json.loads(r.payload_json) for r in t.predictions.filter("prediction_type = 'CREDIT_SCORE'").collect()}
    want = {k[2]: payload[v[1]].get("score") for k, v in newest.items() if k[0] == "CREDIT_SCORE" and payload[v[1]].get("risk_level") == "ELEVE"}
    assert {r.entity_id: r.score for r in registry.prediction_listing(spark, sf001, risk_level="ELEVE").collect()} == want and want
    entries = sorted(((r.created_at, r.audit_id) for r in t.audit_logs.filter("event_type = 'SALE_SYNCED'").collect()), reverse=True)
    page = registry.audit_log_listing(spark, sf001, "SALE_SYNCED", page=2).collect()
    assert [(r.created_at, r.audit_id) for r in page] == entries[50:100] and page[0].total_matches == len(entries) > 50


def test_retention_drops_partitions_and_rewrites_none(spark, sf001, root):
    t = Tables(spark, sf001)

    def expected(today):
        first = dt.date(today.year - 1, today.month, 1)
        return (sorted(r.prediction_id for r in t.predictions.collect() if r.created_at.date() >= today - dt.timedelta(days=90)),
                sorted(r.audit_id for r in t.audit_logs.collect() if r.created_at.date() >= first))

    written = []
    for today in (dt.date(2024, 11, 20), dt.date(2025, 1, 1), dt.date(2025, 1, 1)):
        report = registry.prediction_retention(spark, sf001, as_of=today, root=root)
        kept = tuple(sorted(r[0] for r in registry.retained(spark, sf001, name, root).select(key).collect())
                     for name, key in (("predictions", "prediction_id"), ("audit_logs", "audit_id")))
        assert kept == expected(today) and all(kept)
        assert report.filter("action = 'DROP'").count() > 0
        partitions = store.read_current(spark, root, store.of_source("retained", sf001), "partitions").collect()
        written.append({(r.table, r.partition_start): r.version for r in partitions})
    assert written[1] == written[2] and all(written[0].get(k, v) == v for k, v in written[1].items())
    assert written[0].keys() - written[1].keys()
