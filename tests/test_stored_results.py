"""Jobs that store their result: what two runs leave in the warehouse is what one run returns."""

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comptoir.plans import credit, exports, features, sales, stock
from comptoir.sources import store


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="comptoir-stored-")


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job, name", [(exports.sales_export, "sales"), (exports.stock_valuation_export, "stock_valuation"),
                                       (credit.pending_credit_export, "pending_credit")])
def test_each_export_is_a_folder_of_its_own(spark, sf001, root, job, name):
    for run in (1, 2):
        rows = job(spark, sf001, root=root)
        folders = glob.glob(os.path.join(root, "exports", name, "*"))
        assert len(folders) == run
    for folder in folders:
        written = spark.read.option("header", True).csv(folder)
        assert written.columns == rows.columns and written.count() == rows.count() > 0


def test_snapshot_replaces_the_one_before(spark, sf001, root):
    stock.stock_ledger_snapshot(spark, sf001, as_of="2024-06-30", root=root)
    latest = stock.stock_ledger_snapshot(spark, sf001, root=root)
    assert _rows(store.read_current(spark, root, "stock_snapshot", "rows")) == _rows(latest)


def test_rejected_sales_are_stored_with_their_errors(spark, sf001, root):
    found = sales.sale_validation_errors(spark, sf001, root=root)
    stored = store.read_current(spark, root, "rejected_sales", "rows")
    assert _rows(stored) == _rows(found.filter(~F.col("valid")))


def test_missing_reception_movements_are_added_once(spark, sf001, root):
    for _ in range(2):
        entries = stock.reception_stock_entries(spark, sf001, root=root)
    missing = {r[0] for r in entries.filter(~F.col("recorded")).select("reception_line_id").collect()}
    stored = store.read_all(spark, "reception_movements", root=root)
    added = [] if stored is None else [r[0] for r in stored.select("reception_line_id").collect()]
    assert len(added) == len(set(added)) and set(added) == missing


def test_catalogue_takes_the_last_purchase_prices(spark, sf001, root):
    last = {r["product_id"]: r["last_price"] for r in stock.last_purchase_price(spark, sf001, root=root).collect()}
    stored = {r["product_id"]: r["purchase_price"] for r in store.read_current(spark, root, "products_with_last_prices", "rows").collect()}
    assert last and all(stored[p] == price for p, price in last.items() if p in stored)


def test_refunds_lower_the_stored_balances(spark, sf001, root):
    sales.refund_effects(spark, sf001, root=root)
    stored = store.read_current(spark, root, "balances_after_refunds", "rows")
    assert _rows(stored) == _rows(sales.refund_balance_updates(spark, sf001))


def test_stored_features_serve_their_own_instant_and_tables(spark, sf001, root, monkeypatch):
    computed = {name: _rows(features.FEATURE_TABLES[name](spark, sf001, as_of="2024-11-30")) for name in features.FEATURE_TABLES}
    features.etl_daily_feature_store(spark, sf001, as_of="2024-11-30", warehouse=root)
    later = features.customer_rfm_features(spark, sf001).count()
    for name in features.FEATURE_TABLES:
        monkeypatch.setitem(features.FEATURE_TABLES, name, lambda *_, **__: "computed")
        assert _rows(features.features_at(spark, sf001, name, "2024-11-30", root)) == computed[name]
    assert later and features.features_at(spark, sf001, "fs_customer_rfm", "2024-12-01", root) == "computed"
    monkeypatch.setattr(features, "_made_from", lambda *_: "other tables")
    assert features.features_at(spark, sf001, "fs_customer_rfm", "2024-11-30", root) == "computed"


def test_feature_table_is_the_one_stored_last(spark, sf001, root):
    assert features.read_feature_table(spark, "fs_customer_rfm", root) is None
    features.etl_daily_feature_store(spark, sf001, as_of="2024-11-30", warehouse=root)
    nightly = _rows(features.read_feature_table(spark, "fs_customer_rfm", root))
    alone = _rows(features.fs_customer_rfm(spark, sf001, warehouse=root))
    assert nightly != alone == _rows(features.read_feature_table(spark, "fs_customer_rfm", root))
