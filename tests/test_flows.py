"""Jobs that go on from what their last run stored: offline ingest, till catalogue, stock counts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comptoir.plans import catalog, offline, stock
from comptoir.sources import store


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="comptoir-flows-")


def test_offline_ingest_is_idempotent(spark, sf001, root):
    first = offline.offline_sync_ingest(spark, sf001, root).collect()
    stored = {r.offline_uuid: r for r in first if r.status in ("VALIDEE", "EN_CONFLIT")}
    errors = {r.offline_uuid for r in first if r.status == "ERREUR"}
    assert stored and errors
    for _ in range(2):
        name = store.of_source("offline_ingest", sf001)
        tables = {t: store.read_all(spark, name, t, root).collect() for t in ("tickets", "quarantine", "ticket_lines", "stock_movements", "balance_increases")}
        assert {r.offline_uuid for r in tables["quarantine"]} == errors and len(tables["quarantine"]) == len(errors)
        assert {r.offline_uuid: r.total for r in tables["tickets"]} == {u: r.sale_total for u, r in stored.items()}
        assert len(tables["tickets"]) == len(stored) and len(tables["ticket_lines"]) == len(tables["stock_movements"])
        owed = sum(r.total for r in tables["tickets"] if r.payment_type == "CREDIT" and r.customer_id is not None)
        assert sum(r.balance_increase for r in tables["balance_increases"]) == owed > 0
        again = {r.offline_uuid: r.status for r in offline.offline_sync_ingest(spark, sf001, root).collect() if r.attempt == 0}
        assert all(again.get(u, "DEJA_SYNCHRONISE") == "DEJA_SYNCHRONISE" for u in stored)


def test_till_catalogue_resumes_and_deletes(spark, tmp_path, root):
    """Between two pulls one product changes, one goes, and one comes with an old date."""
    def products(rows):
        df = spark.createDataFrame(rows, "product_id long, name string, simple_price int, at string")
        return df.selectExpr("product_id", "name", "cast(simple_price as decimal(12,2)) simple_price", "cast(1 as decimal(12,2)) technician_price",
                             "true is_active", "timestamp(at) updated_at")

    spark.createDataFrame([(1, 2, 7)], "product_id long, branch_id long, quantity int").write.parquet(str(tmp_path / "a/stock_levels.parquet"))
    folder, table = str(tmp_path / "a"), str(tmp_path / "a/products.parquet")
    pull = lambda **given: {r.product_id: (r.simple_price, r.stock, r.changed) for r in catalog.incremental_catalog_sync(spark, folder, branch_id=2, root=root, **given).collect()}
    changes = lambda: {(r.product_id, r.removed) for r in store.read_current(spark, root, store.of_source("till_catalog_branch_2", folder), "changes").collect()}
    products([(1, "a", 5, "2024-01-01"), (2, "b", 5, "2024-01-02"), (3, "c", 5, "2024-01-02")]).write.parquet(table)
    assert pull() == {1: (5, 7, True), 2: (5, 0, True), 3: (5, 0, True)}
    assert pull() == {1: (5, 7, False), 2: (5, 0, False), 3: (5, 0, False)} and not changes()
    products([(1, "a", 6, "2024-01-03"), (3, "c", 5, "2024-01-02"), (4, "d", 5, "2023-01-01")]).write.mode("overwrite").parquet(table)
    assert pull() == {1: (6, 7, True), 3: (5, 0, False), 4: (5, 0, False)}
    assert changes() == {(1, False), (4, False), (2, True)}
    assert not any(changed for _, _, changed in pull().values())
    assert all(changed for _, _, changed in pull(since="soon").values())
    assert [k for k, v in pull(since="2024-01-02").items() if v[2]] == [1]


def test_counts_open_once_where_none_is_running(spark, sf001, root):
    rows = stock.stock_count_opening(spark, sf001, root=root).collect()
    assert sorted(rows) == sorted(stock.stock_count_opening(spark, sf001, root=root).collect())
    lines = spark.read.parquet(os.path.join(sf001, "stock_count_lines.parquet"))
    levels = spark.read.parquet(os.path.join(sf001, "stock_levels.parquet")).collect()
    active = {r.product_id for r in spark.read.parquet(os.path.join(sf001, "products.parquet")).filter("is_active").collect()}
    running = {r.branch_id for r in lines.filter("status = 'EN_COURS'").collect()}
    want = {(r.branch_id, r.product_id, r.quantity) for r in levels if r.branch_id not in running and r.product_id in active}
    assert {(r.branch_id, r.product_id, r.theoretical_quantity) for r in rows} == want and len(rows) == len(want) > 0
    assert len({(r.branch_id, r.stock_count_id) for r in rows}) == len({r.stock_count_id for r in rows}) == len({r.branch_id for r in rows})
    assert len({r.count_line_id for r in rows}) == len(rows)
    assert min(r.count_line_id for r in rows) > lines.agg(F.max("count_line_id")).first()[0]
    assert min(r.stock_count_id for r in rows) > lines.agg(F.max("stock_count_id")).first()[0]
    stored = store.read_all(spark, store.of_source("stock_count_lines", sf001), root=root)
    assert stored.count() == len(rows) and stored.filter("status <> 'EN_COURS'").count() == 0
    refused = {r.branch_id for r in store.read_current(spark, root, "stock_counts_refused", "rows").collect()}
    assert refused == running
    one = stock.stock_count_opening(spark, sf001, branch_id=rows[0].branch_id, root=root).collect()
    assert sorted(one) == sorted(r for r in rows if r.branch_id == rows[0].branch_id)
