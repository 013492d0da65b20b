"""Features of the last 30 days' sales, carried from one run to the next.

The hourly scoring needs every sale of the window beside the means of its product and its cashier.  A run
reads only the tickets that reached the server since the run before, and their lines.  The sums behind the
means change by the sales that enter and those that leave, because they got too old or were changed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.common import PENDING_REFUND, SALE_OK, as_of_text, ts
from comptoir.plans.features import ANOMALY_WINDOW_DAYS, with_gaps, with_main_product
from comptoir.session import held, warehouse_dir
from comptoir.sources import store
from comptoir.sources.tables import Tables

SALE = "sale_id, branch_id, cashier_id, product_id, total, discount_rate, created_at".split(", ")


def _sums(sales: DataFrame, sign: int) -> DataFrame:
    """What ``sales`` add to the sums of their products and cashiers, or take off them."""
    of = lambda kind: F.struct(F.lit(kind).alias("of"), F.col(f"{kind}_id").alias("id"))
    return (sales.select("total", F.explode(F.array(of("product"), of("cashier"))).alias("group"))
            .filter("group.id IS NOT NULL").groupBy("group.of", "group.id")
            .agg((F.sum("total") * sign).cast("decimal(38,2)").alias("amount"), (F.count("total") * sign).alias("sales")))


def _last_run(spark: SparkSession, root: str, dataset: str) -> tuple[str | None, dict]:
    version = store.current_version(spark, root, dataset)
    if version is None:
        return None, {}
    return version, json.loads(store.commits(spark, root, dataset).filter(F.col("version") == version).first()["meta"])


def recent_transaction_features(spark: SparkSession, data_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """The rows of :func:`comptoir.plans.features.transaction_features`, from the last run's and the tickets new since.

    A ticket that changes must get a new ``updated_at``; one without any is read by every run.  Tickets are cancelled, not
    deleted.  A run for an earlier instant than the last one reads its whole window.
    """
    t, root = Tables(spark, data_dir), warehouse_dir(spark, warehouse)
    dataset, start = store.of_source("recent_sales", data_dir), ts(as_of) - F.expr(f"INTERVAL {ANOMALY_WINDOW_DAYS} DAYS")
    version, last = _last_run(spark, root, dataset)
    goes_on = version is not None and last["seen"] is not None and last["as_of"] <= as_of_text(as_of)
    news = F.col("updated_at").isNull() | (F.col("updated_at") >= F.lit(last["seen"]).cast("timestamp")) if goes_on else F.col("created_at") >= start
    changed = held(t.tickets.filter(news).select("sale_id", "branch_id", "cashier_id", "total", "discount_rate", "created_at", "status", "updated_at"))
    tickets, seen, first, final = changed.agg(F.count("*"), F.max("updated_at").cast("string"), F.min("sale_id"), F.max("sale_id")).first()

    heads = changed.filter((F.col("created_at") >= start) & F.col("status").isin(SALE_OK, PENDING_REFUND))
    lines = t.ticket_lines.filter(F.col("sale_id").between(first, final))          # lets the scan skip older lines
    entered = held(with_main_product(heads, lines).select(*SALE))
    sales, sums = entered, _sums(entered, 1)
    if goes_on:
        before = store.read_version(spark, root, dataset, version, "sales")
        marked = before.join(changed.select("sale_id").distinct().withColumn("changed", F.lit(True)), "sale_id", "left")
        stays = F.col("changed").isNull() & (F.col("created_at") >= start)
        sales = marked.filter(stays).select(*SALE).unionByName(entered)
        sums = (store.read_version(spark, root, dataset, version, "sums").unionByName(sums).unionByName(_sums(marked.filter(~stays), -1))
                .groupBy("of", "id").agg(F.sum("amount").cast("decimal(38,2)").alias("amount"), F.sum("sales").alias("sales")).filter("sales > 0"))
    now = {"as_of": as_of_text(as_of), "seen": max(filter(None, (seen, last.get("seen"))), default=None), "tickets_read": tickets}
    version = store.publish(spark, root, dataset, {"sales": sales, "sums": sums}, meta=json.dumps(now))

    sums = store.read_version(spark, root, dataset, version, "sums").withColumn("mean", F.col("amount").cast("double") / F.col("sales"))
    mean = lambda kind, name: sums.filter(F.col("of") == kind).select(F.col("id").alias(f"{kind}_id"), F.col("mean").alias(name))
    return with_gaps(store.read_version(spark, root, dataset, version, "sales"), mean("product", "pm"), mean("cashier", "cm"))
