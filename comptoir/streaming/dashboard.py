"""Live dashboard of every branch, renewed while tickets and their lines arrive.

Each micro-batch reduces its own rows to sums per branch and day and adds them to the totals that the one
before it left.  The totals keep the days of the current month; older days of a branch fall into one row.  So a
snapshot costs the same however long the history is, and a micro-batch that is repeated after a
failure starts again from the totals before it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.common import SALE_OK, money
from comptoir.plans.pipeline import insights
from comptoir.session import ensure_utc
from comptoir.sources.tables import Tables
from comptoir.streaming.jobs import SNAPSHOT_INTERVAL, _batch_dir, _read_batches, _scratch, _start, _state_on_disk, _stream

TOTALS = "branch_id bigint, day date, revenue decimal(22,2), sales bigint, cost decimal(22,2), latest timestamp"
FIGURES = ("branch_id bigint, now timestamp, ca_jour decimal(22,2), sales_count_jour bigint, panier_moyen_jour double, "
           "ca_mois decimal(22,2), sales_count_mois bigint, marge_pct_mois double")
INSIGHTS_EVERY = 3600        # seconds between two runs of the analytics that snapshots carry


def _amounts(t: Tables, tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """A row for each validated ticket, and one for the cost of each of their lines.

    Tickets and lines wait for each other in the state store, however late either comes; a line_id counts once.
    """
    tickets = tickets.filter(F.col("status") == SALE_OK).select("sale_id", "branch_id", "created_at", "total")
    known = F.col("product_id").isNotNull() & F.col("quantity").isNotNull()
    lines = lines.filter(known).select("line_id", "sale_id", "product_id", "quantity").dropDuplicates(["line_id"])
    cost = lines.join(t.products.select("product_id", "purchase_price"), "product_id").select(
        "sale_id", money(F.col("quantity") * F.col("purchase_price")).alias("cost"))
    none = F.lit(0).cast("decimal(22,2)")
    return tickets.select("branch_id", "created_at", money(F.col("total")).alias("revenue"), F.lit(1).alias("sales"), none.alias("cost")).unionByName(
        tickets.join(cost, "sale_id").select("branch_id", "created_at", none.alias("revenue"), F.lit(0).alias("sales"), "cost"))


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("branch_id", "day").agg(
        money(F.sum("revenue")).alias("revenue"), F.sum("sales").alias("sales"), money(F.sum("cost")).alias("cost"), F.max("latest").alias("latest"))


def figures(totals: DataFrame) -> DataFrame:
    """Day and month of the latest ticket, for each branch and (branch_id null) for all of them."""
    latest = F.broadcast(totals.agg(F.max("latest").alias("now")))       # one row
    day, month = F.col("day") == F.to_date("now"), F.col("day") >= F.trunc("now", "month")
    pick = lambda which, column, name: F.coalesce(F.sum(F.when(which, F.col(column))), F.lit(0)).alias(name)
    sums = totals.crossJoin(latest).rollup("branch_id").agg(
        F.max("now").alias("now"), pick(day, "revenue", "ca_jour"), pick(day, "sales", "sales_count_jour"),
        pick(month, "revenue", "ca_mois"), pick(month, "sales", "sales_count_mois"), pick(month, "cost", "cost"))
    share = lambda a, b: F.coalesce(F.round(F.try_divide(a, b), 2), F.lit(0)).cast("double")
    return sums.select(
        "branch_id", "now", money(F.col("ca_jour")).alias("ca_jour"), "sales_count_jour",
        share(money(F.col("ca_jour")), F.col("sales_count_jour").cast("decimal(12,0)")).alias("panier_moyen_jour"),
        money(F.col("ca_mois")).alias("ca_mois"), "sales_count_mois",
        share(((F.col("ca_mois") - F.col("cost")) * 100).cast("decimal(22,2)"), F.col("ca_mois").cast("decimal(16,2)")).alias("marge_pct_mois"))


def run_live_dashboard(spark: SparkSession, data_dir: str, out: str, checkpoint: str, available_now: bool = True,
                       interval: str = SNAPSHOT_INTERVAL, max_files: int | None = None):
    """Writes a snapshot every ``interval``: the figures of :func:`figures` with alerts, ABC classes and customer segments.

    The analytics are those at the time of the latest ticket; they are computed anew every hour.
    """
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    held: dict = {"until": 0.0, "row": None}

    def per_batch(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        fresh = df.select("branch_id", F.to_date("created_at").alias("day"), "revenue", "sales", "cost",
                          F.when(F.col("sales") == 1, F.col("created_at")).alias("latest"))
        before = _read_batches(session, out, "totals", TOTALS + ", batch_id long").filter(F.col("batch_id") == batch_id - 1).drop("batch_id")
        added = _added_up(fresh).persist()        # read twice below; the join behind it must run only once
        totals = added.unionByName(before)
        newest = totals.agg(F.trunc(F.max("latest"), "month").alias("month"))
        recent = totals.crossJoin(F.broadcast(newest)).withColumn("day", F.when(F.col("day") >= F.col("month"), F.col("day")))
        _added_up(recent).write.mode("overwrite").parquet(_batch_dir(out, "totals", batch_id))
        added.unpersist()
        now = figures(session.read.schema(TOTALS).parquet(_batch_dir(out, "totals", batch_id)))
        latest = now.agg(F.max("now").cast("string")).first()[0]
        if latest and time.monotonic() >= held["until"]:
            found = insights(spark, data_dir, as_of=latest)
            held.update(until=time.monotonic() + INSIGHTS_EVERY, row=(found.collect(), found.schema))     # one row
        if held["row"]:
            now = now.crossJoin(F.broadcast(session.createDataFrame(*held["row"])))
        now.write.mode("overwrite").parquet(_batch_dir(out, "snapshots", batch_id))

    rows = _amounts(t, *(_stream(spark, data_dir, name, max_files) for name in ("tickets", "ticket_lines")))
    with _state_on_disk(spark, count_rows=False):
        return _start(rows, per_batch, checkpoint, available_now, interval)


def read_live_dashboard(spark: SparkSession, out: str) -> DataFrame:
    """The newest snapshot's figures."""
    rows = _read_batches(spark, out, "snapshots", FIGURES + ", batch_id long")
    newest = rows.agg(F.max("batch_id")).first()[0]
    return rows.filter(F.col("batch_id") == newest).drop("batch_id")


def live_dashboard_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Revenue, sales, basket and margin of each branch, from all tickets and lines there are (single-shot run)."""
    out, checkpoint = _scratch(spark, "live_dashboard")
    run_live_dashboard(spark, data_dir, out, checkpoint, available_now=True, max_files=max_files).awaitTermination()
    return read_live_dashboard(spark, out)
