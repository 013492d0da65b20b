"""Ingestion of offline sales sent late by tills.

Steps, each usable alone and reused by the streaming version:

1. ``dedupe`` — the first delivery of an offline uuid wins; replays and uuids
   already stored as tickets are reported, not stored again;
2. ``normalise`` — schema checks, unknown customers, credit without customer,
   dropped products, priced lines and notes;
3. ``conflicts`` — stock available to each sale at its turn per (branch, product);
   stock is decremented even on conflict, so availability is a running sum;
4. ``ingest_report`` — one outcome row per delivery.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.common import ALLOWED_DISCOUNT_RATES, money
from comptoir.operators.running import numbered, running_sum
from comptoir.plans.sales import discount_of
from comptoir.session import held, warehouse_dir
from comptoir.sources import store
from comptoir.sources.tables import Tables

PROCESSING_ORDER = ["received_at", "attempt", "offline_uuid", "branch_id", "cashier_id", "customer_id",
                    "payment_type", "discount_rate", "created_at_local"]
NOTE_INVALID = "INVALID_PAYLOAD"
NOTE_UNKNOWN_CUSTOMER = "UNKNOWN_CUSTOMER"
NOTE_CREDIT_WITHOUT_CUSTOMER = "CREDIT_WITHOUT_CUSTOMER"
NOTE_PRODUCT_DROPPED = "PRODUCT_DROPPED"
NOTE_STOCK_CONFLICT = "STOCK_CONFLICT"

KEY = ["offline_uuid", "attempt", "received_at"]


def _order_cols():
    return [F.col(c).asc_nulls_first() for c in PROCESSING_ORDER] + [F.col("lines").asc_nulls_first()]


def dedupe(payloads: DataFrame, known_uuids: DataFrame) -> DataFrame:
    """status NEW for the first delivery of a uuid not yet stored, else DEJA_SYNCHRONISE."""
    known = known_uuids.select(F.col("offline_uuid").alias("k")).filter(F.col("k").isNotNull()).distinct() \
        .withColumn("is_known", F.lit(True))
    w = Window.partitionBy("offline_uuid").orderBy(*_order_cols())
    ranked = (payloads.withColumn("rank_in_uuid", F.row_number().over(w))
              .withColumn("first_received_at", F.min("received_at").over(Window.partitionBy("offline_uuid"))))
    j = ranked.join(known, ranked["offline_uuid"] == known["k"], "left")
    status = F.when(F.coalesce(F.col("is_known"), F.lit(False)) | (F.col("rank_in_uuid") > 1),
                    "DEJA_SYNCHRONISE").otherwise("NEW")
    return j.withColumn("status", status).drop("k", "is_known")


def offline_sync_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idempotence report: NEW for the first delivery of a new uuid, DEJA_SYNCHRONISE otherwise."""
    t = Tables(spark, data_dir)
    return dedupe(t.offline_syncs, t.tickets.select("offline_uuid")).select(
        "offline_uuid", "attempt", "received_at", "status", "first_received_at")


NORMALISED_COLUMNS = ["offline_uuid", "status", "customer_id", "payment_type", "discount_rate", "created_at",
                      "subtotal", "discount_amount", "total", "notes"]


def breaks_schema() -> Column:
    """Whether a payload has a rate, a payment type or lines that no till may send."""
    lines = F.coalesce(F.col("lines"), F.array())
    return (
        (F.col("discount_rate").isNotNull() & ~F.col("discount_rate").isin(*ALLOWED_DISCOUNT_RATES))
        | (F.col("payment_type").isNotNull() & ~F.col("payment_type").isin("CASH", "CREDIT"))
        | (F.size(lines) == 0) | F.exists(lines, lambda x: F.coalesce(x["quantity"] < 1, F.lit(True))))


def normalise(new_rows: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Validated, normalised and priced payloads (one row per NEW delivery), with their kept lines."""
    cust = customers.select(F.col("customer_id").alias("cid"), "customer_type")
    base = (new_rows.withColumn("invalid", breaks_schema())
            .join(cust, new_rows["customer_id"] == cust["cid"], "left")
            .withColumn("unknown_customer", F.col("customer_id").isNotNull() & F.col("cid").isNull())
            .withColumn("customer_id", F.col("cid"))
            .withColumn("rate", F.coalesce(F.col("discount_rate"), F.lit(0)))
            .withColumn("ptype0", F.coalesce(F.col("payment_type"), F.lit("CASH")))
            .withColumn("credit_no_customer", (F.col("ptype0") == "CREDIT") & F.col("customer_id").isNull())
            .withColumn("ptype", F.when(F.col("credit_no_customer"), "CASH").otherwise(F.col("ptype0")))
            .withColumn("created_at", F.coalesce(F.col("created_at_local"), F.col("received_at"))))
    prods = products.select("product_id", "is_active", "simple_price", "technician_price")
    lines = (base.filter(~F.col("invalid"))
             .select("offline_uuid", "branch_id", "customer_type", F.posexplode("lines").alias("pos", "line"))
             .select("offline_uuid", "branch_id", "customer_type", "pos", F.col("line.product_id").alias("product_id"),
                     F.col("line.quantity").alias("quantity"))
             .join(prods, "product_id", "left"))
    kept_flag = F.coalesce(F.col("is_active"), F.lit(False))
    unit = F.when(F.col("customer_type") == "TECHNICIEN", F.col("technician_price")).otherwise(F.col("simple_price"))
    lines = lines.withColumn("kept", kept_flag).withColumn("amount", F.col("quantity") * unit)
    per = lines.groupBy("offline_uuid").agg(
        F.count_if(F.col("kept")).alias("n_kept"),
        F.sum(F.when(F.col("kept"), F.col("amount"))).alias("sub"),
        F.count_if(~F.col("kept")).alias("n_dropped"))
    j = base.join(per, "offline_uuid", "left")
    error = F.col("invalid") | (F.coalesce(F.col("n_kept"), F.lit(0)) == 0)
    dropped_notes = F.array_repeat(F.lit(NOTE_PRODUCT_DROPPED), F.coalesce(F.col("n_dropped"), F.lit(0)).cast("int"))
    notes = F.when(F.col("invalid"), F.array(F.lit(NOTE_INVALID))).otherwise(F.concat(
        F.array_compact(F.array(F.when(F.col("unknown_customer"), F.lit(NOTE_UNKNOWN_CUSTOMER)),
                                F.when(F.col("credit_no_customer"), F.lit(NOTE_CREDIT_WITHOUT_CUSTOMER)))),
        dropped_notes))
    sub = money(F.coalesce(F.col("sub"), F.lit(0)))
    disc = money(discount_of(sub, F.col("rate")))
    out = j.select(
        "offline_uuid", "branch_id", "cashier_id", "received_at", "attempt",
        F.when(error, "ERREUR").otherwise("VALIDEE").alias("status"),
        "customer_id", F.col("ptype").alias("payment_type"), F.col("rate").cast("int").alias("discount_rate"),
        "created_at",
        F.when(~error, sub).alias("subtotal"), F.when(~error, disc).alias("discount_amount"),
        F.when(~error, money(sub - disc)).alias("total"), notes.alias("notes"))
    kept_lines = lines.filter(F.col("kept")).select(
        "offline_uuid", "branch_id", "pos", "product_id", "quantity", unit.alias("unit_price"),
        F.coalesce("customer_type", F.lit("SIMPLE")).alias("price_type"))
    return out, kept_lines


def offline_sync_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised NEW payloads: ERREUR or priced sale with notes."""
    t = Tables(spark, data_dir)
    new = dedupe(t.offline_syncs, t.tickets.select("offline_uuid")).filter(F.col("status") == "NEW").drop("status")
    out, _ = normalise(new, t.customers, t.products)
    return out.select(*NORMALISED_COLUMNS)


def conflicts(normalised: DataFrame, kept_lines: DataFrame, opening_stock: DataFrame) -> DataFrame:
    """Per stored sale: EN_CONFLIT when some product's available stock at its turn is below the need.

    ``opening_stock`` (branch_id, product_id, quantity) is the stock before the first sale.
    """
    sales = normalised.filter(F.col("status") != "ERREUR").select(
        "offline_uuid", "branch_id", "received_at", "attempt")
    need = kept_lines.groupBy("offline_uuid", "product_id").agg(F.sum("quantity").alias("needed"))
    rows = sales.join(need, "offline_uuid")
    # Stock consumed by earlier sales of the same branch and product: a running sum,
    # bucketed by day of arrival so one hot product is spread over many tasks.
    rows = running_sum(rows, ["branch_id", "product_id"], [F.col("received_at"), F.col("attempt"),
                                                           F.col("offline_uuid")],
                       "needed", bucket=F.to_date("received_at"), out="consumed_before", inclusive=False)
    opening = opening_stock.select("branch_id", "product_id", F.col("quantity").alias("opening"))
    rows = rows.join(opening, ["branch_id", "product_id"], "left").withColumn(
        "available", F.coalesce(F.col("opening"), F.lit(0)) - F.col("consumed_before"))
    per = rows.groupBy("offline_uuid", "branch_id").agg(
        F.bool_or(F.col("available") < F.col("needed")).alias("conflict"),
        F.min(F.col("available") - F.col("needed")).alias("min_available"))
    return per.select("offline_uuid", "branch_id",
                      F.when(F.col("conflict"), "EN_CONFLIT").otherwise("VALIDEE").alias("status"),
                      F.col("min_available").cast("bigint").alias("min_available"))


def _pipeline(t: Tables, known_uuids: DataFrame, opening_stock: DataFrame, payloads: DataFrame | None = None,
              keep: Callable[[DataFrame], DataFrame] = lambda df: df):
    """The steps in order; ``keep`` may hold on to each one's rows for a job that writes several tables."""
    payloads = t.offline_syncs if payloads is None else payloads
    deduped = keep(dedupe(payloads, known_uuids))
    new = deduped.filter(F.col("status") == "NEW").drop("status")
    norm, kept = map(keep, normalise(new, t.customers, t.products))
    confl = keep(conflicts(norm, kept, opening_stock))
    return deduped, norm, kept, confl


def offline_stock_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock conflicts of the new, valid offline sales against the stored stock."""
    t = Tables(spark, data_dir)
    _, _, _, confl = _pipeline(t, t.tickets.select("offline_uuid"), t.stock_levels)
    return confl


def ingest_report(deduped: DataFrame, norm: DataFrame, confl: DataFrame) -> DataFrame:
    """One outcome row per delivery: DEJA_SYNCHRONISE, ERREUR, VALIDEE or EN_CONFLIT."""
    n = norm.select("offline_uuid", F.col("status").alias("n_status"), "total", "notes")
    c = confl.select("offline_uuid", F.col("status").alias("c_status"))
    new = deduped.filter(F.col("status") == "NEW").select(*KEY, "branch_id").join(n, "offline_uuid", "left") \
        .join(c, "offline_uuid", "left")
    status = F.when(F.col("n_status") == "ERREUR", "ERREUR").otherwise(F.coalesce(F.col("c_status"), F.lit("VALIDEE")))
    new = new.select(*KEY, "branch_id", status.alias("status"),
                     F.when(status != "ERREUR", F.col("total")).alias("sale_total"),
                     F.when(status == "EN_CONFLIT", F.concat("notes", F.array(F.lit(NOTE_STOCK_CONFLICT))))
                     .otherwise(F.col("notes")).alias("notes"))
    dup = deduped.filter(F.col("status") == "DEJA_SYNCHRONISE").select(
        *KEY, "branch_id", F.lit("DEJA_SYNCHRONISE").alias("status"),
        F.lit(None).cast("decimal(22,2)").alias("sale_total"), F.array().cast("array<string>").alias("notes"))
    return new.unionByName(dup)


def offline_sync_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingests every offline payload once, in processing order, and reports its outcome.

    Appends the sales, their lines, stock exits and balance increases, and the payloads in error with their notes.
    What earlier runs over the same tables stored counts as stored, so a second run adds nothing.
    """
    t = Tables(spark, data_dir)
    root, name = warehouse_dir(spark, root), store.of_source("offline_ingest", data_dir)
    stored = lambda table, schema: _all_committed(spark, root, name, table, schema)
    sales, lines = stored("tickets", "offline_uuid string, sale_id bigint"), stored("ticket_lines", "line_id bigint")
    moves = stored("stock_movements", "movement_id bigint, branch_id bigint, product_id bigint, quantity int")
    known = t.tickets.select("offline_uuid").unionByName(sales.select("offline_uuid"))
    position = ["branch_id", "product_id"]
    opening = t.stock_levels.select(*position, "quantity").unionByName(moves.select(*position, "quantity")).groupBy(*position).agg(
        F.sum("quantity").alias("quantity"))
    deduped, norm, kept, confl = _pipeline(t, known, opening, keep=held)
    last = _last_ids(t.tickets.select("sale_id").union(sales.select("sale_id")), t.ticket_lines.select("line_id").union(lines),
                     t.stock_movements.select("movement_id").union(moves.select("movement_id")))
    rows = stored_offline_sales(norm, *map(held, _keyed_rows(norm, kept, confl, last)))
    rows["quarantine"] = held(rows["quarantine"].join(stored("quarantine", "offline_uuid string"), "offline_uuid", "left_anti"))
    if not (rows["tickets"].isEmpty() and rows["quarantine"].isEmpty()):
        store.publish(spark, root, name, rows)
    return ingest_report(deduped, norm, confl).select(*KEY, "status", "sale_total", "notes")


def sync_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of payloads per branch by sync outcome."""
    t = Tables(spark, data_dir)
    deduped, norm, _, confl = _pipeline(t, t.tickets.select("offline_uuid"), t.stock_levels)
    rep = ingest_report(deduped, norm, confl)
    s = F.col("status")
    return rep.groupBy("branch_id").agg(
        F.count_if(s == "VALIDEE").cast("bigint").alias("synced"),
        F.count_if(s == "EN_CONFLIT").cast("bigint").alias("conflict"),
        F.count_if(s == "DEJA_SYNCHRONISE").cast("bigint").alias("duplicate"),
        F.count_if(s == "ERREUR").cast("bigint").alias("error"),
        F.count(F.lit(1)).cast("bigint").alias("total"))


STORED_SALE = ("sale_id bigint, offline_uuid string, branch_id bigint, customer_id bigint, payment_type string, discount_rate int, "
               "status string, created_at timestamp, total decimal(22,2)")
STORED_LINE = ("sale_id bigint, line_id bigint, movement_id bigint, line_no int, product_id bigint, quantity int, "
               "unit_price_applied decimal(12,2), price_type string, line_total decimal(22,2)")


def _last_ids(sales: DataFrame, lines: DataFrame, movements: DataFrame) -> DataFrame:
    """One row: the highest sale, line and movement id given so far."""
    found = [df.agg(F.coalesce(F.max(key), F.lit(0)).alias("last_" + key))
             for df, key in ((sales, "sale_id"), (lines, "line_id"), (movements, "movement_id"))]
    return F.broadcast(found[0].crossJoin(found[1]).crossJoin(found[2]))


def _keyed_rows(norm: DataFrame, kept: DataFrame, confl: DataFrame, last: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sales to store and their lines, with ids that go on after those of ``last``, the same for the same input."""
    c = confl.select("offline_uuid", F.col("status").alias("final_status"))
    sales = numbered(norm.filter(F.col("status") != "ERREUR").join(c, "offline_uuid"), ["offline_uuid"], "n")
    sales = sales.crossJoin(last).select(
        (F.col("last_sale_id") + F.col("n")).alias("sale_id"), F.concat(F.lit("OFF-"), "offline_uuid").alias("reference"),
        "offline_uuid", "branch_id", "cashier_id", "customer_id", "payment_type", "discount_rate", "subtotal",
        "discount_amount", "total", F.col("final_status").alias("status"), F.lit("OFFLINE").alias("channel"),
        "created_at", F.col("received_at").alias("updated_at"))
    kept = kept.withColumn("line_no", F.row_number().over(Window.partitionBy("offline_uuid").orderBy("pos")))
    lines = numbered(kept, ["offline_uuid", "line_no"], "n").crossJoin(last).select(
        (F.col("last_line_id") + F.col("n")).alias("line_id"), (F.col("last_movement_id") + F.col("n")).alias("movement_id"),
        "offline_uuid", "line_no", "product_id", "quantity", money(F.col("unit_price"), 12).alias("unit_price_applied"),
        "price_type", money(F.col("unit_price") * F.col("quantity")).alias("line_total"))
    return sales, lines


def stored_offline_sales(norm: DataFrame, sales: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """Rows the ingest appends: tickets, ticket lines, SORTIE_VENTE movements and balance increases."""
    lines = lines.join(sales.select("offline_uuid", "sale_id", "branch_id", "created_at"), "offline_uuid")
    movements = lines.select("movement_id", "product_id", "branch_id", F.lit("SORTIE_VENTE").alias("movement_type"),
                             (-F.col("quantity")).cast("int").alias("quantity"), F.lit("SALE").alias("reference_type"),
                             F.col("sale_id").cast("string").alias("reference_id"), "created_at")
    balances = (sales.filter((F.col("payment_type") == "CREDIT") & F.col("customer_id").isNotNull())
                .groupBy("customer_id").agg(F.sum("total").alias("balance_increase")))
    quarantine = norm.filter(F.col("status") == "ERREUR").select("offline_uuid", "branch_id", "received_at", "notes")
    return {"tickets": sales, "ticket_lines": lines.drop("branch_id", "created_at", "offline_uuid"),
            "stock_movements": movements, "balance_increases": balances, "quarantine": quarantine}


def offline_sync_stored_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every sale line that the offline ingest has stored, with its ticket and its stock exit, after ingesting what is new."""
    offline_sync_ingest(spark, data_dir, root)
    root, name = warehouse_dir(spark, root), store.of_source("offline_ingest", data_dir)
    sales, lines = (_all_committed(spark, root, name, table, schema) for table, schema in (("tickets", STORED_SALE), ("ticket_lines", STORED_LINE)))
    return sales.join(lines, "sale_id").select(
        "offline_uuid", "line_no", "sale_id", "line_id", "movement_id", "branch_id", "customer_id", "payment_type",
        "discount_rate", "status", "created_at", F.col("total").alias("sale_total"), "product_id", "quantity",
        "unit_price_applied", "price_type", "line_total", (-F.col("quantity")).cast("int").alias("movement_quantity"))


def _all_committed(spark: SparkSession, root: str, dataset: str, name: str, schema: str) -> DataFrame:
    """Union of table ``name`` over every committed version of ``dataset`` (empty if none)."""
    if store.current_version(spark, root, dataset) is None:
        return spark.createDataFrame([], schema)
    versions = [r["version"] for r in store.commits(spark, root, dataset).select("version").distinct().collect()]
    paths = [os.path.join(root, dataset, f"v={v}", name) for v in versions]
    return spark.read.schema(schema).parquet(*paths)
