"""Stock ledger and stock flows: snapshot and reconciliation of the signed
movement ledger, negative-stock detection, low-stock lists, movement history,
supplier receptions, inter-branch transfers and inventory counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.common import clamp, parse_timestamp_or_null, ts
from comptoir.operators.facts import distinct_movements
from comptoir.operators.running import numbered, running_sum
from comptoir.sources import store
from comptoir.session import held
from comptoir.sources.tables import Tables

COUNT_VARIANCE_THRESHOLD_PCT = 5.0   # count variance above which a comment is required


def _blank(c: F.Column) -> F.Column:
    return c.isNull() | (F.trim(c) == "")


# ----------------------------------------------------------------------------- ledger

def stock_ledger_snapshot(spark: SparkSession, data_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Stock of every (product, branch) at ``as_of`` as the signed sum of the movement ledger, stored as ``stock_snapshot``."""
    t = Tables(spark, data_dir)
    mv = (distinct_movements(t, ["movement_id", "product_id", "branch_id", "quantity"], F.col("created_at") < ts(as_of))
          .groupBy("product_id", "branch_id")
          .agg(F.sum("quantity").alias("q"), F.count(F.lit(1)).alias("n")))
    # The snapshot is defined on the full catalogue × branch grid; the branch list is
    # the small side (one row per shop).
    grid = t.products.select("product_id").crossJoin(F.broadcast(t.branches.select("branch_id")))
    out = grid.join(mv, ["product_id", "branch_id"], "left").select(
        "product_id", "branch_id", F.coalesce(F.col("q"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("movement_count"))
    return store.replace(spark, "stock_snapshot", out, root)


def stock_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions where the stored stock differs from the signed sum of the ledger."""
    t = Tables(spark, data_dir)
    ledger = (distinct_movements(t, ["movement_id", "product_id", "branch_id", "quantity"])
              .groupBy("product_id", "branch_id").agg(F.sum("quantity").alias("ledger")))
    stored = t.stock_levels.groupBy("product_id", "branch_id").agg(F.sum("quantity").alias("stored"))
    j = stored.withColumn("in_s", F.lit(True)).join(ledger.withColumn("in_l", F.lit(True)),
                                                    ["product_id", "branch_id"], "full_outer")
    s = F.coalesce(F.col("stored"), F.lit(0)).cast("bigint")
    led = F.coalesce(F.col("ledger"), F.lit(0)).cast("bigint")
    return j.filter(s != led).select(
        "product_id", "branch_id", s.alias("stored"), led.alias("ledger"), (s - led).alias("difference"),
        F.coalesce(F.col("in_s"), F.lit(False)).alias("in_stock_table"),
        F.coalesce(F.col("in_l"), F.lit(False)).alias("in_ledger"))


def running_stock(movements: DataFrame, opening: int = 0) -> DataFrame:
    """Adds ``before`` / ``after`` running stock per (product, branch) in (created_at, movement_id) order.

    Computed as a two-level running sum bucketed by month, so a best-selling
    product at a busy branch is spread over one task per month.
    """
    out = running_sum(movements, ["product_id", "branch_id"], [F.col("created_at"), F.col("movement_id")],
                      "quantity", bucket=F.date_trunc("month", "created_at"), out="_run")
    return (out.withColumn("after", (F.lit(int(opening)) + F.col("_run")).cast("bigint"))
            .withColumn("before", (F.col("after") - F.col("quantity")).cast("bigint")).drop("_run"))


def negative_stock_detection(spark: SparkSession, data_dir: str, opening: int = 0) -> DataFrame:
    """Movements that take a position's running stock below zero."""
    t = Tables(spark, data_dir)
    mv = distinct_movements(t, ["movement_id", "product_id", "branch_id", "created_at", "movement_type",
                                "quantity"])
    return running_stock(mv, opening).filter(F.col("after") < 0).select(
        "movement_id", "product_id", "branch_id", "created_at", "movement_type", "quantity", "before", "after")


def stock_out_losses(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """What empty shelves cost: days without stock of each product and branch, and the sales likely missed in them.

    Time counts from the position's first movement to ``as_of``.  A position is empty while its running stock is 0 or
    less.  While empty it would have sold as much a day as it does while it has stock, at today's simple price.  Empty
    time is the sum of the times at which it was filled up less those at which it ran out, so it needs no pairing of
    events.  Positions that were never without stock are left out.
    """
    t, end = Tables(spark, data_dir), F.unix_micros(ts(as_of))
    mv = distinct_movements(t, ["movement_id", "product_id", "branch_id", "created_at", "movement_type", "quantity"], F.col("created_at") < ts(as_of))
    at, had, has = F.unix_micros("created_at").cast("decimal(38,0)"), F.col("before") > 0, F.col("after") > 0
    per = running_stock(mv).groupBy("product_id", "branch_id").agg(
        F.min("created_at").alias("since"), F.sum("quantity").alias("stock"),
        F.sum(F.when(has & ~had, at).when(had & ~has, -at).otherwise(0)).alias("changes"),
        F.sum(F.when(F.col("movement_type") == "SORTIE_VENTE", -F.col("quantity")).otherwise(0)).alias("sold"))
    first, day = F.unix_micros("since"), 86_400_000_000.0
    empty = F.col("changes") - first + F.when(F.col("stock") > 0, F.lit(0)).otherwise(end)      # every position begins without stock
    rates = per.select("product_id", "branch_id", (empty.cast("double") / day).alias("days_empty"), "sold",
                       ((end - first - empty).cast("double") / day).alias("days_stocked")).filter("days_empty > 0")
    daily = F.coalesce(F.try_divide(F.col("sold").cast("double"), F.col("days_stocked")), F.lit(0.0))
    prices = t.products.select("product_id", "name", "simple_price")
    lost = rates.withColumn("daily_sales", daily).withColumn("missed_quantity", F.col("daily_sales") * F.col("days_empty"))
    return lost.join(prices, "product_id", "left").select(
        "product_id", "branch_id", "name", "days_empty", "days_stocked", "daily_sales", "missed_quantity",
        (F.col("missed_quantity") * F.col("simple_price").cast("double")).alias("missed_revenue"))


def low_stock_items(spark: SparkSession, data_dir: str, branch_id=None, updated_since=None) -> DataFrame:
    """Positions strictly below the product's minimum threshold."""
    t = Tables(spark, data_dir)
    stock = t.stock_levels
    if branch_id is not None:
        stock = stock.filter(F.col("branch_id") == int(branch_id))
    since = parse_timestamp_or_null(updated_since)
    stock = stock.filter(since.isNull() | (F.col("updated_at") > since))
    prod = t.products.select("product_id", "name", "sku", "min_stock_threshold")
    br = t.branches.select("branch_id", F.col("name").alias("branch_name"))
    return (stock.join(prod, "product_id").filter(F.col("quantity") < F.col("min_stock_threshold"))
            .join(br, "branch_id", "left")
            .select("product_id", "branch_id", "name", "sku", "branch_name", "quantity", "min_stock_threshold",
                    (F.col("min_stock_threshold") - F.col("quantity")).cast("int").alias("missing")))


def movement_history(spark: SparkSession, data_dir: str, branch_id=None, product_id=None, movement_type=None,
                     page: int = 1, per_page: int = 50) -> DataFrame:
    """One page of a position's movements, newest first, with the total number of matches."""
    t = Tables(spark, data_dir)
    per_page = clamp(per_page, 1, 200)
    page = max(1, int(page))
    where = F.lit(True)
    for col, value in (("branch_id", branch_id), ("product_id", product_id), ("movement_type", movement_type)):
        if value is not None:
            where = where & (F.col(col) == value)
    mv = distinct_movements(t, ["movement_id", "product_id", "branch_id", "movement_type", "quantity",
                                "reference_type", "reference_id", "created_at"], where)
    order = [F.desc("created_at"), F.desc("movement_id")]
    head = mv.orderBy(*order).limit(page * per_page)   # at most page × per_page rows
    ranked = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    total = mv.agg(F.count(F.lit(1)).alias("total_matches"))
    return ranked.filter(F.col("position") > (page - 1) * per_page).crossJoin(F.broadcast(total)).select(
        "position", "movement_id", "product_id", "branch_id", "movement_type", "quantity", "reference_type",
        "reference_id", "created_at", "total_matches").orderBy("position")


# ----------------------------------------------------------------------------- receptions

def reception_stock_entries(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Validated reception lines as stock entries, with depot check and ledger match.

    Those that the ledger lacks are added to the stored ``reception_movements``, each line once.
    """
    entries = held(_reception_entries(spark, data_dir))
    movements = _entry_movements(entries.filter(~F.col("recorded")), "reception_line_id")
    store.append_new(spark, "reception_movements", movements, "reception_line_id", root)
    return entries


def _reception_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lines = t.reception_lines.filter(F.col("status") == "VALIDEE")
    depots = t.branches.select("branch_id", F.col("is_depot").alias("depot"))
    recorded = (t.stock_movements.filter(F.col("movement_type") == "ENTREE_RECEPTION")
                .select(F.col("reference_id").alias("ref"), "product_id", "branch_id", "quantity").distinct()
                .withColumn("found", F.lit(True)))
    return (lines.join(depots, "branch_id", "left")
            .join(recorded, (F.col("reception_id").cast("string") == F.col("ref"))
                  & (lines["product_id"] == recorded["product_id"])
                  & (lines["branch_id"] == recorded["branch_id"])
                  & (lines["quantity"] == recorded["quantity"]), "left")
            .select("reception_line_id", "reception_id", lines["product_id"], lines["branch_id"],
                    lines["quantity"], "received_at",
                    F.coalesce(F.col("depot"), F.lit(False)).alias("depot_ok"),
                    F.coalesce(F.col("found"), F.lit(False)).alias("recorded")))


def pending_reception_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """ENTREE_RECEPTION movements still to append for validated lines not yet in the ledger."""
    return _entry_movements(_reception_entries(spark, data_dir).filter(~F.col("recorded")))


def _entry_movements(entries: DataFrame, *key: str) -> DataFrame:
    return entries.select(*key, "product_id", "branch_id", F.lit("ENTREE_RECEPTION").alias("movement_type"),
                          "quantity", F.lit("RECEPTION").alias("reference_type"),
                          F.col("reception_id").cast("string").alias("reference_id"),
                          F.col("received_at").alias("created_at"))


def last_purchase_price(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Latest purchase price per product from validated receptions, against the catalogue price.

    The catalogue with these prices is stored as ``products_with_last_prices``.
    """
    t = Tables(spark, data_dir)
    lines = t.reception_lines.filter((F.col("status") == "VALIDEE") & F.col("received_at").isNotNull())
    latest = lines.groupBy("product_id").agg(
        F.max_by(F.struct("unit_purchase_price", "received_at"),
                 F.struct("received_at", "reception_line_id")).alias("l"))
    prices = held(latest.join(t.products.select("product_id", "purchase_price"), "product_id", "left").select(
        "product_id", F.col("l.unit_purchase_price").alias("last_price"),
        F.col("l.received_at").alias("last_received_at"), F.col("purchase_price").alias("catalogue_price"),
        (F.col("l.unit_purchase_price") != F.col("purchase_price")).alias("changed")))
    catalogue = t.products.join(prices.select("product_id", "last_price"), "product_id", "left")
    store.replace(spark, "products_with_last_prices", catalogue.withColumn(
        "purchase_price", F.coalesce("last_price", "purchase_price")).drop("last_price"), root)
    return prices


# ----------------------------------------------------------------------------- transfers

def _transfer_violations() -> F.Column:
    same = F.when(F.col("source_branch_id") == F.col("destination_branch_id"), F.lit("SAME_BRANCH"))
    missing = F.when((F.col("status") == "RECU") & F.col("quantity_received").isNull(), F.lit("MISSING_RECEIVED"))
    variance = F.when((F.col("quantity_received") != F.col("quantity_sent")) & _blank(F.col("variance_comment")),
                      F.lit("VARIANCE_WITHOUT_COMMENT"))
    return F.array_compact(F.array(same, missing, variance))


def transfer_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit at the source when sent, entry at the destination when received, with rule violations."""
    t = Tables(spark, data_dir)
    lines = t.transfer_lines.withColumn("violations", _transfer_violations())
    out_rows = lines.filter(F.col("status").isin("EN_TRANSIT", "RECU")).select(
        "transfer_line_id", F.lit("SORTIE_TRANSFERT").alias("movement_type"), "product_id",
        F.col("source_branch_id").alias("branch_id"), (-F.col("quantity_sent")).cast("int").alias("quantity"),
        F.col("sent_at").alias("at"), "violations")
    in_rows = lines.filter((F.col("status") == "RECU") & F.col("quantity_received").isNotNull()).select(
        "transfer_line_id", F.lit("ENTREE_TRANSFERT").alias("movement_type"), "product_id",
        F.col("destination_branch_id").alias("branch_id"), F.col("quantity_received").cast("int").alias("quantity"),
        F.col("received_at").alias("at"), "violations")
    return out_rows.unionByName(in_rows)


def in_transit_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities in transit, lost from received transfers, and shrinkage per (product, destination)."""
    t = Tables(spark, data_dir)
    l = t.transfer_lines
    en_transit = F.col("status") == "EN_TRANSIT"
    recu = F.col("status") == "RECU"
    lost = recu & F.col("quantity_received").isNull()
    agg = l.groupBy("product_id", "destination_branch_id").agg(
        F.sum(F.when(en_transit, F.col("quantity_sent")).otherwise(0)).alias("in_transit"),
        F.sum(F.when(lost, F.col("quantity_sent")).otherwise(0)).alias("lost"),
        F.sum(F.when(recu & F.col("quantity_received").isNotNull(),
                     F.col("quantity_sent") - F.col("quantity_received")).otherwise(0)).alias("shrinkage"),
        F.count_if(en_transit | lost).alias("n"))
    return agg.filter(F.col("n") > 0).select(
        "product_id", "destination_branch_id", F.col("in_transit").cast("bigint").alias("in_transit"),
        F.col("lost").cast("bigint").alias("lost"), F.col("shrinkage").cast("bigint").alias("shrinkage"))


def transfers_for_branch(spark: SparkSession, data_dir: str, branch_id=None, status=None) -> DataFrame:
    """Transfers touching a branch as source or destination, with totals; all transfers without a branch."""
    t = Tables(spark, data_dir)
    b = F.lit(branch_id).cast("bigint")
    l = t.transfer_lines
    if branch_id is not None:
        l = l.filter((F.col("source_branch_id") == b) | (F.col("destination_branch_id") == b))
    if status is not None:
        l = l.filter(F.col("status") == status)
    agg = l.groupBy("transfer_id").agg(
        F.first("source_branch_id").alias("source_branch_id"),
        F.first("destination_branch_id").alias("destination_branch_id"), F.first("status").alias("status"),
        F.count(F.lit(1)).alias("nb_lines"), F.sum("quantity_sent").alias("quantity_sent"),
        F.sum("quantity_received").alias("quantity_received"), F.max("sent_at").alias("sent_at"))
    src, dst = F.col("source_branch_id") == b, F.col("destination_branch_id") == b
    direction = F.when(src & dst, "BOTH").when(src, "OUT").when(dst, "IN")
    return agg.select("transfer_id", "source_branch_id", "destination_branch_id", "status",
                      direction.alias("direction"), F.col("nb_lines").cast("bigint").alias("nb_lines"),
                      F.col("quantity_sent").cast("bigint").alias("quantity_sent"),
                      F.col("quantity_received").cast("bigint").alias("quantity_received"), "sent_at"
                      ).orderBy(F.desc_nulls_last("sent_at"), "transfer_id")


# ----------------------------------------------------------------------------- inventory counts

def stock_count_variance(spark: SparkSession, data_dir: str,
                         threshold_pct: float = COUNT_VARIANCE_THRESHOLD_PCT) -> DataFrame:
    """Count lines with variance, variance percentage and whether a justification is required / missing."""
    t = Tables(spark, data_dir)
    l = t.stock_count_lines
    variance = F.col("counted_quantity") - F.col("theoretical_quantity")
    base = F.when(F.col("theoretical_quantity") == 0, F.lit(1)).otherwise(F.col("theoretical_quantity"))
    pct = F.round(F.abs(variance).cast("decimal(20,0)") * 100 / base.cast("decimal(20,0)"), 2).cast("double")
    df = l.select("count_line_id", "stock_count_id", "product_id", "comment",
                  variance.cast("int").alias("variance"), pct.alias("variance_pct"))
    required = F.coalesce(F.col("variance_pct") > threshold_pct, F.lit(False))
    return df.select("count_line_id", "stock_count_id", "product_id", "variance", "variance_pct",
                     required.alias("comment_required"), (required & _blank(F.col("comment"))).alias("comment_missing"))


def stock_count_opening(spark: SparkSession, data_dir: str, branch_id=None, root: str | None = None) -> DataFrame:
    """Opens a count in every branch that has none in progress: its stocked, active products and the stock each should have.

    The lines are added to the stored ``stock_count_lines`` as EN_COURS, once; ``stock_counts_refused`` lists the
    branches whose count still runs.
    """
    t = Tables(spark, data_dir)
    branches = t.branches.select("branch_id") if branch_id is None else t.branches.select("branch_id").filter(F.col("branch_id") == int(branch_id))
    running = t.stock_count_lines.filter(F.col("status") == "EN_COURS").select("branch_id", "stock_count_id").distinct()
    store.replace(spark, "stock_counts_refused", branches.join(running, "branch_id"), root)
    last = t.stock_count_lines.agg(*(F.coalesce(F.max(c), F.lit(0)).alias("last_" + c) for c in ("stock_count_id", "count_line_id")))
    # Each branch's place among all of them, so its session has the same id whichever branches are asked for.
    place = t.branches.select("branch_id", F.row_number().over(Window.orderBy("branch_id")).alias("place"))
    free = branches.join(running, "branch_id", "left_anti").join(place, "branch_id").crossJoin(F.broadcast(last))
    active = t.products.filter("is_active").select("product_id")
    shelf = t.stock_levels.select("branch_id", "product_id", "quantity").dropDuplicates(["branch_id", "product_id"]).join(active, "product_id", "left_semi")
    rows = numbered(shelf, ["branch_id", "product_id"], "n").join(F.broadcast(free), "branch_id").select(     # a row for each branch
        (F.col("last_count_line_id") + F.col("n")).alias("count_line_id"), (F.col("last_stock_count_id") + F.col("place")).alias("stock_count_id"),
        "branch_id", "product_id", F.col("quantity").cast("int").alias("theoretical_quantity"))
    rows = held(rows)
    store.append_new(spark, store.of_source("stock_count_lines", data_dir), rows.withColumn("status", F.lit("EN_COURS")), "count_line_id", root)
    return rows


def stock_count_adjustments(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Adjustments of validated counts: counted minus current stock, and session completeness.

    :func:`stock_count_movements` adds their movements to the ledger and sets the stock.
    """
    stock_count_movements(spark, data_dir, root)
    t = Tables(spark, data_dir)
    l = t.stock_count_lines.filter(F.col("status") == "VALIDE")
    complete = l.groupBy("stock_count_id").agg(
        (F.count_if(F.col("counted_quantity").isNull()) == 0).alias("complete"))
    stock = t.stock_levels.select("product_id", "branch_id", F.col("quantity").alias("current"))
    j = (l.filter(F.col("counted_quantity").isNotNull()).join(complete, "stock_count_id")
         .join(stock, ["product_id", "branch_id"], "left"))
    cur = F.coalesce(F.col("current"), F.lit(0))
    delta = F.col("counted_quantity") - cur
    return j.select("count_line_id", "stock_count_id", "branch_id", "product_id", cur.cast("int").alias("current"),
                    delta.cast("int").alias("delta"), (delta != 0).alias("adjust"), "complete")


def stock_count_sessions(spark: SparkSession, data_dir: str, branch_id=None, status=None) -> DataFrame:
    """Inventory sessions with line counts and lines showing a variance."""
    t = Tables(spark, data_dir)
    l = t.stock_count_lines
    if branch_id is not None:
        l = l.filter(F.col("branch_id") == int(branch_id))
    if status is not None:
        l = l.filter(F.col("status") == status)
    counted = F.col("counted_quantity").isNotNull()
    agg = l.groupBy("stock_count_id").agg(
        F.first("branch_id").alias("branch_id"), F.first("status").alias("status"),
        F.min("created_at").alias("created_at"), F.max("validated_at").alias("validated_at"),
        F.count(F.lit(1)).alias("nb_lines"), F.count_if(counted).alias("nb_counted"),
        F.count_if(counted & (F.col("counted_quantity") != F.col("theoretical_quantity"))).alias("nb_variance"))
    return agg.select("stock_count_id", "branch_id", "status", "created_at", "validated_at",
                      F.col("nb_lines").cast("bigint").alias("nb_lines"),
                      F.col("nb_counted").cast("bigint").alias("nb_counted"),
                      F.col("nb_variance").cast("bigint").alias("nb_variance")
                      ).orderBy(F.desc("created_at"), "stock_count_id")


def stock_count_movements(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The ledger movements that bring each counted position from its stock to the counted quantity, in order.

    New ones are added to the stored ``stock_count_movements``; ``stock_after_counts`` is the whole stock they leave.
    """
    t = Tables(spark, data_dir)
    position = ["product_id", "branch_id"]
    counts = t.stock_count_lines.filter((F.col("status") == "VALIDE") & F.col("counted_quantity").isNotNull())
    stock = t.stock_levels.select(*position, F.col("quantity").alias("opening"))
    order = Window.partitionBy(*position).orderBy(F.asc_nulls_first("validated_at"), "count_line_id")
    before = F.coalesce(F.lag("counted_quantity").over(order), "opening", F.lit(0))
    moves = (counts.join(stock, position, "left").withColumn("stock_before", before)
             .filter(F.col("counted_quantity") != F.col("stock_before"))
             .withColumn("latest", F.lead("count_line_id").over(order).isNull()))
    # Ids go on after the ledger's last one, at the distance of the count lines' own ids.
    last = t.stock_movements.agg(F.coalesce(F.max("movement_id"), F.lit(0)).alias("last"))
    first = t.stock_count_lines.agg(F.min("count_line_id").alias("first"))
    rows = moves.crossJoin(F.broadcast(last)).crossJoin(F.broadcast(first)).select(      # one-row frames
        "count_line_id", (F.col("last") + 1 + F.col("count_line_id") - F.col("first")).alias("movement_id"),
        "stock_count_id", *position, (F.col("counted_quantity") - F.col("stock_before")).cast("int").alias("quantity"),
        F.col("stock_before").cast("int").alias("stock_before"), F.col("counted_quantity").cast("int").alias("stock_after"),
        F.col("validated_at").alias("created_at"), "latest")
    rows = held(rows)
    store.append_new(spark, "stock_count_movements", rows.select(
        "movement_id", *position, F.lit("AJUSTEMENT_INVENTAIRE").alias("movement_type"), "quantity",
        F.lit("STOCK_COUNT").alias("reference_type"), F.col("stock_count_id").cast("string").alias("reference_id"),
        "created_at"), "movement_id", root)
    left = rows.filter("latest").select(*position, "stock_after")
    store.replace(spark, "stock_after_counts", t.stock_levels.join(left, position, "full_outer").select(
        *position, F.coalesce("stock_after", "quantity").alias("quantity")), root)
    return rows


def receptions_listing(spark: SparkSession, data_dir: str, branch_id=None, supplier_id=None, status=None) -> DataFrame:
    """Supplier receptions (one row each) filtered by branch, supplier and status, newest first,
    with line count, quantity and amount."""
    t = Tables(spark, data_dir)
    lines = t.reception_lines
    for col, val in (("branch_id", branch_id), ("supplier_id", supplier_id)):
        if val is not None:
            lines = lines.filter(F.col(col) == int(val))
    if status is not None:
        lines = lines.filter(F.col("status") == status)
    agg = lines.groupBy("reception_id").agg(
        F.first("supplier_id").alias("supplier_id"), F.first("branch_id").alias("branch_id"),
        F.first("status").alias("status"), F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).cast("bigint").alias("nb_lines"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(F.col("quantity") * F.col("unit_purchase_price")).cast("decimal(22,2)").alias("amount"))
    return agg.orderBy(F.desc_nulls_first("received_at"), F.desc("reception_id"))
