"""Sale checks and listings: pricing recomputation, business-rule validation,
refund checks and effects, the paged sales list and large-scale approximate KPIs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.common import (
    ALLOWED_DISCOUNT_RATES, SALE_OK, clamp, date_lit, money, parse_date_or_none,
)
from comptoir.operators.facts import distinct_movements, lines_of
from comptoir.session import held
from comptoir.sources import store
from comptoir.sources.tables import Tables

REFUND_PENDING = "EN_ATTENTE_APPROBATION"
REFUND_APPROVED = "AVOIR_EMIS"
REFUND_REJECTED = "ANNULEE"
PROCESSED_REFUNDS_SHOWN = 200


def discount_of(subtotal: F.Column, rate: F.Column) -> F.Column:
    """subtotal × rate / 100 rounded half-up to the cent (exact decimal arithmetic)."""
    return F.round(subtotal.cast("decimal(22,2)") * rate.cast("decimal(5,0)") / F.lit(100).cast("decimal(5,0)"), 2)


def sale_pricing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed subtotal, discount and total per ticket, and whether the stored amounts agree."""
    t = Tables(spark, data_dir)
    cust = t.customers.select("customer_id", "customer_type")
    heads = t.tickets.select("sale_id", "customer_id", "subtotal", "discount_rate", "discount_amount", "total")
    heads = heads.join(cust, "customer_id", "left").withColumn(
        "expected_type", F.coalesce(F.col("customer_type"), F.lit("SIMPLE")))
    j = lines_of(heads.select("sale_id", "expected_type"), t, ["quantity", "unit_price_applied", "price_type", "line_total"])
    amount = F.coalesce(F.col("quantity"), F.lit(0)) * F.col("unit_price_applied")
    per_sale = j.groupBy("sale_id").agg(
        F.sum(amount).alias("sub"),
        F.count_if((F.col("line_total") != amount) | (F.col("price_type") != F.col("expected_type"))).alias("bad"))
    out = heads.join(per_sale, "sale_id", "left").select(
        "sale_id", "subtotal", "discount_amount", "total", "discount_rate",
        money(F.coalesce(F.col("sub"), F.lit(0))).alias("expected_subtotal"),
        F.coalesce(F.col("bad"), F.lit(0)).cast("bigint").alias("line_mismatches"))
    out = out.withColumn("expected_discount", money(discount_of(F.col("expected_subtotal"), F.col("discount_rate"))))
    out = out.withColumn("expected_total", money(F.col("expected_subtotal") - F.col("expected_discount")))
    ok = ((F.col("subtotal") == F.col("expected_subtotal")) & (F.col("discount_amount") == F.col("expected_discount"))
          & (F.col("total") == F.col("expected_total")) & (F.col("line_mismatches") == 0))
    return out.select("sale_id", "expected_subtotal", "expected_discount", "expected_total", "line_mismatches",
                      F.coalesce(ok, F.lit(False)).alias("ok"))


def sale_validation_errors(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Business-rule error codes per sale (refunds excluded); valid when there is none.

    Rejected sales are stored as ``rejected_sales`` with their errors.
    """
    t = Tables(spark, data_dir)
    heads = t.tickets.filter(F.col("refund_of_sale_id").isNull()).select(
        "sale_id", "discount_rate", "approved_by_id", "payment_type", "customer_id")
    prods = t.products.select("product_id", F.col("is_active").alias("active"), F.lit(True).alias("known"))
    lines = lines_of(heads.select("sale_id"), t, ["product_id", "quantity"]).join(prods, "product_id", "left")
    per_sale = lines.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or(F.col("product_id").isNull() | F.col("known").isNull()).alias("unknown"),
        F.bool_or(F.coalesce(~F.col("active"), F.lit(False))).alias("inactive"),
        F.bool_or(F.coalesce(F.col("quantity") <= 0, F.lit(True))).alias("bad_qty"))
    j = heads.join(per_sale, "sale_id", "left")
    errors = F.array_compact(F.array(
        F.when(~F.col("discount_rate").isin(*ALLOWED_DISCOUNT_RATES), F.lit("DISCOUNT_NOT_ALLOWED")),
        F.when((F.col("discount_rate") > 0) & F.col("approved_by_id").isNull(), F.lit("APPROVER_MISSING")),
        F.when((F.col("payment_type") == "CREDIT") & F.col("customer_id").isNull(), F.lit("CUSTOMER_REQUIRED")),
        F.when(F.col("n").isNull(), F.lit("NO_LINES")),
        F.when(F.coalesce(F.col("unknown"), F.lit(False)), F.lit("UNKNOWN_PRODUCT")),
        F.when(F.coalesce(F.col("inactive"), F.lit(False)), F.lit("INACTIVE_PRODUCT")),
        F.when(F.coalesce(F.col("bad_qty"), F.lit(False)), F.lit("BAD_QUANTITY")),
    ))
    out = j.select("sale_id", errors.alias("errors")).withColumn("valid", F.size("errors") == 0)
    out = held(out)
    store.replace(spark, "rejected_sales", out.filter(~F.col("valid")), root)
    return out


# ----------------------------------------------------------------------------- refunds

def _refunds(t: Tables) -> DataFrame:
    return t.tickets.filter(F.col("refund_of_sale_id").isNotNull())


def refunds_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds awaiting approval and the 200 latest processed refunds, newest first."""
    t = Tables(spark, data_dir)
    cols = ["sale_id", "reference", "refund_of_sale_id", "status", "total", "created_at"]
    r = _refunds(t).select(*cols)
    pending = r.filter(F.col("status") == REFUND_PENDING).withColumn("kind", F.lit("PENDING"))
    processed = (r.filter(F.col("status").isin(REFUND_APPROVED, REFUND_REJECTED))
                 .orderBy(F.desc("created_at"), F.desc("sale_id")).limit(PROCESSED_REFUNDS_SHOWN)
                 .withColumn("kind", F.lit("PROCESSED")))
    originals = t.tickets.select(F.col("sale_id").alias("refund_of_sale_id"),
                                 F.col("reference").alias("original_reference"))
    return (pending.unionByName(processed).join(originals, "refund_of_sale_id", "left")
            .select("kind", "sale_id", "reference", "refund_of_sale_id", "original_reference", "status", "total",
                    "created_at")
            .orderBy(F.desc(F.col("kind") == "PENDING"), F.desc("created_at"), F.desc("sale_id")))


def refund_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of each refund against its original sale, as ordered error codes."""
    t = Tables(spark, data_dir)
    refunds = _refunds(t).select("sale_id", "refund_of_sale_id", "status", "discount_rate", "created_at")
    originals = t.tickets.select(F.col("sale_id").alias("refund_of_sale_id"),
                                 F.col("discount_rate").alias("orig_rate"), F.lit(True).alias("orig_exists"))
    # Earlier live refunds of the same original (a handful per original).
    live = F.col("status") != REFUND_REJECTED
    w = (Window.partitionBy("refund_of_sale_id").orderBy("created_at", "sale_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    refunds = refunds.withColumn("earlier_live", F.count(F.when(live, F.lit(1))).over(w))
    concerned = refunds.select("sale_id").union(refunds.select("refund_of_sale_id")).distinct()
    lines = lines_of(concerned, t, ["line_no", "product_id", "quantity", "unit_price_applied"], True, True)
    r_lines = (lines.join(refunds.select("sale_id", "refund_of_sale_id"), "sale_id")
               .groupBy("sale_id", "refund_of_sale_id", "product_id")
               .agg(F.sum("quantity").alias("rq"), F.min("unit_price_applied").alias("pmin"),
                    F.max("unit_price_applied").alias("pmax")))
    o_lines = (lines.join(refunds.select(F.col("refund_of_sale_id").alias("sale_id")).distinct(), "sale_id",
                          "left_semi")
               .groupBy(F.col("sale_id").alias("refund_of_sale_id"), "product_id")
               .agg(F.sum("quantity").alias("oq"),
                    F.min_by("unit_price_applied", F.struct("line_no", "line_id")).alias("oprice")))
    per_product = r_lines.join(o_lines, ["refund_of_sale_id", "product_id"], "left")
    flags = per_product.groupBy("sale_id").agg(
        F.bool_or(F.col("oq").isNull()).alias("not_sold"),
        F.bool_or(F.col("rq") > F.col("oq")).alias("exceeds"),
        F.bool_or((F.col("pmin") != F.col("oprice")) | (F.col("pmax") != F.col("oprice"))).alias("price"))
    j = refunds.join(originals, "refund_of_sale_id", "left").join(flags, "sale_id", "left")
    errors = F.when(F.col("orig_exists").isNull(), F.array(F.lit("ORIGINAL_MISSING"))).otherwise(F.array_compact(F.array(
        F.when(live & (F.col("earlier_live") > 0), F.lit("DUPLICATE_REFUND")),
        F.when(F.coalesce(F.col("not_sold"), F.lit(False)), F.lit("PRODUCT_NOT_SOLD")),
        F.when(F.coalesce(F.col("exceeds"), F.lit(False)), F.lit("QTY_EXCEEDS_SOLD")),
        F.when(F.coalesce(F.col("price"), F.lit(False)), F.lit("PRICE_MISMATCH")),
        F.when(F.col("discount_rate") != F.col("orig_rate"), F.lit("RATE_MISMATCH")),
    )))
    return j.select("sale_id", "refund_of_sale_id", "status", errors.alias("errors")).withColumn(
        "valid", F.size("errors") == 0)


def refund_effects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stock re-entries approved refunds require, against the ENTREE_RETOUR_VENTE movements recorded.

    The balances that refunds of credit sales leave are stored as ``balances_after_refunds``.
    """
    store.replace(spark, "balances_after_refunds", refund_balance_updates(spark, data_dir), root)
    t = Tables(spark, data_dir)
    approved = _refunds(t).filter(F.col("status") == REFUND_APPROVED).select("sale_id", "branch_id")
    need = lines_of(approved, t, ["product_id", "quantity"], True, True).groupBy("sale_id", "product_id", "branch_id").agg(
        F.sum("quantity").alias("quantity"))
    mv = (distinct_movements(t, ["movement_id", "reference_id", "product_id", "branch_id", "quantity"],
                             F.col("movement_type") == "ENTREE_RETOUR_VENTE")
          .groupBy(F.col("reference_id").alias("ref"), "product_id", "branch_id")
          .agg(F.sum("quantity").alias("recorded_quantity")))
    j = need.withColumn("ref", F.col("sale_id").cast("string")).join(mv, ["ref", "product_id", "branch_id"], "left")
    rec = F.coalesce(F.col("recorded_quantity"), F.lit(0)).cast("bigint")
    return j.select("sale_id", "product_id", "branch_id", F.col("quantity").cast("bigint").alias("quantity"),
                    rec.alias("recorded_quantity"), (rec == F.col("quantity")).alias("recorded"))


def refund_balance_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer balances after approved CREDIT refunds: balance − Σ refund totals, never below 0."""
    t = Tables(spark, data_dir)
    credit_refunds = (_refunds(t).filter((F.col("status") == REFUND_APPROVED) & (F.col("payment_type") == "CREDIT")
                                         & F.col("customer_id").isNotNull())
                      .groupBy("customer_id").agg(F.sum("total").alias("refunded")))
    return t.customers.join(credit_refunds, "customer_id").select(
        "customer_id", F.col("credit_balance").alias("balance_before"), "refunded",
        money(F.greatest(F.col("credit_balance") - F.col("refunded"), F.lit(0)), 12).alias("balance_after"))


# ----------------------------------------------------------------------------- listings and KPIs

def sales_list_page(spark: SparkSession, data_dir: str, branch_id=None, status=None, customer_id=None,
                    cashier_id=None, date_from=None, date_to=None, page: int = 1, per_page: int = 20) -> DataFrame:
    """One page of the filtered sales list, newest first, with the total number of matches."""
    t = Tables(spark, data_dir)
    per_page = clamp(per_page, 1, 100)
    page = max(1, int(page))
    s = t.tickets.select("sale_id", "reference", "branch_id", "cashier_id", "customer_id", "status", "total",
                         "created_at")
    for col, val in (("branch_id", branch_id), ("customer_id", customer_id), ("cashier_id", cashier_id)):
        if val is not None:
            s = s.filter(F.col(col) == int(val))
    if status is not None:
        s = s.filter(F.col("status") == status)
    d_from, d_to = parse_date_or_none(date_from), parse_date_or_none(date_to)
    if d_from is not None:
        s = s.filter(F.col("created_at") >= date_lit(d_from).cast("timestamp"))
    if d_to is not None:
        s = s.filter(F.col("created_at") < date_lit(d_to + dt.timedelta(days=1)).cast("timestamp"))
    order = [F.desc("created_at"), F.desc("sale_id")]
    head = s.orderBy(*order).limit(page * per_page)   # at most page × per_page rows
    ranked = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    total = s.agg(F.count(F.lit(1)).alias("total_matches"))
    return ranked.filter(F.col("position") > (page - 1) * per_page).crossJoin(F.broadcast(total)).select(
        "position", "sale_id", "reference", "branch_id", "cashier_id", "customer_id", "status", "total",
        "created_at", "total_matches").orderBy("position")


def approx_distinct_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct identified customers per branch and month (HyperLogLog++), exact sales count."""
    t = Tables(spark, data_dir)
    s = t.tickets.filter(F.col("status") == SALE_OK)
    return s.groupBy("branch_id", F.date_format("created_at", "yyyy-MM").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_approx"),
        F.count(F.lit(1)).cast("bigint").alias("sales_count"))


def basket_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of validated ticket totals per branch."""
    t = Tables(spark, data_dir)
    s = t.tickets.filter(F.col("status") == SALE_OK)
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9], accuracy)
    return s.groupBy("branch_id").agg(q.alias("q"), F.count(F.lit(1)).alias("n")).select(
        "branch_id", F.col("q")[0].alias("median_approx"), F.col("q")[1].alias("p90_approx"),
        F.col("n").cast("bigint").alias("sales_count"))


def rejected_refund_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected refunds with the latest reason that the audit log gives (entries without one do not hide it)."""
    t = Tables(spark, data_dir)
    reason = F.nullif(F.trim(F.get_json_object("metadata_json", "$.reason")), F.lit(""))
    reasons = (t.audit_logs.filter(F.col("event_type") == "REFUND_REJECTED")
               .select(F.col("entity_id").alias("ref"), reason.alias("reason"), "created_at", "audit_id")
               .groupBy("ref")
               .agg(F.max_by("reason", F.when(F.col("reason").isNotNull(), F.struct("created_at", "audit_id"))).alias("reason"),
                    F.max("created_at").alias("rejected_at")))
    refunds = t.tickets.filter(F.col("refund_of_sale_id").isNotNull() & (F.col("status") == REFUND_REJECTED))
    return refunds.select("sale_id", "reference", "refund_of_sale_id", "total", "created_at").join(
        reasons, F.col("sale_id").cast("string") == F.col("ref"), "left").drop("ref")
