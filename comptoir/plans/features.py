"""Nightly feature store: sale-line fact extract, quality gate and the four
feature tables (daily sales, customer RFM, customer credit behaviour,
per-sale transaction features) published together.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.common import (
    PENDING_REFUND, SALE_OK, as_of_date, as_of_text, date_lit, money, round_even, safe_div, ts,
)
from comptoir.operators.facts import lines_of, tickets_in
from comptoir.session import held, warehouse_dir
from comptoir.sources import store
from comptoir.sources.tables import Tables

LOG = logging.getLogger(__name__)

ETL_WINDOW_DAYS = 180          # sale-line extract window
RFM_MONTHS = 12                # RFM window, in 30-day months
ANOMALY_WINDOW_DAYS = 30       # transaction-feature window
MIN_RESOLVED_PAYMENTS = 3      # resolved instalments needed for real repayment stats
LATE_THRESHOLD_DAYS = 30       # an instalment paid more than this late is late
GOOD_PAYER_MAX_LATE_RATE = 0.20
DEFAULT_MEDIAN_DELAY = 30.0    # neutral delay when no paid instalment exists anywhere
MICROS_PER_DAY = 86_400_000_000

FACT_COLUMNS = ["line_id", "sale_id", "branch_id", "cashier_id", "customer_id", "product_id", "quantity",
                "unit_price_applied", "price_type", "line_total", "discount_rate", "payment_type",
                "created_at"]


def _fact_lines(t: Tables, as_of, days: int, cleaned: bool) -> DataFrame:
    end = ts(as_of)
    start = end - F.expr(f"INTERVAL {int(days) * 24} HOURS")
    heads = tickets_in(t, statuses=(SALE_OK, PENDING_REFUND), start=start, end=end,
                       columns=["sale_id", "branch_id", "cashier_id", "customer_id", "discount_rate",
                                "payment_type", "created_at"])
    line_cols = ("line_id", "product_id", "quantity", "unit_price_applied", "price_type", "line_total")
    if cleaned:
        df = lines_of(heads, t, line_cols)
        df = df.filter(F.col("product_id").isNotNull() & F.col("branch_id").isNotNull()
                       & F.col("quantity").isNotNull())
    else:
        df = heads.join(t.ticket_lines.select("sale_id", *line_cols), "sale_id")
    return df.select(*FACT_COLUMNS)


def sales_fact_extract(spark: SparkSession, data_dir: str, as_of=None, days: int = ETL_WINDOW_DAYS) -> DataFrame:
    """Cleaned sale lines of the last ``days`` × 24 h (validated sales and pending refunds)."""
    return _fact_lines(Tables(spark, data_dir), as_of, days, cleaned=True)


CHECKS = [
    ("not_null_product_id", "product_id IS NULL"),
    ("not_null_branch_id", "branch_id IS NULL"),
    ("not_null_quantity", "quantity IS NULL"),
    ("quantity_between_0_10000", "NOT coalesce(quantity BETWEEN 0 AND 10000, false)"),
    ("unit_price_applied_between_0_1000000", "NOT coalesce(unit_price_applied BETWEEN 0 AND 1000000, false)"),
    ("price_type_in_set_SIMPLE_TECHNICIEN", "NOT coalesce(price_type IN ('SIMPLE', 'TECHNICIEN'), false)"),
]


def quality_report(facts: DataFrame, with_total: bool = True) -> DataFrame:
    """One row per check (check, failed, passed) computed in a single pass over ``facts``."""
    counts = facts.agg(*[F.count_if(F.expr(cond)).alias(name) for name, cond in CHECKS])
    entries = [f"'{name}', {name}" for name, _ in CHECKS]
    if with_total:
        failing = " + ".join(f"CAST({name} > 0 AS BIGINT)" for name, _ in CHECKS)
        entries.append(f"'all_checks', {failing}")
    long = counts.selectExpr(f"stack({len(entries)}, {', '.join(entries)}) AS (check, failed)")
    return long.select("check", F.col("failed").cast("bigint").alias("failed"),
                       (F.col("failed") == 0).alias("passed"))


def etl_quality_gate(spark: SparkSession, data_dir: str, as_of=None, cleaned: bool = True,
                     days: int = ETL_WINDOW_DAYS) -> DataFrame:
    """Data-quality checks over the sale-line extract, with an all-pass row."""
    return quality_report(_fact_lines(Tables(spark, data_dir), as_of, days, cleaned))


def daily_sales_features(spark: SparkSession, data_dir: str, as_of=None, days: int = ETL_WINDOW_DAYS) -> DataFrame:
    """Quantity and revenue per (day, product, branch) with calendar attributes."""
    facts = sales_fact_extract(spark, data_dir, as_of=as_of, days=days)
    daily = facts.groupBy(F.to_date("created_at").alias("sale_date"), "product_id", "branch_id").agg(
        F.sum("quantity").alias("quantity_sold"), F.sum("line_total").alias("revenue"))
    dow = F.weekday("sale_date")
    return daily.select("sale_date", "product_id", "branch_id",
                        F.col("quantity_sold").cast("bigint").alias("quantity_sold"),
                        money(F.col("revenue")).alias("revenue"), dow.cast("int").alias("day_of_week"),
                        (dow >= 5).alias("is_weekend"), F.month("sale_date").cast("int").alias("month"))


def elapsed_days(later, earlier) -> F.Column:
    """Whole 24-hour periods between two instants (not a calendar-date difference)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_DAY))


def customer_rfm_features(spark: SparkSession, data_dir: str, as_of=None, months: int = RFM_MONTHS) -> DataFrame:
    """Recency (whole days), frequency (lines) and monetary value per identified customer."""
    t = Tables(spark, data_dir)
    now = ts(as_of)
    start = now - F.expr(f"INTERVAL {int(months) * 30} DAYS")
    heads = (tickets_in(t, start=start, columns=["sale_id", "customer_id", "created_at"])
             .filter(F.col("customer_id").isNotNull()))
    lines = lines_of(heads, t, ("line_id", "line_total"))
    agg = lines.groupBy("customer_id").agg(F.max("created_at").alias("last"),
                                           F.count(F.lit(1)).alias("frequency"),
                                           F.sum("line_total").alias("monetary"))
    return agg.select("customer_id", elapsed_days(now, F.col("last")).cast("int").alias("recency_days"),
                      F.col("frequency").cast("bigint").alias("frequency"),
                      money(F.col("monetary")).alias("monetary"),
                      F.to_date(start).alias("period_start"), F.to_date(now).alias("period_end"))


def _credit_population(t: Tables, as_of) -> DataFrame:
    """Per customer with a validated credit sale: purchase count, mean, sum, tenure, frequency."""
    now = ts(as_of)
    credit = (t.tickets.filter((F.col("payment_type") == "CREDIT") & (F.col("status") == SALE_OK))
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("nb"), F.avg("total").alias("mean_total"),
                                          F.sum("total").alias("sum_total")))
    cust = t.customers.select("customer_id", "created_at", "credit_balance", "customer_type")
    tenure = F.greatest(elapsed_days(now, F.col("created_at")) / 30.0, F.lit(1 / 30.0))
    return credit.join(cust, "customer_id").select(
        "customer_id", F.col("nb").cast("bigint").alias("nb_achats_credit_total"),
        round_even(F.col("mean_total"), 2).alias("montant_moyen_achat"),
        round_even(tenure, 2).alias("anciennete_client_mois"),
        round_even(F.col("nb") / tenure, 3).alias("frequence_achat_mensuelle"),
        F.col("credit_balance").cast("decimal(12,2)").alias("solde_du_actuel"),
        (F.col("customer_type") == "TECHNICIEN").alias("is_technicien"),
        F.col("sum_total"))


def _balance_proxy() -> F.Column:
    ratio = F.try_divide(F.col("solde_du_actuel").cast("double"), F.col("sum_total").cast("double"))
    return F.when(F.col("sum_total") > 0, round_even(F.least(ratio, F.lit(1.0)), 4)).otherwise(F.lit(0.0))


CREDIT_FEATURE_COLUMNS = ["customer_id", "nb_achats_credit_total", "montant_moyen_achat",
                          "delai_moyen_remboursement_jours", "taux_retard", "anciennete_client_mois",
                          "frequence_achat_mensuelle", "solde_du_actuel", "is_technicien", "bon_payeur",
                          "data_source"]


def customer_credit_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Credit-behaviour features per credit customer (real history when ≥ 3 resolved instalments)."""
    t = Tables(spark, data_dir)
    today = date_lit(as_of_date(as_of))
    pop = _credit_population(t, as_of)
    pay = t.customer_payments.filter(
        (F.col("status") != "CANCELLED") & ((F.col("status") == "PAID") | (F.col("due_date") < today)))
    delay = F.datediff(F.coalesce(F.col("paid_date"), today), F.col("due_date"))
    stats = pay.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_resolved"),
        F.avg(F.greatest(delay, F.lit(0))).alias("mean_delay"),
        F.avg(F.when(delay > LATE_THRESHOLD_DAYS, 1.0).otherwise(0.0)).alias("late_share"))
    real = F.coalesce(F.col("n_resolved"), F.lit(0)) >= MIN_RESOLVED_PAYMENTS
    df = pop.join(stats, "customer_id", "left").select(
        "*",
        F.when(real, round_even(F.col("mean_delay"), 1)).otherwise(F.lit(0.0))
        .alias("delai_moyen_remboursement_jours"),
        F.when(real, round_even(F.col("late_share"), 4)).otherwise(_balance_proxy()).alias("taux_retard"),
        F.when(real, F.lit("REAL")).otherwise(F.lit("SIMULATED")).alias("data_source"))
    return df.withColumn("bon_payeur", F.col("taux_retard") < GOOD_PAYER_MAX_LATE_RATE).select(
        *CREDIT_FEATURE_COLUMNS)


def credit_features_direct(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Credit features as the scoring job computes them, with the global median delay as neutral value."""
    t = Tables(spark, data_dir)
    pop = _credit_population(t, as_of)
    pay = t.customer_payments
    paid_delay = F.when((F.col("status") == "PAID") & F.col("paid_date").isNotNull(),
                        F.greatest(F.datediff("paid_date", "due_date"), F.lit(0)))
    # Delays are whole days: the built-in exact median keeps one counter per distinct delay.
    median = pay.agg(F.median(paid_delay).alias("median_delay")).select(
        F.coalesce(round_even(F.col("median_delay"), 1), F.lit(DEFAULT_MEDIAN_DELAY)).alias("median_delay"))
    stats = pay.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_pay"),
        F.count_if(F.col("status").isin("PAID", "LATE")).alias("n_closed"),
        F.count_if(F.col("status") == "LATE").alias("n_late"),
        F.avg(paid_delay).alias("mean_delay"))
    has = F.col("n_pay").isNotNull()
    df = pop.join(stats, "customer_id", "left").crossJoin(F.broadcast(median)).select(
        "*",
        F.coalesce(round_even(F.col("mean_delay"), 1), F.col("median_delay"))
        .alias("delai_moyen_remboursement_jours"),
        F.when(has, round_even(safe_div(F.col("n_late"), F.col("n_closed")), 4))
        .otherwise(_balance_proxy()).alias("taux_retard"),
        F.when(has, F.lit("REAL")).otherwise(F.lit("SIMULATED")).alias("data_source"))
    return df.withColumn("bon_payeur", F.col("taux_retard") < GOOD_PAYER_MAX_LATE_RATE).select(
        *CREDIT_FEATURE_COLUMNS)


def with_main_product(heads: DataFrame, ticket_lines: DataFrame) -> DataFrame:
    """``heads`` with ``product_id``: the product of the line with the smallest (line_no, line_id)."""
    lines = heads.select("sale_id").join(ticket_lines.select("sale_id", "line_no", "line_id", "product_id"), "sale_id")
    first_line = (lines.groupBy("sale_id")
                  .agg(F.min(F.struct("line_no", "line_id", "product_id")).alias("first"))
                  .select("sale_id", F.col("first.product_id").alias("product_id")))
    return heads.join(first_line, "sale_id", "left")


def with_gaps(sales: DataFrame, product_means: DataFrame, cashier_means: DataFrame) -> DataFrame:
    """Features of ``sales`` from the mean amounts ``pm`` of each product and ``cm`` of each cashier."""
    amount = F.col("total").cast("double")

    def gap(mean_col):
        return F.coalesce(F.try_divide(amount - F.col(mean_col), F.col(mean_col)), F.lit(0.0))

    return sales.join(product_means, "product_id", "left").join(cashier_means, "cashier_id", "left").select(
        "sale_id", "branch_id", "cashier_id", "product_id", amount.alias("montant_total"),
        F.col("discount_rate").cast("int").alias("remise_taux"), F.hour("created_at").cast("int").alias("heure_vente"),
        gap("pm").alias("ecart_vs_moyenne_produit"), gap("cm").alias("ecart_vs_moyenne_vendeur"))


def transaction_features(spark: SparkSession, data_dir: str, as_of=None,
                            days: int = ANOMALY_WINDOW_DAYS) -> DataFrame:
    """Per-sale amount, discount, hour and relative gaps to the product and cashier means."""
    t = Tables(spark, data_dir)
    start = ts(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    heads = tickets_in(t, statuses=(SALE_OK, PENDING_REFUND), start=start,
                       columns=["sale_id", "branch_id", "cashier_id", "total", "discount_rate", "created_at"])
    sales = with_main_product(heads, t.ticket_lines)
    # Group means are small aggregates joined back (one row per product / per cashier).
    mean = F.avg(F.col("total").cast("double"))
    return with_gaps(sales, sales.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(mean.alias("pm")),
                     sales.groupBy("cashier_id").agg(mean.alias("cm")))


class QualityGateError(RuntimeError):
    """Raised when a data-quality check of the nightly extract fails; nothing is written."""

    def __init__(self, report_rows):
        failed = [r["check"] for r in report_rows if not r["passed"]]
        super().__init__(f"quality gate failed: {', '.join(failed)}")
        self.report = report_rows


FEATURE_TABLES = {"fs_daily_sales": daily_sales_features, "fs_customer_rfm": customer_rfm_features,
                  "fs_customer_credit_features": customer_credit_features, "fs_transaction_features": transaction_features}
FEATURE_SOURCES = ("tickets", "ticket_lines", "products", "customers", "customer_payments")


def _made_from(t: Tables, as_of) -> str:
    """The instant that features describe, and which state of the tables they were made from."""
    state = {name: [str(x) for x in t.table(name).agg(F.count("*"), F.max("_metadata.file_modification_time")).first()] for name in FEATURE_SOURCES}
    return json.dumps({"as_of": as_of_text(as_of), "data_dir": t.data_dir, "tables": state})


def features_at(spark: SparkSession, data_dir: str, name: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """The feature table ``name`` at ``as_of``: as the nightly run stored it, or computed when no run did so from the tables as they are."""
    root = warehouse_dir(spark, warehouse)
    if store.current_version(spark, root, "feature_store") is not None:
        made = _made_from(Tables(spark, data_dir), as_of)
        version = store.commits(spark, root, "feature_store").filter(F.col("meta") == made).agg(F.max("version")).first()[0]
        if version:
            return store.read_version(spark, root, "feature_store", version, name)
    return FEATURE_TABLES[name](spark, data_dir, as_of=as_of)


def etl_daily_feature_store(spark: SparkSession, data_dir: str, as_of=None, warehouse: str | None = None,
                            publish: bool = True) -> DataFrame:
    """Nightly job: extract, gate, then publish the four feature tables as one version.

    Returns the quality report.  When a check fails the report is logged and
    :class:`QualityGateError` is raised before anything is written.
    """
    t = Tables(spark, data_dir)
    facts = _fact_lines(t, as_of, ETL_WINDOW_DAYS, cleaned=True)
    report_rows = quality_report(facts, with_total=False).collect()   # six rows
    report = spark.createDataFrame(report_rows, "check string, failed bigint, passed boolean")
    if any(not r["passed"] for r in report_rows):
        for r in report_rows:
            print(f"quality check {r['check']}: failed={r['failed']}")
        raise QualityGateError(report_rows)
    if publish:
        tables = {name: compute(spark, data_dir, as_of=as_of) for name, compute in FEATURE_TABLES.items()}
        store.publish(spark, warehouse_dir(spark, warehouse), "feature_store", tables, meta=_made_from(t, as_of))
    return report


def fs_daily_sales(spark: SparkSession, data_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Refreshes the stored daily sales features alone."""
    return store.replace(spark, "fs_daily_sales", daily_sales_features(spark, data_dir, as_of=as_of), warehouse)


def fs_customer_rfm(spark: SparkSession, data_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Refreshes the stored recency, frequency and monetary values alone."""
    return store.replace(spark, "fs_customer_rfm", customer_rfm_features(spark, data_dir, as_of=as_of), warehouse)


def fs_customer_credit_features(spark: SparkSession, data_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Refreshes the stored credit features alone; the stored version notes its REAL and SIMULATED rows."""
    rows = held(customer_credit_features(spark, data_dir, as_of=as_of))
    counts = json.dumps({r["data_source"]: r["rows"] for r in credit_source_counts(rows).collect()}, sort_keys=True)
    LOG.info("credit features: %s", counts)
    return store.replace(spark, "fs_customer_credit_features", rows, warehouse, meta=counts)


def fs_transaction_features(spark: SparkSession, data_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Refreshes the stored features of single sales alone."""
    return store.replace(spark, "fs_transaction_features", transaction_features(spark, data_dir, as_of=as_of), warehouse)


def read_feature_table(spark: SparkSession, name: str, warehouse: str | None = None) -> DataFrame | None:
    """The feature table ``name`` as last stored, by a nightly run or by a refresh of it alone (None when never)."""
    root = warehouse_dir(spark, warehouse)
    nightly, alone = (store.current_version(spark, root, dataset) or "" for dataset in ("feature_store", name))
    return store.read_current(spark, root, "feature_store", name) if nightly >= alone else store.read_current(spark, root, name, "rows")


def credit_source_counts(features: DataFrame) -> DataFrame:
    """Counts of REAL and SIMULATED rows of the credit feature table."""
    return features.groupBy("data_source").agg(F.count(F.lit(1)).alias("rows"))



def etl_run_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Row counts of a feature-store run: raw and cleaned extract, customers, payments, and credit
    feature rows from real history versus from the balance proxy (one row)."""
    t = Tables(spark, data_dir)
    raw = _fact_lines(t, as_of, ETL_WINDOW_DAYS, cleaned=False).agg(F.count(F.lit(1)).alias("raw_lines"))
    clean = _fact_lines(t, as_of, ETL_WINDOW_DAYS, cleaned=True).agg(F.count(F.lit(1)).alias("clean_lines"))
    cust = t.customers.agg(F.count(F.lit(1)).alias("customers"))
    pay = t.customer_payments.agg(F.count(F.lit(1)).alias("payments"))
    credit = customer_credit_features(spark, data_dir, as_of=as_of).agg(
        F.count_if(F.col("data_source") == "REAL").alias("credit_real"),
        F.count_if(F.col("data_source") == "SIMULATED").alias("credit_simulated"))
    # One-row aggregates side by side.
    return raw.crossJoin(clean).crossJoin(cust).crossJoin(pay).crossJoin(credit)
