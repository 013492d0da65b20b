"""BI reports: branch dashboard, live KPIs, trends, top products, vendor
performance, cash book and branch comparison.

Every report pre-aggregates at its own grain before joining: revenue is summed
at ticket grain and cost at line grain, then the two aggregates are joined on the
report key, so a ticket's total is never multiplied by its number of lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.common import (
    SALE_OK, as_of_date, clamp, date_lit, money, parse_date_or_none, round_even, safe_div,
)
from comptoir.operators.facts import line_cost, lines_of, tickets_in
from comptoir.operators.running import running_sum
from comptoir.sources.tables import Tables

COMMISSION_RATE = 0.02       # cashier commission on monthly revenue
MONTHLY_TARGET = 500000      # monthly revenue target per cashier, FCFA


def _recent_start(as_of, days: int) -> F.Column:
    days = clamp(days, 1, 365)
    return date_lit(as_of_date(as_of) - dt.timedelta(days=days - 1)).cast("timestamp")


def _cost_by(tickets: DataFrame, t: Tables, keys: list[str]) -> DataFrame:
    lines = lines_of(tickets, t, ("line_id", "product_id", "quantity"))
    return line_cost(lines, t).groupBy(*keys).agg(F.sum("cost").alias("cost"))


def branch_dashboard(spark: SparkSession, data_dir: str, as_of=None, days: int = 30,
                     branch_id=None) -> DataFrame:
    """Revenue, count, cost, margin and margin rate per branch over the last ``days`` days,
    plus a consolidated row (branch_id NULL, name 'CONSOLIDE')."""
    t = Tables(spark, data_dir)
    branches = t.branches.select("branch_id", F.col("name").alias("branch_name"))
    sales = (tickets_in(t, start=_recent_start(as_of, days), branch_id=branch_id,
                        columns=["sale_id", "branch_id", "total"])
             .join(branches.select("branch_id"), "branch_id", "left_semi"))
    revenue = sales.groupBy("branch_id").agg(F.count(F.lit(1)).alias("sales_count"),
                                             F.sum("total").alias("revenue"))
    cost = _cost_by(sales, t, ["branch_id"])
    per_branch = (revenue.join(cost, "branch_id", "left").join(branches, "branch_id")
                  .select("branch_id", "branch_name", "sales_count", "revenue",
                          F.coalesce(F.col("cost"), F.lit(0)).alias("cost")))
    # One rollup pass over the per-branch rows gives the branch rows and the consolidated row.  A zero
    # row with no branch is added first so the consolidated row exists even when nothing was sold.
    zero = spark.range(1).select(F.lit(None).cast("bigint").alias("branch_id"),
                                 F.lit(None).cast("string").alias("branch_name"), F.lit(0).cast("bigint").alias("sales_count"),
                                 F.lit(0).cast(per_branch.schema["revenue"].dataType).alias("revenue"),
                                 F.lit(0).cast(per_branch.schema["cost"].dataType).alias("cost"))
    rolled = (per_branch.unionByName(zero).rollup(F.struct("branch_id", "branch_name").alias("b"))
              .agg(F.sum("sales_count").alias("sales_count"), F.sum("revenue").alias("revenue"),
                   F.sum("cost").alias("cost"), F.grouping_id().alias("is_total"))
              .filter((F.col("is_total") == 1) | F.col("b.branch_id").isNotNull()))
    rev = money(F.col("revenue"))
    cst = money(F.col("cost"))
    return rolled.select(
        F.col("b.branch_id").alias("branch_id"),
        F.when(F.col("is_total") == 1, F.lit("CONSOLIDE")).otherwise(F.col("b.branch_name")).alias("branch_name"),
        F.col("sales_count").cast("bigint").alias("sales_count"),
        rev.alias("revenue"), cst.alias("cost"), money(rev - cst).alias("margin"),
        round_even(safe_div((rev - cst) * 100, rev), 2).alias("margin_rate_pct"),
    )


def period_kpis(spark: SparkSession, data_dir: str, as_of=None, branch_id=None) -> DataFrame:
    """Today's and this month's revenue, count, average basket and month margin rate (one row)."""
    t = Tables(spark, data_dir)
    today = as_of_date(as_of)
    day_start = date_lit(today).cast("timestamp")
    month_start = date_lit(today.replace(day=1)).cast("timestamp")
    month = tickets_in(t, start=month_start, branch_id=branch_id,
                       columns=["sale_id", "total", "created_at"])
    is_today = F.col("created_at") >= day_start
    kpis = month.agg(
        F.sum(F.when(is_today, F.col("total"))).alias("ca_jour"),
        F.count(F.when(is_today, F.lit(1))).alias("sales_count_jour"),
        F.sum("total").alias("ca_mois"),
        F.count(F.lit(1)).alias("sales_count_mois"),
    )
    cost = line_cost(lines_of(month, t, ("line_id", "product_id", "quantity")), t).agg(
        F.sum("cost").alias("cost"))
    ca_jour = money(F.coalesce(F.col("ca_jour"), F.lit(0)))
    ca_mois = money(F.coalesce(F.col("ca_mois"), F.lit(0)))
    return kpis.crossJoin(F.broadcast(cost)).select(
        ca_jour.alias("ca_jour"),
        F.col("sales_count_jour").cast("bigint").alias("sales_count_jour"),
        round_even(safe_div(ca_jour, F.col("sales_count_jour")), 2).alias("panier_moyen_jour"),
        ca_mois.alias("ca_mois"),
        F.col("sales_count_mois").cast("bigint").alias("sales_count_mois"),
        round_even(safe_div((ca_mois - F.coalesce(F.col("cost"), F.lit(0))) * 100, ca_mois), 2)
        .alias("marge_pct_mois"),
    )


def daily_sales_trend(spark: SparkSession, data_dir: str, as_of=None, days: int = 30,
                      branch_id=None) -> DataFrame:
    """Revenue, count, cost and margin for every day of the last ``days`` days (zeros kept)."""
    t = Tables(spark, data_dir)
    days = clamp(days, 1, 365)
    last = as_of_date(as_of)
    first = last - dt.timedelta(days=days - 1)
    sales = tickets_in(t, start=date_lit(first).cast("timestamp"),
                       end=date_lit(last + dt.timedelta(days=1)).cast("timestamp"),
                       branch_id=branch_id, columns=["sale_id", "total", "created_at"]
                       ).withColumn("day", F.to_date("created_at"))
    revenue = sales.groupBy("day").agg(F.sum("total").alias("revenue"),
                                       F.count(F.lit(1)).alias("sales_count"))
    cost = _cost_by(sales, t, ["day"])
    # The spine has exactly `days` (<= 365) rows: safe to broadcast.
    spine = spark.range(days).select(F.date_add(date_lit(first), F.col("id").cast("int")).alias("day"))
    joined = F.broadcast(spine).join(revenue, "day", "left").join(cost, "day", "left")
    rev = money(F.coalesce(F.col("revenue"), F.lit(0)))
    cst = money(F.coalesce(F.col("cost"), F.lit(0)))
    return joined.select("day", rev.alias("revenue"),
                         F.coalesce(F.col("sales_count"), F.lit(0)).cast("bigint").alias("sales_count"),
                         cst.alias("cost"), money(rev - cst).alias("margin"))


def top_products(spark: SparkSession, data_dir: str, as_of=None, days: int = 30, date_from=None,
                 date_to=None, limit: int = 5, branch_id=None) -> DataFrame:
    """Best-selling products by quantity (ties by product id), ranked 1..limit."""
    t = Tables(spark, data_dir)
    d_from, d_to = parse_date_or_none(date_from), parse_date_or_none(date_to)
    if d_from is not None and d_to is not None:
        sales = tickets_in(t, start=date_lit(d_from).cast("timestamp"),
                           end=date_lit(d_to + dt.timedelta(days=1)).cast("timestamp"),
                           branch_id=branch_id, columns=["sale_id"])
    else:
        sales = tickets_in(t, start=_recent_start(as_of, days), branch_id=branch_id, columns=["sale_id"])
    lines = lines_of(sales, t, ("line_id", "product_id", "quantity", "line_total"),
                     drop_null_product=True, drop_null_quantity=True)
    per_product = (lines.groupBy("product_id")
                   .agg(F.sum("quantity").alias("quantity"), F.sum("line_total").alias("revenue"))
                   .join(t.products.select("product_id", "name"), "product_id"))
    top = per_product.orderBy(F.desc("quantity"), F.asc("product_id")).limit(int(limit))
    rank = Window.orderBy(F.desc("quantity"), F.asc("product_id"))
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "product_id", "name",
                      F.col("quantity").cast("bigint").alias("quantity"),
                      money(F.col("revenue")).alias("revenue"))


def day_summary(spark: SparkSession, data_dir: str, as_of=None, branch_id=None) -> DataFrame:
    """Sales total, count, average basket and number of low-stock positions (<= threshold) today."""
    t = Tables(spark, data_dir)
    day_start = date_lit(as_of_date(as_of)).cast("timestamp")
    sales = tickets_in(t, start=day_start, branch_id=branch_id, columns=["total"]).agg(
        F.sum("total").alias("s"), F.count(F.lit(1)).alias("n"))
    stock = t.stock_levels
    if branch_id is not None:
        stock = stock.filter(F.col("branch_id") == int(branch_id))
    low = (stock.join(t.products.select("product_id", "min_stock_threshold"), "product_id")
           .filter(F.col("quantity") <= F.col("min_stock_threshold"))
           .agg(F.count(F.lit(1)).alias("low")))
    total = money(F.coalesce(F.col("s"), F.lit(0)))
    return sales.crossJoin(F.broadcast(low)).select(
        total.alias("sales_today_total"), F.col("n").cast("bigint").alias("sales_today_count"),
        round_even(safe_div(total, F.col("n")), 2).alias("average_basket"),
        F.col("low").cast("bigint").alias("low_stock_count"))


def vendor_kpis(spark: SparkSession, data_dir: str, as_of=None, commission_rate: float = COMMISSION_RATE,
                target: float = MONTHLY_TARGET) -> DataFrame:
    """Per cashier: revenue and count of the day and month, basket, commission, progress to target."""
    t = Tables(spark, data_dir)
    today = as_of_date(as_of)
    day_start = date_lit(today).cast("timestamp")
    month = tickets_in(t, start=date_lit(today.replace(day=1)).cast("timestamp"),
                       columns=["cashier_id", "total", "created_at"])
    is_today = F.col("created_at") >= day_start
    agg = month.groupBy("cashier_id").agg(
        F.sum(F.when(is_today, F.col("total"))).alias("ca_jour"),
        F.count(F.when(is_today, F.lit(1))).alias("nb_ventes_jour"),
        F.sum("total").alias("ca_mois"), F.count(F.lit(1)).alias("nb_ventes_mois"))
    ca_jour = F.coalesce(F.col("ca_jour"), F.lit(0)).cast("double")
    ca_mois = F.col("ca_mois").cast("double")
    return agg.select(
        "cashier_id", round_even(ca_jour, 2).alias("ca_jour"),
        F.col("nb_ventes_jour").cast("bigint").alias("nb_ventes_jour"),
        round_even(safe_div(ca_jour, F.col("nb_ventes_jour")), 2).alias("panier_moyen"),
        round_even(ca_mois, 2).alias("ca_mois"),
        F.col("nb_ventes_mois").cast("bigint").alias("nb_ventes_mois"),
        round_even(ca_mois * F.lit(float(commission_rate)), 2).alias("commission"),
        round_even(ca_mois / F.lit(float(target)) * 100, 2).alias("progression_pct"))


def vendor_hourly_revenue(spark: SparkSession, data_dir: str, as_of=None, day=None) -> DataFrame:
    """Revenue per cashier for each of the 24 hours of a day (zeros kept)."""
    t = Tables(spark, data_dir)
    d = parse_date_or_none(day) or as_of_date(as_of)
    sales = tickets_in(t, start=date_lit(d).cast("timestamp"),
                       end=date_lit(d + dt.timedelta(days=1)).cast("timestamp"),
                       columns=["cashier_id", "total", "created_at"])
    per_hour = sales.groupBy("cashier_id", F.hour("created_at").alias("heure")).agg(
        F.sum("total").alias("ca"))
    grid = per_hour.select("cashier_id").distinct().select(
        "cashier_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("heure"))
    return grid.join(per_hour, ["cashier_id", "heure"], "left").select(
        "cashier_id", "heure", money(F.coalesce(F.col("ca"), F.lit(0))).alias("ca"))


def vendor_top_products(spark: SparkSession, data_dir: str, as_of=None, k: int = 5) -> DataFrame:
    """Each cashier's ``k`` best products of the month by revenue."""
    t = Tables(spark, data_dir)
    month_start = date_lit(as_of_date(as_of).replace(day=1)).cast("timestamp")
    sales = tickets_in(t, start=month_start, columns=["sale_id", "cashier_id"])
    lines = lines_of(sales, t, ("line_id", "product_id", "quantity", "line_total"), drop_null_product=True)
    per = lines.groupBy("cashier_id", "product_id").agg(
        F.sum("quantity").alias("qte_vendue"), F.sum("line_total").alias("ca"))
    w = Window.partitionBy("cashier_id").orderBy(F.desc("ca"), F.asc("product_id"))
    top = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(t.products.select("product_id", "name"), "product_id", "left").select(
        "cashier_id", F.col("rank").cast("int").alias("rank"), "product_id",
        F.coalesce(F.col("name"), F.col("product_id").cast("string")).alias("name"),
        F.coalesce(F.col("qte_vendue"), F.lit(0)).cast("bigint").alias("qte_vendue"),
        money(F.col("ca")).alias("ca"))


# ----------------------------------------------------------------------------- cash book

def _cash_window(as_of, date_debut, date_fin):
    fin = parse_date_or_none(date_fin) or as_of_date(as_of)
    debut = parse_date_or_none(date_debut) or as_of_date(as_of).replace(day=1)
    if debut > fin:
        raise ValueError(f"date_debut {debut} is after date_fin {fin}")
    start = date_lit(debut).cast("timestamp")
    end = F.lit(f"{fin.isoformat()} 23:59:59").cast("timestamp")   # inclusive, whole seconds only
    return start, end


def _cash_sales(t: Tables, start, end, branch_id) -> DataFrame:
    return tickets_in(t, start=start, end=end, end_inclusive=True, branch_id=branch_id,
                      columns=["sale_id", "reference", "branch_id", "customer_id", "payment_type",
                               "total", "created_at"])


def _cash_receptions(t: Tables, start, end, branch_id) -> DataFrame:
    """One row per validated reception received in the window, with its amount."""
    lines = t.reception_lines.filter(
        (F.col("status") == SALE_OK) & (F.col("received_at") >= start) & (F.col("received_at") <= end))
    if branch_id is not None:
        lines = lines.filter(F.col("branch_id") == int(branch_id))
    return lines.groupBy("reception_id").agg(
        F.sum(F.col("unit_purchase_price") * F.col("quantity")).alias("montant"),
        F.max("received_at").alias("received_at"), F.first("branch_id").alias("branch_id"))


def cash_book_totals(spark: SparkSession, data_dir: str, as_of=None, date_debut=None, date_fin=None,
                     branch_id=None) -> DataFrame:
    """Cash and credit receipts, reception expenses and balance over a period (one row)."""
    t = Tables(spark, data_dir)
    start, end = _cash_window(as_of, date_debut, date_fin)
    sales = _cash_sales(t, start, end, branch_id).agg(
        F.sum(F.when(F.col("payment_type") == "CASH", F.col("total"))).alias("cash"),
        F.sum(F.when(F.col("payment_type") == "CREDIT", F.col("total"))).alias("credit"),
        F.count(F.lit(1)).alias("nb_ventes"))
    rec = _cash_receptions(t, start, end, branch_id).agg(
        F.sum("montant").alias("dep"), F.count(F.lit(1)).alias("nb_receptions"))
    cash = money(F.coalesce(F.col("cash"), F.lit(0)))
    credit = money(F.coalesce(F.col("credit"), F.lit(0)))
    dep = money(F.coalesce(F.col("dep"), F.lit(0)))
    return sales.crossJoin(F.broadcast(rec)).select(
        money(cash + credit).alias("recettes_total"), cash.alias("recettes_cash"),
        credit.alias("recettes_credit"), F.col("nb_ventes").cast("bigint").alias("nb_ventes"),
        dep.alias("depenses_total"), F.col("nb_receptions").cast("bigint").alias("nb_receptions"),
        money(cash + credit - dep).alias("balance"))


def cash_book_daily(spark: SparkSession, data_dir: str, as_of=None, date_debut=None, date_fin=None,
                    branch_id=None) -> DataFrame:
    """Receipts, expenses and balance per day of the period, for days with either."""
    t = Tables(spark, data_dir)
    start, end = _cash_window(as_of, date_debut, date_fin)
    rec = (_cash_sales(t, start, end, branch_id).groupBy(F.to_date("created_at").alias("day"))
           .agg(F.sum("total").alias("recettes")))
    dep = (_cash_receptions(t, start, end, branch_id).groupBy(F.to_date("received_at").alias("day"))
           .agg(F.sum("montant").alias("depenses")))
    both = rec.join(dep, "day", "full_outer")
    r = money(F.coalesce(F.col("recettes"), F.lit(0)))
    d = money(F.coalesce(F.col("depenses"), F.lit(0)))
    return both.select("day", r.alias("recettes"), d.alias("depenses"), money(r - d).alias("balance_jour"))


def cash_book_journal(spark: SparkSession, data_dir: str, as_of=None, date_debut=None, date_fin=None,
                      branch_id=None) -> DataFrame:
    """Chronological journal of sale receipts and reception expenses with a running balance."""
    t = Tables(spark, data_dir)
    start, end = _cash_window(as_of, date_debut, date_fin)
    branches = t.branches.select("branch_id", F.col("name").alias("branch"))
    customers = t.customers.select("customer_id", "full_name")
    receipts = (_cash_sales(t, start, end, branch_id).join(customers, "customer_id", "left")
                .select(F.col("created_at").alias("at"), F.lit("RECETTE").alias("type"), "reference",
                        F.concat_ws(" - ", F.concat(F.lit("Vente "), F.col("payment_type")),
                                    F.col("full_name")).alias("libelle"),
                        money(F.col("total")).alias("montant"), "branch_id"))
    expenses = _cash_receptions(t, start, end, branch_id).select(
        F.col("received_at").alias("at"), F.lit("DEPENSE").alias("type"),
        F.col("reception_id").cast("string").alias("reference"),
        F.lit("Reception fournisseur").alias("libelle"), money(F.col("montant")).alias("montant"),
        "branch_id")
    journal = (receipts.unionByName(expenses).join(branches, "branch_id", "left")
               .withColumn("branch", F.coalesce(F.col("branch"), F.lit("")))
               .withColumn("type_order", F.when(F.col("type") == "RECETTE", 0).otherwise(1))
               .withColumn("signed", F.when(F.col("type") == "RECETTE", F.col("montant"))
                           .otherwise(-F.col("montant"))))
    order = [F.col("at"), F.col("type_order"), F.col("reference")]
    out = running_sum(journal, [], order, "signed", bucket=F.to_date("at"), out="solde_cumul",
                      row_number="seq")
    return out.select(F.col("seq").cast("bigint").alias("seq"), "at", "type", "reference", "libelle",
                      "montant", "branch", money(F.col("solde_cumul")).alias("solde_cumul"))


# ----------------------------------------------------------------------------- branch comparison

def _comparison_window(as_of, date_debut, date_fin):
    fin = parse_date_or_none(date_fin) or as_of_date(as_of)
    debut = parse_date_or_none(date_debut) or fin.replace(day=1)
    start = date_lit(debut).cast("timestamp")
    end = date_lit(fin + dt.timedelta(days=1)).cast("timestamp")  # up to 23:59:59.999999
    return start, end


def branch_comparison(spark: SparkSession, data_dir: str, as_of=None, date_debut=None,
                      date_fin=None) -> DataFrame:
    """KPIs per active branch over a period, branches without sales included."""
    t = Tables(spark, data_dir)
    start, end = _comparison_window(as_of, date_debut, date_fin)
    sales = tickets_in(t, start=start, end=end, columns=["sale_id", "branch_id", "customer_id", "total"])
    heads = sales.groupBy("branch_id").agg(
        F.sum("total").alias("ca"), F.count(F.lit(1)).alias("nb_ventes"),
        F.countDistinct("customer_id").alias("nb_clients_actifs"))
    # Cost and the top product both come from one (branch, product) aggregate of the lines, read once:
    # a window per branch (one row per product sold there) sums the cost and ranks the products.
    lines = lines_of(sales, t, ("line_id", "product_id", "quantity"))
    per_product = (lines.groupBy("branch_id", "product_id").agg(F.sum("quantity").alias("q"))
                   .join(t.products.select("product_id", "name", "purchase_price"), "product_id"))
    by_branch = Window.partitionBy("branch_id")
    ranked = per_product.select(
        "branch_id", "name", F.sum(F.col("q") * F.col("purchase_price")).over(by_branch).alias("cost"),
        F.row_number().over(by_branch.orderBy(F.desc_nulls_last("q"), F.asc("product_id"))).alias("r"),
        F.col("q").isNotNull().alias("has_q"))
    top = ranked.filter(F.col("r") == 1).select(
        "branch_id", "cost", F.when(F.col("has_q"), F.col("name")).alias("top_product"))
    active = t.branches.filter(F.col("is_active")).select(
        "branch_id", F.col("name").alias("branch_name"), "is_depot")
    joined = active.join(heads, "branch_id", "left").join(top, "branch_id", "left")
    ca = F.coalesce(F.col("ca"), F.lit(0)).cast("double")
    marge = ca - F.coalesce(F.col("cost"), F.lit(0)).cast("double")
    return joined.select(
        "branch_id", "branch_name", "is_depot", round_even(ca, 2).alias("ca"),
        F.coalesce(F.col("nb_ventes"), F.lit(0)).cast("bigint").alias("nb_ventes"),
        round_even(safe_div(ca, F.col("nb_ventes")), 2).alias("panier_moyen"),
        round_even(marge, 2).alias("marge_brute"),
        round_even(safe_div(marge * 100, ca), 1).alias("marge_pct"),
        F.coalesce(F.col("nb_clients_actifs"), F.lit(0)).cast("bigint").alias("nb_clients_actifs"),
        F.coalesce(F.col("top_product"), F.lit("—")).alias("top_product"))


RADAR_METRICS = [("ca", "CA"), ("nb_ventes", "Nb ventes"), ("panier_moyen", "Panier moyen"),
                 ("marge_pct", "Marge %"), ("nb_clients_actifs", "Clients actifs")]


def branch_radar(spark: SparkSession, data_dir: str, as_of=None, date_debut=None,
                 date_fin=None) -> DataFrame:
    """Branch KPIs as percent of the best branch, one row per (metric, branch)."""
    cmp_ = branch_comparison(spark, data_dir, as_of=as_of, date_debut=date_debut, date_fin=date_fin)
    stack = ", ".join(f"'{label}', CAST({col} AS DOUBLE)" for col, label in RADAR_METRICS)
    long = cmp_.selectExpr("branch_id", "branch_name",
                           f"stack({len(RADAR_METRICS)}, {stack}) AS (metric, v)")
    # One row per active branch and metric: the window holds a handful of rows per metric.
    mx = F.max("v").over(Window.partitionBy("metric"))
    den = F.when((mx == 0) | mx.isNull(), F.lit(1.0)).otherwise(mx)
    return long.select("metric", "branch_id", "branch_name",
                       round_even(F.col("v") / den * 100, 1).alias("value"))


def monthly_revenue_by_branch(spark: SparkSession, data_dir: str, as_of=None, date_debut=None,
                              date_fin=None) -> DataFrame:
    """Revenue per month ('yyyy-MM') and active branch over the comparison period."""
    t = Tables(spark, data_dir)
    start, end = _comparison_window(as_of, date_debut, date_fin)
    sales = tickets_in(t, start=start, end=end, columns=["branch_id", "total", "created_at"])
    active = t.branches.filter(F.col("is_active")).select("branch_id", F.col("name").alias("branch_name"))
    per = sales.groupBy(F.date_format("created_at", "yyyy-MM").alias("mois"), "branch_id").agg(
        F.sum("total").alias("ca"))
    return per.join(active, "branch_id").select("mois", "branch_id", "branch_name",
                                                money(F.col("ca")).alias("ca"))
