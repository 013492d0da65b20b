"""Product and customer segmentation: ABC/XYZ classes, RFM segments, churn risk,
cohort retention, lifetime value, and the business-context indicators
(treasury stress, informal credit, calendar flags).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.calendar import calendar_flags
from comptoir.functions.common import (
    as_of_date, clamp, clip, date_lit, parse_date_or_none, round_even, safe_div, ts,
)
from comptoir.operators.facts import lines_of, tickets_in
from comptoir.operators.quantiles import exact_median
from comptoir.operators.running import running_sum
from comptoir.plans.features import RFM_MONTHS, customer_rfm_features, features_at
from comptoir.plans.registry import recorded
from comptoir.sources.tables import Tables

ABC_MONTHS = 6
ABC_A_MAX_SHARE = 0.80   # cumulative revenue share closing class A
ABC_B_MAX_SHARE = 0.95   # cumulative revenue share closing class B
XYZ_X_MAX_CV = 0.5       # weekly-demand coefficient of variation below which demand is regular
XYZ_Y_MAX_CV = 1.0

SEGMENTS = ["CHAMPIONS", "REGULIERS", "A_RISQUE", "OCCASIONNELS"]  # rank 1..4

CHURN_LEVELS = [  # (upper bound of the probability, level, recommended action)
    (0.30, "FAIBLE", "Maintenir la relation standard"),
    (0.60, "MODERE", "Envoyer une offre de fidélité"),
    (0.80, "ELEVE", "Relance personnalisée recommandée"),
    (1.00, "CRITIQUE", "Contact direct urgent — risque de perte définitive"),
]
CHURN_FREQUENCY_DAMPING = 0.25


def _window_start(as_of, months: int) -> F.Column:
    return ts(as_of) - F.expr(f"INTERVAL {int(months) * 30} DAYS")


# ----------------------------------------------------------------------------- ABC / XYZ

def abc_xyz_classification(spark: SparkSession, data_dir: str, as_of=None, months: int = ABC_MONTHS,
                           root: str | None = None) -> DataFrame:
    """The classes of :func:`product_classes`, recorded as the current ABC_XYZ predictions of a new version."""
    rows = product_classes(spark, data_dir, as_of=as_of, months=months)
    return recorded(spark, root, "ABC_XYZ", "CUMULATIVE_SHARE_CV", {"as_of": as_of}, rows, "product", "product_id")


def product_classes(spark: SparkSession, data_dir: str, as_of=None, months: int = ABC_MONTHS) -> DataFrame:
    """ABC class by cumulative revenue share and XYZ class by weekly-demand variability;
    active products without sales are listed as dead stock."""
    t = Tables(spark, data_dir)
    heads = tickets_in(t, start=_window_start(as_of, months), columns=["sale_id", "created_at"])
    lines = lines_of(heads, t, ("line_id", "product_id", "quantity", "line_total"),
                     drop_null_product=True, drop_null_quantity=True)
    # One aggregation of the facts per (product, week) feeds both the revenue ranking and the
    # weekly-demand variation, so the sale-line join is computed once.
    weekly = lines.groupBy("product_id", F.date_trunc("week", "created_at").alias("week")).agg(
        F.sum("quantity").alias("q"), F.sum("line_total").alias("rev_w"))
    # One row per product (bounded by the catalogue), read three times below.
    per_product = weekly.groupBy("product_id").agg(
        F.sum("rev_w").alias("rev"), F.stddev_pop("q").alias("sd"), F.avg("q").alias("mean"))
    revenue = per_product.select("product_id", "rev")
    total = revenue.agg(F.sum("rev").alias("grand_total"))
    # Cumulative share in (revenue desc, product asc) order.  Buckets of revenue
    # magnitude (monotone with the order) spread the running sum over many tasks.
    bucket = -F.floor(F.log10(F.greatest(F.col("rev").cast("double"), F.lit(1e-6))) * 20)
    ranked = running_sum(revenue, [], [F.desc("rev"), F.asc("product_id")], "rev", bucket=bucket,
                         out="cum").crossJoin(F.broadcast(total))
    share = F.col("cum").cast("double") / F.col("grand_total").cast("double")
    cv = F.when(F.col("mean") != 0, round_even(F.col("sd") / F.col("mean"), 3))
    sold = (ranked.join(per_product.select("product_id", "sd", "mean"), "product_id", "left")
            .select("product_id", F.col("rev").cast("double").alias("revenue"),
                    F.when(share <= ABC_A_MAX_SHARE, "A").when(share <= ABC_B_MAX_SHARE, "B")
                    .otherwise("C").alias("abc_class"),
                    cv.alias("cv"), F.lit(False).alias("dead_stock")))
    unsold = (t.products.filter(F.col("is_active")).select("product_id")
              .join(revenue.select("product_id"), "product_id", "left_anti")
              .select("product_id", F.lit(0.0).alias("revenue"), F.lit("C").alias("abc_class"),
                      F.lit(None).cast("double").alias("cv"), F.lit(True).alias("dead_stock")))
    rows = sold.unionByName(unsold)
    xyz = (F.when(F.col("cv").isNull(), "Z").when(F.col("cv") < XYZ_X_MAX_CV, "X")
           .when(F.col("cv") <= XYZ_Y_MAX_CV, "Y").otherwise("Z"))
    return rows.join(t.products.select("product_id", "name", "sku"), "product_id", "left").select(
        "product_id", "name", "sku", "revenue", "abc_class", "cv", xyz.alias("xyz_class"), "dead_stock")


def abc_class_summary(spark: SparkSession, data_dir: str, as_of=None, months: int = ABC_MONTHS) -> DataFrame:
    """Product count, dead stock and revenue per (ABC, XYZ) class pair."""
    rows = product_classes(spark, data_dir, as_of=as_of, months=months)
    per = rows.groupBy("abc_class", "xyz_class").agg(
        F.count(F.lit(1)).alias("products"), F.count_if(F.col("dead_stock")).alias("dead_stock"),
        F.sum("revenue").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())   # at most 9 rows
    return per.select("abc_class", "xyz_class", F.col("products").cast("bigint").alias("products"),
                      F.col("dead_stock").cast("bigint").alias("dead_stock"), "revenue",
                      safe_div(F.col("revenue"), total).alias("revenue_share"))


# ----------------------------------------------------------------------------- RFM

def _rfm(spark: SparkSession, data_dir: str, as_of, months: int) -> DataFrame:
    """Recency, frequency and monetary values; the feature store has those of the usual window."""
    if months == RFM_MONTHS:
        return features_at(spark, data_dir, "fs_customer_rfm", as_of)
    return customer_rfm_features(spark, data_dir, as_of=as_of, months=months)


def rfm_median_segments(spark: SparkSession, data_dir: str, as_of=None, months: int = 12) -> DataFrame:
    """Four segments from recency and a frequency-monetary score against their medians."""
    rfm = _rfm(spark, data_dir, as_of, months).select(
        "customer_id", F.col("recency_days").alias("recency"), "frequency",
        F.col("monetary").cast("double").alias("monetary"))
    max_m = rfm.agg(F.max("monetary").alias("max_m"))
    # One row per customer, read by the two medians and the labelling.
    scored = rfm.crossJoin(F.broadcast(max_m)).withColumn(
        "fm_score", F.col("frequency") + F.col("monetary") / F.greatest(F.col("max_m"), F.lit(1.0)))
    # Recency is a whole number of days within the window: the built-in median keeps one counter per
    # distinct day.  The score is continuous: its median is bracketed first (see exact_median).
    med = scored.agg(F.median("recency").alias("med_r")).crossJoin(exact_median(scored, "fm_score", "med_fm"))
    j = scored.crossJoin(F.broadcast(med))
    recent = F.col("recency") <= F.col("med_r")
    strong = F.col("fm_score") >= F.col("med_fm")
    segment = (F.when(recent & strong, "CHAMPIONS").when(recent, "REGULIERS")
               .when(strong, "A_RISQUE").otherwise("OCCASIONNELS"))
    return j.select("customer_id", F.col("recency").cast("int").alias("recency"), "frequency", "monetary",
                    "fm_score", segment.alias("segment"), F.lit("RULE_BASED_QUANTILES").alias("method"))


def segment_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Customers per segment, always the four segments in rank order."""
    seg = rfm_median_segments(spark, data_dir, as_of=as_of)
    counts = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"),
                                        F.avg("monetary").alias("avg_monetary"))
    dims = spark.createDataFrame([(s, i + 1) for i, s in enumerate(SEGMENTS)], "segment string, rank int")
    total = F.sum("c").over(Window.partitionBy())   # four rows
    return (dims.join(counts, "segment", "left")
            .withColumn("c", F.coalesce(F.col("customers"), F.lit(0)).cast("bigint"))
            .select("segment", "rank", F.col("c").alias("customers"),
                    safe_div(F.col("c").cast("double"), total).alias("share"), "avg_monetary")
            .orderBy("rank"))


def churn_risk(spark: SparkSession, data_dir: str, as_of=None, min_probability=None,
               months: int = 12) -> DataFrame:
    """Churn probability by exponential decay on recency, damped for frequent buyers."""
    rfm = _rfm(spark, data_dir, as_of, months)
    # Whole days within the window: the built-in exact median holds one counter per distinct day.
    scal = rfm.agg(F.median("recency_days").alias("med_r"), F.max("frequency").alias("max_f"))
    lam = F.log(F.lit(2.0)) / F.greatest(F.col("med_r"), F.lit(1.0))
    p0 = round_even(clip(1 - F.exp(-lam * F.col("recency_days")), 0.0, 1.0), 4)
    damp = 1 - CHURN_FREQUENCY_DAMPING * F.col("frequency") / F.greatest(F.col("max_f"), F.lit(1)).cast("double")
    p = round_even(clip(p0 * damp, 0.0, 1.0), 4)
    df = rfm.crossJoin(F.broadcast(scal)).select(
        "customer_id", F.col("recency_days").cast("int").alias("recency"), "frequency",
        p.alias("churn_probability"))
    level = F.when(F.col("churn_probability") <= CHURN_LEVELS[0][0], CHURN_LEVELS[0][1])
    action = F.when(F.col("churn_probability") <= CHURN_LEVELS[0][0], CHURN_LEVELS[0][2])
    for bound, name, text in CHURN_LEVELS[1:-1]:
        level = level.when(F.col("churn_probability") <= bound, name)
        action = action.when(F.col("churn_probability") <= bound, text)
    level = level.otherwise(CHURN_LEVELS[-1][1])
    action = action.otherwise(CHURN_LEVELS[-1][2])
    df = df.select("*", level.alias("churn_risk"), action.alias("churn_action"))
    if min_probability is not None:
        df = df.filter(F.col("churn_probability") >= float(min_probability))
    return df


# ----------------------------------------------------------------------------- cohorts and CLV

def customer_cohorts(spark: SparkSession, data_dir: str, as_of=None, months: int = 12) -> DataFrame:
    """Retention matrix: per first-purchase month, share of customers buying again each later month."""
    t = Tables(spark, data_dir)
    months = clamp(months, 1, 24)
    today = as_of_date(as_of)
    start = today.replace(day=1) - dt.timedelta(days=31 * months)
    sales = (tickets_in(t, start=date_lit(start).cast("timestamp"), columns=["customer_id", "created_at"])
             .filter(F.col("customer_id").isNotNull()))
    # Distinct (customer, month) pairs, read for the cohorts and for the counts.
    active = sales.select("customer_id", F.trunc(F.to_date("created_at"), "month").alias("m")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("m").alias("cohort_m"))
    tagged = active.join(cohort, "customer_id")
    delta = F.months_between("m", "cohort_m").cast("int")
    counts = tagged.groupBy("cohort_m", delta.alias("delta")).agg(F.count(F.lit(1)).alias("count"))
    sizes = cohort.groupBy("cohort_m").agg(F.count(F.lit(1)).alias("size"))
    grid = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("delta"))
    out = grid.join(counts, ["cohort_m", "delta"], "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))
    return out.select(
        F.date_format("cohort_m", "yyyy-MM").alias("cohort"), "delta",
        F.date_format(F.add_months("cohort_m", F.col("delta")), "yyyy-MM").alias("month_label"),
        F.col("size").cast("bigint").alias("size"), "count",
        round_even(F.col("count") / F.col("size") * 100, 1).alias("rate"))


def cohort_summary(spark: SparkSession, data_dir: str, as_of=None, months: int = 12) -> DataFrame:
    """Number of cohorts, customers covered, mean month-1 retention, furthest month with a return."""
    cells = customer_cohorts(spark, data_dir, as_of=as_of, months=months)
    agg = cells.agg(
        F.count_distinct("cohort").alias("cohorts"),
        F.sum(F.when(F.col("delta") == 0, F.col("size"))).alias("customers"),
        F.avg(F.when(F.col("delta") == 1, F.col("rate"))).alias("m1"),
        F.max(F.when(F.col("count") > 0, F.col("delta"))).alias("max_delta"))
    return agg.select(F.col("cohorts").cast("bigint").alias("cohorts"),
                      F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
                      F.coalesce(round_even(F.col("m1"), 1), F.lit(0.0)).alias("avg_retention_m1"),
                      F.coalesce(F.col("max_delta"), F.lit(0)).cast("int").alias("max_delta_seen"))


def _lifetime_values(t: Tables) -> DataFrame:
    """Lifetime value of every customer with purchases: basket × monthly frequency × estimated lifetime."""
    per = (tickets_in(t, columns=["customer_id", "total", "created_at"])
           .join(t.customers.select("customer_id"), "customer_id", "left_semi")
           .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("ca"),
                                       F.min("created_at").alias("first"), F.max("created_at").alias("last")))
    cal_months = ((F.year("last") - F.year("first")) * 12 + (F.month("last") - F.month("first")))
    months = F.when(F.col("first") == F.col("last"), F.lit(1)).otherwise(F.greatest(F.lit(1), cal_months))
    n = F.col("n")
    life = F.when(n >= 4, F.greatest(F.lit(6), F.least(F.lit(36), 2 * F.col("months")))).otherwise(
        F.greatest(F.lit(3), F.least(F.lit(36), 6 * n, 2 * F.col("months"))))
    return (per.withColumn("months", months.cast("int"))
            .withColumn("ca_d", F.col("ca").cast("double"))
            .withColumn("basket", F.col("ca_d") / n)
            .withColumn("freq", n / F.col("months"))
            .withColumn("life", life.cast("int"))
            .withColumn("clv", F.col("basket") * F.col("freq") * F.col("life")))


def lifetime_value_statistics(spark: SparkSession, data_dir: str, min_clv: float = 0.0) -> DataFrame:
    """Number of customers and mean, median, highest and lowest lifetime value over all of them."""
    values = _lifetime_values(Tables(spark, data_dir)).select(round_even(F.col("clv"), 2).alias("clv")).filter(
        F.col("clv") >= float(min_clv))
    found = values.agg(F.count("*").alias("customers"), F.avg("clv").alias("clv_moyen"), F.max("clv").alias("clv_max"),
                       F.min("clv").alias("clv_min")).crossJoin(exact_median(values, "clv", "clv_median", upper=True))
    return found.select("customers", *[F.coalesce(round_even(F.col(c), 2), F.lit(0.0)).alias(c)
                                       for c in ("clv_moyen", "clv_median", "clv_max", "clv_min")])


def customer_lifetime_value(spark: SparkSession, data_dir: str, limit: int = 50, min_clv: float = 0.0,
                            as_of=None) -> DataFrame:
    """The customers with the highest estimated lifetime value."""
    t = Tables(spark, data_dir)
    limit = clamp(limit, 1, 200)
    cust = t.customers.select("customer_id", "full_name", "customer_type")
    n = F.col("n")
    df = _lifetime_values(t).filter(F.col("clv") >= float(min_clv))
    top = df.orderBy(F.desc("clv"), F.asc("customer_id")).limit(limit)
    return top.join(cust, "customer_id").select(
        "customer_id", "full_name", "customer_type", n.cast("bigint").alias("nb_commandes"),
        round_even(F.col("ca_d"), 2).alias("ca_total"), round_even(F.col("basket"), 2).alias("panier_moyen"),
        F.to_date("first").alias("premier_achat"), F.to_date("last").alias("dernier_achat"),
        F.col("months").alias("duree_mois"), round_even(F.col("freq"), 3).alias("frequence_mensuelle"),
        F.col("life").alias("duree_vie_estimee_mois"), round_even(F.col("clv"), 2).alias("clv_estime"),
        round_even(F.least(F.lit(1.0), n / 5.0), 2).alias("data_confidence"),
    ).orderBy(F.desc("clv_estime"), F.asc("customer_id"))


# ----------------------------------------------------------------------------- business context

STRESS_LEVELS = [  # (exclusive upper bound of the index, level, label, recommendation)
    (0.10, "LOW", "Faible", "Situation saine — continuer le suivi normal"),
    (0.25, "MEDIUM", "Modéré", "Surveillance accrue des échéances en cours"),
    (None, "HIGH", "Élevé", "Relances prioritaires — risque de rupture de trésorerie"),
]


def treasury_stress_index(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Share of late instalments among those due in the last 90 days, as a stress level."""
    t = Tables(spark, data_dir)
    cutoff = date_lit(as_of_date(as_of) - dt.timedelta(days=90))
    pay = t.customer_payments.filter((F.col("due_date") >= cutoff)
                                     & F.col("status").isin("PENDING", "LATE", "PAID"))
    agg = pay.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "LATE").alias("late"))
    taux = safe_div(F.col("late").cast("double"), F.col("n"))
    df = agg.select(round_even(taux, 3).alias("indice_stress_tresorerie"),
                    round_even(taux * 100, 1).alias("taux_retard_pct"),
                    F.col("n").cast("bigint").alias("paiements_analyses"))
    idx = F.col("indice_stress_tresorerie")
    cols = {}
    for pos, name in ((1, "niveau"), (2, "label"), (3, "recommandation")):
        expr = None
        for bound, *vals in STRESS_LEVELS[:-1]:
            expr = (F.when(idx < bound, vals[pos - 1]) if expr is None
                    else expr.when(idx < bound, vals[pos - 1]))
        cols[name] = expr.otherwise(STRESS_LEVELS[-1][pos])
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def informal_credit_exposure(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Share of customers active in the last 90 days without any payment record."""
    t = Tables(spark, data_dir)
    since = date_lit(as_of_date(as_of) - dt.timedelta(days=90)).cast("timestamp")
    active = (tickets_in(t, start=since, columns=["customer_id"])
              .filter(F.col("customer_id").isNotNull()).distinct())
    without = active.join(t.customer_payments.select("customer_id"), "customer_id", "left_anti")
    a = active.agg(F.count(F.lit(1)).alias("actifs"))
    w = without.agg(F.count(F.lit(1)).alias("sans"))
    prop = round_even(safe_div(F.col("sans").cast("double"), F.col("actifs")), 3)
    return a.crossJoin(F.broadcast(w)).select(
        F.col("actifs").cast("bigint").alias("clients_actifs_90j"),
        F.col("sans").cast("bigint").alias("clients_sans_historique_formel"),
        prop.alias("propension_credit_informel"), round_even(prop * 100, 1).alias("pct"))


def context_snapshot(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row of business context for the day of ``as_of``."""
    day = spark.range(1).select(date_lit(as_of_date(as_of)).alias("day"))
    cal = calendar_flags(day, "day")
    stress = treasury_stress_index(spark, data_dir, as_of=as_of).select("indice_stress_tresorerie", "niveau")
    informal = informal_credit_exposure(spark, data_dir, as_of=as_of).select("propension_credit_informel")
    return cal.crossJoin(stress).crossJoin(informal)


def calendar_context(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Calendar flags of every day from ``start_date`` to ``end_date`` (default: the days that tickets span)."""
    day = F.to_date("created_at")
    bounds = Tables(spark, data_dir).tickets.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    given = {"first": parse_date_or_none(start_date), "last": parse_date_or_none(end_date)}
    bounds = bounds.withColumns({name: date_lit(d) for name, d in given.items() if d})
    days = bounds.filter("first <= last").select(F.explode(F.sequence("first", "last")).alias("day"))
    return calendar_flags(days)
