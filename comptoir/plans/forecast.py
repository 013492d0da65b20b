"""Demand forecasting per (product, branch) and restock alerts.

The per-series models are fitted with aggregations, not with a per-series
Python loop: the least-squares fit of ``y = β·t + α(weekday)`` has a closed form
from per-(series, weekday) sums (within-weekday demeaning), so every series is
fitted by one ``groupBy`` whatever the number of series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.common import as_of_text, money, round_even, ts
from comptoir.operators.facts import lines_of, tickets_in
from comptoir.plans.registry import record_metrics, recorded
from comptoir.plans.seasons import calendar_forecasts
from comptoir.sources import store
from comptoir.session import held
from comptoir.sources.tables import Tables

FORECAST_MONTHS = 6
HORIZON_DAYS = 30
WEEK_DAYS = 7
MIN_SERIES_DAYS = 3          # shorter series are not forecast
MIN_TREND_DAYS = 14          # linear trend with weekday effects from this length on
MIN_EVENT_DAYS = 30          # event-aware model from this length on
HIGH_CONFIDENCE_DAYS = 60
SAFETY_MARGIN = 0.10         # reorder quantity margin over the 30-day forecast

EVENT_MONTHS = 24            # history of the event-aware model: two years show what comes back each year

KEYS = ["product_id", "branch_id"]

# Algorithm labels stored with each forecast (the names readers of stored forecasts expect).
LABEL_TREND = "SKLEARN_LINEAR_TREND"
LABEL_NAIVE = "SEASONAL_NAIVE"
LABEL_EVENTS = "TREND_DOW_EVENTS"


def _daily_sales(t: Tables, start: Column, end: Column | None = None) -> DataFrame:
    """Quantity sold per (product, branch, day) of active products."""
    heads = tickets_in(t, start=start, end=end, columns=["sale_id", "branch_id", "created_at"])
    lines = (lines_of(heads, t, ("line_id", "product_id", "quantity"), drop_null_product=True,
                      drop_null_quantity=True)
             .join(t.products.filter(F.col("is_active")).select("product_id"), "product_id", "left_semi"))
    return lines.groupBy(*KEYS, F.to_date("created_at").alias("day")).agg(F.sum("quantity").alias("q"))


def _months_before(as_of, months: int) -> Column:
    return ts(as_of) - F.expr(f"INTERVAL {int(months) * 30} DAYS")


def demand_daily_series(spark: SparkSession, data_dir: str, as_of=None, months: int = FORECAST_MONTHS,
                        end: Column | None = None) -> DataFrame:
    """Dense daily quantity per (product, branch), zero-filled between first and last sale day.

    ``end`` leaves out the sales from that instant on.
    """
    daily = _daily_sales(Tables(spark, data_dir), _months_before(as_of, months), end)
    # Each series keeps its sale days as a map (at most one entry per day of the window), so the
    # dense series is an explode of its day range with look-ups: no join back to the daily sums.
    per = daily.groupBy(*KEYS).agg(F.min("day").alias("first"), F.max("day").alias("last"),
                                   F.map_from_entries(F.collect_list(F.struct("day", "q"))).alias("sold"))
    per = per.withColumn("series_days", (F.datediff("last", "first") + 1).cast("int")).filter(
        F.col("series_days") >= MIN_SERIES_DAYS)
    dense = per.select(*KEYS, "first", "series_days", "sold",
                       F.explode(F.sequence(F.col("first"), F.col("last"))).alias("day"))
    return dense.select(
        *KEYS, "day", F.coalesce(F.element_at("sold", F.col("day")), F.lit(0)).cast("bigint").alias("quantity"),
        F.datediff("day", "first").cast("int").alias("day_index"), "series_days")


def _series_fit(series: DataFrame) -> DataFrame:
    """One row per series: length, last day, trend slope and per-weekday (level, mean) as a map.

    Two aggregations: sums per (series, weekday), then per series.  The slope is
    β = Σ_d Sxy_d / Σ_d Sxx_d with within-weekday centred sums, α_d = ȳ_d − β·t̄_d.
    """
    s = series.select(*KEYS, "day", F.col("day_index").cast("double").alias("t"),
                      F.col("quantity").cast("double").alias("y"), F.weekday("day").alias("wd"))
    per_wd = s.groupBy(*KEYS, "wd").agg(
        F.count(F.lit(1)).alias("nd"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("day").alias("last"))
    per = per_wd.groupBy(*KEYS).agg(
        F.sum("nd").alias("n"), F.max("last").alias("last"), F.sum("sy").alias("total"),
        F.sum(F.col("stt") - F.col("st") * F.col("st") / F.col("nd")).alias("sxx"),
        F.sum(F.col("sty") - F.col("st") * F.col("sy") / F.col("nd")).alias("sxy"),
        F.collect_list(F.struct("wd", "nd", "st", "sy")).alias("wds"))   # at most 7 entries
    beta = F.coalesce(F.try_divide(F.col("sxy"), F.col("sxx")), F.lit(0.0))
    levels = F.map_from_entries(F.transform("wds", lambda w: F.struct(
        w["wd"], F.struct((w["sy"] / w["nd"] - F.col("beta") * w["st"] / w["nd"]).alias("alpha"),
                          (w["sy"] / w["nd"]).alias("mean")))))
    return per.withColumn("beta", beta).select(*KEYS, F.col("n").cast("int").alias("n"), "last", "beta",
                                               (F.col("total") / F.col("n")).alias("mean_q"), levels.alias("lv"))


def _total(arr: F.Column) -> F.Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def forecast_frame(spark: SparkSession, data_dir: str, as_of=None, months: int = FORECAST_MONTHS,
                   end: Column | None = None) -> DataFrame:
    """Unrounded 7- and 30-day forecasts per series, with algorithm and confidence, from the day after ``last``."""
    fit = _series_fit(demand_daily_series(spark, data_dir, as_of=as_of, months=months, end=end))
    n = F.col("n")

    # The 30 forecast days are evaluated inside the series row: no explode, no extra shuffle.
    def pred(h):
        wd = F.weekday(F.date_add(F.col("last"), h))
        lv = F.element_at(F.col("lv"), wd)
        trend = lv["alpha"] + F.col("beta") * (n - 1 + h)
        naive = F.coalesce(lv["mean"], F.col("mean_q"))
        return F.greatest(F.when(n >= MIN_TREND_DAYS, trend).otherwise(naive), F.lit(0.0))

    preds = F.transform(F.sequence(F.lit(1), F.lit(HORIZON_DAYS)), pred)
    return fit.select(*KEYS, _total(F.slice(preds, 1, WEEK_DAYS)).alias("f7"), _total(preds).alias("f30"),
                      F.when(n >= MIN_TREND_DAYS, LABEL_TREND).otherwise(LABEL_NAIVE).alias("algorithm"),
                      F.when(n >= MIN_TREND_DAYS, "MEDIUM").otherwise("LOW").alias("data_confidence"),
                      n.cast("int").alias("nb_jours_historique"), "last")


def _rounded(df: DataFrame) -> DataFrame:
    return df.select(*KEYS, round_even(F.col("f7"), 2).alias("forecast_7d"),
                     round_even(F.col("f30"), 2).alias("forecast_30d"), "algorithm", "data_confidence",
                     "nb_jours_historique")


def demand_forecast(spark: SparkSession, data_dir: str, as_of=None, months: int = FORECAST_MONTHS,
                    root: str | None = None) -> DataFrame:
    """7- and 30-day demand per series: trend + weekday levels (≥ 14 days) or seasonal naive.

    Recorded as the current DEMAND_FORECAST predictions of a new version, which notes how many series and alerts there are.
    """
    frame = held(forecast_frame(spark, data_dir, as_of=as_of, months=months))
    alerts = _alerts(frame, Tables(spark, data_dir), SAFETY_MARGIN).agg(F.count("*"), F.count_if("alerte_rupture")).first()
    return recorded(spark, root, "DEMAND_FORECAST", LABEL_TREND, {"as_of": as_of, "series": alerts[0], "alerts": alerts[1]},
                    _rounded(frame), "product", "product_id", "branch_id")


def demand_forecast_event_aware(spark: SparkSession, data_dir: str, as_of=None,
                                months: int = EVENT_MONTHS) -> DataFrame:
    """Forecast that also follows holidays (series of 30 days or more) and the time of the year (a year or more).

    See :mod:`comptoir.plans.seasons`.
    """
    daily = _daily_sales(Tables(spark, data_dir), _months_before(as_of, months))
    n, found = F.col("n"), calendar_forecasts(daily, MIN_SERIES_DAYS, WEEK_DAYS, HORIZON_DAYS)
    algorithm = F.when(n >= MIN_EVENT_DAYS, LABEL_EVENTS).when(n >= MIN_TREND_DAYS, LABEL_TREND).otherwise(LABEL_NAIVE)
    confidence = F.when(n >= HIGH_CONFIDENCE_DAYS, "HIGH").when(n >= MIN_TREND_DAYS, "MEDIUM").otherwise("LOW")
    return _rounded(found.select(*KEYS, "f7", "f30", algorithm.alias("algorithm"), confidence.alias("data_confidence"),
                                 n.alias("nb_jours_historique")))


def restock_alerts(spark: SparkSession, data_dir: str, as_of=None, months: int = FORECAST_MONTHS,
                   safety_margin: float = SAFETY_MARGIN) -> DataFrame:
    """Stock-out alert and recommended reorder quantity per forecast series."""
    return _alerts(forecast_frame(spark, data_dir, as_of=as_of, months=months), Tables(spark, data_dir), safety_margin)


def shortest_stocks(spark: SparkSession, data_dir: str, as_of=None, top: int = 12) -> DataFrame:
    """The ``top`` products and branches with the least stock left in a week's time, beside the stock and minimum of today."""
    left = restock_alerts(spark, data_dir, as_of=as_of).select(
        *KEYS, "product_name", "stock_disponible", "seuil_min", "stock_prevu_j7", "alerte_rupture")
    return left.orderBy("stock_prevu_j7", *KEYS).limit(top)


def _alerts(fc: DataFrame, t: Tables, safety_margin: float) -> DataFrame:
    stock = t.stock_levels.select(*KEYS, "quantity")
    prod = t.products.select("product_id", "sku", F.col("name").alias("product_name"), "min_stock_threshold")
    j = fc.join(stock, KEYS, "left").join(prod, "product_id", "left")
    s = F.coalesce(F.col("quantity"), F.lit(0))
    return j.select(
        *KEYS, "sku", "product_name", s.cast("int").alias("stock_disponible"),
        F.col("min_stock_threshold").cast("int").alias("seuil_min"),
        round_even(s - F.col("f7"), 2).alias("stock_prevu_j7"),
        ((s < F.col("min_stock_threshold")) | ((s - F.col("f7")) < 0)).alias("alerte_rupture"),
        round_even(F.greatest(F.col("f30") - s, F.lit(0.0)) * (1 + safety_margin), 2)
        .alias("quantite_recommandee"))


def forecast_backtest(spark: SparkSession, data_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Errors of the forecast made 30 days ago against what was sold since, per algorithm and over all series.

    The errors are stored as metrics of the demand forecast's model version.
    """
    first = as_of_text(dt.datetime.fromisoformat(as_of_text(as_of)) - dt.timedelta(days=HORIZON_DAYS))
    made = forecast_frame(spark, data_dir, as_of=first, end=ts(first)).select(
        *KEYS, "algorithm", "last", round_even(F.col("f30"), 2).alias("forecast"))
    sold = _daily_sales(Tables(spark, data_dir), _months_before(first, FORECAST_MONTHS))
    since = F.col("day").between(F.date_add("last", 1), F.date_add("last", HORIZON_DAYS))
    actual = F.coalesce(F.sum(F.when(since, F.col("q"))), F.lit(0))
    errors = made.join(sold, KEYS, "left").groupBy(*KEYS, "algorithm", "forecast").agg(actual.alias("actual")).select(
        "algorithm", "actual", (F.col("forecast") - F.col("actual")).alias("error"))
    measures = [F.count("*").alias("series"), F.avg(F.abs("error")).alias("mae"),
                F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
                F.avg(F.when(F.col("actual") > 0, F.abs("error") / F.col("actual"))).alias("mape")]
    per_algorithm = errors.groupBy("algorithm").agg(*measures)
    out = per_algorithm.unionByName(errors.agg(*measures).withColumn("algorithm", F.lit("ALL")))
    rows = out.collect()      # one row per algorithm and one for all
    total = next(r for r in rows if r["algorithm"] == "ALL")
    record_metrics(spark, root, "DEMAND_FORECAST", "BACKTEST", {m: total[m] for m in ("mae", "rmse", "mape")})
    return spark.createDataFrame(rows, out.schema)


# Dated holidays with the days before and after them in which demand moves.
UPLIFT_EVENTS = [
    ("TABASKI", "2023-06-28", 7, 3), ("TABASKI", "2024-06-16", 7, 3),
    ("RAMADAN", "2023-03-23", 3, 30), ("RAMADAN", "2024-03-11", 3, 30),
    ("INDEPENDENCE", "2023-08-05", 1, 1), ("INDEPENDENCE", "2024-08-05", 1, 1),
    ("CHRISTMAS", "2023-12-25", 5, 2), ("CHRISTMAS", "2024-12-25", 5, 2),
]
USUAL_DAYS = 28


def holiday_demand_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand of each product category around a holiday over that of the four weeks before it."""
    t = Tables(spark, data_dir)
    lines = lines_of(tickets_in(t, columns=["sale_id", "created_at"]), t, ("line_id", "product_id", "quantity"),
                     drop_null_quantity=True)
    daily = (lines.join(t.products.select("product_id", "category"), "product_id")
             .groupBy("category", F.to_date("created_at").alias("day")).agg(F.sum("quantity").alias("q")))
    events = spark.createDataFrame(UPLIFT_EVENTS, "event string, event_date string, before int, after int").select(
        "event", F.to_date("event_date").alias("event_date"), (F.col("before") + F.col("after") + 1).alias("days"),
        F.expr("date_sub(to_date(event_date), before)").alias("start"),
        F.expr("date_add(to_date(event_date), after)").alias("end"))
    near = daily.join(F.broadcast(events), F.col("day").between(F.date_sub("start", USUAL_DAYS), F.col("end")))
    inside = F.col("day") >= F.col("start")
    sums = near.groupBy("event", "event_date", "days", "category").agg(
        F.coalesce(F.sum(F.when(inside, F.col("q"))), F.lit(0)).alias("inside"),
        F.coalesce(F.sum(F.when(~inside, F.col("q"))), F.lit(0)).alias("usual"))
    return sums.select("event", "event_date", "category", (F.col("inside") / F.col("days")).alias("window_daily"),
                       (F.col("usual") / USUAL_DAYS).alias("usual_daily")).withColumn(
        "uplift", F.try_divide("window_daily", "usual_daily"))


def restock_order_plan(spark: SparkSession, data_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """What to order from which supplier, and its cost, for every product that an alert says to restock.

    The order lists are stored as ``restock_orders``, one folder per supplier; products that no supplier
    ever delivered are stored as ``restock_without_supplier``.
    """
    t = Tables(spark, data_dir)
    needs = (restock_alerts(spark, data_dir, as_of=as_of)
             .filter(F.col("alerte_rupture") & (F.col("quantite_recommandee") > 0)).groupBy("product_id")
             .agg(F.count("*").alias("branches"), F.ceil(F.sum(F.col("quantite_recommandee").cast("decimal(18,2)"))).alias("quantity")))
    received = (t.reception_lines.filter((F.col("status") == "VALIDEE") & (F.col("received_at") < ts(as_of)))
                .groupBy("product_id").agg(F.max_by(F.struct("supplier_id", "unit_purchase_price"),
                                                    F.struct("received_at", "reception_line_id")).alias("r")))
    price = F.coalesce("r.unit_purchase_price", "purchase_price")
    plan = (needs.join(received, "product_id", "left").join(t.products.select("product_id", "purchase_price"), "product_id", "left")
            .select("product_id", F.col("r.supplier_id").alias("supplier_id"), "branches",
                    F.col("quantity").cast("bigint").alias("quantity"), money(price, 12).alias("unit_price"),
                    money(F.col("quantity").cast("decimal(18,0)") * price).alias("cost")))
    plan = held(plan)
    store.replace(spark, "restock_orders", plan.filter("supplier_id IS NOT NULL"), root, by=["supplier_id"])
    store.replace(spark, "restock_without_supplier", plan.filter("supplier_id IS NULL"), root)
    return plan


def branch_transfer_plan(spark: SparkSession, data_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """What branches that have more than they need should send to those about to run out.

    A branch gives what its stock holds beyond its alert threshold and its demand of the next 30 days.  For each product the
    largest need is filled first, from the largest surplus.  Needs and surpluses laid end to end in that order
    overlap where one serves the other.  The transfers are stored as drafts, one for each pair of branches.
    """
    t = Tables(spark, data_dir)
    frame = held(forecast_frame(spark, data_dir, as_of=as_of))
    alerts = _alerts(frame, t, SAFETY_MARGIN).filter("alerte_rupture").select(*KEYS, "quantite_recommandee")
    open_branches = t.branches.filter("is_active").select("branch_id")
    needs = alerts.join(open_branches, "branch_id", "left_semi").select(*KEYS, F.ceil("quantite_recommandee").alias("n"))
    keep = F.greatest("min_stock_threshold", F.coalesce(F.ceil("forecast_30d"), F.lit(0)))
    surplus = (t.stock_levels.select(*KEYS, "quantity").dropDuplicates(KEYS).join(t.branches.select("branch_id"), "branch_id", "left_semi")
               .join(t.products.select("product_id", "min_stock_threshold"), "product_id").join(_rounded(frame), KEYS, "left")
               .join(alerts, KEYS, "left_anti").select(*KEYS, (F.col("quantity") - keep).alias("n")))

    def end_to_end(rows: DataFrame, branch: str) -> DataFrame:
        order = Window.partitionBy("product_id").orderBy(F.desc("n"), "branch_id")       # as many rows as branches
        return rows.filter("n > 0").select("product_id", F.col("branch_id").alias(branch), F.sum("n").over(order).alias(branch + "_end"), "n").withColumn(
            branch + "_start", F.col(branch + "_end") - F.col("n")).drop("n")

    source, destination = end_to_end(surplus, "source_branch_id"), end_to_end(needs, "destination_branch_id")
    moved = F.least("source_branch_id_end", "destination_branch_id_end") - F.greatest("source_branch_id_start", "destination_branch_id_start")
    plan = held(source.join(destination, "product_id").withColumn("quantity", moved.cast("bigint")).filter("quantity > 0").select(
        "product_id", "source_branch_id", "destination_branch_id", "quantity"))
    pair = F.concat_ws("-", F.lit("PLAN"), "source_branch_id", "destination_branch_id")
    store.replace(spark, "planned_transfers", plan.select(pair.alias("transfer"), F.lit("BROUILLON").alias("status"), *plan.columns), root)
    return plan
