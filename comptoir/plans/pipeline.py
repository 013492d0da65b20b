"""Nightly and hourly entry points: train every analytic in turn, the hourly
anomaly scoring with the stored forest, and the unified alert feed.
"""

from __future__ import annotations

import traceback

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.plans import anomaly, basket, credit, features, forecast, models, recent, registry, reports, segments
from comptoir.session import held, warehouse_dir
from comptoir.sources import store

MODEL_TYPES = ["ABC_XYZ", "DEMAND_FORECAST", "CREDIT_SCORE", "ANOMALY_DETECTION", "RFM_SEGMENTATION",
               "MARKET_BASKET"]


class Skipped(Exception):
    """The model's input is too small to train on."""


def _train_abc(spark, data_dir, as_of, root):
    return segments.abc_xyz_classification(spark, data_dir, as_of=as_of, root=root).count()


def _train_forecast(spark, data_dir, as_of, root):
    return forecast.demand_forecast(spark, data_dir, as_of=as_of, root=root).count()


def _train_credit(spark, data_dir, as_of, root):
    return models.credit_forest_score(spark, data_dir, as_of=as_of, root=root).count()


def _train_anomaly(spark, data_dir, as_of, root):
    feats = held(features.features_at(spark, data_dir, "fs_transaction_features", as_of, root))
    if feats.count() < anomaly.MIN_SALES:
        raise Skipped("fewer than 10 sales")
    nodes = models.isolation_forest_fit(feats)
    version = registry.register_model(spark, root, "ANOMALY_DETECTION", "ISOLATION_FOREST", {"as_of": as_of})
    store.publish(spark, root, "anomaly_model", {"nodes": nodes}, meta=version)
    flagged = models.flag_lowest(models.isolation_forest_score(
        spark, feats, store.read_current(spark, root, "anomaly_model", "nodes")))
    rows = anomaly.explain_flagged(spark, data_dir, flagged, as_of=as_of)
    return registry.record_predictions(spark, root, "ANOMALY_DETECTION", version, rows, "sale", "sale_id", "branch_id")


def _train_rfm(spark, data_dir, as_of, root):
    rows = models.rfm_kmeans_segments(spark, data_dir, as_of=as_of)
    return registry.recorded(spark, root, "RFM_SEGMENTATION", "KMEANS", {"as_of": as_of, "k": 4}, rows, "customer", "customer_id").count()


def _train_basket(spark, data_dir, as_of, root):
    items = basket.basket_items(spark, data_dir, as_of=as_of)
    if items.select("sale_id").distinct().count() < basket.MIN_BASKETS:
        raise Skipped("fewer than 30 baskets")
    return basket.association_rules(spark, data_dir, as_of=as_of, root=root).count()


TRAINERS = {"ABC_XYZ": _train_abc, "DEMAND_FORECAST": _train_forecast, "CREDIT_SCORE": _train_credit,
            "ANOMALY_DETECTION": _train_anomaly, "RFM_SEGMENTATION": _train_rfm, "MARKET_BASKET": _train_basket}


def ml_train_all(spark: SparkSession, data_dir: str, as_of=None, warehouse: str | None = None,
                 refresh_features: bool = True) -> DataFrame:
    """Refresh the feature store, then train every analytic in turn; one failure does not stop the others."""
    root = warehouse_dir(spark, warehouse)
    if refresh_features:
        features.etl_daily_feature_store(spark, data_dir, as_of=as_of, warehouse=warehouse)
    results = []
    for model_type in MODEL_TYPES:
        try:
            n = TRAINERS[model_type](spark, data_dir, as_of, root)
            results.append((model_type, "OK", int(n)))
        except Skipped:
            results.append((model_type, "SKIPPED", 0))
        except Exception:
            traceback.print_exc()
            results.append((model_type, "FAILED", 0))
    return spark.createDataFrame(results, "model_type string, status string, n_predictions bigint")


def anomaly_hourly_scoring(spark: SparkSession, data_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Scores the trailing 30 days with the stored isolation forest (trained first if none is stored)
    and replaces the stored anomaly list.

    Only tickets new since the last run are read (see :mod:`comptoir.plans.recent`).  With fewer than 10 sales the list is empty.
    """
    root = warehouse_dir(spark, warehouse)
    feats = held(recent.recent_transaction_features(spark, data_dir, as_of, warehouse))
    flagged = feats.limit(0).withColumn("score", F.lit(0.0))
    if feats.count() >= anomaly.MIN_SALES:
        if store.current_version(spark, root, "anomaly_model") is None:
            version = registry.register_model(spark, root, "ANOMALY_DETECTION", "ISOLATION_FOREST", {"as_of": as_of})
            store.publish(spark, root, "anomaly_model", {"nodes": models.isolation_forest_fit(feats)}, meta=version)
        flagged = models.flag_lowest(models.isolation_forest_score(spark, feats, store.read_current(spark, root, "anomaly_model", "nodes")))
    rows = anomaly.explain_flagged(spark, data_dir, flagged, as_of=as_of, feats=feats)
    registry.record_predictions(spark, root, "ANOMALY_DETECTION", store.current_version(spark, root, "anomaly_model") or "",
                                rows, "sale", "sale_id", "branch_id")
    return registry.read_predictions(spark, root, "ANOMALY_DETECTION").select(
        F.col("entity_id").cast("bigint").alias("sale_id"), "branch_id",
        F.get_json_object("payload_json", "$.score").cast("double").alias("score"), "created_at")


def alert_feed(spark: SparkSession, data_dir: str, as_of=None, branch_id=None) -> DataFrame:
    """Predicted stock-outs, atypical sales and high-risk credit customers in one feed."""
    stock = forecast.restock_alerts(spark, data_dir, as_of=as_of).filter(F.col("alerte_rupture"))
    sales = anomaly.anomaly_report(spark, data_dir, as_of=as_of)
    if branch_id is not None:
        stock = stock.filter(F.col("branch_id") == int(branch_id))
        sales = sales.filter(F.col("branch_id") == int(branch_id))
    risky = credit.credit_rule_score(spark, data_dir, as_of=as_of).filter(F.col("risk_level") == "ELEVE")
    return (stock.select(F.lit("RUPTURE_STOCK").alias("type"), F.col("product_id").alias("entity_id"), "branch_id",
                         F.when(F.col("stock_disponible") <= 0, "CRITICAL").otherwise("WARNING").alias("severity"))
            .unionByName(sales.select(F.lit("ANOMALIE").alias("type"), F.col("sale_id").alias("entity_id"),
                                      "branch_id", F.lit("WARNING").alias("severity")))
            .unionByName(risky.select(F.lit("CREDIT_RISK").alias("type"), F.col("customer_id").alias("entity_id"),
                                      F.lit(None).cast("bigint").alias("branch_id"),
                                      F.lit("WARNING").alias("severity"))))


def insights(spark: SparkSession, data_dir: str, as_of=None, branch_id=None) -> DataFrame:
    """One row: alert counts by type, products in class A and dead stock, and customers per RFM segment."""
    alerts = alert_feed(spark, data_dir, as_of=as_of, branch_id=branch_id).agg(
        F.count_if(F.col("type") == "RUPTURE_STOCK").alias("alerts_stock"),
        F.count_if(F.col("type") == "ANOMALIE").alias("alerts_anomalies"),
        F.count_if(F.col("type") == "CREDIT_RISK").alias("alerts_credit"),
        F.count_if(F.col("severity") == "CRITICAL").alias("alerts_critical"))
    abc = segments.product_classes(spark, data_dir, as_of=as_of).agg(
        F.count_if(F.col("abc_class") == "A").alias("products_class_a"),
        F.count_if(F.col("dead_stock")).alias("dead_stock_products"))
    seg = segments.rfm_median_segments(spark, data_dir, as_of=as_of).agg(
        *[F.count_if(F.col("segment") == s).alias("customers_" + s.lower()) for s in segments.SEGMENTS])
    return alerts.crossJoin(abc).crossJoin(seg)          # three one-row aggregates side by side


def dashboard_snapshot(spark: SparkSession, data_dir: str, as_of=None, branch_id=None) -> DataFrame:
    """Live dashboard in one row: today's and the month's KPIs beside the :func:`insights`."""
    kpis = reports.period_kpis(spark, data_dir, as_of=as_of, branch_id=branch_id)
    return kpis.crossJoin(insights(spark, data_dir, as_of=as_of, branch_id=branch_id))
