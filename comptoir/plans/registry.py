"""Model registry and prediction store.

* registry upkeep: a new version becomes the active one of its model type, the
  previous active version is deactivated, and only the three newest inactive
  versions per type are kept;
* prediction store: every run replaces the stored predictions of its type
  (a new committed version, see :mod:`comptoir.sources.store`); readers take
  the latest prediction per entity;
* retention: the partitions of predictions older than 90 days and of audit entries
  older than twelve months are dropped.

Functions that take ``data_dir`` read the shop's own ``model_registry``, ``predictions`` and ``audit_logs``.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.common import as_of_date, date_lit
from comptoir.session import held, warehouse_dir
from comptoir.sources import store
from comptoir.sources.tables import Tables

REGISTRY_SCHEMA = ("model_type string, version string, algorithm string, metrics_json string, "
                   "trained_at timestamp, is_active boolean")
PREDICTION_SCHEMA = ("prediction_id string, prediction_type string, model_version string, entity_type string, "
                     "entity_id string, branch_id bigint, payload_json string, created_at timestamp")
KEEP_INACTIVE = 3
PREDICTION_RETENTION_DAYS = 90
AUDIT_RETENTION_MONTHS = 12


def apply_registry_update(registry: DataFrame, new_models: DataFrame, keep_inactive: int = KEEP_INACTIVE) -> DataFrame:
    """Registry after adding ``new_models`` (model_type, version, algorithm, metrics_json, trained_at).

    Per model type the newest version is active; of the others only the
    ``keep_inactive`` newest remain.  Types without a new version are unchanged.
    """
    touched = new_models.select("model_type").distinct().withColumn("touched", F.lit(True))
    old = registry.select("model_type", "version", "algorithm", "metrics_json", "trained_at", "is_active")
    new = new_models.select("model_type", "version", "algorithm", "metrics_json", "trained_at",
                            F.lit(None).cast("boolean").alias("is_active"))
    both = old.unionByName(new).join(touched, "model_type", "left")
    newest = Window.partitionBy("model_type").orderBy(F.desc("trained_at"), F.desc("version"))
    ranked = both.withColumn("pos", F.row_number().over(newest))
    active = F.when(F.col("touched").isNotNull(), F.col("pos") == 1).otherwise(F.col("is_active"))
    ranked = ranked.withColumn("is_active", F.coalesce(active, F.lit(False)))
    inactive_rank = F.row_number().over(Window.partitionBy("model_type", "is_active")
                                        .orderBy(F.desc("trained_at"), F.desc("version")))
    return (ranked.withColumn("irank", inactive_rank)
            .filter(F.col("is_active") | (F.col("irank") <= keep_inactive))
            .select("model_type", "version", "algorithm", "metrics_json", "trained_at", "is_active"))


def register_model(spark: SparkSession, root: str, model_type: str, algorithm: str, metrics: dict) -> str:
    """Adds a new active version of ``model_type`` to the registry stored under ``root``."""
    version = store.new_version()
    new = spark.createDataFrame(
        [(model_type, version, algorithm, json.dumps(metrics, sort_keys=True, default=str))],
        "model_type string, version string, algorithm string, metrics_json string"
    ).withColumn("trained_at", F.current_timestamp())
    current = store.read_current(spark, root, "model_registry", "registry")
    if current is None:
        current = spark.createDataFrame([], REGISTRY_SCHEMA)
    updated = apply_registry_update(current, new)
    store.publish(spark, root, "model_registry", {"registry": updated}, meta=f"{model_type}:{version}")
    return version


def record_metrics(spark: SparkSession, root: str | None, model_type: str, algorithm: str, metrics: dict) -> None:
    """Adds ``metrics`` to those of the version of ``model_type`` in use; registers a version when there is none."""
    root = warehouse_dir(spark, root)
    current = store.read_current(spark, root, "model_registry", "registry")
    used = (F.col("model_type") == model_type) & F.col("is_active")
    row = None if current is None else current.filter(used).first()
    if row is None:
        register_model(spark, root, model_type, algorithm, metrics)
        return
    merged = json.dumps({**json.loads(row["metrics_json"] or "{}"), **metrics}, sort_keys=True, default=str)
    updated = current.withColumn("metrics_json", F.when(used, merged).otherwise(F.col("metrics_json")))
    store.publish(spark, root, "model_registry", {"registry": updated}, meta=f"{model_type}:{row['version']}")


def model_registry_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop's model registry after upkeep: the newest version of each type active, three inactive ones kept."""
    return apply_registry_update(spark.createDataFrame([], REGISTRY_SCHEMA), Tables(spark, data_dir).model_registry)


def active_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model version in use per type, and how many stored predictions it made."""
    t = Tables(spark, data_dir)
    newest = F.when(F.col("is_active"), F.struct("trained_at", "model_id"))
    used = t.model_registry.groupBy("model_type").agg(
        F.max_by(F.struct("model_id", "version", "algorithm", "trained_at"), newest).alias("m"),
        F.count_if("is_active").alias("active_versions")).select("model_type", "m.*", "active_versions")
    made = t.predictions.groupBy("model_id").agg(F.count("*").alias("n"))
    return used.join(made, "model_id", "left").select(
        "model_type", "model_id", "version", "algorithm", "trained_at", "active_versions",
        F.coalesce("n", F.lit(0)).alias("predictions"))


def record_predictions(spark: SparkSession, root: str, prediction_type: str, model_version: str,
                       rows: DataFrame, entity_type: str, entity_col: str, branch_col: str | None = None) -> int:
    """Replaces the stored predictions of ``prediction_type`` with ``rows`` (payload = the row as JSON)."""
    payload = F.to_json(F.struct(*[F.col(c) for c in rows.columns]))
    preds = rows.select(
        F.expr("uuid()").alias("prediction_id"), F.lit(prediction_type).alias("prediction_type"),
        F.lit(model_version).alias("model_version"), F.lit(entity_type).alias("entity_type"),
        F.col(entity_col).cast("string").alias("entity_id"),
        (F.col(branch_col).cast("bigint") if branch_col else F.lit(None).cast("bigint")).alias("branch_id"),
        payload.alias("payload_json"), F.current_timestamp().alias("created_at"))
    store.publish(spark, root, f"predictions_{prediction_type.lower()}", {"predictions": preds},
                  meta=model_version)
    return store.read_current(spark, root, f"predictions_{prediction_type.lower()}", "predictions").count()


def recorded(spark: SparkSession, root: str | None, model_type: str, algorithm: str, metrics: dict, rows: DataFrame,
             entity_type: str, entity_col: str, branch_col: str | None = None) -> DataFrame:
    """Makes ``rows`` the current predictions of a new version of ``model_type`` and returns them."""
    root, rows = warehouse_dir(spark, root), held(rows)
    version = register_model(spark, root, model_type, algorithm, metrics)
    record_predictions(spark, root, model_type, version, rows, entity_type, entity_col, branch_col)
    return rows


def read_predictions(spark: SparkSession, root: str, prediction_type: str) -> DataFrame | None:
    return store.read_current(spark, root, f"predictions_{prediction_type.lower()}", "predictions")


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Latest prediction per (type, entity type, entity, branch): newest created_at, then prediction id.

    Predictions without an entity, such as association rules, belong together: all those of the latest run stay.
    """
    keys = ["prediction_type", "entity_type", "entity_id", "branch_id"]
    latest = (predictions.filter("entity_id IS NOT NULL").groupBy(*keys)
              .agg(F.max_by(F.struct(*predictions.columns), F.struct("created_at", "prediction_id")).alias("p")).select("p.*"))
    shared = predictions.filter("entity_id IS NULL")
    run = shared.groupBy("prediction_type", "entity_type").agg(F.max("created_at").alias("created_at"))
    return latest.unionByName(shared.join(run, run.columns, "left_semi"))


def _stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop's predictions, with the branch that some payloads name."""
    branch = F.get_json_object("payload_json", "$.branch_id").try_cast("bigint")
    return Tables(spark, data_dir).predictions.withColumn("branch_id", branch)


def latest_prediction_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored prediction per type, entity and branch."""
    return latest_predictions(_stored_predictions(spark, data_dir))


def retention_report(predictions: DataFrame, audit: DataFrame, as_of=None,
                     prediction_days: int = PREDICTION_RETENTION_DAYS,
                     audit_months: int = AUDIT_RETENTION_MONTHS) -> DataFrame:
    """Per time partition (prediction day, audit month): rows and whether the partition is kept or dropped."""
    today = as_of_date(as_of)
    pred_cut = date_lit(today - dt.timedelta(days=prediction_days))
    first = today.replace(day=1)
    m = first.month - audit_months
    audit_cut = date_lit(first.replace(year=first.year + (m - 1) // 12, month=(m - 1) % 12 + 1))
    p = (predictions.groupBy(F.to_date("created_at").alias("partition_start")).agg(F.count(F.lit(1)).alias("rows"))
         .select(F.lit("predictions").alias("table"), "partition_start", "rows",
                 F.when(F.col("partition_start") < pred_cut, "DROP").otherwise("KEEP").alias("action")))
    a = (audit.groupBy(F.trunc(F.to_date("created_at"), "month").alias("partition_start"))
         .agg(F.count(F.lit(1)).alias("rows"))
         .select(F.lit("audit_logs").alias("table"), "partition_start", "rows",
                 F.when(F.col("partition_start") < audit_cut, "DROP").otherwise("KEEP").alias("action")))
    return p.unionByName(a).select("table", "partition_start", F.col("rows").cast("bigint").alias("rows"), "action")


def prediction_retention(spark: SparkSession, data_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Drops the days of predictions and months of audit entries that are too old, and reports every time partition.

    The rows lie in a folder for each partition, and a stored list names the folders in use.  Dropping a partition takes it
    off the list; only partitions that are new or have other rows than before are written.
    """
    t = Tables(spark, data_dir)
    root, name = warehouse_dir(spark, root), store.of_source("retained", data_dir)
    report = held(retention_report(t.predictions, t.audit_logs, as_of))
    key = ["table", "partition_start", "rows"]
    kept, listed = report.filter("action = 'KEEP'").select(*key), store.read_current(spark, root, name, "partitions")
    fresh = held(kept if listed is None else kept.join(listed, key, "left_anti"))
    partitions = fresh.withColumn("version", F.lit(None).cast("string"))
    if not fresh.isEmpty():
        day = F.to_date("created_at")
        tables = {"predictions": t.predictions.withColumn("partition_start", day), "audit_logs": t.audit_logs.withColumn("partition_start", F.trunc(day, "month"))}
        version = store.publish(spark, root, name + "_rows", {
            table: rows.join(F.broadcast(fresh.filter(F.col("table") == table).select("partition_start")), "partition_start", "left_semi")      # a row a day
            for table, rows in tables.items()}, by=["partition_start"])
        partitions = fresh.withColumn("version", F.lit(version))
    if listed is not None:
        partitions = partitions.unionByName(listed.join(kept, key, "left_semi"))
    store.publish(spark, root, name, {"partitions": partitions})
    return report


def retained(spark: SparkSession, data_dir: str, table: str, root: str | None = None) -> DataFrame:
    """The rows of ``predictions`` or ``audit_logs`` that the last run of the retention kept."""
    root, name = warehouse_dir(spark, root), store.of_source("retained", data_dir)
    used = store.read_current(spark, root, name, "partitions").filter(F.col("table") == table).collect()    # days or months in use
    source = Tables(spark, data_dir).table(table)
    folders = [f"{root}/{name}_rows/v={r['version']}/{table}/partition_start={r['partition_start']}" for r in used]
    return spark.read.schema(source.schema).parquet(*folders) if folders else source.limit(0)


def audit_log_page(audit: DataFrame, event_type: str | None = None, page: int = 1, per_page: int = 50) -> DataFrame:
    """One page of the audit log (newest first), optionally one event type, with the total of matches."""
    per_page = max(1, min(int(per_page), 100))
    page = max(1, int(page))
    a = audit if event_type is None else audit.filter(F.col("event_type") == event_type)
    order = [F.desc("created_at"), F.desc("audit_id")]
    head = a.orderBy(*order).limit(page * per_page)   # at most page × per_page rows
    ranked = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    total = a.agg(F.count(F.lit(1)).alias("total_matches"))
    return ranked.filter(F.col("position") > (page - 1) * per_page).crossJoin(F.broadcast(total)).orderBy("position")


def audit_log_listing(spark: SparkSession, data_dir: str, event_type: str | None = "REFUND_REJECTED", page: int = 1) -> DataFrame:
    """One page of the shop's audit entries of one type, rejected refunds by default."""
    return audit_log_page(Tables(spark, data_dir).audit_logs, event_type, page)


def prediction_listing(spark: SparkSession, data_dir: str, prediction_type: str = "CREDIT_SCORE",
                       payload_schema: str = "score double, risk_level string", **filters) -> DataFrame:
    """Latest predictions of one type with their JSON payload flattened to columns, filtered on any of
    them (e.g. ``risk_level='ELEVE'``)."""
    latest = latest_predictions(_stored_predictions(spark, data_dir).filter(F.col("prediction_type") == prediction_type))
    flat = latest.select("prediction_type", "entity_id", "created_at",
                         F.from_json("payload_json", payload_schema).alias("p")).select(
        "prediction_type", "entity_id", "created_at", "p.*")
    for col, value in filters.items():
        if value is not None:
            flat = flat.filter(F.col(col) == F.lit(value))
    return flat
