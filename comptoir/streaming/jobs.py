"""Continuous versions of the dashboards and flows, with Structured Streaming.

Every stream writes its micro-batch results with ``foreachBatch`` into folders
named by the micro-batch id.  A micro-batch replayed after a failure rewrites the
same folder, so a restart from the checkpoint never counts a row twice, and the
published view is a plain aggregation over the batch folders.  Late rows are
never dropped: the state lives in those tables, not in a watermark-bounded store.

``run(...)`` functions start a query (``available_now=True`` processes what is
there and stops; otherwise a snapshot is pushed every ``interval``), ``read_*``
functions publish the current result, and the ``*_stream(spark, data_dir)`` jobs
do both in one call under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from comptoir.functions.common import SALE_OK
from comptoir.plans import offline as offline_plan
from comptoir.session import checkpoint_dir, ensure_utc
from comptoir.sources.tables import Tables
from comptoir.streaming.state import Deliveries, Shelf

SNAPSHOT_INTERVAL = "30 seconds"
LATE_AFTER = "INTERVAL 24 HOURS"


def _stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    if t.from_catalog:
        database = data_dir[len("catalog:"):]
        return spark.readStream.table(f"{database}.{table}" if database else table)
    reader = spark.readStream.schema(t.table(table).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = t.path(table)
    if os.path.isfile(path):
        # A table stored as one file: stream its folder, restricted to that file name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _start(stream: DataFrame, per_batch, checkpoint: str, available_now: bool, interval: str):
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


@contextmanager
def _state_on_disk(spark: SparkSession, count_rows: bool = True):
    """A query started inside keeps its state in RocksDB, which holds more keys than memory does.

    Without ``count_rows`` its progress has no total of rows in the state, which saves a lookup for each row written.
    """
    name = "spark.sql.streaming.stateStore."
    chosen = {name + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
    if not count_rows:
        chosen[name + "rocksdb.trackTotalNumberOfRows"] = "false"
    before = {key: spark.conf.get(key, None) for key in chosen}
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _batch_dir(out: str, name: str, batch_id: int) -> str:
    return os.path.join(out, name, f"batch_id={batch_id}")


def _read_batches(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    path = os.path.join(out, name)
    if "://" not in path and not os.path.exists(path):
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:          # nothing written yet on a remote file system
        return spark.createDataFrame([], schema)


def _scratch(spark: SparkSession, name: str) -> tuple[str, str]:
    root = os.path.join(checkpoint_dir(spark), "streams", name, uuid.uuid4().hex)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


# ----------------------------------------------------------------------------- daily revenue

DAILY_PARTIAL = "branch_id bigint, day date, revenue decimal(22,2), sales_count bigint, late_rows bigint"


def run_daily_revenue(spark: SparkSession, data_dir: str, out: str, checkpoint: str, available_now: bool = True,
                      interval: str = SNAPSHOT_INTERVAL, max_files: int | None = None):
    """Per micro-batch: validated revenue and count per (branch, day), and a copy of late rows."""
    ensure_utc(spark)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        v = df.filter(F.col("status") == SALE_OK)
        late = F.col("updated_at") > F.col("created_at") + F.expr(LATE_AFTER)
        part = v.groupBy("branch_id", F.to_date("created_at").alias("day")).agg(
            F.sum("total").cast("decimal(22,2)").alias("revenue"), F.count(F.lit(1)).alias("sales_count"),
            F.count_if(late).alias("late_rows"))
        part.write.mode("overwrite").parquet(_batch_dir(out, "partials", batch_id))
        v.filter(late).write.mode("overwrite").parquet(_batch_dir(out, "late_arrivals", batch_id))

    return _start(_stream(spark, data_dir, "tickets", max_files), per_batch, checkpoint, available_now, interval)


def read_daily_revenue(spark: SparkSession, out: str) -> DataFrame:
    parts = _read_batches(spark, out, "partials", DAILY_PARTIAL)
    return parts.groupBy("branch_id", "day").agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"), F.sum("sales_count").cast("bigint").alias("sales_count"),
        F.sum("late_rows").cast("bigint").alias("late_rows"))


def daily_revenue_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Streaming dashboard of validated revenue per branch and day (single-shot run)."""
    out, ckpt = _scratch(spark, "daily_revenue")
    run_daily_revenue(spark, data_dir, out, ckpt, available_now=True, max_files=max_files).awaitTermination()
    return read_daily_revenue(spark, out)


# ----------------------------------------------------------------------------- hourly cashier revenue

HOURLY_PARTIAL = "cashier_id bigint, window_start timestamp, window_end timestamp, revenue decimal(22,2), " \
                 "sales_count bigint"


def run_hourly_cashier_revenue(spark: SparkSession, data_dir: str, out: str, checkpoint: str,
                               available_now: bool = True, interval: str = SNAPSHOT_INTERVAL,
                               max_files: int | None = None):
    """Per micro-batch: revenue per cashier and tumbling one-hour event-time window."""
    ensure_utc(spark)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        v = df.filter(F.col("status") == SALE_OK)
        part = v.groupBy("cashier_id", F.window("created_at", "1 hour").alias("w")).agg(
            F.sum("total").cast("decimal(22,2)").alias("revenue"), F.count(F.lit(1)).alias("sales_count"))
        part.select("cashier_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "revenue", "sales_count").write.mode("overwrite").parquet(_batch_dir(out, "partials", batch_id))

    return _start(_stream(spark, data_dir, "tickets", max_files), per_batch, checkpoint, available_now, interval)


def read_hourly_cashier_revenue(spark: SparkSession, out: str) -> DataFrame:
    parts = _read_batches(spark, out, "partials", HOURLY_PARTIAL)
    return parts.groupBy("cashier_id", "window_start", "window_end").agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("sales_count").cast("bigint").alias("sales_count"))


def hourly_cashier_revenue_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Tumbling hourly revenue per cashier from the ticket stream (single-shot run)."""
    out, ckpt = _scratch(spark, "hourly_cashier_revenue")
    run_hourly_cashier_revenue(spark, data_dir, out, ckpt, available_now=True, max_files=max_files).awaitTermination()
    return read_hourly_cashier_revenue(spark, out)


# ----------------------------------------------------------------------------- running stock

POSITION_OUT = "product_id long, branch_id long, quantity long, movements long, went_negative boolean, first_negative_at timestamp"
POSITION = np.dtype([("product_id", "i8"), ("branch_id", "i8"), ("quantity", "i8"), ("movements", "i8"),
                     ("went_negative", "?"), ("first_negative_at", "M8[us]")])
POSITION_GROUPS = 4096       # positions are updated together in groups; a stream keeps their number for good
FILES_AT_ONCE = 16           # of a first run over a long history


def _moved(known: np.ndarray, new: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All positions after the ``new`` movements, of which ``known`` holds the earlier ones, and whether each moved.

    A known position counts as a first movement of all its stock.
    """
    rows = np.zeros(len(known) + len(new), POSITION)
    rows[:len(known)] = known
    added = rows[len(known):]
    for name in ("product_id", "branch_id", "quantity"):
        added[name] = new[name]
    added["movements"], added["first_negative_at"] = 1, new["created_at"].to_numpy("M8[us]")
    is_new = np.arange(len(rows)) >= len(known)
    ident = np.concatenate([np.zeros(len(known), "i8"), new["movement_id"]])
    order = np.lexsort((ident, rows["first_negative_at"], is_new, rows["branch_id"], rows["product_id"]))
    rows, is_new = rows[order], is_new[order]
    other = (np.diff(rows["product_id"]) != 0) | (np.diff(rows["branch_id"]) != 0)
    starts = np.flatnonzero(np.concatenate([[True], other]))
    ends = np.append(starts[1:], len(rows)) - 1
    stock = np.cumsum(rows["quantity"])
    before = stock[starts] - rows["quantity"][starts]
    below = np.where(is_new, stock < np.repeat(before, ends - starts + 1), rows["went_negative"])
    first = np.minimum.reduceat(np.where(below, np.arange(len(rows)), len(rows)), starts)
    found = rows[starts]
    found["quantity"], found["movements"] = stock[ends] - before, np.add.reduceat(rows["movements"], starts)
    found["went_negative"] = first < len(rows)
    found["first_negative_at"] = np.where(found["went_negative"], rows["first_negative_at"][np.minimum(first, len(rows) - 1)], np.datetime64("NaT"))
    return found, is_new[ends]


def _position_update(key, batches, state):
    """Running stock of a group of positions over the new movements."""
    known = np.frombuffer(state.get[0] if state.exists else b"", POSITION)
    positions, moved = _moved(known, pd.concat(list(batches), ignore_index=True))
    state.update((positions.tobytes(),))
    yield pd.DataFrame({name: positions[name][moved] for name in POSITION.names})


def run_running_stock(spark: SparkSession, data_dir: str, out: str, checkpoint: str, available_now: bool = True,
                      interval: str = SNAPSHOT_INTERVAL, max_files: int | None = None):
    """Running stock per position from the movement stream, state kept per (product, branch).

    Every movement_id is remembered for good, so a repeat is ignored however late it comes.  The state of many
    positions is one value, so that a call of Python serves many of them.
    """
    ensure_utc(spark)
    stream = _stream(spark, data_dir, "stock_movements", max_files or FILES_AT_ONCE).select(
        "movement_id", "product_id", "branch_id", "quantity", "created_at").dropDuplicates(["movement_id"])
    group = F.pmod(F.xxhash64("product_id", "branch_id"), F.lit(POSITION_GROUPS))
    positions = stream.withColumn("position_group", group).groupBy("position_group").applyInPandasWithState(
        _position_update, POSITION_OUT, "positions binary", "append", GroupStateTimeout.NoTimeout)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            _batch_dir(out, "positions", batch_id))

    writer = positions.writeStream.outputMode("append").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    with _state_on_disk(spark):
        return writer.start()


def read_running_stock(spark: SparkSession, out: str) -> DataFrame:
    rows = _read_batches(spark, out, "positions", POSITION_OUT + ", batch_id long")
    latest = rows.groupBy("product_id", "branch_id").agg(F.max_by(F.struct(*[c for c in (
        "quantity", "movements", "went_negative", "first_negative_at")]), F.col("batch_id")).alias("s"))
    return latest.select("product_id", "branch_id", "s.quantity", "s.movements", "s.went_negative",
                         "s.first_negative_at")


def running_stock_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Running stock per position from the movement stream (single-shot run)."""
    out, ckpt = _scratch(spark, "running_stock")
    run_running_stock(spark, data_dir, out, ckpt, available_now=True, max_files=max_files).awaitTermination()
    return read_running_stock(spark, out)


# ----------------------------------------------------------------------------- offline sync

REPORT_SCHEMA = ("offline_uuid string, attempt int, received_at timestamp, branch_id bigint, status string, "
                 "sale_total decimal(22,2), notes array<string>")
UUID_GROUPS = 4096           # uuids are looked up together in groups; a stream keeps their number for good
SHELF = 256                  # neighbouring product ids whose stock at a branch is one value


def _decided(payloads: DataFrame, t: Tables) -> DataFrame:
    """The stream ``payloads`` with ``status`` (NEW or not) and, for each line that takes stock, whether it is ``short``.

    A payload has one row for each of its lines, or a single one if it takes nothing; ``first`` marks the one that
    keeps the payload's ``lines``.
    """
    group = F.pmod(F.xxhash64("offline_uuid"), F.lit(UUID_GROUPS)).alias("uuid_group")
    # Dealt by group at once, so that neither removing copies nor gathering a group's values moves the rows again.
    known = t.tickets.filter(F.col("offline_uuid").isNotNull()).select("offline_uuid", group).repartition("uuid_group").distinct()
    marked = payloads.select("*", group).groupBy("uuid_group").transformWithState(
        Deliveries(), StructType([*payloads.schema.fields, StructField("uuid_group", LongType()), StructField("status", StringType())]), "append", "none",
        known.groupBy("uuid_group").agg(F.collect_list("offline_uuid").alias("stored")).groupBy("uuid_group"))
    sells = (F.col("status") == "NEW") & ~offline_plan.breaks_schema()
    rows = marked.select("*", F.posexplode_outer(F.when(sells, F.col("lines"))).alias("pos", "line"))
    rows = rows.withColumn("first", F.coalesce("pos", F.lit(0)) == 0).withColumn("lines", F.when(F.col("first"), F.col("lines")))
    active = t.products.filter("is_active").select(F.col("product_id").alias("stocked"))
    rows = rows.join(active, F.col("line.product_id") == F.col("stocked"), "left").select(
        *payloads.columns, "status", "first", F.col("stocked").alias("product_id"),
        F.coalesce(F.expr(f"stocked div {SHELF}"), -1 - F.col("uuid_group")).alias("shelf"),
        F.when(F.col("stocked").isNotNull(), F.col("line.quantity").cast("bigint")).alias("needed"))
    stock = t.stock_levels.withColumn("shelf", F.expr(f"product_id div {SHELF}")).repartition("branch_id", "shelf").groupBy(
        "branch_id", "shelf", "product_id").agg(F.first("quantity").cast("bigint").alias("quantity"))
    shelves = stock.groupBy("branch_id", "shelf").agg(F.collect_list(F.struct("product_id", "quantity")).alias("stock")).select(
        "branch_id", "shelf", "stock.product_id", "stock.quantity")
    return rows.groupBy("branch_id", "shelf").transformWithState(
        Shelf(), StructType([*rows.schema.fields, StructField("short", BooleanType())]), "append", "none",
        shelves.groupBy("branch_id", "shelf"))


def run_offline_sync(spark: SparkSession, data_dir: str, out: str, checkpoint: str, available_now: bool = True,
                     interval: str = SNAPSHOT_INTERVAL, max_files: int | None = None):
    """Offline payloads as a stream: uuids seen and stock taken by earlier micro-batches carry over as keyed state.

    The stored tickets and stock levels are read once, when the stream first starts.  A micro-batch that is
    repeated after a failure starts from the state before it and overwrites its own folders.
    """
    ensure_utc(spark)
    t = Tables(spark, data_dir)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        path = _batch_dir(out, "decided", batch_id)
        df.write.mode("overwrite").parquet(path)
        rows = df.sparkSession.read.schema(df.schema).parquet(path)
        payloads = rows.filter("first")
        norm, _ = offline_plan.normalise(payloads.filter(F.col("status") == "NEW").drop("status"), t.customers, t.products)
        taken = rows.filter(F.col("short").isNotNull()).groupBy("offline_uuid").agg(F.bool_or("short").alias("short"))
        conflicts = taken.select("offline_uuid", F.when(F.col("short"), "EN_CONFLIT").otherwise("VALIDEE").alias("status"))
        report = offline_plan.ingest_report(payloads, norm, conflicts)
        report.write.mode("overwrite").parquet(_batch_dir(out, "report", batch_id))
        report.filter(F.col("status") == "ERREUR").write.mode("overwrite").parquet(_batch_dir(out, "quarantine", batch_id))

    with _state_on_disk(spark):
        return _start(_decided(_stream(spark, data_dir, "offline_syncs", max_files), t), per_batch, checkpoint, available_now, interval)


def read_offline_sync(spark: SparkSession, out: str) -> DataFrame:
    return _read_batches(spark, out, "report", REPORT_SCHEMA + ", batch_id int").select(
        "offline_uuid", "attempt", "received_at", "status", "sale_total", "notes")


def offline_sync_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Offline sync consumed as a stream (single-shot run); same outcome as the batch ingest."""
    out, ckpt = _scratch(spark, "offline_sync")
    run_offline_sync(spark, data_dir, out, ckpt, available_now=True, max_files=max_files).awaitTermination()
    return read_offline_sync(spark, out)
