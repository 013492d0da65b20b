"""Spark session defaults for the retail jobs.

All timestamps are UTC and every calendar rule (day, hour, month, weekday) is a
UTC rule, so the session time zone is pinned to UTC.  Adaptive query execution
re-plans joins and shuffle partition counts at run time and splits skewed join
partitions (one product or one branch can hold a large share of the lines).
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Keys and counts shrink to some ten bytes a row in a shuffle.  Spark's usual 64 MB would join millions of such
# rows into one task, which needs gigabytes to sort and group them.
SMALL_PARTITIONS = "8m"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "comptoir",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above.

    ``master`` is only needed for local runs; on a cluster the launcher sets it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Calendar rules of every job are UTC rules; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_small_partitions(spark: SparkSession) -> None:
    """Keeps the memory of a task steady as tables grow, unless the session names a partition size of its own."""
    if spark.conf.get(PARTITION_SIZE, None) is None:
        spark.conf.set(PARTITION_SIZE, SMALL_PARTITIONS)


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder used to cut long lineages.

    The cluster names it in ``spark.checkpoint.dir``; that setting wins.  Only a
    session without one (a local test run) gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors reach")
    local = tempfile.mkdtemp(prefix="comptoir-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def held(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as they are now, for a job that reads them several times.

    They lie in the shared checkpoint folder.  Unlike a cached frame, a later call of the
    same job never meets them, so it sees rows that arrived since.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def warehouse_dir(spark: SparkSession, explicit: str | None = None) -> str:
    """Root folder of the tables the jobs write (feature store, predictions, exports).

    An explicit argument wins; otherwise the session's ``spark.sql.warehouse.dir``.
    """
    if explicit:
        return explicit
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "comptoir")


_SHIPPED_TO: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Makes the ``comptoir`` package importable by the Python workers of this application.

    Jobs with Python workers (ordered replays, the isolation forest, stateful
    streams) send functions of this package to the executors, which import it
    by name.  When the executors do not have the package installed, a zip of it is
    added with ``addPyFile`` once per application.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_TO:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive_dir = tempfile.mkdtemp(prefix="comptoir-pyfiles-")
    archive = shutil.make_archive(os.path.join(archive_dir, "comptoir"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED_TO.add(sc.applicationId)
