"""Versioned table store with atomic publication.

Jobs that replace derived tables (the feature store, stored predictions, the
model registry) write each new version under ``<root>/<dataset>/v=<version>/``
and then append one row to ``<root>/<dataset>/_commits``.  Readers take the
latest committed version, so they see either the previous set of tables or the
complete new one; a run stopped half-way leaves an uncommitted folder that no
reader looks at, and running the job again commits a complete version.
Nothing is deleted here, so a reader that opened a version can finish with it.

``replace`` and ``append_new`` are what a job calls: the first stores a table that each run
computes anew, the second adds only the rows that earlier runs have not stored.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
import zlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.session import held, warehouse_dir


def new_version() -> str:
    """Sortable, unique version id: UTC wall clock plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def of_source(dataset: str, data_dir: str) -> str:
    """Name of a dataset that goes on from what earlier runs over the same ``data_dir`` stored."""
    return f"{dataset}_{zlib.crc32(data_dir.rstrip('/').encode()):08x}"


def publish(spark: SparkSession, root: str, dataset: str, tables: dict[str, DataFrame],
            meta: str = "", by: Sequence[str] = ()) -> str:
    """Write every table of ``tables`` as one new version of ``dataset`` and commit it.

    ``by`` names columns whose values each get a folder of their own.
    """
    version = new_version()
    base = os.path.join(root, dataset, f"v={version}")
    for name, df in tables.items():
        df = df.hint("rebalance", *by) if by else df        # few files a folder, large folders in several tasks
        df.write.mode("errorifexists").partitionBy(*by).parquet(os.path.join(base, name))
    commit = spark.createDataFrame(
        [(version, ",".join(sorted(tables)), meta)], "version string, tables string, meta string"
    ).withColumn("committed_at", F.current_timestamp())
    commit.coalesce(1).write.mode("append").parquet(os.path.join(root, dataset, "_commits"))
    return version


def commits(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, dataset, "_commits"))


def current_version(spark: SparkSession, root: str, dataset: str) -> str | None:
    """Latest committed version of ``dataset`` (None when nothing was ever committed)."""
    path = os.path.join(root, dataset, "_commits")
    if "://" not in path and not os.path.exists(path):
        return None
    try:
        row = commits(spark, root, dataset).agg(F.max("version").alias("v")).first()
    except AnalysisException:          # no commit folder yet on a remote file system
        return None
    return row["v"] if row else None


def read_current(spark: SparkSession, root: str, dataset: str, name: str) -> DataFrame | None:
    """The table ``name`` of the latest committed version of ``dataset`` (None if never published)."""
    version = current_version(spark, root, dataset)
    if version is None:
        return None
    return read_version(spark, root, dataset, version, name)


def read_version(spark: SparkSession, root: str, dataset: str, version: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, dataset, f"v={version}", name))


def replace(spark: SparkSession, dataset: str, rows: DataFrame, root: str | None = None,
            by: Sequence[str] = (), meta: str = "") -> DataFrame:
    """Makes ``rows`` the content of ``dataset`` and returns them as stored."""
    root = warehouse_dir(spark, root)
    version = publish(spark, root, dataset, {"rows": rows}, meta, by)
    return spark.read.parquet(os.path.join(root, dataset, f"v={version}", "rows"))


def export_csv(spark: SparkSession, name: str, rows: DataFrame, root: str | None = None) -> DataFrame:
    """Writes ``rows`` as CSV with a header into a new folder under ``exports/<name>`` and returns them as written."""
    rows = held(rows)
    rows.write.option("header", True).csv(os.path.join(warehouse_dir(spark, root), "exports", name, new_version()))
    return rows


def read_all(spark: SparkSession, dataset: str, name: str = "rows", root: str | None = None) -> DataFrame | None:
    """``name`` over every committed version of ``dataset`` (None if never published)."""
    root = warehouse_dir(spark, root)
    if current_version(spark, root, dataset) is None:
        return None
    versions = [r["version"] for r in commits(spark, root, dataset).select("version").distinct().collect()]
    return spark.read.parquet(*[os.path.join(root, dataset, f"v={v}", name) for v in versions])


def append_new(spark: SparkSession, dataset: str, rows: DataFrame, key: str, root: str | None = None) -> DataFrame:
    """Adds to ``dataset`` the rows whose ``key`` it does not hold yet and returns all of ``rows``."""
    rows = held(rows)
    stored = read_all(spark, dataset, root=root)
    new = rows if stored is None else rows.join(stored.select(key), key, "left_anti").select(*rows.columns)
    if not new.isEmpty():
        publish(spark, warehouse_dir(spark, root), dataset, {"rows": new})
    return rows
