"""Access to the shop tables.

The tables are parquet datasets, one folder (or file) per table under a data
directory.  Reads are lazy: Catalyst prunes columns and pushes filters into the
parquet scan, so a job that touches three columns of ``tickets`` only reads those.

Two tables carry exact copies of rows (a repeated ``line_id`` in ``ticket_lines``,
a repeated ``movement_id`` in ``stock_movements``).  Jobs remove them where the
key is first grouped on anyway, so the de-duplication rides on a shuffle the job
needs regardless (see :mod:`comptoir.operators.facts`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from comptoir.session import ensure_small_partitions, ensure_utc, ship_library

SHOP_TABLES = (
    "branches", "products", "stock_levels", "customers", "tickets", "ticket_lines",
    "customer_payments", "stock_movements", "offline_syncs", "transfer_lines",
    "reception_lines", "stock_count_lines", "product_price_history", "audit_logs", "model_registry", "predictions",
)


CATALOG_PREFIX = "catalog:"


class Tables:
    """Lazily opened shop tables.

    ``data_dir`` is either a folder holding one parquet dataset per table
    (``<name>.parquet`` file or folder, or a folder named ``<name>``), or
    ``catalog:<database>`` to read the tables registered in the session catalog
    (for instance tables bucketed by ``sale_id`` so that the ticket / line join
    needs no shuffle).
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        ensure_utc(spark)
        ensure_small_partitions(spark)
        ship_library(spark)
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    @property
    def from_catalog(self) -> bool:
        return self.data_dir.startswith(CATALOG_PREFIX)

    def path(self, name: str) -> str:
        base = os.path.join(self.data_dir, name)
        if os.path.exists(base + ".parquet") or not os.path.exists(base):
            return base + ".parquet"
        return base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SHOP_TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            if self.from_catalog:
                database = self.data_dir[len(CATALOG_PREFIX):]
                self._frames[name] = self.spark.table(f"{database}.{name}" if database else name)
            else:
                self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
