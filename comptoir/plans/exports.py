"""CSV exports: validated sales of the last days and the stock valuation listing.

Each run writes a folder of its own under ``exports`` in the warehouse (or ``root``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.common import money, ts
from comptoir.functions.text import slug
from comptoir.operators.facts import tickets_in
from comptoir.sources import store
from comptoir.sources.tables import Tables

SALES_EXPORT_CAP = 5000   # rows in one sales export


def sales_export(spark: SparkSession, data_dir: str, as_of=None, days: int = 30, branch_id=None,
                 root: str | None = None) -> DataFrame:
    """Newest validated sales of the last ``days`` × 24 h, capped at 5 000 rows."""
    t = Tables(spark, data_dir)
    start = ts(as_of) - F.expr(f"INTERVAL {int(days) * 24} HOURS")
    sales = tickets_in(t, start=start, branch_id=branch_id,
                       columns=["sale_id", "reference", "cashier_id", "customer_id", "payment_type",
                                "subtotal", "discount_rate", "total", "created_at"])
    newest = sales.orderBy(F.desc("created_at"), F.desc("sale_id")).limit(SALES_EXPORT_CAP)
    out = (newest.join(t.customers.select("customer_id", "full_name"), "customer_id", "left")
           .select("reference", F.date_format("created_at", "yyyy-MM-dd HH:mm").alias("date"), "cashier_id",
                   F.coalesce(F.col("full_name"), F.lit("Comptoir")).alias("client"), "payment_type",
                   "subtotal", "discount_rate", "total", "created_at", "sale_id")
           .orderBy(F.desc("created_at"), F.desc("sale_id")).drop("created_at", "sale_id"))
    return store.export_csv(spark, "sales", out, root)


def stock_valuation_export(spark: SparkSession, data_dir: str, branch_id=None,
                           root: str | None = None) -> DataFrame:
    """Every stock position with product, threshold, branch name and value at simple price."""
    t = Tables(spark, data_dir)
    stock = t.stock_levels
    if branch_id is not None:
        stock = stock.filter(F.col("branch_id") == int(branch_id))
    prod = t.products.select("product_id", F.col("name").alias("produit"), "sku",
                             F.col("min_stock_threshold").alias("seuil"), "simple_price")
    br = t.branches.select("branch_id", F.col("name").alias("succursale"))
    out = stock.join(prod, "product_id", "left").join(br, "branch_id", "left").select(
        "product_id", "branch_id", F.coalesce(F.col("produit"), F.lit("")).alias("produit"),
        F.coalesce(F.col("sku"), F.lit("")).alias("sku"),
        F.coalesce(F.col("succursale"), F.lit("")).alias("succursale"),
        F.col("quantity").cast("int").alias("quantite"),
        F.coalesce(F.col("seuil"), F.lit(0)).cast("int").alias("seuil_alerte"),
        money(F.coalesce(F.col("simple_price") * F.col("quantity"), F.lit(0))).alias("valeur"))
    return store.export_csv(spark, "stock_valuation", out, root)


def branch_sales_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Validated sales with one folder of files for each branch, so a branch can be handed its own sales alone.

    A folder is named after its branch in small letters, digits and ``_``, with the branch_id behind it.  Returns the
    sales of each folder and their revenue.  Sales of an unknown branch lie in ``branch_`` and its id.
    """
    t = Tables(spark, data_dir)
    branches = t.branches.select("branch_id", F.col("name").alias("branch"))
    columns = ["sale_id", "reference", "branch_id", "cashier_id", "customer_id", "payment_type", "subtotal", "discount_rate", "total", "created_at"]
    sales = tickets_in(t, columns=columns).join(branches, "branch_id", "left")
    folder = F.concat_ws("_", slug(F.col("branch"), "branch"), F.coalesce(F.col("branch_id").cast("string"), F.lit("none")))
    stored = store.replace(spark, "branch_sales", sales.select(*columns, folder.alias("folder")), root, by=["folder"])
    return stored.groupBy("folder").agg(F.first("branch_id").alias("branch_id"), F.count("*").alias("sales"), money(F.sum("total")).alias("revenue"))
