"""Catalogue and customer master data: search, phonetic keys, incremental till
catalogue pull, price-change audit and master-data CSV loading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.common import parse_timestamp_or_null
from comptoir.functions.text import phonetic_key, sound_of
from comptoir.session import held, warehouse_dir
from comptoir.sources import store
from comptoir.sources.tables import Tables


def _contains_lower(col: F.Column, q: str) -> F.Column:
    return F.coalesce(F.lower(col).contains(q.lower()), F.lit(False))


def _matches_text(q: str) -> F.Column:
    cols = [_contains_lower(F.col(c), q) for c in ("name", "name_moore", "sku", "barcode")]
    return cols[0] | cols[1] | cols[2] | cols[3]


def product_search(spark: SparkSession, data_dir: str, q: str = "", include_inactive: bool = False,
                   category: str | None = None) -> DataFrame:
    """Products whose name, local name, SKU or barcode contains ``q`` (any case)."""
    t = Tables(spark, data_dir)
    p = t.products
    if not include_inactive:
        p = p.filter(F.col("is_active"))
    if category is not None:
        p = p.filter(F.col("category") == category)
    if q.strip():
        p = p.filter(_matches_text(q.strip()))
    return p.select("product_id", "sku", "name", "category", "simple_price", "is_active").orderBy(
        "name", "product_id")


def product_sound_search(spark: SparkSession, data_dir: str, q: str = "marto") -> DataFrame:
    """Active products whose text contains ``q``, or whose name sounds like it when the text does not."""
    q = q.strip()
    sound = sound_of(F.lit(q))
    alike = (sound != "") & sound_of(F.col("name")).contains(sound)
    matched = F.when(F.lit(q == "") | _matches_text(q), "TEXT").when(alike, "SOUND")
    return Tables(spark, data_dir).products.filter("is_active").select(
        "product_id", "sku", "name", matched.alias("matched_by")).filter("matched_by IS NOT NULL")


def catalogue_validation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The catalogue's broken business rules per product; products with errors are stored as ``catalogue_errors``."""
    p = Tables(spark, data_dir).products
    for col in ("sku", "barcode"):
        repeated = p.groupBy(col).count().filter("count > 1").select(col, F.lit(True).alias("repeated_" + col))
        p = p.join(repeated, col, "left")
    errors = F.array_compact(F.array(
        F.when(F.col("repeated_sku"), F.lit("SKU_REPEATED")),
        F.when(F.col("repeated_barcode"), F.lit("BARCODE_REPEATED")),
        F.when(F.col("purchase_price") <= 0, F.lit("PURCHASE_NOT_POSITIVE")),
        F.when(F.col("simple_price") < F.col("purchase_price"), F.lit("SIMPLE_BELOW_PURCHASE")),
        F.when(F.col("technician_price") > F.col("simple_price"), F.lit("TECHNICIAN_ABOVE_SIMPLE"))))
    out = p.select("product_id", errors.alias("errors")).withColumn("valid", F.size("errors") == 0)
    store.replace(spark, "catalogue_errors", out.filter(~F.col("valid")), root)
    return out


def customer_search(spark: SparkSession, data_dir: str, q: str = "") -> DataFrame:
    """Customers whose name (any case) or phone contains ``q``."""
    t = Tables(spark, data_dir)
    c = t.customers
    q = q.strip()
    if q:
        c = c.filter(_contains_lower(F.col("full_name"), q)
                     | F.coalesce(F.col("phone").contains(q.lower()), F.lit(False)))
    return c.select("customer_id", "full_name", "phone", "customer_type", "credit_balance").orderBy(
        "full_name", "customer_id")


def product_phonetic_key(spark: SparkSession, data_dir: str, q: str | None = None) -> DataFrame:
    """French phonetic key of every product name; with ``q``, only products sounding like it."""
    t = Tables(spark, data_dir)
    p = t.products.select("product_id", "name", phonetic_key(F.col("name")).alias("name_phonetic"))
    if q:
        p = p.filter(F.col("name_phonetic").contains(phonetic_key(F.lit(q))))
    return p


def incremental_catalog_sync(spark: SparkSession, data_dir: str, since=None, branch_id: int = 1, root: str | None = None) -> DataFrame:
    """The till catalogue of a branch after pulling what changed since ``since``, or else since its last pull.

    ``since_used`` is the instant that the pull goes on from; it is null, and everything is pulled, on a till's first
    run and when ``since`` can't be read.  Stock is that of the branch, never what the pull brings.  The new copy is stored as
    the next version, with a table ``changes``: what the till has to write or, where ``removed``, to delete.
    """
    t = Tables(spark, data_dir)
    columns = ["product_id", "name", "simple_price", "technician_price", "is_active"]
    name, root = store.of_source(f"till_catalog_branch_{int(branch_id)}", data_dir), warehouse_dir(spark, root)
    copy = store.read_current(spark, root, name, "rows")
    if since is None and copy is not None:
        used = copy.agg(F.max("watermark").alias("since_used"))
    else:
        used = spark.range(1).select(parse_timestamp_or_null(since).alias("since_used"))
    newest = t.products.agg(F.max("updated_at").alias("watermark"))
    stock = t.stock_levels.filter(F.col("branch_id") == int(branch_id)).groupBy("product_id").agg(F.first("quantity").alias("quantity"))
    changed = F.col("since_used").isNull() | (F.col("updated_at") > F.col("since_used"))
    rows = held(t.products.crossJoin(F.broadcast(used)).crossJoin(F.broadcast(newest)).join(stock, "product_id", "left").select(   # one-row frames
        *columns, F.coalesce("quantity", F.lit(0)).cast("int").alias("stock"), changed.alias("changed"), "since_used", "watermark"))
    changes = rows.filter("changed").select(*columns, F.lit(False).alias("removed"))
    if copy is not None:
        missing = rows.filter(~F.col("changed")).join(copy.select("product_id"), "product_id", "left_anti")
        gone = copy.join(rows.select("product_id"), "product_id", "left_anti")
        changes = changes.union(missing.select(*columns, F.lit(False))).union(gone.select(*columns, F.lit(True)))
    store.publish(spark, root, name, {"rows": rows, "changes": changes})
    return rows


def price_change_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every change of a product's price, old and new value side by side, from the prices stored over time.

    The changes that the stored audit log ``price_audit`` lacks are added to it as PRODUCT_PRICE_CHANGED.
    """
    history = Tables(spark, data_dir).product_price_history
    before = F.lag("value").over(Window.partitionBy("product_id", "field").orderBy("valid_from", "price_id"))
    changes = history.withColumn("old_value", before).filter(F.col("old_value") != F.col("value")).select(
        "price_id", "product_id", "field", "old_value", F.col("value").alias("new_value"),
        F.col("valid_from").alias("changed_at"))
    entries = changes.select(
        "price_id", F.lit("PRODUCT_PRICE_CHANGED").alias("event_type"), F.lit("product").alias("entity_type"),
        F.col("product_id").cast("string").alias("entity_id"),
        F.to_json(F.struct("field", "old_value", "new_value")).alias("metadata_json"),
        F.col("changed_at").alias("created_at"))
    store.append_new(spark, "price_audit", entries, "price_id", root)
    return changes


# ----------------------------------------------------------------------------- master-data CSV

CATALOGUE_CSV_SCHEMA = ("sku string, barcode string, name string, name_moore string, category string, "
                        "brand string, unit string, simple_price decimal(12,2), technician_price decimal(12,2), "
                        "purchase_price decimal(12,2), min_stock_threshold int, is_active boolean")
CUSTOMERS_CSV_SCHEMA = ("full_name string, phone string, customer_type string, credit_limit decimal(12,2)")
SUPPLIERS_CSV_SCHEMA = "supplier_code string, name string, phone string, skus string"


def read_master_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """CSV with a header and a fixed schema; malformed rows are kept with NULLs and flagged."""
    return (spark.read.option("header", True).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt").schema(schema + ", _corrupt string").csv(path))


def load_master_data(spark: SparkSession, catalogue_csv: str, customers_csv: str, suppliers_csv: str
                     ) -> dict[str, DataFrame]:
    """Catalogue, customers and supplier→product links from master-data CSV files.

    The supplier file lists the SKUs a supplier delivers as one comma-separated
    field; it is exploded into one link row per SKU and resolved against the catalogue.
    """
    catalogue = read_master_csv(spark, catalogue_csv, CATALOGUE_CSV_SCHEMA)
    customers = read_master_csv(spark, customers_csv, CUSTOMERS_CSV_SCHEMA)
    suppliers = read_master_csv(spark, suppliers_csv, SUPPLIERS_CSV_SCHEMA)
    links = (suppliers.select("supplier_code", F.explode(F.split(F.coalesce(F.col("skus"), F.lit("")), ","))
                              .alias("sku"))
             .withColumn("sku", F.trim("sku")).filter(F.col("sku") != "")
             .join(catalogue.select("sku", F.lit(True).alias("known")), "sku", "left")
             .select("supplier_code", "sku", F.coalesce(F.col("known"), F.lit(False)).alias("known_sku")))
    return {"catalogue": catalogue.drop("_corrupt"), "customers": customers.drop("_corrupt"),
            "suppliers": suppliers.drop("_corrupt"), "supplier_products": links}
