"""What sales cost and what the stock left is worth, first in first out over supplier deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.common import money
from comptoir.operators.facts import lines_of, tickets_in
from comptoir.operators.running import running_min, sums_before
from comptoir.session import held
from comptoir.sources import store
from comptoir.sources.tables import Tables

UNITS = 10_000               # units of a product that one task follows at once


def _worth_of_first_units(marks: DataFrame, lots: DataFrame) -> DataFrame:
    """Adds to ``marks`` what the first ``at`` units received of its product cost.

    Deliveries and marks lie on one line of units.  Each mark looks back to the last delivery that begins before it;
    the line is cut into stretches, so a product that sells more than others is spread over many tasks.
    """
    begins = lots.select("product_id", F.col("start").alias("at"), F.lit(0).alias("kind"),
                         F.struct((-F.col("start")).alias("back"), "worth", F.col("unit_purchase_price").alias("price")).alias("lot"))
    both = begins.unionByName(marks.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    found = running_min(both, ["product_id"], ["at", "kind"], "lot", F.floor(F.col("at") / UNITS), "last").filter("kind = 1")
    worth = F.col("last.worth") + (F.col("at") + F.col("last.back")) * F.col("last.price")
    return found.withColumn("worth", money(F.coalesce(worth, F.lit(0)))).drop("kind", "lot", "last")


def fifo_cost_of_sales(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The cost of every line sold: its nth unit costs what the nth unit received did, over all branches together.

    ``uncovered_quantity`` units were sold beyond all deliveries and cost the catalogue's purchase price.  The units received
    but not sold are stored with their value as ``stock_value_fifo``.
    """
    t = Tables(spark, data_dir)
    lots = t.reception_lines.filter((F.col("status") == "VALIDEE") & F.col("received_at").isNotNull() & (F.col("quantity") > 0)).select(
        "product_id", "received_at", "reception_line_id", "quantity", "unit_purchase_price")
    value = F.col("quantity") * F.col("unit_purchase_price")
    lots = held(sums_before(lots, ["product_id"], ["received_at", "reception_line_id"], {"start": F.col("quantity"), "worth": value},
                            F.trunc("received_at", "month")))
    received = lots.groupBy("product_id").agg(F.sum("quantity").alias("received"), F.sum(value).alias("value"))
    lines = held(lines_of(tickets_in(t, columns=["sale_id", "created_at"]), t, ("line_id", "product_id", "quantity"), True, True).filter("quantity > 0"))
    lines = held(sums_before(lines, ["product_id"], ["created_at", "line_id"], {"start": F.col("quantity")}, F.trunc("created_at", "month")))
    lines = lines.join(received.select("product_id", "received"), "product_id", "left")
    line = ["line_id", "sale_id", "product_id", "quantity", "covered"]
    begin, end = (F.least(x, F.coalesce("received", F.lit(0))) for x in (F.col("start"), F.col("start") + F.col("quantity")))
    marks = lines.withColumn("covered", end - begin).select(*line, F.explode(F.array(
        F.struct(begin.alias("at"), F.lit(-1).alias("sign")), F.struct(end.alias("at"), F.lit(1).alias("sign")))).alias("mark")).select(*line, "mark.*")
    costs = _worth_of_first_units(marks, lots).groupBy(*line).agg(F.sum(F.col("sign") * F.col("worth")).alias("cost"))
    costs = held(costs.join(t.products.select("product_id", "purchase_price"), "product_id", "left"))

    sold = costs.groupBy("product_id").agg(F.sum("covered").alias("sold"), F.sum("cost").alias("spent"))
    left = received.join(sold, "product_id", "left")
    store.replace(spark, "stock_value_fifo", left.select(
        "product_id", (F.col("received") - F.coalesce("sold", F.lit(0))).alias("quantity"), money(F.col("value") - F.coalesce("spent", F.lit(0))).alias("value")), root)
    uncovered = F.col("quantity") - F.col("covered")
    return costs.select("line_id", "sale_id", "product_id", "quantity",
                        money(F.col("cost") + uncovered * F.coalesce("purchase_price", F.lit(0))).alias("cost"), uncovered.cast("bigint").alias("uncovered_quantity"))
