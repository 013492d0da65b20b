"""Sale facts: ticket headers filtered by status and period, and their lines.

``ticket_lines`` may hold exact copies of a line (same ``line_id``).  A line
always belongs to one ticket, so removing copies on ``(sale_id, line_id)`` right
after the ticket join reuses the hash partitioning on ``sale_id``: the
copies go away without a shuffle of their own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.common import SALE_OK
from comptoir.sources.tables import Tables


def tickets_in(t: Tables, statuses: Iterable[str] | None = (SALE_OK,), start: Column | None = None,
               end: Column | None = None, end_inclusive: bool = False, branch_id=None,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Ticket headers with a status in ``statuses`` and ``start <= created_at < end``."""
    df = t.tickets
    cond = F.lit(True)
    if statuses is not None:
        statuses = list(statuses)
        cond = cond & (F.col("status") == statuses[0] if len(statuses) == 1 else F.col("status").isin(statuses))
    if start is not None:
        cond = cond & (F.col("created_at") >= start)
    if end is not None:
        cond = cond & ((F.col("created_at") <= end) if end_inclusive else (F.col("created_at") < end))
    if branch_id is not None:
        cond = cond & (F.col("branch_id") == F.lit(int(branch_id)))
    df = df.filter(cond)
    if columns is not None:
        df = df.select(*columns)
    return df


def lines_of(tickets: DataFrame, t: Tables, line_columns: Iterable[str] = (
        "line_id", "line_no", "product_id", "quantity", "unit_price_applied", "price_type", "line_total"),
        drop_null_product: bool = False, drop_null_quantity: bool = False) -> DataFrame:
    """Lines of the given tickets (inner join on sale_id), each ``line_id`` once.

    The ticket columns are kept next to the line columns.
    """
    cols = ["sale_id"] + [c for c in line_columns if c != "sale_id"]
    if "line_id" not in cols:
        cols.append("line_id")
    lines = t.ticket_lines.select(*cols)
    if drop_null_product:
        lines = lines.filter(F.col("product_id").isNotNull())
    if drop_null_quantity:
        lines = lines.filter(F.col("quantity").isNotNull())
    # When few tickets are broadcast, the lines are still as they were read.  They are dealt by sale first: removing
    # copies there would hold all lines of a file in one task.  After a shuffled join this adds no shuffle.
    joined = tickets.join(lines, "sale_id").repartition("sale_id")
    return joined.dropDuplicates(["sale_id", "line_id"])


def distinct_movements(t: Tables, columns: Iterable[str], where: Column | None = None) -> DataFrame:
    """The movements that ``where`` selects, each ``movement_id`` once.

    Copies are equal in every column, so the filter comes first and reaches the scan.
    """
    df = t.stock_movements if where is None else t.stock_movements.filter(where)
    return df.select(*columns).dropDuplicates(["movement_id"])


def line_cost(lines: DataFrame, t: Tables) -> DataFrame:
    """Adds ``cost = quantity × purchase_price`` for lines whose product is in the catalogue.

    Lines of unknown products are dropped (their cost is not known)."""
    products = t.products.select("product_id", "purchase_price")
    return (lines.join(products, "product_id")
            .withColumn("cost", F.col("quantity") * F.col("purchase_price")))
