"""Order-dependent acceptance rules: the credit limit of customers and the online stock check of branches.

Windows and sums settle every case that no refusal can touch; only the rest is replayed event by event
(see :mod:`comptoir.operators.folds`).  The balance after instalment status changes needs no replay at all.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.common import money
from comptoir.operators.facts import lines_of
from comptoir.operators.folds import ordered_fold
from comptoir.operators.running import running_min, running_sum, sums_before
from comptoir.session import held
from comptoir.sources.tables import Tables

CREDIT_SALE_STATUSES = ("VALIDEE", "EN_CONFLIT", "AVOIR_EMIS")


def _cents(col) -> F.Column:
    return (F.col(col) * 100).cast("bigint")


def _credit_folder():
    state = {"spell": None, "balance": 0}

    def fold(batch: pd.DataFrame | None) -> pd.DataFrame | None:
        if batch is None:
            return None
        out_sale, out_cust, out_before, out_acc, out_after = [], [], [], [], []
        cust = batch["customer_id"].to_numpy()
        low = batch["low"].to_numpy()
        kind = batch["kind"].to_numpy()
        ident = batch["event_id"].to_numpy()
        amount = batch["amount_cents"].to_numpy()
        online = batch["online"].to_numpy()
        limit = batch["limit_cents"].to_numpy()
        for i in range(len(batch)):
            if (cust[i], low[i]) != state["spell"]:
                state["spell"], state["balance"] = (cust[i], low[i]), 0
            b = state["balance"]
            if kind[i] == 0:                      # payment
                state["balance"] = max(0, b - int(amount[i]))
                continue
            total = int(amount[i])
            lim = int(limit[i])
            accepted = not (bool(online[i]) and lim > 0 and b + total > lim)
            after = b + total if accepted else b
            state["balance"] = after
            out_sale.append(ident[i])
            out_cust.append(cust[i])
            out_before.append(b)
            out_acc.append(accepted)
            out_after.append(after)
        return pd.DataFrame({"sale_id": np.array(out_sale, dtype="int64"),
                             "customer_id": np.array(out_cust, dtype="int64"),
                             "before_cents": np.array(out_before, dtype="int64"),
                             "accepted": np.array(out_acc, dtype=bool),
                             "after_cents": np.array(out_after, dtype="int64")})

    return fold


def credit_limit_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which online credit sales the credit limit lets through, with the customer's balance around each sale.

    If every sale went through, the balance would be S less the lowest S so far, where S is the running sum of
    sales less payments.  Refusals only lower a balance, so whenever a payment takes S to a new low, the
    true balance is 0 as well and a new spell starts.  Spells do not depend on each other, and only
    those in which a sale would pass the limit are replayed.
    """
    t = Tables(spark, data_dir)
    limits = t.customers.select("customer_id", _cents("credit_limit").alias("limit_cents"))
    sales = (t.tickets.filter((F.col("payment_type") == "CREDIT") & F.col("customer_id").isNotNull()
                              & F.col("refund_of_sale_id").isNull() & F.col("status").isin(*CREDIT_SALE_STATUSES))
             .select("customer_id", F.col("created_at").alias("at"), F.lit(1).alias("kind"),
                     F.col("sale_id").alias("event_id"), _cents("total").alias("amount_cents"),
                     (F.col("channel") == "ONLINE").alias("online")))
    payments = (t.customer_payments.filter((F.col("status") == "PAID") & F.col("paid_date").isNotNull())
                .select("customer_id", F.col("paid_date").cast("timestamp").alias("at"), F.lit(0).alias("kind"),
                        F.col("payment_id").alias("event_id"), _cents("amount").alias("amount_cents"),
                        F.lit(None).cast("boolean").alias("online")))
    events = sales.unionByName(payments).join(limits, "customer_id", "left").withColumn(
        "limit_cents", F.coalesce(F.col("limit_cents"), F.lit(0)))
    events = events.withColumn("effect", F.when(F.col("kind") == 1, F.col("amount_cents")).otherwise(-F.col("amount_cents")))
    order, month = ["at", "kind", "event_id"], F.date_trunc("month", "at")
    sums = running_min(running_sum(events, ["customer_id"], order, "effect", month, "s"), ["customer_id"], order, "s", month, "low")
    sums = held(sums.withColumn("low", F.least("low", F.lit(0))).withColumn("before", F.col("s") - F.col("effect") - F.col("low")))
    spell, after = ["customer_id", "low"], F.col("before") + F.col("amount_cents")
    tight = sums.filter(F.col("online") & (F.col("limit_cents") > 0) & (after > F.col("limit_cents"))).select(*spell).distinct()
    free = sums.filter(F.col("kind") == 1).join(tight, spell, "left_anti").select(
        F.col("event_id").alias("sale_id"), "customer_id", F.col("before").alias("before_cents"), F.lit(True).alias("accepted"),
        after.alias("after_cents"))
    replayed = ordered_fold(sums.join(tight, spell, "left_semi"), spell, order,
                            "sale_id long, customer_id long, before_cents long, accepted boolean, after_cents long",
                            _credit_folder)
    out = free.unionByName(replayed)
    return out.select("sale_id", "customer_id",
                      (F.col("before_cents").cast("decimal(22,0)") / 100).cast("decimal(22,2)").alias("balance_before"),
                      "accepted",
                      (F.col("after_cents").cast("decimal(22,0)") / 100).cast("decimal(22,2)").alias("balance_after"))


def _stock_folder():
    state = {"branch": None, "taken": {}, "sale": None, "lines": []}
    rows: list = []

    def decide():
        if state["sale"] is None:
            return
        taken = state["taken"]
        if all(need <= left - taken.get(product, 0) for product, need, left in state["lines"]):
            for product, need, _ in state["lines"]:
                taken[product] = taken.get(product, 0) + need
            rows.append(state["sale"])
        state["sale"], state["lines"] = None, []

    def fold(batch: pd.DataFrame | None) -> pd.DataFrame | None:
        if batch is None:
            decide()
        else:
            for branch, sale, *line in zip(*(batch[c].tolist() for c in ("branch_id", "sale_id", "product_id", "needed", "left"))):
                if sale != state["sale"]:
                    decide()
                    if branch != state["branch"]:
                        state["branch"], state["taken"] = branch, {}
                    state["sale"] = sale
                state["lines"].append(line)
        found = pd.DataFrame({"sale_id": np.array(rows, dtype="int64")})
        rows.clear()
        return found

    return fold


#: Undecided sale lines that one task replays for a branch.
REPLAYED = 50_000
POSITION, IN_TIME = ["branch_id", "product_id"], ["created_at", "sale_id"]


def served_sales(lines: DataFrame) -> DataFrame:
    """The sales (``sale_id``) of ``lines`` that the stock can serve in time order.

    ``lines`` has one row for each sale and product: ``sale_id``, ``branch_id``, ``created_at``,
    ``product_id``, ``needed`` and ``opening``.  Sales are settled in rounds.  A sale is served for certain if
    all its products would be left even after every undecided sale before it, and refused for certain if a product is
    short even without them.  What a round decides narrows the bounds of the next.  The first undecided
    sale of a branch is always decided, and usually half of them every two rounds.  Once no branch has more
    undecided lines than a task replays at once, the rest is replayed in order, without the lines already settled.
    """
    rows = lines.withColumnRenamed("opening", "left").withColumn("known", F.lit(False))
    sale, open_ = Window.partitionBy("sale_id"), ~F.col("known")
    served, undecided, month = [], None, F.trunc("created_at", "month")
    settled_need = F.when(F.col("known"), F.col("needed")).otherwise(0)
    while undecided is None or undecided > REPLAYED:
        bounds = sums_before(rows, POSITION, IN_TIME, {
            "taken": settled_need,
            "asked": F.when(open_, F.greatest("needed", F.lit(0))).otherwise(0),
            "returned": F.when(open_, F.greatest(-F.col("needed"), F.lit(0))).otherwise(0)}, month)
        bounds = bounds.filter(open_).withColumn("left", F.col("left") - F.col("taken"))
        fits, short = F.col("needed") <= F.col("left") - F.col("asked"), F.col("needed") > F.col("left") + F.col("returned")
        settled = bounds.withColumn("known", F.every(fits).over(sale)).withColumn("refused", F.some(short).over(sale))
        rows = held(settled.filter(~F.col("refused")).select(rows.columns))
        served.append(rows.filter("known").select("sale_id"))
        undecided = rows.filter(open_).groupBy("branch_id").count().agg(F.max("count")).first()[0] or 0
    if undecided:
        rest = sums_before(rows, POSITION, IN_TIME, {"taken": settled_need}, month).filter(open_).withColumn("left", F.col("left") - F.col("taken"))
        served.append(ordered_fold(rest, ["branch_id"], [*IN_TIME, "product_id"], "sale_id long", _stock_folder))
    return reduce(DataFrame.union, served).distinct()


def online_stock_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which online sales a branch's stock can serve in time order; one short of any product is refused whole.

    A product whose whole demand fits its opening stock is never short, so only the sales with
    other products are settled (see :func:`served_sales`), and only with those products.
    """
    t = Tables(spark, data_dir)
    sales = t.tickets.filter((F.col("channel") == "ONLINE") & F.col("refund_of_sale_id").isNull()
                             & F.col("status").isin("VALIDEE", "AVOIR_EMIS")).select(
        "sale_id", "branch_id", "created_at")
    needed = held(lines_of(sales, t, ["product_id", "quantity"], True, True)
                  .groupBy(*IN_TIME, *POSITION).agg(F.sum("quantity").alias("needed")))
    opening = t.stock_levels.groupBy(*POSITION).agg(F.first("quantity").cast("long").alias("opening"))
    scarce = (needed.groupBy(*POSITION).agg(F.sum(F.greatest("needed", F.lit(0))).alias("demand")).join(opening, POSITION, "left")
              .withColumn("opening", F.coalesce("opening", F.lit(0))).filter(F.col("demand") > F.col("opening")).drop("demand"))
    lines = held(needed.join(scarce, POSITION))
    lines = lines.join(served_sales(lines).withColumn("served", F.lit(True)), "sale_id", "left")
    taken = sums_before(lines, POSITION, IN_TIME, {"taken": F.when(F.col("served"), F.col("needed")).otherwise(0)}, F.trunc("created_at", "month"))
    short = (taken.filter(F.col("served").isNull() & (F.col("needed") > F.col("opening") - F.col("taken")))
             .groupBy("sale_id").agg(F.count("*").cast("int").alias("shortfall_products")))
    return sales.join(short, "sale_id", "left").select(
        "sale_id", "branch_id", F.col("shortfall_products").isNull().alias("accepted"),
        F.coalesce("shortfall_products", F.lit(0)).alias("shortfall_products"))


def payment_status_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of every instalment that became PAID, or stopped being so, on its customer's balance.

    A payment lowers the balance, but never below 0.  With S the running sum of the signed amounts on
    top of the opening balance, the balance is S less the lowest S so far, where that is below 0.
    """
    t = Tables(spark, data_dir)
    was, now = (F.get_json_object("metadata_json", path).eqNullSafe("PAID") for path in ("$.old_status", "$.new_status"))
    changes = t.audit_logs.filter((F.col("event_type") == "PAYMENT_STATUS_CHANGED") & (was != now)).select(
        "audit_id", "created_at", F.col("entity_id").try_cast("bigint").alias("payment_id"), now.alias("paid"))
    events = (changes.join(t.customer_payments.select("payment_id", "customer_id", "amount"), "payment_id")
              .join(t.customers.select("customer_id", "credit_balance"), "customer_id", "left")
              .withColumn("effect", F.when(F.col("paid"), -F.col("amount")).otherwise(F.col("amount"))))
    by, month = (["customer_id"], ["created_at", "audit_id"]), F.trunc("created_at", "month")
    sums = running_sum(events, *by, "effect", month, "s").withColumn("s", F.col("s") + F.coalesce("credit_balance", F.lit(0)))
    sums = running_min(sums, *by, "s", month, "low")
    before = F.col("s") - F.col("effect") - F.least("low", F.lit(0))
    return sums.withColumn("before", before).select(
        "audit_id", "customer_id", "payment_id", "created_at", F.when(F.col("paid"), "TO_PAID").otherwise("FROM_PAID").alias("kind"),
        "amount", money(F.col("before")).alias("balance_before"),
        money(F.greatest(F.col("before") + F.col("effect"), F.lit(0))).alias("balance_after"))
