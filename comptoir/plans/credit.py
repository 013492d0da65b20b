"""Customer credit: rule score, debtor lists and history, portfolio KPIs,
utilisation risk, pending instalments and the ordered replay of the credit-limit rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.common import SALE_OK, clip, day_of, money, round_even
from comptoir.operators.running import running_min, running_sum, sums_before
from comptoir.plans.features import features_at
from comptoir.session import held
from comptoir.sources import store
from comptoir.sources.tables import Tables

LATE_WEIGHT, DELAY_WEIGHT, FREQUENCY_WEIGHT = 70.0, 20.0, 10.0   # rule-score weights (sum 100)
DELAY_CAP_DAYS = 90.0
RISK_HIGH_MAX_SCORE = 40      # score ≤ 40: ELEVE
RISK_MEDIUM_MAX_SCORE = 70    # score ≤ 70: MOYEN, above: FAIBLE


def risk_level(score: F.Column) -> F.Column:
    return (F.when(score <= RISK_HIGH_MAX_SCORE, "ELEVE").when(score <= RISK_MEDIUM_MAX_SCORE, "MOYEN")
            .otherwise("FAIBLE"))


def rule_score(taux: F.Column, delai: F.Column, freq: F.Column) -> F.Column:
    raw = (LATE_WEIGHT * (1 - taux) + DELAY_WEIGHT * clip(1 - delai / DELAY_CAP_DAYS, 0.0, 1.0)
           + FREQUENCY_WEIGHT * clip(freq, 0.0, 1.0))
    return round_even(clip(raw, 0.0, 100.0), 1)


def credit_rule_score(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rule-based credit score 0–100 per credit customer, with its risk level."""
    feats = features_at(spark, data_dir, "fs_customer_credit_features", as_of)
    score = rule_score(F.col("taux_retard"), F.col("delai_moyen_remboursement_jours"),
                       F.col("frequence_achat_mensuelle"))
    return feats.select("customer_id", score.alias("credit_score"), "bon_payeur").select(
        "customer_id", "credit_score", risk_level(F.col("credit_score")).alias("risk_level"), "bon_payeur")


def best_credit_scores(spark: SparkSession, data_dir: str, as_of=None, top: int = 10) -> DataFrame:
    """The ``top`` customers with the best credit score, by name; equal scores go by customer_id."""
    names = Tables(spark, data_dir).customers.select("customer_id", "full_name")
    best = credit_rule_score(spark, data_dir, as_of=as_of).orderBy(F.desc("credit_score"), "customer_id").limit(top)
    return best.join(names, "customer_id", "left").select("customer_id", "full_name", "credit_score", "risk_level").orderBy(
        F.desc("credit_score"), "customer_id")


def _credit_sale_customers(t: Tables, branch_id) -> DataFrame:
    return (t.tickets.filter((F.col("branch_id") == int(branch_id)) & (F.col("payment_type") == "CREDIT")
                             & (F.col("status") == SALE_OK)).select("customer_id"))


def credit_customers(spark: SparkSession, data_dir: str, branch_id=None, customer_type=None) -> DataFrame:
    """Customers with an outstanding balance, largest first."""
    t = Tables(spark, data_dir)
    c = t.customers.filter(F.col("credit_balance") > 0)
    if branch_id is not None:
        c = c.join(_credit_sale_customers(t, branch_id), "customer_id", "left_semi")
    if customer_type is not None:
        c = c.filter(F.col("customer_type") == customer_type)
    return c.select("customer_id", "full_name", "phone", "customer_type", "credit_balance",
                    "credit_limit").orderBy(F.desc("credit_balance"), "customer_id")


PAYMENT_STRUCT = "array<struct<payment_id:bigint,amount:decimal(12,2),due_date:date,paid_date:date,status:string>>"


def customer_credit_history(spark: SparkSession, data_dir: str, branch_id=None, credit_status=None,
                            last_payments: int = 10) -> DataFrame:
    """Per customer with credit: status, payment counts, amount paid and the latest instalments."""
    t = Tables(spark, data_dir)
    pay = t.customer_payments.select("payment_id", "customer_id", "amount", "due_date", "paid_date", "status")
    counts = pay.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_payments"),
        F.count_if(F.col("status") == "PAID").alias("paid_payments"),
        F.sum(F.when(F.col("status") == "PAID", F.col("amount"))).alias("paid_amount"))
    # row_number ≤ k lets Spark keep only the k latest rows per customer before the shuffle.
    w = Window.partitionBy("customer_id").orderBy(F.desc("due_date"), F.desc("payment_id"))
    latest = (pay.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= last_payments)
              .groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct(
                  F.col("rn"), F.struct("payment_id", "amount", "due_date", "paid_date", "status").alias("p")
              ))).alias("ps"))
              .select("customer_id", F.transform("ps", lambda x: x["p"]).alias("payments")))
    c = t.customers.select("customer_id", "full_name", "credit_balance", "credit_limit").join(
        counts, "customer_id", "left")
    c = c.filter((F.col("credit_balance") > 0) | F.col("total_payments").isNotNull())
    if branch_id is not None:
        c = c.join(_credit_sale_customers(t, branch_id), "customer_id", "left_semi")
    paid = F.coalesce(F.col("paid_payments"), F.lit(0))
    status = (F.when((F.col("credit_balance") == 0) & (paid > 0), "SOLDE")
              .when(F.col("credit_balance") > 0, "EN_COURS").otherwise("NON_COMMENCE"))
    out = c.join(latest, "customer_id", "left").select(
        "customer_id", "full_name", "credit_balance", "credit_limit", status.alias("credit_status"),
        F.coalesce(F.col("total_payments"), F.lit(0)).cast("bigint").alias("total_payments"),
        paid.cast("bigint").alias("paid_payments"),
        money(F.coalesce(F.col("paid_amount"), F.lit(0))).alias("total_paid_amount"),
        F.coalesce(F.col("payments"), F.array().cast(PAYMENT_STRUCT)).cast(PAYMENT_STRUCT).alias("payments"))
    if credit_status is not None:
        out = out.filter(F.col("credit_status") == credit_status)
    return out


def credit_portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of debtors, total outstanding, customers over their limit, overall utilisation."""
    t = Tables(spark, data_dir)
    d = t.customers.filter(F.col("credit_balance") > 0)
    has_limit = F.col("credit_limit") > 0
    agg = d.agg(F.count(F.lit(1)).alias("n"), F.sum("credit_balance").alias("enc"),
                F.count_if(has_limit & (F.col("credit_balance") > F.col("credit_limit"))).alias("over"),
                F.sum(F.when(has_limit, F.col("credit_limit"))).alias("lim"))
    util = F.when(F.coalesce(F.col("lim"), F.lit(0)) > 0,
                  round_even(F.col("enc").cast("double") / F.col("lim").cast("double") * 100, 1))
    return agg.select(F.col("n").cast("bigint").alias("nb_debiteurs"),
                      money(F.coalesce(F.col("enc"), F.lit(0))).alias("encours_total"),
                      F.col("over").cast("bigint").alias("nb_depassement"), util.alias("utilisation_pct"))


def credit_utilisation_risk(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per debtor: limit utilisation, its risk level, and rank among the ten largest balances."""
    t = Tables(spark, data_dir)
    d = t.customers.filter(F.col("credit_balance") > 0).select("customer_id", "credit_balance", "credit_limit")
    ratio = F.try_divide(F.col("credit_balance").cast("double"), F.col("credit_limit").cast("double"))
    no_limit = F.col("credit_limit") <= 0
    ranked = d.orderBy(F.desc("credit_balance"), "customer_id").limit(top)
    ranked = ranked.select("customer_id", F.row_number().over(
        Window.orderBy(F.desc("credit_balance"), "customer_id")).cast("int").alias("top_rank"))
    return d.join(ranked, "customer_id", "left").select(
        "customer_id", "credit_balance", "credit_limit",
        F.when(no_limit, F.lit(None).cast("double")).otherwise(round_even(ratio * 100, 1)).alias("utilisation_pct"),
        F.when(no_limit, "MOYEN").when(ratio > 1, "ÉLEVÉ").when(ratio > 0.7, "MOYEN").otherwise("FAIBLE")
        .alias("risk"), "top_rank")


def pending_credit_export(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Pending instalments by due date with customer name and sale reference as a CSV export."""
    t = Tables(spark, data_dir)
    pay = t.customer_payments.filter(F.col("status") == "PENDING")
    out = (pay.join(t.customers.select("customer_id", "full_name"), "customer_id", "left")
           .join(t.tickets.select("sale_id", "reference"), "sale_id", "left")
           .select("payment_id", F.coalesce(F.col("full_name"), F.lit("")).alias("client"),
                   F.coalesce(F.col("reference"), F.lit("")).alias("vente"),
                   F.col("amount").alias("montant"), F.col("due_date").alias("echeance"),
                   F.col("status").alias("statut"))
           .orderBy("echeance", "payment_id"))
    return store.export_csv(spark, "pending_credit", out, root)


def credit_risk_distribution(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Credit customers per rule-score risk level (ELEVE, MOYEN, FAIBLE, always three rows), with share
    and mean score."""
    scores = credit_rule_score(spark, data_dir, as_of=as_of)
    per = scores.groupBy("risk_level").agg(F.count(F.lit(1)).alias("n"), F.avg("credit_score").alias("mean_score"))
    levels = spark.createDataFrame([("ELEVE", 1), ("MOYEN", 2), ("FAIBLE", 3)], "risk_level string, rank int")
    total = F.sum("customers").over(Window.partitionBy())   # three rows
    return (levels.join(per, "risk_level", "left")
            .withColumn("customers", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
            .select("risk_level", "rank", "customers",
                    F.coalesce(F.try_divide(F.col("customers").cast("double"), total), F.lit(0.0)).alias("share"),
                    round_even(F.col("mean_score"), 1).alias("mean_score"))
            .orderBy("rank"))


def customer_account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's credit sales, refunds and payments in time order, what each changed, and the balance owed.

    Refunds and payments take off no more than is owed.  With S the running sum of the signed amounts, the balance
    is S less the lowest S so far, where that is below 0; so no account is replayed entry by entry.
    """
    t = Tables(spark, data_dir)
    credit = t.tickets.filter((F.col("payment_type") == "CREDIT") & F.col("customer_id").isNotNull())
    entry = lambda rows, kind, place, key, at, amount: rows.select(
        "customer_id", F.lit(kind).alias("entry_type"), F.lit(place).alias("place"), F.col(key).alias("entry_id"), F.col(at).cast("timestamp").alias("at"),
        F.col(amount).cast("decimal(12,2)").alias("amount"))
    sales = credit.filter(F.col("refund_of_sale_id").isNull() & F.col("status").isin("VALIDEE", "EN_CONFLIT", "AVOIR_EMIS"))
    refunds = credit.filter(F.col("refund_of_sale_id").isNotNull() & (F.col("status") == "AVOIR_EMIS"))
    payments = t.customer_payments.filter((F.col("status") == "PAID") & F.col("paid_date").isNotNull())
    entries = entry(payments, "PAYMENT", 0, "payment_id", "paid_date", "amount").unionByName(
        entry(sales, "SALE", 1, "sale_id", "created_at", "total")).unionByName(entry(refunds, "REFUND", 2, "sale_id", "updated_at", "total"))
    entries = entries.withColumn("effect", F.when(F.col("entry_type") == "SALE", F.col("amount")).otherwise(-F.col("amount")))
    order, month = ["at", "place", "entry_id"], F.trunc("at", "month")
    sums = running_min(running_sum(entries, ["customer_id"], order, "effect", month, "s"), ["customer_id"], order, "s", month, "low")
    low = F.least("low", F.lit(0))                     # before this entry
    before, after = F.col("s") - F.col("effect") - low, F.col("s") - F.least("s", low)
    return sums.select("customer_id", "entry_type", "entry_id", "at", "amount", money(after - before).alias("applied"), money(after).alias("balance"))


MIN_HISTORY = 3              # instalments known before a score means anything
LATE_DAYS = 30               # an instalment paid more than this late, or still open by then, is late


def _known_changes(instalments: DataFrame) -> DataFrame:
    """What each instalment changes in its customer's history, and from which day on.

    An open instalment is as late as the day one asks, so ``open`` ones are counted with the sum of their due days.
    """
    due, paid = F.unix_date("due_date"), F.unix_date("paid_date")
    overdue, never = F.coalesce(paid > due, F.lit(True)), paid.isNull()
    change = lambda day, history=0, unpaid=0, due_days=0, delay=0, late=0: F.struct(
        day.cast("int").alias("day"), *(F.lit(value).cast("long").alias(name) for name, value in (("history", history), ("late", late))),
        *((value if isinstance(value, F.Column) else F.lit(value)).cast("long").alias(name) for name, value in (("unpaid", unpaid), ("due_days", due_days), ("delay", delay))))
    return instalments.select("customer_id", F.inline(F.array_compact(F.array(
        change(F.least(due, paid) + 1, history=1),
        F.when(overdue, change(due + 1, unpaid=1, due_days=due)),
        F.when(overdue & ~never, change(paid + 1, unpaid=-1, due_days=-due, delay=paid - due)),
        F.when(overdue & (never | (paid - due > LATE_DAYS)), change(due + LATE_DAYS + 1, late=1))))))


def credit_score_backtest(spark: SparkSession, data_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Rule score of each past credit sale from what was known that day, beside how the sale was paid in the end.

    Instalments and sales are changes on a line of days, so what was known on a day is a sum over the changes before it.
    Sales whose instalments all fell due long enough ago are judged.  The share paid late per risk level is
    stored as ``credit_score_quality``.
    """
    t = Tables(spark, data_dir)
    instalments = t.customer_payments.filter(F.col("status") != "CANCELLED").select("customer_id", "sale_id", "due_date", "paid_date")
    credit = t.tickets.filter((F.col("payment_type") == "CREDIT") & (F.col("status") == SALE_OK)).select(
        "sale_id", "customer_id", F.unix_date(F.to_date("created_at")).alias("day"))
    paid_late = F.col("paid_date").isNull() | (F.datediff("paid_date", "due_date") > LATE_DAYS)
    judged = instalments.groupBy("sale_id").agg(F.max("due_date").alias("last_due"), F.bool_or(paid_late).alias("paid_late")).filter(
        F.datediff(day_of(as_of), "last_due") > LATE_DAYS)
    asked = credit.join(judged, "sale_id").join(t.customers.select("customer_id", "created_at"), "customer_id")
    since = F.floor((F.col("day") * 86400 - F.unix_micros("created_at") / 1_000_000) / 86400)
    asked = asked.select("customer_id", "day", "sale_id", "paid_late", F.greatest(since / 30, F.lit(1 / 30)).alias("months"), F.lit(1).alias("kind"))
    bought = credit.select("customer_id", (F.col("day") + 1).alias("day"), F.lit(1).cast("long").alias("sales"))
    line = _known_changes(instalments).unionByName(bought, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    line = line.withColumn("kind", F.coalesce("kind", F.lit(0)))
    names = ["history", "unpaid", "due_days", "delay", "late", "sales"]
    known = sums_before(line.withColumnsRenamed({c: "new_" + c for c in names}), ["customer_id"], ["day", "kind", "sale_id"],
                        {c: F.coalesce("new_" + c, F.lit(0)) for c in names}, F.floor(F.col("day") / 30)).filter("kind = 1")
    mean_delay = (F.col("delay") + F.col("unpaid") * F.col("day") - F.col("due_days")) / F.greatest("history", F.lit(1))
    score = F.when(F.col("history") >= MIN_HISTORY, rule_score(F.col("late") / F.greatest("history", F.lit(1)), mean_delay, F.col("sales") / F.col("months")))
    rows = known.select("sale_id", "customer_id", "history", score.alias("credit_score"), "paid_late")
    rows = held(rows.select("sale_id", "customer_id", "history", "credit_score", F.when(F.col("credit_score").isNotNull(), risk_level(F.col("credit_score"))).alias("risk_level"), "paid_late"))
    store.replace(spark, "credit_score_quality", rows.groupBy("risk_level").agg(
        F.count("*").alias("sales"), F.avg(F.col("paid_late").cast("int")).alias("late_share")), root)
    return rows
