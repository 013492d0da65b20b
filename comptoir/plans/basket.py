"""Market-basket analysis: frequent product pairs and association rules.

Items are product names (case and spaces as stored); a basket is a validated
ticket with at least two lines.  For rules, pairs and triples are only formed from
items that can still reach the required count (Apriori pruning).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.common import round_even, ts
from comptoir.session import held
from comptoir.operators.facts import lines_of, tickets_in
from comptoir.plans.registry import recorded
from comptoir.sources.tables import Tables

BASKET_MONTHS = 6
TOP_PAIRS = 20
MIN_BASKETS = 30          # fewer baskets: no rules are mined
MIN_SUPPORT = 0.02
MIN_LIFT = 1.2
MIN_CONFIDENCE = 0.30
MAX_RULES = 50


def basket_items(spark: SparkSession, data_dir: str, as_of=None, months: int = BASKET_MONTHS,
                 branch_id=None) -> DataFrame:
    """(sale_id, item) with each item once per basket; baskets are tickets with ≥ 2 lines."""
    t = Tables(spark, data_dir)
    start = ts(as_of) - F.expr(f"INTERVAL {int(months) * 30} DAYS")
    heads = tickets_in(t, start=start, branch_id=branch_id, columns=["sale_id"])
    lines = lines_of(heads, t, ("line_id", "product_id")).join(
        t.products.select("product_id", F.col("name").alias("item")), "product_id")
    lines = lines.withColumn("n_lines", F.count(F.lit(1)).over(Window.partitionBy("sale_id")))
    return lines.filter(F.col("n_lines") >= 2).select("sale_id", "item").distinct()


def _pairs(items: DataFrame) -> DataFrame:
    """(sale_id, p1, p2) with p1 < p2: the pairs of each basket, from its sorted items."""
    baskets = items.groupBy("sale_id").agg(F.sort_array(F.collect_list("item")).alias("i"))      # the lines of one ticket
    pairs = F.expr("flatten(transform(i, (x, k) -> transform(slice(i, k + 2, size(i)), y -> struct(x AS p1, y AS p2))))")
    return baskets.select("sale_id", F.explode(pairs).alias("p")).select("sale_id", "p.*")


PAIR_SCHEMA = ("antecedent string, consequent string, co_occurrences bigint, support double, "
               "confidence double, lift double")


def _pairs_frame(spark: SparkSession, items: DataFrame, n_baskets: int) -> DataFrame:
    if n_baskets == 0:
        return spark.createDataFrame([], PAIR_SCHEMA)
    item_cnt = items.groupBy("item").agg(F.count(F.lit(1)).alias("cnt"))
    pairs = _pairs(items).groupBy("p1", "p2").count()
    top = pairs.orderBy(F.desc("count"), "p1", "p2").limit(TOP_PAIRS)
    c1 = item_cnt.select(F.col("item").alias("p1"), F.col("cnt").alias("c1"))
    c2 = item_cnt.select(F.col("item").alias("p2"), F.col("cnt").alias("c2"))
    n = F.lit(float(n_baskets))
    out = top.join(c1, "p1").join(c2, "p2").select(
        F.col("p1").alias("antecedent"), F.col("p2").alias("consequent"),
        F.col("count").cast("bigint").alias("co_occurrences"),
        round_even(F.col("count") / n, 4).alias("support"),
        round_even(F.greatest(F.col("count") / F.col("c1"), F.col("count") / F.col("c2")), 4).alias("confidence"),
        round_even((F.col("count") / F.col("c1")) / (F.col("c2") / n), 3).alias("lift"))
    # The report is a top-20: materialise those rows once instead of re-running the count.
    rows = out.orderBy(F.desc("co_occurrences"), "antecedent", "consequent").collect()
    return spark.createDataFrame(rows, PAIR_SCHEMA)


def _persisted_items(spark, data_dir, as_of, months, branch_id) -> DataFrame:
    # Reused by several passes: keep the (sale_id, item) pairs instead of re-reading the facts.
    return held(basket_items(spark, data_dir, as_of=as_of, months=months, branch_id=branch_id))


def market_basket_pairs(spark: SparkSession, data_dir: str, as_of=None, months: int = BASKET_MONTHS,
                        branch_id=None) -> DataFrame:
    """Top 20 product pairs bought together, with support, confidence and lift."""
    items = _persisted_items(spark, data_dir, as_of, months, branch_id)
    return _pairs_frame(spark, items, items.select("sale_id").distinct().count())


SMALL = 100_000      # itemsets that every executor can hold; beyond it they are joined by shuffle


def _small(sets: DataFrame) -> DataFrame:
    """``sets``, computed once, and sent to every executor if they are few."""
    sets = held(sets)
    return F.broadcast(sets) if sets.count() <= SMALL else sets


def _frequent_itemsets(items: DataFrame, min_count: int) -> DataFrame:
    """Frequent itemsets of size 1 to 3 as (items array<string> sorted, cnt); each level prunes the next (Apriori)."""
    def frequent(rows: DataFrame, *cols: str) -> DataFrame:
        return _small(rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("cnt")).filter(F.col("cnt") >= min_count))

    one = frequent(items, "item")
    items = items.join(one, "item", "left_semi")
    pairs = _pairs(items)
    two = frequent(pairs, "p1", "p2")
    third = items.select("sale_id", F.col("item").alias("p3"))
    triples = pairs.join(two, ["p1", "p2"], "left_semi").join(third, "sale_id").filter("p3 > p2")
    for first in ("p1", "p2"):
        triples = triples.join(two.select(F.col("p1").alias(first), F.col("p2").alias("p3")), [first, "p3"], "left_semi")
    three = frequent(triples, "p1", "p2", "p3")
    return _small(one.select(F.array("item").alias("items"), "cnt").union(two.select(F.array("p1", "p2"), "cnt"))
                  .union(three.select(F.array("p1", "p2", "p3"), "cnt")))


RULE_SCHEMA = ("antecedent array<string>, consequent array<string>, support double, confidence double, "
               "lift double, source string")


def association_rules(spark: SparkSession, data_dir: str, as_of=None, root: str | None = None, **limits) -> DataFrame:
    """The rules of :func:`mined_rules`, recorded as the current MARKET_BASKET predictions of a new version."""
    rows = mined_rules(spark, data_dir, as_of=as_of, **limits)
    rule = F.concat_ws(" => ", F.array_join("antecedent", ","), F.array_join("consequent", ","))
    return recorded(spark, root, "MARKET_BASKET", "APRIORI", {"as_of": as_of}, rows.withColumn("rule", rule), "rule", "rule").drop("rule")


def mined_rules(spark: SparkSession, data_dir: str, as_of=None, months: int = BASKET_MONTHS,
                branch_id=None, min_support: float = MIN_SUPPORT, min_lift: float = MIN_LIFT,
                min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules A → C over frequent itemsets of up to three products, top 50 by lift."""
    items = _persisted_items(spark, data_dir, as_of, months, branch_id)
    n_baskets = items.select("sale_id").distinct().count()
    if n_baskets < MIN_BASKETS:
        return spark.createDataFrame([], RULE_SCHEMA)
    min_count = max(1, math.ceil(min_support * n_baskets - 1e-9))
    sets = _frequent_itemsets(items, min_count)
    # Every split of a 2- or 3-itemset into antecedent / consequent, by bit mask over positions.
    big = sets.filter(F.size("items") >= 2).select(
        "items", "cnt", F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.size("items")).cast("int") - 2)).alias("m"))
    split = big.select(
        "cnt",
        F.expr("filter(items, (x, i) -> (m & shiftleft(1, i)) != 0)").alias("antecedent"),
        F.expr("filter(items, (x, i) -> (m & shiftleft(1, i)) = 0)").alias("consequent"))
    sa = sets.select(F.col("items").alias("antecedent"), F.col("cnt").alias("ca"))
    sc = sets.select(F.col("items").alias("consequent"), F.col("cnt").alias("cc"))
    n = float(n_baskets)
    rules = (split.join(sa, "antecedent").join(sc, "consequent")
             .select("antecedent", "consequent", (F.col("cnt") / n).alias("support"),
                     (F.col("cnt") / F.col("ca")).alias("confidence"),
                     (F.col("cnt") / F.col("ca") / (F.col("cc") / n)).alias("lift"))
             .filter((F.col("lift") >= min_lift) & (F.col("confidence") >= min_confidence)))
    top = rules.orderBy(F.desc("lift"), "antecedent", "consequent").limit(MAX_RULES)
    out = top.select("antecedent", "consequent", round_even(F.col("support"), 4).alias("support"),
                     round_even(F.col("confidence"), 4).alias("confidence"),
                     round_even(F.col("lift"), 3).alias("lift"), F.lit("APRIORI").alias("source"))
    # At most 50 rules: materialise them once; an empty result falls back to the pairs.
    rows = out.orderBy(F.desc("lift"), "antecedent", "consequent").collect()
    if not rows:
        pairs = _pairs_frame(spark, items, n_baskets)
        return pairs.select(F.array("antecedent").alias("antecedent"), F.array("consequent").alias("consequent"),
                            "support", "confidence", "lift", F.lit("COOCCURRENCE").alias("source"))
    return spark.createDataFrame(rows, RULE_SCHEMA)


def rules_for_product(spark: SparkSession, data_dir: str, as_of=None, min_lift: float = 1.0,
                      product: str | None = None) -> DataFrame:
    """Association rules filtered by minimum lift and by a product-name fragment (any case)."""
    rules = mined_rules(spark, data_dir, as_of=as_of)
    if min_lift > 1:
        rules = rules.filter(F.col("lift") >= float(min_lift))
    if product:
        frag = product.lower()
        rules = rules.filter(F.exists(F.concat("antecedent", "consequent"),
                                      lambda x: F.lower(x).contains(frag)))
    return rules.select("antecedent", "consequent", "support", "confidence", "lift").orderBy(
        F.desc("lift"), "antecedent", "consequent")
