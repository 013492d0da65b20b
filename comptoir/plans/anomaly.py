"""Atypical sales: z-score screen, rule-based explanations, and the isolation
forest scored over the trailing 30 days of transaction features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.common import round_even
from comptoir.plans.features import features_at, transaction_features
from comptoir.sources.tables import Tables

MIN_SALES = 10          # fewer transaction rows: no anomaly is reported
Z_THRESHOLD = 3.0

# Explanations of a flagged sale, in the order they are listed.
REASON_MAX_DISCOUNT = "Remise maximale accordée (20 %) — approbation requise"
REASON_HIGH_DISCOUNT = "Remise élevée (≥ 15 %)"
REASON_UNSUPERVISED_DISCOUNT = "Remise accordée en dehors des heures de supervision (avant 8h)"
REASON_PRODUCT_GAP = "Montant {}x supérieur à la moyenne du produit"
REASON_PRODUCT_ABOVE = "Montant largement supérieur à la moyenne du produit"
REASON_CASHIER_GAP = "Volume {}x supérieur à la moyenne du vendeur — risque fraude"
REASON_CASHIER_ABOVE = "Montant supérieur à la moyenne du vendeur"
REASON_EARLY = "Vente très tôt le matin (avant 6h) — horaire inhabituel"
REASON_LATE = "Vente en soirée tardive (après 21h) — horaire inhabituel"
REASON_DISCOUNT_AND_VOLUME = "Combinaison remise élevée + volume vendeur anormal"
REASON_SUSPECT_AMOUNT = "Montant suspect avec remise sur produit à écart élevé"
REASON_FALLBACK = "Profil statistique atypique (score IsolationForest bas)"


def anomaly_zscore(spark: SparkSession, data_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Sales whose amount is more than three population standard deviations from the mean."""
    feats = transaction_features(spark, data_dir, as_of=as_of, days=days)
    stats = feats.agg(F.count(F.lit(1)).alias("n"), F.avg("montant_total").alias("mu"),
                      F.stddev_pop("montant_total").alias("sd"))
    sd = F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd"))
    z = (F.col("montant_total") - F.col("mu")) / sd
    scored = feats.crossJoin(F.broadcast(stats)).filter(F.col("n") >= MIN_SALES).select(
        "sale_id", "montant_total", z.alias("z"))
    return scored.filter(F.abs(F.col("z")) > Z_THRESHOLD).select(
        "sale_id", "montant_total", "z", (-F.abs(F.col("z"))).alias("score"))


def reasons_column(r="remise_taux", h="heure_vente", p="ecart_vs_moyenne_produit",
                   v="ecart_vs_moyenne_vendeur", m="montant_total") -> F.Column:
    """Ordered explanations of a flagged sale (array<string>), the fallback when no rule applies."""
    r, h, p, v, m = (F.col(c) for c in (r, h, p, v, m))

    def one_dp(c):
        return F.format_string("%.1f", c)

    rules = F.array(
        F.when(r >= 20, F.lit(REASON_MAX_DISCOUNT)).when(r >= 15, F.lit(REASON_HIGH_DISCOUNT)),
        F.when((r > 0) & (h < 8), F.lit(REASON_UNSUPERVISED_DISCOUNT)),
        F.when(p > 3, F.format_string(REASON_PRODUCT_GAP.replace("{}", "%s"), one_dp(p)))
        .when(p > 1, F.lit(REASON_PRODUCT_ABOVE)),
        F.when(v > 2, F.format_string(REASON_CASHIER_GAP.replace("{}", "%s"), one_dp(v)))
        .when(v > 1, F.lit(REASON_CASHIER_ABOVE)),
        F.when(h < 6, F.lit(REASON_EARLY)).when(h > 21, F.lit(REASON_LATE)),
        F.when((r >= 10) & (v > 1), F.lit(REASON_DISCOUNT_AND_VOLUME)),
        F.when((m > 0) & (p > 2) & (r > 0), F.lit(REASON_SUSPECT_AMOUNT)),
    )
    found = F.array_compact(rules)
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(REASON_FALLBACK)))


def explain_flagged(spark: SparkSession, data_dir: str, flagged: DataFrame, as_of=None, feats: DataFrame | None = None) -> DataFrame:
    """Joins flagged sales (sale_id, score) to their features (``feats``, else those at ``as_of``) and reference and adds reasons."""
    t = Tables(spark, data_dir)
    if feats is None:
        feats = features_at(spark, data_dir, "fs_transaction_features", as_of)
    refs = t.tickets.select("sale_id", "reference")
    j = flagged.select("sale_id", "score").join(feats, "sale_id").join(refs, "sale_id", "left")
    return j.select("sale_id", "reference", "branch_id", "cashier_id", "montant_total", "remise_taux",
                    round_even(F.col("score"), 4).alias("score"), reasons_column().alias("reasons")
                    ).orderBy("score", "sale_id")


def anomaly_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Flagged sales (z-score screen) with ordered rule-based reasons, most atypical first."""
    return explain_flagged(spark, data_dir, anomaly_zscore(spark, data_dir, as_of=as_of), as_of=as_of)
