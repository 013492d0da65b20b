"""Boundary tables of the rule-based pieces: credit score and risk, churn levels,
silhouette readings and anomaly reasons."""

import pytest
from pyspark.sql import functions as F

from comptoir.plans import anomaly
from comptoir.plans.credit import risk_level, rule_score


def test_rule_score_extremes_and_caps(spark):
    rows = [(0.0, 0.0, 1.0), (1.0, 200.0, 0.0), (0.0, 90.0, 5.0), (0.0, 45.0, 0.5), (0.5, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "taux double, delai double, freq double")
    got = [r[0] for r in df.select(rule_score(F.col("taux"), F.col("delai"), F.col("freq"))).collect()]
    assert got == [100.0, 0.0, 80.0, 85.0, 55.0]


@pytest.mark.parametrize("score,level", [(0.0, "ELEVE"), (40.0, "ELEVE"), (40.1, "MOYEN"), (70.0, "MOYEN"),
                                         (70.1, "FAIBLE"), (100.0, "FAIBLE")])
def test_risk_boundaries(spark, score, level):
    assert spark.range(1).select(risk_level(F.lit(score))).first()[0] == level


def test_anomaly_reasons(spark):
    # r, h, p, v, m
    rows = [(20, 7, 3.5, 2.5, 100.0), (15, 22, 1.5, 1.5, 100.0), (0, 12, 0.0, 0.0, 100.0), (10, 5, 2.5, 1.2, 100.0)]
    df = spark.createDataFrame(rows, "remise_taux int, heure_vente int, ecart_vs_moyenne_produit double, "
                                     "ecart_vs_moyenne_vendeur double, montant_total double")
    got = [r[0] for r in df.select(anomaly.reasons_column()).collect()]
    assert got[0] == [anomaly.REASON_MAX_DISCOUNT, anomaly.REASON_UNSUPERVISED_DISCOUNT,
                      "Montant 3.5x supérieur à la moyenne du produit",
                      "Volume 2.5x supérieur à la moyenne du vendeur — risque fraude",
                      anomaly.REASON_DISCOUNT_AND_VOLUME, anomaly.REASON_SUSPECT_AMOUNT]
    assert got[1] == [anomaly.REASON_HIGH_DISCOUNT, anomaly.REASON_PRODUCT_ABOVE, anomaly.REASON_CASHIER_ABOVE,
                      anomaly.REASON_LATE, anomaly.REASON_DISCOUNT_AND_VOLUME]
    assert got[2] == [anomaly.REASON_FALLBACK]
    assert got[3] == [anomaly.REASON_UNSUPERVISED_DISCOUNT, anomaly.REASON_PRODUCT_ABOVE, anomaly.REASON_CASHIER_ABOVE,
                      anomaly.REASON_EARLY, anomaly.REASON_DISCOUNT_AND_VOLUME, anomaly.REASON_SUSPECT_AMOUNT]
