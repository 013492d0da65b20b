"""Properties every run must satisfy, whatever the data: counts, bounds, completeness, idempotence."""

import datetime as dt

from pyspark.sql import functions as F

from comptoir.plans import (
    catalog, credit, exports, features, offline, reports, sales, segments, stock,
)
from comptoir.sources.tables import Tables

AS_OF = "2024-12-31 18:00:00"


def test_dashboard_total_row_is_the_sum(spark, sf001):
    rows = reports.branch_dashboard(spark, sf001, as_of=AS_OF).collect()
    total = [r for r in rows if r["branch_name"] == "CONSOLIDE"]
    assert len(total) == 1
    branches = [r for r in rows if r["branch_name"] != "CONSOLIDE"]
    assert total[0]["revenue"] == sum(r["revenue"] for r in branches)
    assert total[0]["sales_count"] == sum(r["sales_count"] for r in branches)


def test_dashboard_total_row_without_sales(spark, sf001):
    rows = reports.branch_dashboard(spark, sf001, as_of="2030-01-01 00:00:00").collect()
    assert [(r["branch_name"], r["sales_count"], r["margin_rate_pct"]) for r in rows] == [("CONSOLIDE", 0, 0.0)]


def test_trend_and_hours_are_dense(spark, sf001):
    assert reports.daily_sales_trend(spark, sf001, as_of=AS_OF, days=400).count() == 365
    hours = reports.vendor_hourly_revenue(spark, sf001, as_of=AS_OF)
    per = hours.groupBy("cashier_id").count().collect()
    assert per and all(r["count"] == 24 for r in per)


def test_journal_balance_is_running_sum(spark, sf001):
    rows = sorted(reports.cash_book_journal(spark, sf001, as_of=AS_OF).collect(), key=lambda r: r["seq"])
    bal = 0
    for i, r in enumerate(rows, start=1):
        bal += r["montant"] if r["type"] == "RECETTE" else -r["montant"]
        assert r["seq"] == i and r["solde_cumul"] == bal


def test_cohorts_are_complete(spark, sf001):
    cells = segments.customer_cohorts(spark, sf001, months=6)
    cohorts = cells.select("cohort").distinct().count()
    assert cells.count() == cohorts * 7
    assert cells.filter((F.col("delta") == 0) & (F.col("rate") != 100.0)).count() == 0


def test_segment_summary_has_four_rows(spark, sf001):
    rows = segments.segment_summary(spark, sf001).collect()
    assert [r["segment"] for r in rows] == ["CHAMPIONS", "REGULIERS", "A_RISQUE", "OCCASIONNELS"]
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-9


def test_churn_bounds(spark, sf001):
    df = segments.churn_risk(spark, sf001)
    agg = df.agg(F.min("churn_probability"), F.max("churn_probability")).first()
    assert 0.0 <= agg[0] <= agg[1] <= 1.0
    assert segments.churn_risk(spark, sf001, min_probability=0.6).filter(F.col("churn_probability") < 0.6).count() == 0


def test_approx_distinct_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    exact = {(r[0], r[1]): r[2] for r in t.tickets.filter(F.col("status") == "VALIDEE").groupBy(
        "branch_id", F.date_format("created_at", "yyyy-MM")).agg(F.countDistinct("customer_id")).collect()}
    for r in sales.approx_distinct_customers(spark, sf001).collect():
        e = exact[(r["branch_id"], r["month"])]
        assert abs(r["customers_approx"] - e) <= 0.05 * e


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    t = Tables(spark, sf001)
    vals = {}
    for b, v in t.tickets.filter(F.col("status") == "VALIDEE").select("branch_id", "total").collect():
        vals.setdefault(b, []).append(float(v))
    for r in sales.basket_value_quantiles(spark, sf001).collect():
        xs = sorted(vals[r["branch_id"]])
        n = len(xs)
        for q, col in ((0.5, "median_approx"), (0.9, "p90_approx")):
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_offline_dedupe_laws(spark, sf001):
    d = offline.offline_sync_dedupe(spark, sf001)
    assert d.filter(F.col("status") == "NEW").groupBy("offline_uuid").count().filter(F.col("count") > 1).count() == 0
    known = Tables(spark, sf001).tickets.select("offline_uuid").filter(F.col("offline_uuid").isNotNull())
    assert d.filter(F.col("status") == "NEW").join(known, "offline_uuid").count() == 0
    counts = offline.sync_status_counts(spark, sf001).collect()
    assert all(r["synced"] + r["conflict"] + r["duplicate"] + r["error"] == r["total"] for r in counts)
    assert sum(r["total"] for r in counts) == Tables(spark, sf001).offline_syncs.count()


def test_snapshot_covers_the_grid(spark, sf001):
    t = Tables(spark, sf001)
    snap = stock.stock_ledger_snapshot(spark, sf001)
    assert snap.count() == t.products.count() * t.branches.count()


def test_valuation_export_keeps_every_row(spark, sf001):
    assert exports.stock_valuation_export(spark, sf001).count() == Tables(spark, sf001).stock_levels.count()


def test_search_is_case_insensitive(spark, sf001):
    a = catalog.product_search(spark, sf001, q="CIMENT").count()
    b = catalog.product_search(spark, sf001, q="ciment").count()
    assert a == b and a > 0


def test_quality_gate_counts(spark, sf001):
    rows = {r["check"]: r for r in features.etl_quality_gate(spark, sf001, cleaned=False).collect()}
    failing = sum(1 for k, r in rows.items() if k != "all_checks" and r["failed"] > 0)
    assert rows["all_checks"]["failed"] == failing
    clean = {r["check"]: r for r in features.etl_quality_gate(spark, sf001).collect()}
    assert clean["not_null_product_id"]["failed"] == 0


def test_rule_score_bounds(spark, sf001):
    agg = credit.credit_rule_score(spark, sf001).agg(F.min("credit_score"), F.max("credit_score")).first()
    assert 0 <= agg[0] <= agg[1] <= 100


def test_cash_book_rejects_inverted_period(spark, sf001):
    try:
        reports.cash_book_totals(spark, sf001, date_debut="2024-12-10", date_fin="2024-12-01")
    except ValueError:
        return
    raise AssertionError("an inverted period must be refused")


def test_sales_page_positions(spark, sf001):
    page = sales.sales_list_page(spark, sf001, page=3, per_page=10, date_from="2024-01-01", date_to="bad-date")
    rows = page.collect()
    assert [r["position"] for r in rows] == list(range(21, 31))
    assert len({r["total_matches"] for r in rows}) == 1
    assert dt.datetime(2024, 1, 1) <= rows[-1]["created_at"].replace(tzinfo=None)


def test_risk_distribution_adds_up(spark, sf001):
    rows = credit.credit_risk_distribution(spark, sf001).collect()
    assert [r["risk_level"] for r in rows] == ["ELEVE", "MOYEN", "FAIBLE"]
    assert sum(r["customers"] for r in rows) == credit.credit_rule_score(spark, sf001).count()


def test_receptions_listing_totals(spark, sf001):
    rows = stock.receptions_listing(spark, sf001, status="VALIDEE").collect()
    t = Tables(spark, sf001)
    assert len(rows) == t.reception_lines.filter(F.col("status") == "VALIDEE").select("reception_id").distinct().count()
    assert sum(r["nb_lines"] for r in rows) == t.reception_lines.filter(F.col("status") == "VALIDEE").count()
