"""Physical plans: filters and column pruning reach the parquet scan, repeated lines are removed without an
extra shuffle, and the dashboard reads the sale lines once."""

import re

import pytest

from comptoir.operators.facts import lines_of
from comptoir.plans import features, reports, sales, stock
from comptoir.sources.tables import Tables


@pytest.fixture()
def structural(spark):
    """Broadcast joins and adaptive execution off, to see the shuffles the plan itself needs."""
    spark.catalog.clearCache()        # results kept by earlier jobs would replace parts of the plans
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    for k, v in saved.items():
        spark.conf.set(k, v)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_extract_pushes_filters_and_prunes_columns(structural, sf001):
    plan = _plan(features.sales_fact_extract(structural, sf001))
    tickets_scan = [line for line in plan.splitlines() if "tickets.parquet" in line][0]
    pushed = tickets_scan.split("PushedFilters:")[1]
    assert "In(status" in pushed and "GreaterThanOrEqual(created_" in pushed      # the printed list is cut short
    assert "reference" not in tickets_scan.split("ReadSchema:")[1]        # unused ticket columns are not read
    # tickets and lines are shuffled once on sale_id; removing repeated lines adds no exchange
    assert len(re.findall(r"Exchange hashpartitioning\(sale_id", plan)) == 2
    assert not re.search(r"Exchange hashpartitioning\(sale_id#\d+L, line_id", plan)


def test_dashboard_reads_lines_once(structural, sf001):
    plan = _plan(reports.branch_dashboard(structural, sf001))
    assert len(re.findall(r"ticket_lines\.parquet", plan)) == 1


def test_rfm_shuffles_by_customer_after_the_line_join(structural, sf001):
    plan = _plan(features.customer_rfm_features(structural, sf001))
    exchanges = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    assert sorted(exchanges) == ["customer_id", "sale_id", "sale_id"]


def test_movement_filters_reach_the_scan(structural, sf001):
    plan = _plan(stock.movement_history(structural, sf001, branch_id=2, product_id=1000000))
    scans = [line for line in plan.splitlines() if "stock_movements.parquet" in line]
    assert scans and all("EqualTo(branch_id,2)" in s and "EqualTo(product_id" in s for s in scans)


def test_pricing_check_shuffles_lines_once(structural, sf001):
    plan = _plan(sales.sale_pricing_check(structural, sf001))
    assert len(re.findall(r"ticket_lines\.parquet", plan)) == 1
    assert not re.search(r"Exchange hashpartitioning\(sale_id#\d+L, line_id", plan)


@pytest.mark.parametrize("small", [True, False])
def test_copies_of_lines_are_removed_once_lines_are_dealt_by_sale(structural, tmp_path, small):
    """No task holds all lines of a file to find copies, and removing them takes no shuffle of its own."""
    lines = [(10, 1, 5), (10, 1, 5), (11, 1, 5), (12, 2, 6), (13, 3, 7)]
    structural.createDataFrame(lines, "line_id long, sale_id long, product_id long").write.parquet(f"{tmp_path}/ticket_lines.parquet")
    sales = structural.createDataFrame([(1,), (2,)], "sale_id long").hint("broadcast" if small else "merge")
    found = lines_of(sales, Tables(structural, str(tmp_path)), ["product_id"])
    plan = _plan(found.groupBy("sale_id").count())
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning(sale_id")
    assert plan.count("Exchange hashpartitioning") == (1 if small else 2)
    assert sorted(map(tuple, found.select("line_id", "sale_id", "product_id").collect())) == [(10, 1, 5), (11, 1, 5), (12, 2, 6)]
