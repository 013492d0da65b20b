"""Short lists and files for the shop's pages against plain Python over the rows behind them."""

import datetime as dt
import glob
import os
import re
import tempfile
from collections import defaultdict

import pytest

from comptoir.plans import credit, exports, forecast, stock
from comptoir.sources.tables import Tables


def test_best_scores_and_shortest_stocks(spark, sf001):
    names = {r.customer_id: r.full_name for r in Tables(spark, sf001).customers.collect()}
    scores = sorted((-r.credit_score, r.customer_id) for r in credit.credit_rule_score(spark, sf001).collect())
    got = credit.best_credit_scores(spark, sf001).collect()
    assert [(-r.credit_score, r.customer_id, r.full_name) for r in got] == [(*s, names[s[1]]) for s in scores[:10]]
    left = sorted((r.stock_prevu_j7, r.product_id, r.branch_id) for r in forecast.restock_alerts(spark, sf001).collect())
    assert [(r.stock_prevu_j7, r.product_id, r.branch_id) for r in forecast.shortest_stocks(spark, sf001).collect()] == left[:12]


def test_each_branch_gets_its_own_files(spark, sf001):
    root, t, want = tempfile.mkdtemp(prefix="comptoir-branches-"), Tables(spark, sf001), defaultdict(list)
    for r in t.tickets.filter("status = 'VALIDEE'").collect():
        want[r.branch_id].append(r.total)
    rows = exports.branch_sales_files(spark, sf001, root=root).collect()
    assert {r.branch_id: (r.sales, r.revenue) for r in rows} == {b: (len(x), sum(x)) for b, x in want.items()}
    for r in rows:
        folder, = glob.glob(os.path.join(root, "branch_sales", "v=*", "rows", f"folder={r.folder}"))
        assert re.fullmatch(rf"[a-z0-9_]+_{r.branch_id}", r.folder)
        assert {x.branch_id for x in spark.read.parquet(folder).select("branch_id").distinct().collect()} == {r.branch_id}


def test_losses_of_empty_shelves(spark, sf001):
    end, t, moves = dt.datetime(2024, 11, 30), Tables(spark, sf001), defaultdict(list)
    for r in t.stock_movements.dropDuplicates(["movement_id"]).filter("created_at < '2024-11-30'").collect():
        moves[r.product_id, r.branch_id].append((r.created_at, r.movement_id, r.quantity, r.movement_type))
    prices, want = {r.product_id: r.simple_price for r in t.products.collect()}, {}
    for key, own in moves.items():
        own.sort()
        left, empty = 0, 0.0
        for (at, _, quantity, _), after in zip(own, [x[0] for x in own[1:]] + [end]):
            left += quantity
            empty += (after - at).total_seconds() / 86400 if left <= 0 else 0
        stocked = (end - own[0][0]).total_seconds() / 86400 - empty
        if empty:
            daily = sum(-q for _, _, q, kind in own if kind == "SORTIE_VENTE") / stocked if stocked > 1e-9 else 0
            want[key] = (empty, stocked, daily, daily * empty, daily * empty * float(prices.get(key[0], 0)))
    rows = stock.stock_out_losses(spark, sf001, as_of="2024-11-30").collect()
    got = {(r.product_id, r.branch_id): (r.days_empty, r.days_stocked, r.daily_sales, r.missed_quantity, r.missed_revenue) for r in rows}
    assert got.keys() == want.keys() and len(rows) == len(want) and want
    assert [key for key in want if got[key] != pytest.approx(want[key], rel=1e-7, abs=1e-6)] == []
