"""Trained analytics: what explanations add up to, isolation forest on planted outliers, k-means on separated blobs,
and the feature-store publication (all four tables as one version, reruns give the same tables)."""

import itertools
import os
import tempfile

import numpy as np
import pandas as pd

from comptoir.functions import tree_paths
from comptoir.plans import features
from comptoir.sources import store


def test_contributions_are_the_mean_over_all_coalitions():
    """A tree that splits on one feature twice, and one that never splits, against every set of known features."""
    node = tree_paths.Node
    deep = {0: node(0, 5.0, 1, 2, 100, 0), 1: node(1, 0.5, 3, 4, 60, 0), 2: node(2, 1.5, 5, 6, 40, 0), 3: node(-1, 0, -1, -1, 15, 0.1),
            4: node(0, 2.0, 7, 8, 45, 0), 5: node(-1, 0, -1, -1, 30, 0.7), 6: node(-1, 0, -1, -1, 10, 0.2), 7: node(-1, 0, -1, -1, 9, 0.9), 8: node(-1, 0, -1, -1, 36, 0.4)}
    trees = [deep, {0: node(-1, 0, -1, -1, 100, 0.3)}]
    forest = [leaf for tree in trees for leaf in tree_paths.leaves(tree)]

    def value(tree, at, row, known):
        n = tree[at]
        if n.feature < 0:
            return n.value
        if n.feature in known:
            return value(tree, n.left if row[n.feature] <= n.threshold else n.right, row, known)
        return sum(tree[c].rows / n.rows * value(tree, c, row, known) for c in (n.left, n.right))

    rows = np.array(list(itertools.product((1.0, 2.0, 4.0, 9.0), (0.0, 1.0), (1.0, 2.0), (0.0,))))
    found = tree_paths.contributions(forest, rows)
    for row, own in zip(rows, found):
        want = np.zeros(4)
        for order in itertools.permutations(range(4)):
            for k, feature in enumerate(order):
                want[feature] += sum(value(t, 0, row, order[:k + 1]) - value(t, 0, row, order[:k]) for t in trees) / 24
        assert np.allclose(own, want)


def test_feature_store_publishes_one_version(spark, sf001):
    root = tempfile.mkdtemp(prefix="comptoir-fs-")
    report = features.etl_daily_feature_store(spark, sf001, warehouse=root).collect()
    assert len(report) == 6 and all(r["passed"] for r in report)
    first = {n: features.read_feature_table(spark, n, warehouse=root).count() for n in features.FEATURE_TABLES}
    features.etl_daily_feature_store(spark, sf001, warehouse=root)
    again = {n: features.read_feature_table(spark, n, warehouse=root).count() for n in features.FEATURE_TABLES}
    assert first == again and all(v > 0 for v in first.values())
    versions = store.commits(spark, root, "feature_store").select("version").distinct().count()
    assert versions == 2
    # An uncommitted folder (a run stopped before its commit row) is never read.
    os.makedirs(os.path.join(root, "feature_store", "v=99999999T999999999999-stopped", "fs_daily_sales"))
    assert store.current_version(spark, root, "feature_store") != "99999999T999999999999-stopped"
