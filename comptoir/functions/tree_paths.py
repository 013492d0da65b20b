"""What each feature adds to the prediction of a forest, from the paths of its trees.

The value of a set of features is the forest's mean prediction when only those are known: a split on a
known feature is followed, any other one sends each side its share of the training rows.  A feature's
contribution is its Shapley value in that game.  For a single leaf the game is a product over the features on its path,
so the mean over all orders is an integral of a polynomial, which a few points give exactly.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    feature: int             # -1 for a leaf
    threshold: float         # rows up to it go left
    left: int
    right: int
    rows: float
    value: float


class Leaf(NamedTuple):
    """A leaf with the interval and the share of the training rows that each feature on its path keeps."""
    features: list[int]
    low: list[float]
    high: list[float]
    share: list[float]
    value: float


def leaves(tree: Mapping[int, Node], at: int = 0, path: dict[int, tuple] | None = None) -> list[Leaf]:
    """The leaves under node ``at`` of ``tree``."""
    node, path = tree[at], path or {}
    if node.feature < 0:
        return [Leaf(list(path), *([kept[k] for kept in path.values()] for k in range(3)), node.value)]
    low, high, share = path.get(node.feature, (-np.inf, np.inf, 1.0))
    sides = ((node.left, (low, min(high, node.threshold))), (node.right, (max(low, node.threshold), high)))
    return [leaf for child, bounds in sides
            for leaf in leaves(tree, child, {**path, node.feature: (*bounds, share * tree[child].rows / node.rows)})]


def mean_value(forest: list[Leaf]) -> float:
    """The value when no feature is known."""
    return sum(leaf.value * float(np.prod(leaf.share)) for leaf in forest)


def contributions(forest: list[Leaf], x: np.ndarray) -> np.ndarray:
    """For each row of ``x`` what each feature adds; with :func:`mean_value` they sum to the prediction."""
    out = np.zeros(x.shape)
    points, weights = np.polynomial.legendre.leggauss(x.shape[1] // 2 + 1)
    points, weights = (points + 1) / 2, weights / 2
    for features, low, high, share, value in forest:
        if not features:
            continue
        share = np.array(share)
        # Rows differ only in which of the path's intervals they lie in: one line of the table for each such pattern.
        inside = np.array(list(itertools.product((0.0, 1.0), repeat=len(features))))
        factors = inside[:, :, None] * points + share[:, None] * (1 - points)
        table = value * (inside - share) * ((factors.prod(1, keepdims=True) / factors) @ weights)
        own = x[:, features]
        pattern = ((own > low) & (own <= high)) @ (1 << np.arange(len(features))[::-1])
        out[:, features] += table[pattern]
    return out
