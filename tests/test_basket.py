"""Basket pairs and association rules equal a brute-force count over the same baskets."""

import itertools
from collections import Counter

from comptoir.plans.basket import association_rules, basket_items, market_basket_pairs


def _baskets(spark, sf001):
    rows = basket_items(spark, sf001).collect()
    baskets = {}
    for r in rows:
        baskets.setdefault(r["sale_id"], set()).add(r["item"])
    return baskets


def test_pairs_brute_force(spark, sf001):
    baskets = _baskets(spark, sf001)
    n = len(baskets)
    single = Counter(i for b in baskets.values() for i in b)
    pairs = Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    top = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:20]
    got = [(r["antecedent"], r["consequent"], r["co_occurrences"], r["support"], r["lift"])
           for r in market_basket_pairs(spark, sf001).collect()]
    want = [(a, b, c, round(c / n, 4), round((c / single[a]) / (single[b] / n), 3)) for (a, b), c in top]
    assert got == want


def test_rules_brute_force(spark, sf001):
    baskets = _baskets(spark, sf001)
    n = len(baskets)
    counts = Counter()
    for b in baskets.values():
        for k in (1, 2, 3):
            counts.update(itertools.combinations(sorted(b), k))
    freq = {s: c for s, c in counts.items() if c / n >= 0.02}
    rules = []
    for s, c in freq.items():
        if len(s) < 2:
            continue
        for k in range(1, len(s)):
            for a in itertools.combinations(s, k):
                cons = tuple(x for x in s if x not in a)
                conf = c / freq[a]
                lift = conf / (freq[cons] / n)
                if lift >= 1.2 and conf >= 0.30:
                    rules.append((list(a), list(cons), round(c / n, 4), round(conf, 4), round(lift, 3), lift))
    rules.sort(key=lambda r: (-r[5], r[0], r[1]))
    got = [(r["antecedent"], r["consequent"], r["support"], r["confidence"], r["lift"])
           for r in association_rules(spark, sf001).collect()]
    assert got == [r[:5] for r in rules[:50]]
