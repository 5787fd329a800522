"""Frequent itemsets and rules against every combination of every basket."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from kestrel.operators.itemsets import association_rules, frequent_itemsets


@pytest.fixture(scope="module")
def baskets():
    rng = np.random.default_rng(2)
    found = {f"b{i}": {f"i{j}" for j in rng.geometric(0.18, int(rng.integers(1, 9)))} for i in range(150)}
    # A third of all rows belong to one basket, which counts once.
    found["big"] = {f"i{j}" for j in range(1, 300)}
    return found


def counts(baskets, max_size):
    return Counter(s for items in baskets.values() for n in range(1, max_size + 1)
                   for s in combinations(sorted(i for i in items if len(i) < 4), n))


@pytest.mark.parametrize("max_size", [1, 2, 4])
def test_equals_all_combinations(spark, baskets, max_size):
    rows = [(b, i) for b, items in baskets.items() for i in items]
    held = spark.createDataFrame(rows + rows[:50] + [(None, "i1"), ("b1", None)], "basket string, item string")
    found = frequent_itemsets(held, "basket", "item", 0.1, max_size).collect()
    n = len(baskets)
    want = {s: c for s, c in counts(baskets, max_size).items() if 10 * c >= n}
    assert {tuple(r["items"]): r.freq for r in found} == want and len(found) == len(want)
    assert all(r.size == len(r["items"]) and r.share == pytest.approx(r.freq / n) for r in found)


def test_rules(spark, baskets):
    held = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items], "basket string, item string")
    sets = frequent_itemsets(held, "basket", "item", 0.1, 3)
    freq, n = counts(baskets, 3), len(baskets)
    want = {}
    for s in (tuple(r["items"]) for r in sets.where("size > 1").collect()):
        for item in s:
            rest = tuple(i for i in s if i != item)
            if freq[s] / freq[rest] >= 0.6:
                want[rest, item] = (freq[s], freq[s] / freq[rest], freq[s] / freq[rest] * n / freq[item,])
    got = {(tuple(r.antecedent), r.consequent): (r.freq, r.confidence, r.lift) for r in association_rules(sets, 0.6).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_exact_share_is_kept(spark):
    held = spark.createDataFrame([(i, "x" if i < 2 else "y") for i in range(20)] + [(19, "z")], "basket int, item string")
    assert {tuple(r["items"]) for r in frequent_itemsets(held, "basket", "item", 0.1, 2).collect()} == {("x",), ("y",)}
    assert frequent_itemsets(held.limit(0), "basket", "item", 0.1, 4).count() == 0
