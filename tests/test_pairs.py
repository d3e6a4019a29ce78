"""Tests comparing frequent item pairs with brute-force co-occurrence counts in Python."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import to_multiset, create_df
from vaultwright.operators.pairs import frequent_pairs


@pytest.mark.parametrize(
    "items, sizes", [(12, [1, 2, 3] * 20), (70, [2, 3, 5] * 8 + [30, 30, 60])]
)
def test_frequent_pairs_match_brute_force_counts(spark, items, sizes, either_plan):
    rng = random.Random(items)
    baskets = [sorted(rng.sample(range(items), size)) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual = frequent_pairs(
        create_df(spark, "basket int, item int", rows + rows[:9])
    ).collect()

    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    )
    for row in actual:
        assert row.lift == pytest.approx(
            row.together * len(sizes) / row.baskets_a / row.baskets_b
        )


def test_large_basket_avoids_pair_explosion(spark):
    large_basket_df = spark.range(100_000).selectExpr("0L AS basket", "id AS item")
    small_baskets_df = create_df(
        spark, "basket bigint, item bigint", [(1, 5), (1, 6), (2, 6), (2, -1)]
    )
    assert to_multiset(
        frequent_pairs(large_basket_df.union(small_baskets_df))
    ) == to_multiset([(5, 6, 2, 2, 3, 1.0)])
