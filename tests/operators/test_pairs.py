"""Test that frequent pair counts are exact regardless of how large baskets are processed."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopwright.operators.pairs import find_frequent_pairs
from tests.support.inspect import multiset, collect_rows


@pytest.mark.parametrize(
    ("min_support", "small_basket", "block_size"), [(3, 4, 3), (2, 0, 100), (1, 4, 5)]
)
def test_pair_counts_match_brute_force(frame, min_support, small_basket, block_size):
    rng = random.Random(min_support)
    baskets = [
        sorted(rng.sample(range(24), size))
        for size in [24, 24, 15, 9, 9, 6, 5, 4, 4, 3, 2, 2, 2, 1]
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    basket_items = frame(
        "basket BIGINT, item BIGINT",
        *((n, item) for n, items in enumerate(baskets) for item in items),
    )
    assert collect_rows(
        find_frequent_pairs(basket_items, min_support, small_basket, block_size)
    ) == multiset(
        *((*pair, count) for pair, count in counts.items() if count >= min_support)
    )


def test_oversized_basket_contributes_to_support(spark, frame):
    large_basket = spark.range(300_000).select(
        F.lit(0).cast("long").alias("basket"), F.col("id").alias("item")
    )
    small_baskets = frame(
        "basket BIGINT, item BIGINT", (1, 5), (1, 6), (2, 5), (2, 6), (2, 7)
    )
    assert collect_rows(
        find_frequent_pairs(large_basket.union(small_baskets), min_support=3)
    ) == multiset((5, 6, 3))
