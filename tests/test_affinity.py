"""Tests that product co-occurrence counts are exact for baskets of any size."""

import random
from collections import Counter
from itertools import combinations

import pytest

from billwright.operators.affinity import products_bought_together
from tests.support import assert_same_rows, records


@pytest.mark.parametrize(
    ("large_sizes", "min_together"),
    [([], 3), ([12], 3), ([60, 50, 50, 30, 9], 3), ([60, 40], 2), ([30], 1)],
)
def test_pair_counts_are_exact_for_any_basket_size(spark, large_sizes, min_together):
    rng = random.Random(4)
    sizes = [*large_sizes, *(rng.randint(1, 6) for _ in range(150))]
    baskets = [sorted({0, *rng.sample(range(60), size)}) for size in sizes]
    lines = [
        (n, product)
        for n, basket in enumerate(baskets)
        for product in basket + basket[:1]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    lines_df = spark.createDataFrame(lines, "invoice_id bigint, product_id bigint")
    pairs = products_bought_together(lines_df, min_together, tile_size=8)

    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_together
    ]
    assert_same_rows(pairs.select("product_a", "product_b", "together"), expected)


def test_full_catalogue_basket_adds_no_new_pairs(spark):
    full_basket = spark.range(200_000).selectExpr(
        "0L AS invoice_id", "id AS product_id"
    )
    two_item_baskets = spark.range(400_000).selectExpr("id DIV 2 + 1", "id % 200000")

    pairs = products_bought_together(
        full_basket.union(two_item_baskets), min_together=3
    )

    assert records(pairs.groupBy("together").count()) == [(3, 100_000)]
