"""Stock allocation in many slices and passes equals serving one request after the other."""

import random
from decimal import Decimal

import pytest

from billwright.operators.stock import find_shortages
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("small_tasks")


def shortages(spark, baskets, stock):
    lines = [
        (request_id, product, Decimal(quantity), stock[product])
        for request_id, basket in enumerate(baskets)
        for product, quantity in basket.items()
    ]
    schema = "request_id bigint, product_id bigint, quantity decimal(10,2), stock int"
    return find_shortages(spark.createDataFrame(lines, schema))


def find_shortages_sequentially(baskets, stock):
    left = dict(stock)
    for request_id, basket in enumerate(baskets):
        if short := [
            product for product, quantity in basket.items() if quantity > left[product]
        ]:
            yield request_id, min(short)
        else:
            left |= {
                product: left[product] - quantity
                for product, quantity in basket.items()
            }


def test_a_refused_request_takes_nothing(spark):
    assert_same_rows(shortages(spark, [{7: 8}, {7: 5}, {7: 2}], {7: 10}), [(1, 7)])


def test_decisions_that_each_depend_on_the_one_before(spark):
    chain = [{n: 1, n + 1: 1} for n in range(65)]

    refused = shortages(spark, chain, dict.fromkeys(range(66), 1))

    assert_same_rows(refused, [(n, n) for n in range(1, 65, 2)])


def test_a_product_that_everybody_wants(spark):
    rng = random.Random(1)
    stock = {
        product: 900 if product == 0 else rng.randrange(80) for product in range(40)
    }
    baskets = [
        {product: rng.randint(1, 9) for product in (0, *rng.sample(range(40), 2))}
        for _ in range(1000)
    ]

    assert_same_rows(
        shortages(spark, baskets, stock), find_shortages_sequentially(baskets, stock)
    )
