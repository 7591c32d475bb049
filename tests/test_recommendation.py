"""Tests that recommendation jobs keep task size bounded by adding tasks as candidates grow."""

import pytest

from billwright.operators.backtesting import evaluate_recommendations
from billwright.operators.recommendation import (
    AssociationRuleConfig,
    recommend_products,
)
from billwright.session import TASK_ROW_LIMIT
from tests.event_log import EventLog
from tests.support import assert_same_rows, settings

NUM_CUSTOMERS = 2000
SMALL_TASKS_CONF = {TASK_ROW_LIMIT: 1000, "spark.sql.shuffle.partitions": 2}


@pytest.fixture
def history(spark):
    """Put product 0 on every invoice, so association rules give each customer 40 candidates."""
    invoices = spark.range(NUM_CUSTOMERS + 100).selectExpr(
        "id AS invoice_id",
        f"IF(id < {NUM_CUSTOMERS}, id, id % 101) AS customer_id",
        f"IF(id < {NUM_CUSTOMERS}, DATE '2025-01-01', DATE '2025-12-01') AS invoice_date",
    )
    lines = invoices.selectExpr(
        "invoice_id", "explode(array(0, invoice_id % 40 + 1)) product_id"
    )
    return invoices, lines, spark.range(41).toDF("product_id")


def assert_same_in_small_tasks(spark, job):
    expected = job().toArrow()
    events = EventLog(spark)

    with settings(spark, SMALL_TASKS_CONF):
        assert_same_rows(job(), expected)

    assert len(expected) > 0
    assert events.most_rows_sent() < 40 * NUM_CUSTOMERS / 3


def test_candidates_per_task_are_bounded(spark, history):
    assert_same_in_small_tasks(spark, lambda: recommend_products(*history, top=3))


def test_hot_customer_gets_same_recommendations_when_split_across_tasks(spark, history):
    invoices, lines, products = history
    invoices = invoices.filter("invoice_id < 40")
    invoices = invoices.selectExpr(
        "invoice_id", "greatest(invoice_id, 30) AS customer_id"
    )
    expected = recommend_products(invoices, lines, products, top=3).toArrow()

    with settings(spark, {TASK_ROW_LIMIT: 10}):
        assert_same_rows(recommend_products(invoices, lines, products, top=3), expected)


def test_backtest_candidates_per_task_are_bounded(spark, history):
    assert_same_in_small_tasks(
        spark, lambda: evaluate_recommendations(*history, months=3, top=3)
    )


@pytest.mark.parametrize("basket_size", [64, 29])
def test_backtest_invoice_lines_per_task_are_bounded(spark, basket_size):
    invoices = spark.range(600).selectExpr(
        "id AS invoice_id",
        "IF(id < 580, id % 20, id % 7) AS customer_id",
        "IF(id < 580, DATE '2025-01-01', DATE '2025-12-01') AS invoice_date",
    )
    lines = spark.range(600 * 30).selectExpr(
        "id DIV 30 AS invoice_id", "id % 600 AS product_id"
    )
    tables = invoices, lines, spark.range(600).toDF("product_id")
    rule_config = AssociationRuleConfig(min_confidence=0.9, basket_size=basket_size)
    expected = evaluate_recommendations(*tables, 3, 3, rule_config).toArrow()
    events = EventLog(spark)

    with settings(spark, SMALL_TASKS_CONF):
        assert_same_rows(evaluate_recommendations(*tables, 3, 3, rule_config), expected)

    assert len(expected) == 7
    assert max(map(max, events.shuffled_rows())) < lines.count() / 2
