"""The task row limit still applies when more slices are needed than sampling can produce."""

import pytest

from billwright.operators import slices
from billwright.operators.slices import SLICE_COLUMN, Slices
from billwright.operators.stock import find_shortages
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def few_cuts(monkeypatch, small_tasks):
    monkeypatch.setattr(slices, "MAX_SLICES", 3)


def test_slices_stay_near_row_limit_preserve_order_and_do_not_split_requests(spark):
    df = spark.range(6000).selectExpr("(id DIV 3) * (id DIV 3) AS request_id")

    assigned_rows = sorted(Slices.of_requests(df).assign(df).collect())

    slice_ids = [row[SLICE_COLUMN] for row in assigned_rows]
    assert slice_ids == sorted(slice_ids) and len(set(assigned_rows)) == 2000
    assert max(map(slice_ids.count, set(slice_ids))) <= 75


def test_stock_is_allocated_in_request_order_across_subslices(spark):
    lines = spark.range(900).selectExpr(
        "id AS request_id", "1L AS product_id", "2.00 AS quantity", "1001 AS stock"
    )

    assert_same_rows(
        find_shortages(lines), [(request_id, 1) for request_id in range(500, 900)]
    )
