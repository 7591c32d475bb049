"""Tests that row numbering and running values match a sequential loop for any slice boundaries."""

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnotnull, spark_partition_id

from billwright.operators.numbering import assign_ids, with_row_numbers
from billwright.operators.slices import Slices
from billwright.operators.timeline import Timeline
from billwright.session import MIN_SLICE_ROWS, TASK_ROW_LIMIT
from tests.support import assert_same_rows, records, settings

MEASUREMENTS = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 2, 3, 4]),
        st.integers(-(2**63), 2**63 - 1),
        st.none() | st.integers(-5, 5),
    ),
    unique_by=lambda measurement: measurement[1],
    min_size=12,
    max_size=60,
)
SCHEMA = "key bigint, at bigint, value int"


@examples(max_examples=6, deadline=None, derandomize=True, database=None)
@given(MEASUREMENTS)
def test_preceding_values(spark, measurements):
    expected, preceding_by_key = [], {}
    for key, ts, value in sorted(measurements, key=lambda measurement: measurement[1]):
        values = preceding_by_key.setdefault(key, [])
        expected.append((key, ts, value, sum(values), values[-1] if values else None))
        values += [] if value is None else [value]

    df = spark.createDataFrame(measurements, SCHEMA)
    value = col("value")
    with settings(spark, {MIN_SLICE_ROWS: 2}):
        timeline = Timeline.fit(df, "key", ["at"])
    actual = timeline.with_preceding(df, sums={"sum": value}, latest={"last": value})

    assert_same_rows(actual, expected)


@examples(max_examples=4, deadline=None, derandomize=True, database=None)
@given(MEASUREMENTS)
def test_assigns_consecutive_ids_to_eligible_rows(spark, measurements):
    eligible = sorted(ts for _, ts, value in measurements if value is not None)
    df = spark.createDataFrame(measurements, SCHEMA)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, last_id = assign_ids(df, ["at"], "id", 2**40, isnotnull("value"))

    assert len(numbered_df.inputFiles()) > 1
    expected_ids = {ts: 2**40 + rank for rank, ts in enumerate(eligible, start=1)}
    assert_same_rows(
        numbered_df, [(*row, expected_ids.get(row[1])) for row in measurements]
    )
    assert last_id == 2**40 + len(eligible)


def test_row_numbers_are_sorted_and_partitions_balanced_with_skewed_dates(spark):
    day_expr = "date_from_unix_date(int(IF(id % 3 = 0, 5, id % 11))) AS day"
    df = with_row_numbers(
        spark.range(90_000).selectExpr(day_expr, "id"), ["day", "id"], "n"
    )

    rows = records(df.select("*", spark_partition_id()))

    assert rows == sorted(rows)
    assert [row[2] for row in rows] == list(range(1, 90_001))
    partition_ids = [row[3] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 20_000


def test_only_hot_keys_are_split(spark):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, -1, id % 1000) AS key", "id")

    assert len(Timeline.fit(df, "key", ["id"]).slices.cuts) >= 7
    assert Timeline.fit(df.filter("key >= 0"), "key", ["id"]).slices.cuts == []


@pytest.mark.parametrize("first_id", [0, 2**62 + 1])
def test_requests_are_split_into_contiguous_slices_near_task_row_limit(spark, first_id):
    calls = spark.range(10_000).selectExpr(
        f"{first_id} + (id DIV 2) * (id DIV 2) AS request_id"
    )
    with settings(spark, {TASK_ROW_LIMIT: 10_000}):
        assert Slices.of_requests(calls).count == 1

    with settings(spark, {TASK_ROW_LIMIT: 100}):
        assignments = sorted(records(Slices.of_requests(calls).assign(calls)))

    slice_ids = [slice_id for _, slice_id in assignments]
    assert slice_ids == sorted(slice_ids) and slice_ids[::2] == slice_ids[1::2]
    assert max(map(slice_ids.count, set(slice_ids))) <= 200
