"""Tests that every job with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from billwright.cli import all_jobs
from billwright.plans import equivalent_sql
from tests.support import assert_same_rows


def columns_and_types(table):
    return from_arrow_schema(table.schema).simpleString()


@pytest.mark.parametrize("name", equivalent_sql())
def test_job_matches_equivalent_sql(run, data, name):
    actual = run(all_jobs()[name]).result
    expected = data.sql(equivalent_sql()[name])

    assert expected.num_rows > 0
    assert columns_and_types(actual) == columns_and_types(expected)
    assert_same_rows(actual, expected)
