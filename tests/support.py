"""Helpers to write small tables, read them without Spark and compare results."""

import inspect
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from billwright.schemas import TABLES
from billwright.sources.tables import Tables
from tests.event_log import EventLog


class Dataset:
    """A directory with one Parquet file per table."""

    def __init__(self, data_dir):
        self.dir = str(data_dir)

    @classmethod
    def write(cls, data_dir, **tables):
        """Write all tables from tuples or dictionaries. Omitted tables are written empty."""
        Path(data_dir).mkdir(exist_ok=True)
        for name, table in TABLES.items():
            rows = tables.pop(name, [])
            rows = [
                row if isinstance(row, dict) else dict(zip(table.columns, row))
                for row in rows
            ]
            arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(table.schema))
            pq.write_table(arrow_table, f"{data_dir}/{name}.parquet")
        assert not tables, f"unknown tables: {list(tables)}"
        return cls(data_dir)

    def rows(self, name):
        return pq.read_table(f"{self.dir}/{name}.parquet").to_pylist()

    def by_id(self, name):
        return {row[TABLES[name].id]: row for row in self.rows(name)}

    def calls(self, log_name, *call_names):
        """Return a log's calls deduplicated and sorted by ID, optionally filtered by name."""
        calls = [call for _, call in sorted(self.by_id(log_name).items())]
        return [
            call for call in calls if not call_names or call["call_name"] in call_names
        ]

    def sql(self, query):
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for name in TABLES:
                connection.read_parquet(f"{self.dir}/{name}.parquet").create_view(name)
            return connection.sql(query).to_arrow_table()


class JobRun:
    """Run a job and capture its `result`, `published` tables and executed query `plans`."""

    def __init__(self, spark, job, data, output_dir):
        event_log = EventLog(spark)
        writes_output = "output_dir" in inspect.signature(job).parameters
        self.result = job(
            spark, data.dir, *([str(output_dir)] if writes_output else [])
        ).toArrow()
        self.published = Tables(spark, output_dir)
        self.plans = event_log.plans()


def records(result):
    """Collect rows in order as nested tuples, rounding floats to ten significant digits."""

    def to_hashable(value):
        if isinstance(value, dict):
            return to_hashable(list(value.values()))
        if isinstance(value, list | tuple):
            return tuple(map(to_hashable, value))
        return float(f"{value:.10g}") if isinstance(value, float) else value

    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [to_hashable(row) for row in result]


def assert_same_rows(actual, expected):
    actual = Counter(records(actual))
    expected = Counter(records(expected))
    extra = sorted(actual - expected, key=repr)
    missing = sorted(expected - actual, key=repr)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
