"""Read and backfill the landing zone, where Parquet files arrive under `<landing_dir>/<table>/`."""

import json
from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billwright.schemas import TABLES
from billwright.session import run_concurrently
from billwright.sources import files
from billwright.sources.tables import Tables


def read_stream(
    spark: SparkSession, landing_dir: str, table: str, **options: str
) -> DataFrame:
    """Stream a table's landing files. Options such as `maxBytesPerTrigger` limit the batch size."""
    reader = spark.readStream.schema(TABLES[table].schema)
    return reader.options(recursiveFileLookup="true", **options).parquet(
        f"{landing_dir}/{table}"
    )


def backfill(
    tables: Tables,
    arrival_columns: Mapping[str, str],
    landing_dir: str,
    deliveries: int,
) -> Iterator[int]:
    """Backfill the landing zone from stored tables, yielding each delivery's index once written.

    Each table is range-partitioned on its arrival column into deliveries of roughly equal size.
    Every row is delivered unchanged and exactly once, even if the backfill is restarted.
    """
    if deliveries < 1:
        raise ValueError("there must be at least one delivery")
    spark = tables.spark
    split_tasks = [
        partial(
            _split_into_deliveries,
            tables[name],
            column,
            f"{landing_dir}/{name}",
            deliveries,
        )
        for name, column in arrival_columns.items()
    ]
    splits_by_table = dict(zip(arrival_columns, run_concurrently(spark, split_tasks)))
    for index in range(deliveries):
        write_tasks = [
            partial(
                _write_delivery,
                splits[index],
                f"{landing_dir}/{name}/{index + 1}-of-{deliveries}",
            )
            for name, splits in splits_by_table.items()
        ]
        run_concurrently(spark, write_tasks)
        yield index


def _split_into_deliveries(
    rows: DataFrame, column: str, folder: str, deliveries: int
) -> list[DataFrame]:
    """Return one DataFrame per delivery.

    The range boundaries are approximate quantiles, so they are persisted and reused on restart.
    """
    spark = rows.sparkSession
    arrival = col(column).cast("bigint")
    boundaries_path = f"{folder}/_cuts.json"
    if not files.exists(spark, boundaries_path):
        quantiles = [n / deliveries for n in range(1, deliveries)]
        boundaries = rows.select(arrival.alias("arrival")).approxQuantile(
            "arrival", quantiles, 0.01
        )
        with files.draft_of(spark, boundaries_path) as temp_path:
            files.write_text(spark, temp_path, json.dumps(boundaries))
    boundaries = json.loads(files.read_text(spark, boundaries_path)) or [0] * (
        deliveries - 1
    )

    splits = []
    for boundary in map(int, boundaries):
        splits.append(rows.filter(arrival.isNull() | (arrival <= boundary)))
        rows = rows.filter(arrival > boundary)
    return [*splits, rows]


def _write_delivery(rows: DataFrame, path: str) -> None:
    if not files.exists(rows.sparkSession, path):
        with files.draft_of(rows.sparkSession, path) as temp_path:
            rows.write.parquet(temp_path)
