"""Spark session setup and library-specific tuning settings."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Static settings that cannot change after the application starts. They do not affect results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Above 2000 shuffle partitions Spark averages block sizes, which hides join skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Iterations and micro-batches repeat the same plans, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Runtime defaults, applied unless the cluster sets its own. These do not affect results either.
QUERY_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which wide JSON projections reach.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state has one row per customer or product and may not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

TASK_ROW_LIMIT = "spark.billwright.taskRowLimit"
MIN_SLICE_ROWS = "spark.billwright.minSliceRows"

_SMALL_BYTES_PER_CORE = 1_000_000
_COSTLY_BYTES_PER_TASK = 250_000


def build_session(
    app_name: str = "billwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `settings` override them."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    defaults = dict(QUERY_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    spark_conf = spark.sparkContext.getConf()
    for name, value in defaults.items():
        if not spark_conf.contains(name) and name not in (settings or {}):
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_row_limit(spark: SparkSession) -> int:
    """Return the approximate row limit per Python task for iterative operators."""
    return int(spark.conf.get(TASK_ROW_LIMIT, "250000"))


def min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows per task when splitting a sort or a hot key."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "10000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame (a few megabytes) by `key` to preserve parallelism.

    Adaptive query execution (AQE) coalesces a shuffle this small into one or two tasks, regardless
    of the downstream cost per row. DataFrames of larger or unknown size are returned unchanged.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") != "true":
        return df
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size_bytes >= num_cores * _SMALL_BYTES_PER_CORE:
        return df
    return df.repartition(
        min(num_cores, max(2, size_bytes // _COSTLY_BYTES_PER_TASK)), key
    )


def repartition_if_large(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys` for a join or aggregation that must hold `row_count` rows in total.

    AQE sizes partitions by compressed bytes, so it can assign millions of id-only rows to one task.
    The DataFrame is returned unchanged if one task per core stays within the row limit. A hot key
    stays in one task, which needs no extra memory for a sum or count but is unsuitable for a join.
    """
    spark = df.sparkSession
    num_partitions = row_count // task_row_limit(spark) + 1
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    ):
        return df
    return df.repartition(num_partitions, *keys)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that they share cluster resources."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
