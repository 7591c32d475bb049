"""Intermediate tables, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from billwright.session import is_local
from billwright.sources.files import TemporaryFolder

_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, using a new scratch path by default.

    This truncates the lineage and gives downstream plans accurate size stats and column pruning.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted with the enclosing scope or otherwise on application exit."""
    scratch_dir = _scope_folder.get() or _get_application_folder(spark)
    return f"{scratch_dir.path}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so long-running streams do not leak them."""
    scratch_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scope_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scratch_dir.remove()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="billwright-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = TemporaryFolder(spark, get_checkpoint_dir(spark))
    return _application_folders[app_id]
