"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet. That outlives any executor, lets later steps read only the columns
they need, and shows the optimizer their true size when it picks a join.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import is_local
from orderloom.storage import OwnedFolder

_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], OwnedFolder] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> OwnedFolder:
    checkpoint_dir = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        folder = OwnedFolder(spark, f"{checkpoint_dir}/orderloom-{uuid4().hex}")
        folder.remove_at_exit()
        _application_folders[cache_key] = folder
    return _application_folders[cache_key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up with the enclosing scope, or at application exit if there is none."""
    parent = _scope.get() or _get_application_folder(spark)
    return f"{parent.uri}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit so that it does not accumulate in long-running streams."""
    folder = OwnedFolder(spark, scratch_path(spark, "scope"))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage to avoid recomputation."""
    return _write_and_read_back(df, scratch_path(df.sparkSession, label))


def iterate(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
    label: str,
) -> DataFrame:
    """Apply ``step`` until ``is_done`` is true, materializing each iteration and then deleting the previous one."""
    spark, previous_folder = df.sparkSession, None
    while True:
        folder = OwnedFolder(spark, scratch_path(spark, label))
        df = _write_and_read_back(df, f"{folder.uri}/rows")
        if previous_folder is not None:
            previous_folder.remove()
        if is_done(df):
            return df
        df, previous_folder = step(df), folder


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
