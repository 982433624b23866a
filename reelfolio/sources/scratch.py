"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelfolio.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Disable dictionary encoding for temporary tables. Writes are faster, and the size on disk
# remains a reasonable estimate of the size in memory even when rows repeat.
PLAIN_ENCODING = {"parquet.enable.dictionary": "false"}

# Folders created by `materialize` in this run. `release` only ever deletes these.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPE: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    If none is configured, a local session falls back to a temporary folder. A cluster session
    raises, because a node's local disk is inaccessible to other nodes and is lost with the node.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_folder()


@lru_cache(maxsize=None)
def _local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="reelfolio-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{folder}"


def _unique_path(parent: str, prefix: str) -> str:
    return files.join_path(parent, f"{prefix}-{uuid.uuid4().hex}")


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path in the shared folder."""
    return (
        str(output_dir) if output_dir else _unique_path(shared_folder(spark), "output")
    )


@lru_cache(maxsize=8)
def _get_intermediates_folder(spark: SparkSession, shared: str) -> str:
    folder = _unique_path(shared, "intermediates")
    files.make_temporary_folder(spark, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a shared scratch table and read it back, truncating its lineage.

    The table survives executor loss, allows column pruning downstream, and gives the planner
    accurate size statistics. It is kept until it is released or the application ends.
    """
    spark = df.sparkSession
    path = _unique_path(_get_intermediates_folder(spark, shared_folder(spark)), "table")
    df.write.options(**PLAIN_ENCODING).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    _SCOPE.get([]).append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`. Other DataFrames are ignored."""
    for table in tables:
        if (folder := _FOLDERS.pop(table, None)) is not None:
            files.remove_own_folder(table.sparkSession, folder)


def materialize_and_release(previous_df: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize an iteration's result, then release the `previous_df` it was derived from."""
    table = materialize(df)
    release(previous_df)
    return table


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release every table that this thread materialized within the block."""
    scoped_tables: list[DataFrame] = []
    token = _SCOPE.set(scoped_tables)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        release(*scoped_tables)


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build` and release its intermediate tables."""
    with scratch_scope():
        materialize(build())
        table = _SCOPE.get().pop()
    _SCOPE.get([]).append(table)
    return table
