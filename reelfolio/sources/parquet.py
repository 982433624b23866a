"""Typed Parquet tables: schema-validated reads, staged overwrites and resumable stages."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import lru_cache
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelfolio.schemas import check_schema
from reelfolio.sources import files

BUILD_MANIFEST_FILE = "_RECIPE"
REPLACED_FOLDER = "_replaced"

# Name prefixes of the entries that a completed or interrupted write leaves in its folder.
_OUTPUT_NAMES = (
    "part-",
    "genre=",
    "_SUCCESS",
    "_temporary",
    "__magic",
    BUILD_MANIFEST_FILE,
)


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema` from a table, raising if its files do not match them."""
    df = spark.read.schema(schema).parquet(path)
    _check_file_schema(spark, path, files.modified_at(spark, path), schema.json())
    return df


@lru_cache(maxsize=256)
def _check_file_schema(
    spark: SparkSession, path: str, version: int, declared: str
) -> None:
    """Validate the file schema once per table version, since reading a footer runs a Spark job."""
    check_schema(
        spark.read.parquet(path).schema, StructType.fromJson(json.loads(declared)), path
    )


def _require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything but Spark output, to guard against a mistyped path."""
    for name in files.list_names(spark, path):
        if not name.lstrip(".").startswith(_OUTPUT_NAMES):
            raise FileExistsError(f"{path} is not an earlier output; it holds {name}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a sibling staging path that replaces `path` if the block succeeds.

    A failed write leaves the previous output intact. A successful write moves it to the sibling
    `_replaced` folder, where its owner can restore or delete it.
    """
    _require_replaceable(spark, path)
    run_id = uuid.uuid4().hex
    staging_path = files.sibling_path(spark, path, f"_draft-{run_id}")
    try:
        yield staging_path
    except BaseException:
        files.remove_own_folder(spark, staging_path)
        raise
    if files.exists(spark, path):
        backup_name = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{run_id[:8]}-{PurePosixPath(path).name}"
        files.move(
            spark,
            path,
            files.sibling_path(spark, path, f"{REPLACED_FOLDER}/{backup_name}"),
        )
    files.move(spark, staging_path, path)


def sink_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame that reads it back."""
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def sink_by_genre(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path`, partitioned into `genre=NAME` folders, and read it back.

    Each task writes its own rows of every genre, so a large genre does not skew a single task.
    """
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.partitionBy("genre").parquet(staging_path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def load_or_build_table(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    **build_params: object,
) -> DataFrame:
    """Return the table at `path`, building it unless a run completed with the same `build_params`.

    `build_params` identifies the inputs and parameters. It is saved to a manifest after the write
    completes, so a partially written or stale table is always rebuilt.
    """
    manifest_path = files.join_path(path, BUILD_MANIFEST_FILE)
    manifest = json.dumps(build_params, sort_keys=True)
    if files.read_metadata_file(spark, manifest_path) == manifest:
        return spark.read.parquet(path)
    df = sink_parquet(build(), path)
    files.write_metadata_file(spark, manifest_path, manifest)
    return df
