"""Parquet streaming sources: read a landing folder or replay a stored table."""

from __future__ import annotations

import json
import math
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelfolio.sources import files
from reelfolio.sources.parquet import BUILD_MANIFEST_FILE, replacing, scan_parquet
from reelfolio.sources.scratch import PLAIN_ENCODING

MAX_FILES_PER_BATCH = 10_000
# Minimum number of files per replayed micro-batch, so that it can be read in parallel.
_REPLAY_FILES_PER_BATCH = 4


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from `folder`, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    replay_dir: str,
    num_batches: int,
) -> DataFrame:
    """Replay a stored table as a stream. Later runs resume with the files added since.

    File sources consume whole files. To get about `num_batches` micro-batches regardless of file
    layout, rows from new files are first copied unchanged into evenly sized files in `replay_dir`.
    With `num_batches=0` nothing is copied, and the source files are streamed in place.
    """
    scan_parquet(spark, path, schema)
    if not num_batches:
        # Spark can stream a single file only if its path is a glob pattern.
        pattern = files.sibling_path(spark, path, f"{{{PurePosixPath(path).name}}}")
        return read_file_stream(spark, pattern, schema)
    part_names = files.list_names(
        spark, _copy_new_files(spark, path, schema, replay_dir, num_batches), "part-*"
    )
    files_per_batch = min(math.ceil(len(part_names) / num_batches), MAX_FILES_PER_BATCH)
    return read_file_stream(
        spark, files.join_path(replay_dir, "copy-*"), schema, files_per_batch
    )


def _copy_new_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    replay_dir: str,
    num_batches: int,
) -> str:
    """Copy the source files not yet listed in a manifest and return the latest copy's path.

    Each copy is committed together with its manifest, so no file is ever delivered twice.
    """
    copy_dirs = [
        files.join_path(replay_dir, name)
        for name in files.list_names(spark, replay_dir, "copy-*")
    ]
    copied_files: dict[str, int] = {}
    for copy_dir in copy_dirs:
        copied_files |= json.loads(
            files.read_metadata_file(
                spark, files.join_path(copy_dir, BUILD_MANIFEST_FILE)
            )
        )
    source_files = dict(files.list_file_versions(spark, path).collect())
    if not copied_files.items() <= source_files.items():
        raise ValueError(
            f"a file of {path} has changed since it was streamed; use a new folder"
        )
    if new_files := {
        name: version
        for name, version in source_files.items()
        if name not in copied_files
    }:
        df = spark.read.schema(schema).parquet(*new_files)
        rows_per_file = math.ceil(df.count() / (num_batches * _REPLAY_FILES_PER_BATCH))
        copy_dirs.append(files.join_path(replay_dir, f"copy-{len(copy_dirs):06d}"))
        with replacing(spark, copy_dirs[-1]) as staging_path:
            df.write.options(maxRecordsPerFile=rows_per_file, **PLAIN_ENCODING).parquet(
                staging_path
            )
            files.write_metadata_file(
                spark,
                files.join_path(staging_path, BUILD_MANIFEST_FILE),
                json.dumps(new_files),
            )
    return copy_dirs[-1]
