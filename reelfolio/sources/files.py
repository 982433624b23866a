"""File utilities for any Hadoop-compatible file system accessible to the Spark session."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def join_path(directory: str, *names: str) -> str:
    """Join `names` onto `directory`, which may be a URI."""
    return "/".join([str(directory).rstrip("/"), *names])


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, which resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def modified_at(spark: SparkSession, path: str) -> int:
    """Return the modification time of `path` in epoch milliseconds."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in `directory` that match a glob, or an empty list if it is missing.

    If the path is a file, its own name is matched instead.
    """
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def read_metadata_file(spark: SparkSession, path: str) -> str | None:
    """Return the text of a small metadata file, or None if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.getParent().suffix(f"/.{hadoop_path.getName()}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. Fail if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on randomly named ones created by this run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def sibling_path(spark: SparkSession, path: str, name: str) -> str:
    """The path of `name` in the folder that holds `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return join_path(fs.makeQualified(hadoop_path).getParent().toString(), name)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    (fs, source_path), (_, target_path) = _resolve(spark, path), _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{path} could not be moved to {target}")


def concatenate(
    spark: SparkSession, prefix: str, part_files: Sequence[str], target: str
) -> None:
    """Write `prefix` to a new file, then stream the contents of `part_files` into it."""
    fs, hadoop_path = _resolve(spark, target)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(prefix.encode())
        for source_fs, part_path in (
            _resolve(spark, part_path) for part_path in part_files
        ):
            with closing(source_fs.open(part_path)) as input_stream:
                input_stream.transferTo(output_stream)


def list_file_versions(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the `path` and `version` hash of each file under `paths` without reading contents."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    return files_df.select(
        "path", F.xxhash64("path", "length", "modificationTime").alias("version")
    )


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the names, sizes and mtimes of all files under `paths` without reading contents."""
    digest = F.concat_ws("-", F.count("*"), F.hex(F.bit_xor("version")))
    return list_file_versions(spark, *paths).coalesce(1).agg(digest).first()[0]
