"""A merge-on-read Parquet table with one row per key and exactly-once upserts.

Plain Parquet cannot update a row, and rewriting a large table for a small change is wasteful. The
table is therefore a base directory plus delta directories, and reads return the latest row per key:

    data/<id>/               immutable data files
    commits/<number>-<label> the list of data directories that make up this version

An upsert that flags its new keys writes those rows to a separate partition. Inserts replace
nothing, so a reader scans them once and anti-joins older rows only against the updates.

A version becomes visible when its commit file is created. A job that fails before then leaves the
table unchanged, and rerunning a job whose label is already committed is a no-op. A handle deletes
the directories it wrote once neither of the last two versions references them.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelfolio.settings import session_settings
from reelfolio.sources import files

# Optional flag column on upserted rows; true only if the key is not already in the table.
NEW_KEY = "key_is_new"
# Delta directories are compacted when their count exceeds this limit.
MAX_CHANGE_FOLDERS = 16
# The base is rewritten only when the deltas reach this fraction of its row count.
_REWRITE_FRACTION = 0.25
# Allowing more concurrent writers than output partitions lets Spark write without sorting.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class KeyedTable:
    """A handle on the table snapshot taken when it was opened, plus the handle's own commits.

    Key columns must not be null. Supports a single writer and any number of readers; a snapshot is
    valid until the second commit after it was opened. `labels` lists the commit labels in order.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ) -> None:
        self._spark = spark
        self._schema = schema
        self.key = list(key)
        self._data = files.join_path(path, "data")
        self._log = files.join_path(path, "commits")
        commits = files.list_names(spark, self._log, "[0-9]*")
        self.labels = [name.partition("-")[2] for name in commits]
        manifest = (
            files.read_metadata_file(spark, files.join_path(self._log, commits[-1]))
            if commits
            else "[]"
        )
        self._folders: list[str] = json.loads(manifest)
        self._written: set[str] = set()

    def has(self, label: str) -> bool:
        """Return whether `label` has already been committed."""
        return label in self.labels

    def read(self) -> DataFrame:
        """Return the current rows, dropping superseded ones by anti-join, without aggregating."""
        return self._combine(self._folders)

    def history(self) -> DataFrame:
        """Return the current rows and any superseded rows still stored, without a shuffle."""
        return reduce(
            DataFrame.union, map(self._scan, self._folders), self._combine([])
        )

    def replace(self, rows: DataFrame, label: str) -> None:
        """Overwrite the table with `rows`, unless `label` is already committed."""
        if not self.has(label):
            self._commit([self._write(rows)], label)

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Upsert `rows`, which must be unique by key, unless `label` is already committed."""
        if not self.has(label):
            self._commit(self._compacted([*self._folders, self._write(rows)]), label)

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the current version, for cleanup between runs."""
        unused = set(files.list_names(self._spark, self._data)) - set(self._folders)
        return [files.join_path(self._data, name) for name in sorted(unused)]

    def _scan(self, directory: str) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(
            files.join_path(self._data, directory), recursiveFileLookup=True
        )

    def _scan_updates(self, directory: str) -> DataFrame:
        """Read the rows in a directory that may supersede earlier ones."""
        partitions = files.list_names(
            self._spark, files.join_path(self._data, directory), f"{NEW_KEY}=*"
        )
        update_dirs = [
            files.join_path(directory, name)
            for name in partitions
            if name != f"{NEW_KEY}=true"
        ]
        return self._combine(update_dirs if partitions else [directory])

    def _write(self, rows: DataFrame) -> str:
        directory = uuid.uuid4().hex
        self._written.add(directory)
        path = files.join_path(self._data, directory)
        if NEW_KEY in rows.columns and NEW_KEY not in self._schema.names:
            with session_settings(rows.sparkSession, _UNSORTED_WRITE, {}):
                rows.select(*self._schema.names, NEW_KEY).write.partitionBy(
                    NEW_KEY
                ).parquet(path)
        else:
            rows.select(*self._schema.names).write.parquet(path)
        return directory

    def _combine(self, directories: Sequence[str]) -> DataFrame:
        if not directories:
            return self._spark.createDataFrame([], self._schema).limit(0)
        if len(directories) == 1:
            return self._scan(directories[0])
        versions = [
            self._scan(directory).withColumn("_version", F.lit(version))
            for version, directory in enumerate(directories)
        ]
        updates = [
            self._scan_updates(directory).withColumn("_version", F.lit(version))
            for version, directory in enumerate(directories[1:], start=1)
        ]
        earlier = reduce(DataFrame.union, versions[:-1]).alias("earlier")
        later = reduce(DataFrame.union, updates).alias("later")
        join_conditions = [
            F.col(f"earlier.`{name}`") == F.col(f"later.`{name}`") for name in self.key
        ]
        join_conditions.append(F.col("earlier._version") < F.col("later._version"))
        return (
            versions[-1]
            .union(earlier.join(later, join_conditions, "left_anti"))
            .drop("_version")
        )

    def _compacted(self, directories: list[str]) -> list[str]:
        base_dir, *delta_dirs = directories
        if len(delta_dirs) <= MAX_CHANGE_FOLDERS:
            return directories
        merged_dir = self._write(self._combine(delta_dirs))
        if (
            self._scan(merged_dir).count()
            < _REWRITE_FRACTION * self._scan(base_dir).count()
        ):
            return [base_dir, merged_dir]
        return [self._write(self._combine([base_dir, merged_dir]))]

    def _commit(self, directories: list[str], label: str) -> None:
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        version = f"{len(self.labels):010d}"
        if files.list_names(self._spark, self._log, f"{version}-*"):
            raise FileExistsError(f"another job has committed to {self._log} meanwhile")
        commit_path = files.join_path(self._log, f"{version}-{label}")
        files.write_metadata_file(self._spark, commit_path, json.dumps(directories))
        self.labels.append(label)
        for directory in self._written - {*directories, *self._folders}:
            files.remove_own_folder(self._spark, files.join_path(self._data, directory))
            self._written.remove(directory)
        self._folders = directories
