"""Readers for raw deliveries: five CSV inputs stored as text files or tables of numbered lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelfolio import schemas
from reelfolio.sources import files
from reelfolio.sources.parquet import scan_parquet
from reelfolio.sources.store import get_table_path

# Maps each input's table name to its text file name.
TEXT_FILES = {
    "rating_lines": "ratings.csv",
    "tag_lines": "tags.csv",
    "movie_lines": "movies.csv",
    "genome_lines": "genome-scores.csv",
    "dictionary_lines": "genome-tags.csv",
}

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33
# Line numbers reserved per byte of a file; large enough even for compressed text.
_LINE_NUMBERS_PER_BYTE = 1 << 10


def _decoded_line() -> Column:
    return F.make_valid_utf8("value").alias("line")


@dataclass(frozen=True)
class RawInput:
    """The `(line_no, line)` rows of one input, where the lowest `line_no` marks the first line.

    For text inputs, `text_files` lists the source files in order.
    """

    lines: DataFrame
    text_files: Sequence[str] = ()

    @cached_property
    def _opening(self) -> Row:
        """Compute the total line count and the `first` line with its frequency in a single pass.

        Headers start with a non-digit and records do not, so all lines starting with a digit share
        a null grouping key to minimise the shuffle. Such a first line is reported as null.
        """
        header_candidate = F.when(~F.col("line").rlike("^[0-9]"), F.col("line")).alias(
            "line"
        )
        aggregates = F.min("line_no").alias("at"), F.count("*").alias("n")
        line_counts = self.lines.groupBy(header_candidate).agg(*aggregates)
        first = F.min(F.struct("at", "line", "n")).alias("first")
        return line_counts.agg(F.zeroifnull(F.sum("n")).alias("total"), first).first()

    @cached_property
    def header(self) -> str | None:
        """The first line, or None if the input is empty. Avoids a full scan for text inputs."""
        if self.text_files:
            raw_dfs = (
                self.lines.sparkSession.read.text(unquote(uri))
                for uri in self.text_files
            )
            decoded_dfs = (raw_df.select(_decoded_line()) for raw_df in raw_dfs)
            return next((row.line for df in decoded_dfs for row in df.take(1)), None)
        first = self._opening.first
        if first and first.line is None:
            return self.lines.filter(F.col("line_no") == first.at).first().line
        return first and first.line

    def count_lines(self) -> tuple[int, int]:
        """Return the total line count and the header line count."""
        total, first = self._opening
        if first and first.line is not None:
            return total, first.n
        return total, self.lines.filter(self.is_header).count()

    @property
    def is_header(self) -> Column:
        """A predicate matching the first line and any duplicates of it."""
        return F.col("line").eqNullSafe(self.header)

    @property
    def body(self) -> DataFrame:
        """All non-header lines."""
        return self.lines.filter(~self.is_header)

    @property
    def after_first(self) -> DataFrame:
        """All lines except the first; repeated headers are retained."""
        return self.lines.filter(
            F.col("line_no") != self.lines.agg(F.min("line_no")).scalar()
        )


def _number_across_files(lines: DataFrame, file_paths: list[str]) -> DataFrame:
    """Assign each file a disjoint range of line numbers.

    Only the file listing, which Spark already holds in memory, is broadcast.
    """
    offsets = [index * (2**63 // len(file_paths)) for index in range(len(file_paths))]
    offsets_df = lines.sparkSession.createDataFrame(
        pa.table({"file_path": file_paths, "base": offsets})
    )
    # Normalise the join key: Spark formats a URI without a host with either one or three slashes.
    normalised_path = F.regexp_replace("file_path", "^([^/]*)/+", "$1/")
    joined_df = lines.withColumn("file_path", normalised_path).join(
        F.broadcast(offsets_df.withColumn("file_path", normalised_path)),
        "file_path",
        "left",
    )
    return joined_df.select((F.col("base") + F.col("line_no")).alias("line_no"), "line")


def scan_lines(spark: SparkSession, path: str) -> RawInput:
    """Read a UTF-8 text file, or a directory tree in path order, replacing invalid bytes.

    Line numbers are derived from each split's byte offset, which preserves file order without a
    counting pass. The first split of a single file is numbered from 1; later splits leave gaps.
    """
    raw_df = spark.read.text(path, recursiveFileLookup=True)
    file_paths = sorted(raw_df.inputFiles())
    line = _decoded_line()
    split_offset = F.col("_metadata.file_block_start") * _LINE_NUMBERS_PER_BYTE
    line_no = (
        split_offset + F.monotonically_increasing_id() % _ROWS_PER_TASK + 1
    ).alias("line_no")
    if len(file_paths) > 1:
        lines = _number_across_files(
            raw_df.select(line_no, line, "_metadata.file_path"), file_paths
        )
    else:
        lines = raw_df.select(line_no, line)
    return RawInput(lines, file_paths)


@dataclass(frozen=True)
class Delivery:
    """A directory containing each input as either a text file or a table of numbered lines."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the input's path, preferring the text file if it exists."""
        text_path = files.join_path(self.folder, TEXT_FILES[name])
        return (
            text_path
            if files.exists(self.spark, text_path)
            else get_table_path(self.folder, name)
        )

    def read(self, name: str) -> RawInput:
        """Read the input `name`, which must be a key of `TEXT_FILES`."""
        path = self.path(name)
        if path.endswith(TEXT_FILES[name]):
            return scan_lines(self.spark, path)
        return RawInput(scan_parquet(self.spark, path, schemas.LINES))

    def fingerprint(self, *names: str) -> str:
        """Return a digest that changes whenever any file of the named inputs changes."""
        return files.fingerprint(self.spark, *map(self.path, names))
