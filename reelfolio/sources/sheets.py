"""CSV exports that round-trip exactly, preserving whitespace and null versus empty strings."""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelfolio import schemas
from reelfolio.sources import files
from reelfolio.sources.parquet import replacing
from reelfolio.sources.scratch import output_folder

# Quotes are doubled inside quoted fields, and whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _write(rows: DataFrame, path: str, header: bool) -> None:
    rows.write.option("timeZone", "UTC").csv(path, header=header, **_CSV_OPTIONS)


def _format_header_line(column_names: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(column_names)
    return buffer.getvalue()


def sink_csv(rows: DataFrame, path: str, header: bool = False) -> None:
    """Export a table of any size as a folder of CSV files, overwriting previous output."""
    with replacing(rows.sparkSession, path) as staging_path:
        _write(rows, staging_path, header)


def write_single_csv(
    rows: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    header: bool = False,
    replace: bool = False,
) -> None:
    """Export a table of any size as a folder containing a single sorted CSV file.

    Raises if the path exists, unless `replace` is set. Range partitions are sorted and written in
    parallel; only the final concatenation of the part files is serial.
    """
    spark = rows.sparkSession
    if not replace and files.exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    with replacing(spark, path) as staging_path:
        parts_dir = files.join_path(staging_path, "ranges")
        _write(rows.orderBy(*order_by), parts_dir, header=False)
        part_names = sorted(
            files.list_names(spark, parts_dir, "part-*"),
            key=lambda name: (len(name), name),
        )
        header_line = _format_header_line(rows.columns) if header else ""
        part_paths = [files.join_path(parts_dir, name) for name in part_names]
        files.concatenate(
            spark,
            header_line,
            part_paths,
            files.join_path(staging_path, "part-00000.csv"),
        )
        files.remove_own_folder(spark, parts_dir)


def get_export_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of the export `name` in a job's output folder."""
    return files.join_path(output_folder(spark, output_dir), f"{name}.csv")


def save_report(
    rows: DataFrame, output_dir: str | None, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Write a report as a sorted CSV with a header, replacing any old one, and read it back."""
    path = get_export_path(rows.sparkSession, output_dir, name)
    write_single_csv(rows, path, order_by, header=True, replace=True)
    return read_csv(rows.sparkSession, path, rows.schema, header=True)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV export by column position. A row that does not match `schema` fails the job.

    With `multi_line`, values may contain line breaks, but each file is read by a single task.
    """
    # Spark reads both a missing value and "" as null unless `nullValue` is a distinct sentinel.
    return spark.read.csv(
        path,
        schema,
        header=header,
        multiLine=multi_line,
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def read_movie_stats_csv(
    spark: SparkSession, path: str, header: bool = True
) -> DataFrame:
    """Read a movie statistics CSV export: movie, mean rating, title and rating count.

    A large file is split across tasks unless a title contains a line break, which is detected as a
    line with an odd number of quotes.
    """
    lines = spark.read.text(path, lineSep="\n")
    unbalanced_lines = lines.filter(F.regexp_count("value", F.lit('"')) % 2 == 1)
    return read_csv(
        spark,
        path,
        schemas.MOVIE_SHEET,
        header,
        multi_line=not unbalanced_lines.isEmpty(),
    )
