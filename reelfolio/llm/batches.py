"""Apply vectorised Python functions to a DataFrame in size-limited slices of Arrow batches."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelfolio.llm.ragged import offsets_from_sizes, run_starts
from reelfolio.operators.joins import unique_column_name

# Input bytes processed at a time in Python. Intermediate arrays use tens of times more memory.
SLICE_BYTES = 2 << 20

# Spark's Arrow batches are held in both the JVM and Python, and can reach 64 MB by default.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

# glibc `mallopt` parameters.
_M_TRIM_THRESHOLD = -1
_M_MMAP_THRESHOLD = -3

# Takes one Arrow array per input column, and returns one array or list per output column.
BatchFunction = Callable[..., Sequence[Any]]


def whole_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose first column has at most `limit` bytes plus one row."""
    for batch in batches:
        first_col = batch.column(0)
        if pa.types.is_list(first_col.type):
            sizes = pc.multiply(
                pc.list_value_length(first_col), first_col.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(first_col)
        slice_ids = offsets_from_sizes(sizes.fill_null(0).to_numpy())[:-1] // limit
        bounds = [*np.flatnonzero(run_starts(slice_ids)), len(batch)]
        yield from (
            batch.slice(start, end - start) for start, end in zip(bounds, bounds[1:])
        )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at a few slices, unless a limit is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def _set_malloc_thresholds(n_bytes: int) -> None:
    """Configure malloc to retain up to `n_bytes` of freed memory. No-op without glibc."""
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).mallopt(_M_TRIM_THRESHOLD, n_bytes)
        ctypes.CDLL(None).mallopt(_M_MMAP_THRESHOLD, min(n_bytes // 2, 32 << 20))


@contextmanager
def reusing_memory() -> Iterator[None]:
    """Reuse freed memory across the slices of a task, and release it on exit.

    By default each large array gets a new memory mapping, and the resulting page faults can take
    as long as the computation itself.
    """
    _set_malloc_thresholds(256 << 20)
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        _set_malloc_thresholds(32 << 20)
        pa.set_memory_pool(original_pool)
        for pool in (original_pool, pa.system_memory_pool()):
            pool.release_unused()


def to_record_batch(columns: Sequence[Any], schema: pa.Schema) -> pa.RecordBatch:
    """Convert Arrow arrays, NumPy arrays or lists to a record batch with the given schema."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _alias_inputs(inputs: Sequence[Column]) -> list[Column]:
    return [column.alias(f"input_{index}") for index, column in enumerate(inputs)]


def with_computed_columns(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    *inputs: Column,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `batch_fn` to `inputs`, with one result per row.

    Only the input columns are sent to Python. The UDF is marked non-deterministic solely to stop
    Spark from inlining it into a downstream filter and evaluating it twice.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)
    result_col = unique_column_name(df, "result")

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with reusing_memory():
            for batch in slice_batches(
                map(pa.RecordBatch.from_struct_array, batches), limit
            ):
                yield to_record_batch(
                    batch_fn(*batch.columns), output_schema
                ).to_struct_array()

    udf_expr = F.arrow_udf(process_batches, schema).asNondeterministic()(
        F.struct(*_alias_inputs(inputs))
    )
    fields = {name: F.col(result_col)[name] for name in output_schema.names}
    return df.withColumn(result_col, udf_expr).withColumns(fields).drop(result_col)


def map_slices(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    *inputs: Column,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to each slice of `inputs`, producing any number of rows with `schema`."""
    limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with reusing_memory():
            for batch in slice_batches(batches, limit):
                yield to_record_batch(batch_fn(*batch.columns), output_schema)

    return df.select(*_alias_inputs(inputs)).mapInArrow(process_batches, schema)
