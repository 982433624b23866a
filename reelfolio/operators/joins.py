"""Many-to-one joins for skewed data, where a single key may account for a third of the rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StringType

from reelfolio.sources.scratch import materialize

BROADCAST_SETTING = "spark.reelfolio.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20

# A key is hot when its rows exceed this fraction of an average shuffle partition.
_HOT_KEY_PARTITION_FRACTION = 0.25
# Number of narrow rows a task can sort or aggregate without spilling.
_ROWS_PER_TASK = 1_000_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses every core and bounds task size as `row_count` grows."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _ROWS_PER_TASK)
    )


def adaptive_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a per-key aggregate, allowing Spark to broadcast it or split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle, but an aggregate on the join key would reuse its existing partitioning. The
    `coalesce` merges no partitions; it only discards that partitioning information, at the cost
    of shuffling one row per key.
    """
    return rows.join(
        lookup_df.coalesce(shuffle_partitions(rows.sparkSession)), key, how
    )


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any in `rows`, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def estimate_row_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of one row, excluding string and array contents."""
    return 8 * (len(df.columns) + 1)


def measure_bytes(df: DataFrame, row_count: int | None = None) -> int:
    """Measure the in-memory size of a DataFrame of numbers, timestamps, strings and arrays.

    The scan is skipped if `row_count` is given and there are no string or array columns.
    """
    is_variable_width = any(
        isinstance(field.dataType, (StringType, ArrayType)) for field in df.schema
    )
    if row_count is not None and not is_variable_width:
        return row_count * estimate_row_bytes(df)
    size = F.lit(estimate_row_bytes(df)).cast("long")
    for field in df.schema:
        column = F.col(field.name)
        data_type = field.dataType
        if isinstance(data_type, StringType):
            size += F.zeroifnull(F.octet_length(column))
        elif isinstance(data_type, ArrayType):
            size += 8 * (F.zeroifnull(F.array_size(column)) + 2)
            if not isinstance(data_type.elementType, NumericType):
                size += F.zeroifnull(F.octet_length(column.cast("string")))
    return df.agg(F.sum(size)).first()[0] or 0


def _can_broadcast(spark: SparkSession, size: int) -> bool:
    return size <= int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def prefilter(
    rows: DataFrame, keys_df: DataFrame, max_key_count: int | None = None
) -> DataFrame:
    """Drop rows that have no match in `keys_df`, so a later join does not shuffle them.

    `keys_df` should be materialized. If it is too large to broadcast, `rows` is returned unchanged
    and the later join does the filtering. Passing the upper bound `max_key_count` avoids counting
    the keys.
    """
    if not _can_broadcast(rows.sparkSession, measure_bytes(keys_df, max_key_count)):
        return rows
    return rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi")


def _compute_salt_buckets(counts: DataFrame, key: str, count: str) -> DataFrame:
    """Return the hot keys, each with its number of salt buckets (`parts`).

    There are at most four hot keys per shuffle partition, so the result can always be broadcast.
    """
    bucket_size = (
        counts.agg(F.sum(count)).scalar()
        * _HOT_KEY_PARTITION_FRACTION
        / shuffle_partitions(counts.sparkSession)
    )
    num_buckets = F.ceil(F.col(count) / F.greatest(bucket_size, F.lit(1.0)))
    return counts.select(key, num_buckets.alias("parts")).filter(F.col("parts") > 1)


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys that would skew a shuffle of `rows`."""
    return _compute_salt_buckets(rows.groupBy(key).count(), key, "count").select(key)


def _add_salt(
    rows: DataFrame, lookup_df: DataFrame, key: str, count: str | None, cold: int = 0
) -> tuple[DataFrame, DataFrame, str]:
    """Add a salt column to both sides of a join and return them with the column's name.

    Hot keys get salts starting from 0. All other keys get the salt `cold`.
    """
    salt_col = unique_column_name(rows, "_salt")
    hot_keys = (
        _compute_salt_buckets(lookup_df, key, count)
        if count
        else _compute_salt_buckets(rows.groupBy(key).count(), key, "count")
    )
    hot_keys = F.broadcast(materialize(hot_keys).toDF(key, salt_col))
    num_buckets = F.col(salt_col)
    row_salt = F.coalesce(F.spark_partition_id() % num_buckets, F.lit(cold))
    all_salts = F.explode(
        F.coalesce(F.sequence(F.lit(0), num_buckets - 1), F.array(F.lit(cold)))
    )
    salted_rows = rows.join(hot_keys, key, "left").withColumn(salt_col, row_salt)
    return (
        salted_rows,
        lookup_df.join(hot_keys, key, "left").withColumn(salt_col, all_salts),
        salt_col,
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    count: str | None = None,
) -> DataFrame:
    """Inner, left or semi join to a table with one row per key, salting the hot keys.

    A row's salt is derived from its partition id, which is stable across task retries and
    distributes even identical rows. The lookup row is replicated for each salt. If `lookup_df` is
    materialized and has a column of per-key row counts, pass its name as `count` to avoid
    recounting.
    """
    salted_rows, salted_lookup, salt_col = _add_salt(rows, lookup_df, key, count)
    return salted_rows.join(salted_lookup, [key, salt_col], how).drop(salt_col)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    count: str | None = None,
) -> DataFrame:
    """Join skewed rows to a materialized lookup table with one row per key.

    Uses a broadcast join if the table is small enough, and a salted join otherwise. The salt
    buckets of hot keys go to dedicated partitions, so they do not add load to those of other keys.
    """
    if _can_broadcast(rows.sparkSession, measure_bytes(lookup_df)):
        return rows.join(F.broadcast(lookup_df), key, how)
    salted_rows, salted_lookup, salt_col = _add_salt(
        rows, lookup_df, key, count, cold=-1
    )
    num_partitions = shuffle_partitions(rows.sparkSession)
    partition_col = unique_column_name(rows, "_task")
    common_type = rows.select(key).union(lookup_df.select(key)).schema[0].dataType
    bucket = F.pmod(
        F.hash(F.col(key).cast(common_type)) + F.col(salt_col), F.lit(num_partitions)
    )
    partition_id = (
        F.when(F.col(salt_col) < 0, bucket)
        .otherwise(num_partitions + bucket)
        .cast("int")
    )
    salted_rows, salted_lookup = (
        df.withColumn(partition_col, partition_id).repartitionById(
            2 * num_partitions, partition_col
        )
        for df in (salted_rows, salted_lookup)
    )
    return salted_rows.join(salted_lookup, [key, salt_col, partition_col], how).drop(
        salt_col, partition_col
    )
