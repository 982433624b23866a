"""Row numbers, running totals and top-k selection for tables too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfolio.functions.arrays import numeric_array
from reelfolio.operators.joins import unique_column_name
from reelfolio.sources.scratch import materialize

Ordering = Sequence[Column | str]


def with_running_count(
    df: DataFrame, order_by: Ordering, count: Column, output_col: str
) -> DataFrame:
    """Add an inclusive running total of the integer column `count`, ordered by `order_by`.

    Rows are range-partitioned and summed in parallel, and each partition is offset by the total of
    the preceding ones. Only one total per partition is collected to the driver. The partitions are
    materialized first, because their sampled boundaries would differ between evaluations.
    """
    partitioned = df.repartitionByRange(*order_by)
    materialized = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    totals = dict(materialized.groupBy("_range").agg(F.sum(count)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    offset = F.get(numeric_array(list(offsets), "bigint"), F.col("_range"))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return materialized.withColumn(output_col, offset + F.sum(count).over(window)).drop(
        "_range"
    )


def with_row_number(
    df: DataFrame, order_by: Ordering, output_col: str = "place"
) -> DataFrame:
    """Add consecutive row numbers starting from 1. `order_by` should have no ties."""
    return with_running_count(df, order_by, F.lit(1), output_col)


def top_k(df: DataFrame, order_by: Ordering, k: int | None = 20) -> DataFrame:
    """Return the top `k` rows, or all if `k` is None, with the rank (`place`) as the first column.

    Each task keeps its local top `k`, so only those rows are merged and ranked.
    """
    if k is None:
        return (
            with_row_number(df, order_by).select("place", *df.columns).orderBy("place")
        )
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their rank (`place`).

    Spark applies the limit in every task before the shuffle, so a hot key shuffles few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("place", rank).filter(F.col("place") <= k)
    return top_rows.withColumn("place", F.col("place").cast("long"))


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order_by`."""
    rank_col = unique_column_name(df, "place")
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)
