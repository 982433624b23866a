"""Per-group summary statistics that can be merged without rescanning the source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfolio.functions.aggregates import std_dev_from_variance


def summarise(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Compute `n`, `mean`, `variance`, `least` and `greatest` of the non-null values per key."""
    return (
        df.select(*keys, value.alias("value"))
        .groupBy(*keys)
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )


def merge(summaries: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Merge a small number of summaries per key into one, also computing any `extra_aggs`.

    Variances are pooled around the combined mean, which avoids the precision loss of subtracting
    large squares.
    """
    n, mean = F.col("n"), F.col("mean")
    key_window = Window.partitionBy(*keys)
    weighted_mean = F.try_divide(
        F.sum(n * mean).over(key_window), F.sum(n).over(key_window)
    )
    delta = mean - F.col("common")
    pooled_mean = F.when(F.min(mean) == F.max(mean), F.min(mean)).otherwise(
        F.min("common")
    )
    return (
        summaries.withColumn("common", weighted_mean)
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n"),
            pooled_mean.alias("mean"),
            F.try_divide(
                F.sum(n * (F.col("variance") + delta * delta)), F.sum(n)
            ).alias("variance"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
            *extra_aggs,
        )
    )


def population_stddev() -> Column:
    """Return the population standard deviation of a summary row."""
    return std_dev_from_variance(F.col("variance"), F.col("least"), F.col("greatest"))
