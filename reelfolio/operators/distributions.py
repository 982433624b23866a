"""Summary tables for histograms, density curves and box plots.

Broadcast tables have one row per bin or per series, so their size is bounded by the caller.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfolio.functions.aggregates import std_dev
from reelfolio.functions.scoring import round_score
from reelfolio.operators.ranking import with_running_count
from reelfolio.sources.scratch import materialize

# The KDE grid extends this many bandwidths beyond the data range.
_KDE_GRID_MARGIN = 3
# Whiskers extend up to this many interquartile ranges beyond the box.
_WHISKER_IQR_MULTIPLIER = 1.5


def _bin_number(value: Column, edges: Sequence[float]) -> Column:
    if len(edges) < 2 or any(lo >= hi for lo, hi in pairwise(edges)):
        raise ValueError(f"need at least two edges in rising order, not {edges}")
    bin_number = F.when(value <= edges[0], None)
    for position, hi in enumerate(edges[1:], start=1):
        bin_number = bin_number.when(value <= hi, position)
    return bin_number


def _bin_bounds(edges: Sequence[float]) -> dict[str, Column]:
    all_integers = all(isinstance(edge, int) for edge in edges)
    edge_array = F.lit(list(edges)).cast(
        "array<bigint>" if all_integers else "array<double>"
    )
    return {
        "lo": F.get(edge_array, F.col("bin") - 1),
        "hi": F.get(edge_array, F.col("bin")),
    }


def with_bin(df: DataFrame, value_col: str, edges: Sequence[float]) -> DataFrame:
    """Add the 1-based `bin` where `lo < value <= hi`, dropping rows outside all bins."""
    binned = df.withColumn("bin", _bin_number(F.col(value_col), edges))
    return binned.filter(F.col("bin").isNotNull()).withColumns(_bin_bounds(edges))


def histogram(
    df: DataFrame,
    value_col: str,
    edges: Sequence[float],
    count_col: str,
    *measures: Column,
) -> DataFrame:
    """Compute the row count and `measures` per `with_bin` bin. Empty bins get 0 and nulls."""
    count = F.count("*").alias(count_col)
    bin_stats = with_bin(df, value_col, edges).groupBy("bin").agg(count, *measures)
    bin_numbers = df.sparkSession.range(1, len(edges), numPartitions=1)
    bins = bin_numbers.select(F.col("id").cast("int").alias("bin")).withColumns(
        _bin_bounds(edges)
    )
    return bins.join(F.broadcast(bin_stats), "bin", "left").fillna({count_col: 0})


def _unpivot_series(df: DataFrame, series: Mapping[str, Column]) -> DataFrame:
    """Unpivot `series` into materialized `(series, value)` rows, dropping null values."""
    series_structs = [
        F.struct(F.lit(name).alias("series"), value.cast("double").alias("value"))
        for name, value in series.items()
    ]
    return materialize(df.select(F.inline(F.array(*series_structs))).dropna())


def hist_equal_width(
    df: DataFrame, series: Mapping[str, Column], bins: Mapping[str, int]
) -> DataFrame:
    """Compute equal-width histograms over the range of each series, with counts and densities.

    A series has `bins[name]` bins with `lo <= value < hi`; the last includes its upper edge.
    A constant series is given a range of 1 around its value.
    """
    if min(bins.values()) < 1:
        raise ValueError(f"every series needs at least one bin, not {bins}")
    values = _unpivot_series(df, series)
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bins_by_series = F.create_map(
        *(F.lit(item) for name in series for item in (name, bins[name]))
    )
    series_stats = values.groupBy("series").agg(
        (F.min("value") - padding).alias("start"),
        (F.max("value") - F.min("value") + 2 * padding).alias("span"),
        F.count("*").alias("total"),
        bins_by_series[F.col("series")].alias("bins"),
    )
    start = F.col("start")
    span = F.col("span")
    num_bins = F.col("bins")
    bin_number = F.col("bin")
    # Multiply before dividing so that an integer on a bin edge is assigned to the correct bin.
    assigned_bin = F.least(
        F.floor((F.col("value") - start) * num_bins / span) + 1, num_bins
    )
    bin_counts = (
        values.join(F.broadcast(series_stats), "series")
        .groupBy("series", assigned_bin.cast("int").alias("bin"))
        .count()
    )
    return (
        series_stats.withColumn("bin", F.explode(F.sequence(F.lit(1), num_bins)))
        .join(F.broadcast(bin_counts), ["series", "bin"], "left")
        .select(
            "series",
            "bin",
            (start + (bin_number - 1) * span / num_bins).alias("lo"),
            (start + bin_number * span / num_bins).alias("hi"),
            F.zeroifnull("count").alias("row_count"),
            (F.zeroifnull("count") / (F.col("total") * span / num_bins)).alias(
                "density"
            ),
        )
    )


def kernel_density(
    df: DataFrame,
    series: Mapping[str, Column],
    num_points: int = 100,
    bandwidth: float | None = None,
) -> DataFrame:
    """Evaluate a Gaussian KDE at `num_points` evenly spaced points, skipping constant series.

    The bandwidth defaults to Scott's rule. Values are counted first, and each distinct value's
    contribution to the grid is aggregated map-side, so only the grids are shuffled.
    """
    if num_points < 2 or (bandwidth is not None and bandwidth <= 0):
        raise ValueError("a curve needs at least two points and a positive bandwidth")
    values = _unpivot_series(df, series)
    scott_bandwidth = F.stddev_samp("value") * F.pow(F.count("*"), -1 / 5)
    series_stats = (
        values.groupBy("series")
        .agg(
            (scott_bandwidth if bandwidth is None else F.lit(bandwidth)).alias("h"),
            F.count("*").alias("n"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            std_dev(F.col("value")).alias("spread"),
        )
        .filter(F.col("spread") > 0)
    )
    h = F.col("h")
    grid_min = F.col("least") - _KDE_GRID_MARGIN * h
    grid_max = F.col("greatest") + _KDE_GRID_MARGIN * h
    z = (F.col("x") - F.col("value")) / h
    contribution = (
        F.col("count") * F.exp(-z * z / 2) / (F.col("n") * h * math.sqrt(2 * math.pi))
    )
    return (
        values.groupBy("series", "value")
        .count()
        .join(F.broadcast(series_stats), "series")
        .withColumn("grid_no", F.explode(F.sequence(F.lit(1), F.lit(num_points))))
        .withColumn(
            "x",
            grid_min
            + (F.col("grid_no") - 1) * (grid_max - grid_min) / (num_points - 1),
        )
        .groupBy("series", "grid_no")
        .agg(F.min("x").alias("x"), F.sum(contribution).alias("density"))
    )


def box_summary(df: DataFrame, value_col: str) -> DataFrame:
    """Return one row with exact, linearly interpolated quartiles, whiskers and the outlier count."""
    value = F.col("value")
    count = F.col("count")
    running_count = F.col("through")
    value_counts = (
        df.select(F.col(value_col).alias("value")).dropna().groupBy("value").count()
    )
    value_counts = with_running_count(value_counts, ["value"], count, "through")
    row_count = value_counts.agg(F.sum(count)).first()[0] or 0

    def quantile(fraction: float) -> Column:
        position = fraction * (row_count - 1)
        lower = F.min(F.when(running_count > math.floor(position), value)).cast(
            "double"
        )
        upper = F.min(F.when(running_count > math.ceil(position), value)).cast("double")
        return lower + (upper - lower) * (position % 1)

    quartiles = value_counts.agg(quantile(0.25), quantile(0.5), quantile(0.75)).first()
    q1, q2, q3 = (F.lit(quartile).cast("double") for quartile in quartiles)
    is_inlier = value.between(
        q1 - _WHISKER_IQR_MULTIPLIER * (q3 - q1),
        q3 + _WHISKER_IQR_MULTIPLIER * (q3 - q1),
    )
    return value_counts.agg(
        F.lit(row_count).cast("long").alias("row_count"),
        q1.alias("q1"),
        q2.alias("q2"),
        q3.alias("q3"),
        F.min(F.when(is_inlier, value)).alias("whisker_lo"),
        F.max(F.when(is_inlier, value)).alias("whisker_hi"),
        F.zeroifnull(F.sum(F.when(~is_inlier, count))).alias("outlier_count"),
    )


def compare_to_population(
    population: DataFrame, members: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Compare each group's `mean` of `value_col` with its distribution in a materialized population.

    `members` has one row per group and member. `z_score` is in standard deviations of the
    population, and `share_below` is the fraction of the population strictly below the group mean.
    To compute it, the means are sorted together with the population values, means first on ties,
    so that a running count replaces a cross join of groups and values.
    """
    value, mean = F.col(value_col), F.col("mean")
    pop_size, pop_mean, pop_std = population.agg(
        F.count(value), F.avg(value), std_dev(value)
    ).first()
    group_stats = members.groupBy(group_col).agg(
        F.count("*").alias("row_count"), F.avg(value).alias("mean")
    )
    mean_rows = group_stats.withColumns({"at": round_score(mean), "count": F.lit(0)})
    value_counts = population.groupBy(round_score(value).alias("at")).count()
    combined = mean_rows.unionByName(value_counts, allowMissingColumns=True)
    cumulative = with_running_count(combined, ["at", "count"], F.col("count"), "below")
    return cumulative.filter(F.col("count") == 0).select(
        *group_stats.columns,
        F.try_divide(mean - F.lit(pop_mean), F.lit(pop_std).cast("double")).alias(
            "z_score"
        ),
        F.try_divide("below", F.lit(pop_size)).alias("share_below"),
    )
