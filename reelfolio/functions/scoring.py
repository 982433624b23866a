"""Scoring formulas for ratings and engagement."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelfolio.defaults import (
    AS_OF,
    CURRENT_YEAR,
    ENGAGEMENT_WEIGHTS,
    DECAY_RATE,
    MAX_RATING,
    MIN_RATING,
)
from reelfolio.functions.dates import age_in_weeks, elapsed_weeks, utc_year


def year_decay(
    rating: Column, rated_at: Column, current_year: int = CURRENT_YEAR
) -> Column:
    """Divide a rating by its age in years, counting the current year as one.

    The result is null for ratings dated `current_year + 1` and negative for later ones.
    """
    return F.try_divide(rating, current_year + 1 - utc_year(rated_at))


def popularity_weight(mean: Column, count: Column) -> Column:
    """Scale a mean by the log of its count, so a single rating has zero weight."""
    return F.log(count) * mean


def decision_score(score: Column, threshold: Column | float) -> Column:
    """Return the percentage by which `score` exceeds `threshold`."""
    return F.try_divide(score - threshold, F.lit(threshold)) * 100


def round_score(score: Column, decimals: int = 9) -> Column:
    """Round a score so that floating-point summation order does not affect ranks or ties."""
    return F.round(score, decimals)


def clip_to_scale(estimate: Column) -> Column:
    """Clip an estimate to the bounds of the rating scale."""
    return F.least(F.greatest(estimate, F.lit(MIN_RATING)), F.lit(MAX_RATING))


def _log_decay(weeks: Column, rate: float) -> Column:
    decay_weeks = (weeks - 1).cast("double")
    return F.when(weeks <= 1, 0.0).otherwise(-rate * decay_weeks * decay_weeks)


def _rating_base(rating: Column, weeks: Column, recent: str) -> Column:
    if recent not in ("null", "undecayed"):
        raise ValueError(f"recent must be 'null' or 'undecayed', not {recent!r}")
    is_eligible = (rating > 0) & (weeks > 1) if recent == "null" else rating > 0
    return F.when(is_eligible, F.greatest(F.log(rating), F.lit(1.0)))


def rating_hotness(
    rating: Column,
    rated_at: Column,
    as_of: datetime = AS_OF,
    recent: Literal["null", "undecayed"] = "null",
    fade_rate: float = DECAY_RATE,
) -> Column:
    """Score a positive rating as `max(log(rating), 1)`, with steep decay after the first week.

    The decay factor is `exp(-fade_rate * (weeks - 1)**2)`. `recent` controls whether a rating up
    to a week old gets a null or an undecayed score.
    """
    weeks = age_in_weeks(rated_at, as_of)
    return _rating_base(rating, weeks, recent) * F.exp(_log_decay(weeks, fade_rate))


def log_rating_hotness(
    rating: Column,
    rated_at: Column,
    as_of: datetime = AS_OF,
    recent: Literal["null", "undecayed"] = "null",
    fade_rate: float = DECAY_RATE,
) -> Column:
    """Compute `rating_hotness` in log space, preserving order where it would underflow to 0."""
    weeks = age_in_weeks(rated_at, as_of)
    return F.log(_rating_base(rating, weeks, recent)) + _log_decay(weeks, fade_rate)


def engagement(
    counts: Sequence[Column], weights: Sequence[float] = ENGAGEMENT_WEIGHTS
) -> Column:
    """Return the weighted sum of `counts`, treating nulls as 0, or null on integer overflow."""
    terms = [
        F.try_multiply(F.coalesce(count, F.lit(0)), F.lit(weight))
        for count, weight in zip(counts, weights, strict=True)
    ]
    return reduce(F.try_add, terms)


def engagement_hotness(
    counts: Sequence[Column],
    uploaded_at: Column,
    as_of: datetime = AS_OF,
    weights: Sequence[float] = ENGAGEMENT_WEIGHTS,
    fade_rate: float = DECAY_RATE,
) -> Column:
    """Return the log of an item's engagement, with steep decay after the first full week."""
    total = engagement([count.cast("double") for count in counts], weights)
    decay = F.exp(_log_decay(elapsed_weeks(uploaded_at, as_of), fade_rate))
    return F.log(F.greatest(total, F.lit(1.0))) * decay
