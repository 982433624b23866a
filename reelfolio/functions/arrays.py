"""Array literals, and predicates and filters for label arrays."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelfolio.defaults import GENRES


def array_any(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return whether any non-null element matches `predicate`; false for a null or empty array."""
    has_match = F.exists(values, lambda item: item.isNotNull() & predicate(item))
    return F.coalesce(has_match, F.lit(False))


def label_array(labels: Sequence[str]) -> Column:
    """Build an array literal of the distinct `labels`."""
    return F.lit(list(dict.fromkeys(labels))).cast("array<string>")


def numeric_array(values: Sequence[float], element_type: str) -> Column:
    """Build an array of finite numbers, sent to the JVM as one literal regardless of length."""
    return F.from_json(
        F.lit(json.dumps(list(values), allow_nan=False)), f"array<{element_type}>"
    )


def matching_genres(labels: Column, genres: Sequence[str] = GENRES) -> Column:
    """Return the distinct `genres` that exactly match one of a movie's labels."""
    return F.array_intersect(label_array(genres), labels)
