"""Deterministic random sampling from a seed and a key, reproducible across task retries."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

# Poisson(1) CDF at 0, 1, 2, ..., truncated at the limit of double precision.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(17)))


def uniform(seed: int, *key: Column | str) -> Column:
    """Hash `seed` and `key` to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) * 2.0**-53


def poisson_count(uniform_sample: Column) -> Column:
    """Convert a uniform sample to a Poisson(1) count using the inverse CDF."""
    count = F.when(uniform_sample < _POISSON_CDF[0], 0)
    for k, cumulative_prob in enumerate(_POISSON_CDF[1:], start=1):
        count = count.when(uniform_sample < cumulative_prob, k)
    return count.otherwise(len(_POISSON_CDF))
