"""Context managers for temporary Spark session configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def session_settings(
    spark: SparkSession, defaults: Mapping[str, str], overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `overrides` and any `defaults` not already set in the session."""
    original_conf = {key: spark.conf.get(key, None) for key in (*defaults, *overrides)}
    missing_defaults = {
        key: value for key, value in defaults.items() if original_conf[key] is None
    }
    try:
        for key, value in {**missing_defaults, **overrides}.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files as soon as it finishes.

    This limits a multi-step job's disk usage to its largest step rather than the sum of all steps.
    """
    return session_settings(spark, {_SHUFFLE_CLEANUP: "true"}, {})
