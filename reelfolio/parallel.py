"""Utilities for running Spark jobs concurrently and serialising Python helpers for executors."""

from __future__ import annotations

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_THREADS = 4


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently in the caller's job group and return their results in order.

    Overlapping jobs keeps cores from idling while one job's last tasks finish.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        # Wrap each action separately: every thread needs its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
