"""Utilities for creating a Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

# CLI defaults. Library results do not depend on these settings.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = Lock()
_previous_settings: WeakKeyDictionary[SparkSession, dict[str, list]] = (
    WeakKeyDictionary()
)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, with `settings` overriding the defaults."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings.

    Contexts may overlap across threads. The original value is restored when the last one exits.
    """
    with _settings_lock:
        previous_values = _previous_settings.setdefault(spark, defaultdict(list))
        for name, value in settings.items():
            previous_values[name].append(spark.conf.get(name, None))
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                if (value := previous_values[name].pop()) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def parallel_map[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Collection[T]
) -> list[R]:
    """Run `job` on a few items concurrently, one thread per item, and return the results."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run a few independent jobs concurrently and return their results."""
    return parallel_map(spark, lambda job: job(), jobs)
