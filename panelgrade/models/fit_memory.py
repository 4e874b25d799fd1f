"""Limit concurrent model fits to the available executor storage memory.

Each Spark ML fit caches its own copy of the training data and scans it once per tree level or
iteration. Concurrent fits that exceed the cache spill to disk and run far slower than serial ones.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from statistics import median_low
from threading import Condition

from pyspark.sql import SparkSession

# Leave headroom for shuffles and for data skew across executors.
CACHE_SHARE = 2 / 3

_reserved_bytes: list[int] = []
_memory_released = Condition()


def logistic_row_bytes(n_features: int) -> int:
    """Return cached bytes per row for a logistic fit: features, label and weight as doubles."""
    return 8 * (n_features + 2)


def tree_row_bytes(n_features: int, trees_per_pass: int = 1) -> int:
    """Estimate a tree fit's cached bytes per row: object overhead plus an int per feature and tree."""
    return 220 + 4 * (n_features + trees_per_pass)


def cache_capacity(spark: SparkSession) -> float:
    """Return the training cache budget in bytes across the application's current executors."""
    tracker = spark.sparkContext._jsc.sc().statusTracker()
    storage_bytes = [
        executor.totalOnHeapStorageMemory() for executor in tracker.getExecutorInfos()
    ]
    # The list includes the driver, which only caches rows in local mode.
    return CACHE_SHARE * median_low(storage_bytes) * max(len(storage_bytes) - 1, 1)


def max_concurrent_fits(spark: SparkSession, n_bytes: int, wanted: int) -> int:
    """Return how many fits of ``n_bytes`` each can run concurrently, from 1 up to ``wanted``."""
    return max(min(wanted, int(cache_capacity(spark) / max(n_bytes, 1))), 1)


@contextmanager
def room_to_cache(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Reserve ``n_bytes`` of cache, blocking until it is available or no other fit is running."""
    with _memory_released:
        _memory_released.wait_for(
            lambda: not _reserved_bytes
            or sum(_reserved_bytes) + n_bytes <= cache_capacity(spark)
        )
        _reserved_bytes.append(n_bytes)
    try:
        yield
    finally:
        with _memory_released:
            _reserved_bytes.remove(n_bytes)
            _memory_released.notify_all()
