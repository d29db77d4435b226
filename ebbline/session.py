"""Spark session setup, input split sizing and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Joins on product code rely on adaptive execution to handle skew from best-selling products.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One job compiles more than the default 100 classes, and later jobs reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tuning and clustering run thousands of short stages, so fixed overhead matters. Each stage
    # allocates a full broadcast block regardless of code size, and each query renders its plan.
    "spark.broadcast.blockSize": "256k",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Invoice lines are about 15 times larger in memory than in Parquet.
SCAN_BYTES = 16 * 2**20
_SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
_split_lock = Lock()
_previous_split_sizes: WeakKeyDictionary[SparkSession, list[str | None]] = (
    WeakKeyDictionary()
)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for these jobs. Callers set cluster size and shuffle partitions."""
    builder = SparkSession.builder.appName("ebbline").config(
        map={**_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _parse_byte_size(size: str) -> int:
    """Parse a size string such as ``4096``, ``16m`` or ``1GB`` into a number of bytes."""
    text = size.strip().lower().removesuffix("b")
    return int(text.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(text[-1]) + 1)


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Cap the input split size at `SCAN_BYTES` for actions run inside the context.

    A task that feeds a wide shuffle buffers all of its rows to sort them, and a default-sized split
    decompresses to gigabytes. The limit is a session setting, so it also affects concurrent jobs.
    Contexts may overlap; the last one to exit restores the original setting.
    """
    with _split_lock:
        limit = min(SCAN_BYTES, _parse_byte_size(spark.conf.get(_SPLIT_SIZE_KEY)))
        previous_sizes = _previous_split_sizes.setdefault(spark, [])
        previous_sizes.append(spark.conf.get(_SPLIT_SIZE_KEY, None))
        spark.conf.set(_SPLIT_SIZE_KEY, str(limit))
    try:
        yield
    finally:
        with _split_lock:
            size = previous_sizes.pop()
            if size is None:
                spark.conf.unset(_SPLIT_SIZE_KEY)
            else:
                spark.conf.set(_SPLIT_SIZE_KEY, size)


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions, ``max_workers`` at a time, and return their results in order.

    Worker threads inherit the caller's scratch scope, job group and tags, so cancelling by group or
    tag also cancels their jobs.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
