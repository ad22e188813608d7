"""Helpers for configuring a Spark session and running concurrent jobs on it."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These options affect only performance and output readability, never results.
SESSION_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 2 << 20
# Maps each session to its count of open ``small_batches`` contexts and the original config value.
_active_overrides: dict[SparkSession, tuple[int, str | None]] = {}
_lock = threading.Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended options; ``master`` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("nextread")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    # Streaming keeps a state store per partition, so the default of 200 overloads a single machine.
    if sc.master.startswith("local") and not sc.getConf().contains(partitions_key):
        spark.conf.set(partitions_key, sc.defaultParallelism)
    return spark


def file_per_task_session(spark: SparkSession) -> SparkSession:
    """Return a new session that scans each file in a separate task."""
    session = spark.newSession()
    for name in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{name}", 1 << 30)
    return session


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batch size for wide rows until the last such context in any thread exits."""
    with _lock:
        ref_count, original_value = _active_overrides.get(spark) or (
            0,
            spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None),
        )
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _SMALL_BATCH_BYTES)
        _active_overrides[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _lock:
            ref_count, original_value = _active_overrides.pop(spark)
            if ref_count > 1:
                _active_overrides[spark] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(_BATCH_BYTES_CONFIG_KEY)
            else:
                spark.conf.set(_BATCH_BYTES_CONFIG_KEY, original_value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    This keeps one step's straggler tasks from leaving the cluster idle. Steps inherit the caller's
    job group and scratch scope. Exceptions are raised only after all steps have finished.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [pool.submit(copy_context().run, wrap_target(step)) for step in steps]
    return [future.result() for future in futures]
