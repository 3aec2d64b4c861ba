"""Spark session defaults, and the settings that operators use to size their tasks."""

import sys
import threading
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.campusworks.taskRows"
DEFAULT_TASK_ROWS = 100_000

# These only affect performance and resource usage, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Maps (session id, setting name) to a stack: the original value, then each active override.
_active_setting_overrides: dict[tuple[int, str], list[str | None]] = defaultdict(list)
_settings_lock = threading.Lock()


def build_session(
    app_name: str = "campusworks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting within a ``with`` block.

    Blocks in different threads may overlap if they set the same value. The last to exit restores the original.
    """
    with _settings_lock:
        if not (value_stack := _active_setting_overrides[id(spark), name]):
            value_stack.append(spark.conf.get(name, None))
        value_stack.append(value)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            value_stack.pop()
            if value_stack[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value_stack[-1])
            if len(value_stack) == 1:
                del _active_setting_overrides[id(spark), name]


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a task may process before the group is split."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that their Spark jobs share the cluster, and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
