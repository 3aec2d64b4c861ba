"""Test spies that capture a job's function calls, input row counts and task result sizes."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


def spy_on(monkeypatch, module, name: str) -> list[tuple]:
    """Patch a function in ``module`` and return a list that records the positional arguments of each call."""
    calls, original = [], getattr(module, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return calls


@contextmanager
def rows_scanned(spark: SparkSession, folder: Path) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with each task's input row count from the Spark event log."""
    row_counts = []
    with _capture_task_end_events(spark, folder) as task_events:
        yield row_counts
    row_counts += [
        event["Task Metrics"]["Input Metrics"]["Records Read"] for event in task_events
    ]


@contextmanager
def bytes_fetched(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the task result bytes sent to the driver, per stage."""
    bytes_by_stage = Counter()
    with _capture_task_end_events(spark, folder) as task_events:
        yield bytes_by_stage
    for event in task_events:
        bytes_by_stage[event["Stage ID"]] += event["Task Metrics"]["Result Size"]


@contextmanager
def _capture_task_end_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    folder.mkdir()
    sc = spark._jsc.sc()
    jvm = spark._jvm
    task_events = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield task_events
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    task_events += [event for event in events if "Task Metrics" in event]
