"""Collect execution metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Metrics summed over all tasks. ``actions`` counts SQL executions (writes and collects)."""

    actions: int = 0
    bytes_read: int = 0
    rows_read: int = 0
    bytes_shuffled: int = 0
    rows_shuffled: int = 0
    bytes_written: int = 0
    rows_written: int = 0
    peak_memory: int = 0

    def add(self, event: dict) -> None:
        self.actions += event["Event"].endswith("SQLExecutionStart")
        if metrics := event.get("Task Metrics"):
            self.bytes_read += metrics["Input Metrics"]["Bytes Read"]
            self.rows_read += metrics["Input Metrics"]["Records Read"]
            self.bytes_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            self.rows_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            self.bytes_written += metrics["Output Metrics"]["Bytes Written"]
            self.rows_written += metrics["Output Metrics"]["Records Written"]
            self.peak_memory += metrics["Peak Execution Memory"]


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Record Spark events in a ``with`` block. The yielded metrics are populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", sc.applicationAttemptId(), jvm.java.net.URI(log_dir), conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open() as event_log:
            for line in event_log:
                metrics.add(json.loads(line))
