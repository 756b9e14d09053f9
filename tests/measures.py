"""Capture Spark execution metrics for a block of code using a temporary event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "100000",
}


@dataclass
class ExecutionMetrics:
    """Metrics for all completed tasks, with the physical plans of their queries."""

    tasks: list[dict] = field(default_factory=list)
    plans: str = ""

    def by_task(self, group: str, metric: str) -> list[int]:
        return [task[f"{group} Metrics"][metric] for task in self.tasks]

    @property
    def shuffled_rows(self) -> int:
        return sum(self.by_task("Shuffle Write", "Shuffle Records Written"))

    @property
    def shuffled_bytes(self) -> int:
        return sum(self.by_task("Shuffle Write", "Shuffle Bytes Written"))

    @property
    def rows_read(self) -> int:
        return sum(self.by_task("Input", "Records Read"))

    @property
    def rows_written(self) -> int:
        return sum(self.by_task("Output", "Records Written"))

    @property
    def most_rows_fetched(self) -> int:
        return max(self.by_task("Shuffle Read", "Total Records Read"))


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Capture execution metrics for a ``with`` block. The yielded object is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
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
        events = list(map(json.loads, Path(log_dir, "work").read_bytes().splitlines()))
    metrics.tasks = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    start_events = (
        event for event in events if event["Event"].endswith("SQLExecutionStart")
    )
    metrics.plans = "\n".join(
        event["physicalPlanDescription"] for event in start_events
    )
