"""Collect I/O metrics for a block of Spark jobs from the Spark event log."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class IOMetrics:
    """Total input rows and bytes across all tasks, plus the location and read schema of each planned scan.

    `shuffled` is the number of shuffle bytes written. `scanned` maps each scan's accumulator id to its row count.
    """

    rows: int = 0
    bytes: int = 0
    shuffled: int = 0
    scans: set[tuple[str, str]] = field(default_factory=set)
    scanned: Counter[int] = field(default_factory=Counter)
    locations: dict[int, str] = field(default_factory=dict)

    def rows_from(self, path: str) -> int:
        """Return the number of rows read by scans whose location contains `path`."""
        return sum(
            rows
            for accumulator_id, rows in self.scanned.items()
            if path in self.locations[accumulator_id]
        )

    def add_plan(self, node: dict) -> None:
        if "Location" in node["metadata"]:
            self.scans.add(
                (node["metadata"]["Location"], node["metadata"]["ReadSchema"])
            )
            row_metrics = (
                metric
                for metric in node["metrics"]
                if metric["name"] == "number of output rows"
            )
            self.locations |= {
                metric["accumulatorId"]: node["metadata"]["Location"]
                for metric in row_metrics
            }
        for child in node["children"]:
            self.add_plan(child)


@contextmanager
def measured(spark: SparkSession, scratch: Path) -> Iterator[IOMetrics]:
    """Yield I/O metrics for the jobs run in the block. The metrics are only populated when the block exits."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    metrics = IOMetrics()
    log_dir = Path(tempfile.mkdtemp(dir=scratch))
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", *listener_args, conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        yield metrics
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "log").read_bytes().splitlines()):
        if "sparkPlanInfo" in event:
            metrics.add_plan(event["sparkPlanInfo"])
        elif "Task Metrics" in event:
            metrics.rows += event["Task Metrics"]["Input Metrics"]["Records Read"]
            metrics.bytes += event["Task Metrics"]["Input Metrics"]["Bytes Read"]
            metrics.shuffled += event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            updates = (
                update
                for update in event["Task Info"]["Accumulables"]
                if update["ID"] in metrics.locations
            )
            metrics.scanned.update(
                {update["ID"]: int(update["Update"]) for update in updates}
            )
