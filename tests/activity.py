"""Collect query plans and task metrics from the event log for all Spark jobs in a code block."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class SparkActivity:
    plans: list[str] = field(default_factory=list)
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0

    def moved_columns(self) -> set[str]:
        """Return the names of the columns that any plan sorts or shuffles."""
        inputs = re.findall(
            r"\) (?:Exchange|Sort)\b.*\nInput (.*)", "\n".join(self.plans)
        )
        return set(re.findall(r"(\w+)#", " ".join(inputs)))


@contextmanager
def watching(spark: SparkSession, log_dir: Path) -> Iterator[SparkActivity]:
    """Record Spark activity within the block. The yielded object is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    activity = SparkActivity()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "watched",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        sc.getConf().set("spark.eventLog.compress", "false"),
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield activity
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for log_file in log_dir.rglob("events_*"):
        for event in map(json.loads, log_file.read_text().strip().split("\n")):
            if event["Event"].endswith("SQLExecutionStart"):
                activity.plans.append(event["physicalPlanDescription"])
            if metrics := event.get("Task Metrics"):
                activity.rows_read += metrics["Input Metrics"]["Records Read"]
                shuffle_metrics = metrics["Shuffle Write Metrics"]
                activity.rows_shuffled += shuffle_metrics["Shuffle Records Written"]
                activity.bytes_shuffled += shuffle_metrics["Shuffle Bytes Written"]
