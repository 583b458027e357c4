"""These tests bound a job's input and shuffle volume when no table is small enough for an automatic broadcast join."""

import json
from collections import Counter

import pytest

from reelmart.runtime.sizing import DEFAULT_ROWS_PER_TASK
from tests.helpers import simulate_large_tables, collect_rows


@pytest.fixture
def shuffled(spark, tmp_path):
    """Provide a runner that returns a job's output rows and its task metrics, summed from the Spark event log.

    `records` and `bytes` are shuffle write totals; `read` is the number of input records.
    """

    def run(job):
        context = spark._jsc.sc()
        jvm = spark._jvm
        log_folder = tmp_path / "events"
        log_folder.mkdir()
        conf = (
            context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_folder.as_uri()),
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            with simulate_large_tables(spark, DEFAULT_ROWS_PER_TASK):
                rows = collect_rows(job())
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        metrics = Counter()
        for line in (log_folder / "job").read_text().splitlines():
            if line.startswith('{"Event":"SparkListenerTaskEnd"') and (
                task_metrics := json.loads(line).get("Task Metrics")
            ):
                shuffle_write = task_metrics["Shuffle Write Metrics"]
                metrics.update(
                    records=shuffle_write["Shuffle Records Written"],
                    bytes=shuffle_write["Shuffle Bytes Written"],
                )
                metrics.update(read=task_metrics["Input Metrics"]["Records Read"])
        assert metrics["records"]
        return rows, metrics

    return run
