"""Read a test's query plans and task metrics from the Spark event log."""

import json
from collections import defaultdict
from pathlib import Path


class EventLog:
    """Reader for Spark events logged after this instance was created."""

    @staticmethod
    def settings(log_dir):
        return {
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(log_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        }

    def __init__(self, spark):
        self._context = spark.sparkContext
        log_dir = Path(spark.conf.get("spark.eventLog.dir"))
        (self._path,) = log_dir.glob(f"{self._context.applicationId}*")
        self._catch_up()
        self._start = self._path.stat().st_size

    def plans(self):
        """Return every executed physical plan as text, including those for intermediate tables."""
        return [
            event["physicalPlanDescription"]
            for event in self._events("SQLExecutionStart")
        ]

    def shuffled_rows(self):
        """Return the number of shuffle records read by each task, grouped by stage."""
        counts_by_stage = defaultdict(list)
        for event in self._events("TaskEnd"):
            read_metrics = event.get("Task Metrics", {}).get("Shuffle Read Metrics", {})
            counts_by_stage[event["Stage ID"]].append(
                read_metrics.get("Total Records Read", 0)
            )
        return list(counts_by_stage.values())

    def shuffled_bytes(self):
        """Return the total shuffle bytes written across all tasks."""
        return sum(
            metrics["Shuffle Bytes Written"] for metrics in self._shuffle_writes()
        )

    def most_rows_sent(self):
        """Return the maximum number of shuffle records written by a single task."""
        return max(
            metrics["Shuffle Records Written"] for metrics in self._shuffle_writes()
        )

    def fetch_failures(self):
        """Return the number of tasks that ended with a shuffle fetch failure."""
        reasons = [
            event["Task End Reason"]["Reason"] for event in self._events("TaskEnd")
        ]
        return reasons.count("FetchFailed")

    def _shuffle_writes(self):
        task_metrics = [event.get("Task Metrics") for event in self._events("TaskEnd")]
        return [metrics["Shuffle Write Metrics"] for metrics in task_metrics if metrics]

    def _events(self, event_type):
        self._catch_up()
        marker = f'SparkListener{event_type}"'.encode()
        with self._path.open("rb") as log:
            log.seek(self._start)
            return [
                json.loads(line)
                for line in log
                if marker in line[:99] and line[-1:] == b"\n"
            ]

    def _catch_up(self):
        self._context._jsc.sc().listenerBus().waitUntilEmpty()
