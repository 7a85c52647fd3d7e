"""Capture task metrics and query plans from Spark's event log for a block of code."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from meterlake.runtime import load_java_class

_NARROW_OPERATORS = (
    "WholeStageCodegen",
    "InputAdapter",
    "ColumnarToRow",
    "Project",
    "Filter",
)
_NARROW_OPERATORS += ("CollectMetrics", "Union")


def _iter_plan_nodes(node: dict) -> Iterator[dict]:
    yield node
    for child in node["children"]:
        yield from _iter_plan_nodes(child)


def _outputs_scanned_trips(node: dict) -> bool:
    """Return whether a plan node outputs scanned trip rows with no aggregation or shuffle."""
    if node["nodeName"].startswith(_NARROW_OPERATORS):
        return any(map(_outputs_scanned_trips, node["children"]))
    return "source_key" in node["metadata"].get("ReadSchema", "")


class EventLog(list):
    def tasks(self) -> list[dict]:
        return [event["Task Metrics"] for event in self if "Task Metrics" in event]

    def scans_of(self, min_rows: int) -> int:
        """Count the stages that read at least ``min_rows`` rows from files."""
        rows_by_stage = Counter()
        for event in self:
            if "Task Metrics" in event:
                rows_by_stage[event["Stage ID"]] += event["Task Metrics"][
                    "Input Metrics"
                ]["Records Read"]
        return sum(count >= min_rows for count in rows_by_stage.values())

    def steps(self) -> list[dict]:
        """Return the nodes of all query plans, including adaptive (AQE) plan updates."""
        plans = (event["sparkPlanInfo"] for event in self if "sparkPlanInfo" in event)
        return [node for plan in plans for node in _iter_plan_nodes(plan)]

    def most_groups_by(self, column: str) -> int:
        """Return the largest output row count of any aggregation that references the column."""
        accumulator_ids = {
            metric["accumulatorId"]
            for node in self.steps()
            if node["nodeName"].endswith("Aggregate") and column in node["simpleString"]
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        }
        stages = (
            event["Stage Info"]["Accumulables"]
            for event in self
            if "Stage Info" in event
        )
        return max(
            int(acc["Value"])
            for stage in stages
            for acc in stage
            if acc["ID"] in accumulator_ids
        )

    def sorts_of_trips(self) -> list[str]:
        plans = (event["sparkPlanInfo"] for event in self if "sparkPlanInfo" in event)
        sorts = (
            node
            for plan in plans
            for node in _iter_plan_nodes(plan)
            if node["nodeName"] == "Sort"
        )
        return [
            sort["simpleString"]
            for sort in sorts
            if _outputs_scanned_trips(*sort["children"])
        ]

    def memory_of_writers(self, min_rows: int) -> set[int]:
        """Return the peak on-heap execution bytes of tasks that wrote ``min_rows`` rows or more."""
        write_tasks = (
            t
            for t in self.tasks()
            if t["Output Metrics"]["Records Written"] >= min_rows
        )
        return {task["Peak On Heap Execution Memory"] for task in write_tasks}


@contextmanager
def event_log(spark, folder: Path) -> Iterator[EventLog]:
    """Record Spark events during the block. The yielded log is populated on exit."""
    folder.mkdir()
    context = spark.sparkContext._jsc.sc()
    events = EventLog()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = load_java_class(
        spark, "org.apache.spark.scheduler.EventLoggingListener"
    )(
        "events",
        load_java_class(spark, "scala.Option").empty(),
        load_java_class(spark, "java.net.URI")(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events.extend(map(json.loads, (folder / "events").read_text().splitlines()))
