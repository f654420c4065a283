"""Helpers for inspecting the shuffle exchanges in a physical plan."""

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class ShuffleStats:
    """The schema string of a shuffle exchange and the number of rows it has written so far."""

    schema: str
    rows: int


def get_shuffles(df: DataFrame) -> list[ShuffleStats]:
    """Return stats for each shuffle in the physical plan of ``df``."""
    return _collect_shuffles(df._jdf.queryExecution().executedPlan())


def get_last_batch_shuffles(query: StreamingQuery) -> list[ShuffleStats]:
    """Return stats for each shuffle in the latest micro-batch of ``query``."""
    return _collect_shuffles(query._jsq.streamingQuery().lastExecution().executedPlan())


def _collect_shuffles(node: JavaObject) -> list[ShuffleStats]:
    if node.nodeName() == "AdaptiveSparkPlan":
        return _collect_shuffles(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return _collect_shuffles(node.plan())
    children = [node.children().apply(index) for index in range(node.children().size())]
    shuffles = [shuffle for child in children for shuffle in _collect_shuffles(child)]
    if node.nodeName() == "Exchange":
        records_written = node.metrics().apply("shuffleRecordsWritten").value()
        shuffles.append(ShuffleStats(node.schema().catalogString(), records_written))
    return shuffles
