"""Inspect physical plans and detect antipatterns that would not scale on a large cluster."""

import re

from pyspark.sql import DataFrame

PLAN_ANTIPATTERNS = {
    "cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python called row by row": r"BatchEvalPython",
    "window over the whole table": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_operator_rows(df: DataFrame) -> int:
    """Return the largest output row count of any operator in the adaptive plan. `df` must be collected first."""
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    max_rows = 0
    while nodes:
        node = nodes.pop()
        if node.metrics().contains("numOutputRows"):
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
        children = node.children()
        nodes += (
            [node.plan()]
            if node.nodeName().endswith("QueryStage")
            else map(children.apply, range(children.size()))
        )
    return max_rows


def find_antipatterns(plan: str) -> list[str]:
    return [
        name for name, pattern in PLAN_ANTIPATTERNS.items() if re.search(pattern, plan)
    ]
