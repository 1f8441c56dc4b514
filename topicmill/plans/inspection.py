"""Query plan inspection, to check whether a DataFrame would scale to large inputs."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

# Plan nodes that do not scale, mapped to the reason why.
RISKY_PLAN_NODES = {
    "CartesianProduct": "pairs every row with every other",
    "BroadcastNestedLoopJoin": "pairs every row with every other",
    "BatchEvalPython": "calls Python once per row",
}


def get_plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """Return the `explain` output. After an action on `df`, this includes the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def find_plan_risks(df: DataFrame) -> list[str]:
    """Return one message for each node type in the plan that would not scale to large inputs."""
    plan = get_plan_text(df)
    return [
        f"{node} {reason}" for node, reason in RISKY_PLAN_NODES.items() if node in plan
    ]


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffles in the plan of a DataFrame that has not been executed yet."""
    return len(re.findall(r"^\(\d+\) Exchange$", get_plan_text(df), re.MULTILINE))


def get_pushed_filters(df: DataFrame) -> list[str]:
    """Return the filters pushed down to each file scan."""
    return re.findall(r"^PushedFilters: \[(.*)\]$", get_plan_text(df), re.MULTILINE)
