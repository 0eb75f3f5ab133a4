"""Helpers for inspecting a query's final physical plan."""

import re

LARGE_SHUFFLE_ROWS = 15_000


def iter_executed_plan_nodes(df):
    """Execute a query and yield every node of its final physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    stack = [execution.executedPlan()]
    while stack:
        node = stack.pop()
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]


def count_shuffled_rows(df):
    """Execute a query and return the total number of shuffle records written."""
    stages = (
        node
        for node in iter_executed_plan_nodes(df)
        if node.nodeName() == "ShuffleQueryStage"
    )
    return sum(
        stage.shuffle().metrics().apply("shuffleRecordsWritten").value()
        for stage in stages
    )


def assert_scalable_plan(df):
    """Assert the plan has no Cartesian or nested-loop joins, slow Python UDFs or skewed shuffles.

    A large shuffle is skewed if any partition holds at least a quarter of its bytes.
    """
    for node in iter_executed_plan_nodes(df):
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython|Pandas", node.nodeName()
        )
        if node.nodeName() == "ShuffleQueryStage":
            row_count = node.shuffle().metrics().apply("shuffleRecordsWritten").value()
            if row_count > LARGE_SHUFFLE_ROWS:
                partition_sizes = list(node.mapStats().get().bytesByPartitionId())
                assert (
                    max(partition_sizes) < sum(partition_sizes) / 4
                ), node.shuffle().simpleString(10)
