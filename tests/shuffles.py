"""Helpers for inspecting shuffles in physical plans and recording DataFrame writes."""

from typing import NamedTuple


class Shuffle(NamedTuple):
    tasks: int
    columns: set[str]


def get_planned_shuffles(df) -> list[Shuffle]:
    """Return the shuffles in the physical plan of `df`, from last to first."""
    shuffles = []
    queue = [df._jdf.queryExecution().executedPlan()]
    while queue:
        node = queue.pop(0)
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            n_partitions = node.outputPartitioning().numPartitions()
            shuffles.append(Shuffle(n_partitions, set(node.schema().fieldNames())))
        children = node.children()
        queue += [children.apply(i) for i in range(children.size())]
    return shuffles


def record_writes(monkeypatch, spark) -> list:
    """Patch `DataFrame.write` and return a list that collects each DataFrame written afterwards."""
    written_dfs, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def record_write(df):
        written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(record_write))
    return written_dfs
