"""Graphs: links through shared values, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.counting import numbered
from fleetscope.operators.storage import stored

#: Nodes that are tied to one node for a shared value.
FAN_OUT = 32


def ties_by_shared(members: DataFrame, value: str, node: str) -> DataFrame:
    """Edges ``(a, b)`` that connect all nodes with the same ``value``, one fewer than there are such nodes.

    The nodes of a value form a tree: each is tied to one before it, and none to more than
    ``FAN_OUT`` after it. So neither pairs nor a crowded centre arise, however many share a value.
    """
    ranked = stored(numbered(members.select(value, node).where(F.col(value).isNotNull()).distinct(), [value], [node]))
    above = F.floor((F.col("n") - 2) / FAN_OUT) + 1
    below = ranked.where("n > 1").select(value, above.alias("n"), F.col(node).alias("b"))
    return below.join(ranked.select(value, "n", F.col(node).alias("a")), [value, "n"]).select("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of each node in ``edges (a, b)``; a component is named by its least node.

    Every round sends each node the least name among its neighbours' and then the name of
    that name, so long chains halve. Rounds are written out, and stop when no name changes.
    """
    edges = stored(edges.where("a != b").select("a", "b").distinct())
    both = edges.union(edges.select("b", "a"))
    names = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("name")).withColumnRenamed("a", "node"))
    while True:
        sent = both.join(names, F.col("b") == F.col("node")).groupBy("a").agg(F.min("name").alias("heard"))
        heard = names.join(sent, F.col("node") == F.col("a")).select("node", "name", F.least("name", "heard").alias("next"))
        further = names.select(F.col("node").alias("via"), F.col("name").alias("beyond"))
        jumped = stored(
            heard.join(further, F.col("next") == F.col("via")).select("node", F.col("name").alias("old"), F.least("next", "beyond").alias("name"))
        )
        names = jumped.select("node", "name")
        if jumped.where("old != name").isEmpty():
            return names.withColumnRenamed("name", "component")
