"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links`` (columns ``a, b``).

    ``component`` is the smallest id that can be reached.  In each round every
    node hangs on its smallest neighbour, chains are followed to their roots,
    and links between different roots make the next, at most half as large,
    graph.  Links and labels stay in Spark throughout, and hot nodes meet only
    in partial aggregates and joins that Spark can split.
    """
    graph = staged(links.unionByName(links.selectExpr("b AS a", "a AS b")).where("a != b").distinct(), "links")
    rounds = []
    while not graph.isEmpty():
        up = staged(graph.groupBy("a").agg(F.min("b").alias("b")).selectExpr("a AS id", "least(a, b) AS component"), "parents")
        while True:
            above = up.selectExpr("id AS component", "component AS root")
            next_up = staged(up.join(above, "component").selectExpr("id", "root AS component", "root != component AS moved"), "parents")
            up = next_up.drop("moved")
            if next_up.where("moved").isEmpty():
                break
        rounds.append(up)
        a, b = up.selectExpr("id AS a", "component AS x"), up.selectExpr("id AS b", "component AS y")
        graph = staged(graph.join(a, "a").join(b, "b").where("x != y").selectExpr("x AS a", "y AS b").distinct(), "links")
    if not rounds:
        return graph.selectExpr("a AS id", "b AS component")
    labels = rounds[0]
    for later in rounds[1:]:
        later = later.selectExpr("id AS component", "component AS root")
        labels = labels.join(later, "component", "left").selectExpr("id", "coalesce(root, component) AS component")
    return labels
