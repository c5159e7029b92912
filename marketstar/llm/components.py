"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.text import Tables


def connected_components(links: DataFrame, tables: Tables) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for the nodes of
    ``links`` (columns ``a`` and ``b``).

    Every round takes the smallest component among the neighbours and then that
    component's own, which halves long chains; rounds are written to ``tables``, and end
    when nothing changes.
    """
    both_ways = F.inline(F.array(F.struct(F.col("a").alias("a"), F.col("b").alias("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    edges = tables.written(links.select(both_ways).distinct())
    found = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component"))
    while True:
        found = tables.written(found)
        near = edges.join(found, edges["b"] == found["node"]).groupBy("a").agg(F.min("component").alias("nearest"))
        closer = found.join(near, found["node"] == near["a"]).select("node", "component", F.least("component", "nearest").alias("closer"))
        roots = found.select(F.col("node").alias("root"), F.col("component").alias("beyond"))
        moved = tables.written(closer.join(roots, F.col("closer") == F.col("root")).select("node", "component", F.least("closer", "beyond").alias("next")))
        if moved.where("next < component").isEmpty():
            return found
        found = moved.select("node", F.col("next").alias("component"))
