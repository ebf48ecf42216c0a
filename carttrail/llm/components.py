"""Connected components of a link table, as Spark jobs.

Alternating star contraction: every node hands its larger neighbours, then its
smaller ones, over to its smallest neighbour.  The links shrink to one star per
component in a number of passes that grows with the logarithm of its size; no
pass gathers a node's neighbours in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carttrail.llm.inputs import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has columns ``a`` and ``b`` (long).  Returns ``node`` and ``component``, the smallest
    node reachable; nodes without a link to another node have no row."""
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                  .distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        large = (both.join(lowest, "node").where("other > node")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        lowest = large.groupBy("node").agg(F.min("other").alias("low"))
        small = (large.join(lowest, "node").where("other <> low")
                 .select(F.col("other").alias("node"), F.col("low").alias("other"))
                 .unionByName(lowest.select("node", F.col("low").alias("other"))))
        edges = saved(small.distinct(), "edges")
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).unionByName(roots)
