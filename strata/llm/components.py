"""Connected components of a large graph.

Edges are rewritten in two alternating steps until nothing changes: every node
sends its larger neighbours to the smallest node it knows, then its smaller
neighbours. Both steps keep the components and shrink them to stars around
their smallest node in a number of rounds that grows with the logarithm of the
graph's size. Edges of a round are stored in the shared checkpoint folder, so a
lost executor repeats one step only, and the driver sees two numbers a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import scratch_path


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has an edge to another one;
    ``component`` is the smallest node reachable. Edges with a null end, loops
    and repeated edges are ignored."""
    spark, work = edges.sparkSession, scratch_path(edges.sparkSession, "components")

    def stored(frame: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        frame.write.parquet(f"{work}/{name}")
        kept = spark.read.parquet(f"{work}/{name}")
        mark = kept.agg(F.count("*"), F.bit_xor(F.xxhash64("big", "small"))).first()
        return kept, tuple(mark)

    ends = (F.greatest(a, b).alias("big"), F.least(a, b).alias("small"))
    links, mark = stored(edges.where(F.col(a) != F.col(b)).select(*ends).distinct(), "edges")
    step = 0
    while mark[0]:
        step += 1
        both = links.unionByName(links.select(F.col("small").alias("big"), F.col("big").alias("small")))
        low = both.groupBy("big").agg(F.min("small").alias("low"))
        larger = (both.where("small > big").join(low, "big")
                  .select(F.col("small").alias("big"), F.least("low", "big").alias("small"))
                  .distinct())
        low = larger.groupBy("big").agg(F.min("small").alias("low"))
        smaller = (larger.join(low, "big").where("small != low")
                   .select(F.col("small").alias("big"), F.col("low").alias("small"))
                   .unionByName(low.select("big", F.col("low").alias("small"))).distinct())
        links, new = stored(smaller, f"round-{step}")
        if new == mark:
            break
        mark = new
    nodes = links.select(F.col("big").alias("node"), F.col("small").alias("component"))
    roots = links.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct()
    return nodes.unionByName(roots)
