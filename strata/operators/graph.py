"""Breadth-first search over an edge table, one distributed join per hop.

The edges are stored once, bucketed by source, so no hop shuffles them, and the search state ``(node, source,
distance)`` is kept as one table per hop, all as Parquet in a fresh folder
below the session's shared checkpoint folder. Each hop joins the newest level
to the edges, removes nodes already reached with an anti join against all
levels, and keeps for each new node the smallest parent id. Reading each level
back from storage cuts lineage to one hop without computing the level twice
(as an eager ``checkpoint()`` would), and a lost executor only recomputes the
current hop. The driver only sees one row
per hop (the level's size and whether it holds the target).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import bounded_broadcast
from strata.session import scratch_path

START_SOURCE = "-"
EDGES_PER_PART = 100_000


class StoredEdges:
    """Edges ``(src, dst)`` stored once for many joins on their source.

    The table is bucketed by source and part, so a join shuffles the nodes only. A source
    with more than ``edges_per_part`` edges is dealt over several parts, which keeps a hub
    out of any single task. Distinct edges are expected; ``path`` is a new folder that all
    executors reach."""

    def __init__(self, edges: DataFrame, path: str, edges_per_part: int = EDGES_PER_PART):
        spark = edges.sparkSession
        edges.select(F.col("src").cast("string"), F.col("dst").cast("string")).write.parquet(f"{path}/edges")
        self.edges = spark.read.parquet(f"{path}/edges")
        parts = F.ceil(F.count("*") / edges_per_part).cast("int").alias("parts")
        hubs = bounded_broadcast(self.edges.groupBy("src").agg(parts).where("parts > 1"))
        self._hubs = None if hubs.isEmpty() else hubs
        part = F.pmod(F.hash("dst"), F.col("parts")).alias("part")
        placed = self._with_parts(self.edges).select("src", part, "dst")
        buckets, name = int(spark.conf.get("spark.sql.shuffle.partitions")), f"edges_{uuid.uuid4().hex}"
        (placed.repartition(buckets, "src", "part").write.bucketBy(buckets, "src", "part")
         .option("path", f"{path}/by-source").saveAsTable(name))
        self._by_source = spark.table(name)
        spark.sql(f"DROP TABLE {name}")  # only the name goes: the files lie at a path of their own

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        """Add ``parts``, the number of parts that hold the edges of each ``src``."""
        if self._hubs is None:
            return rows.withColumn("parts", F.lit(1))
        return rows.join(self._hubs, "src", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))

    def leaving(self, nodes: DataFrame) -> DataFrame:
        """The edges that leave ``nodes`` (distinct ``src`` and any other columns)."""
        parts = F.sequence(F.lit(0), F.col("parts") - 1)
        return (self._with_parts(nodes)
                .select(*nodes.columns, F.explode(parts).alias("part"))
                .join(self._by_source, ["src", "part"]).drop("part"))


def bfs_distances(edges: DataFrame, start: str, target: str | None = None,
                  max_hops: int = 6, snapshot_dir: str | None = None) -> DataFrame:
    """Nodes reachable from ``start`` with their hop distance and parent.

    ``edges`` has string columns ``src`` and ``dst`` (distinct pairs).
    The search stops at an empty frontier, when ``target`` is reached, or
    after ``max_hops`` hops. With ``snapshot_dir`` every node known after hop
    ``i`` is written as CSV to ``snapshot_dir/iter-<i>``."""
    spark: SparkSession = edges.sparkSession
    work = scratch_path(spark, "bfs")
    levels = [spark.range(1).select(F.lit(start).alias("node"),
                                    F.lit(START_SOURCE).alias("source"),
                                    F.lit(0).cast("long").alias("distance"))]
    if target == start:
        return levels[0]
    stored = StoredEdges(edges, work)
    for hop in range(1, max_hops + 1):
        visited = reduce(DataFrame.unionByName, levels).select("node")
        (stored.leaving(levels[-1].select(F.col("node").alias("src")))
         .select(F.col("dst").alias("node"), F.col("src").alias("source"))
         .join(visited, "node", "left_anti")
         .groupBy("node").agg(F.min("source").alias("source"))
         .withColumn("distance", F.lit(hop).cast("long"))
         .write.parquet(f"{work}/level-{hop}"))
        step = spark.read.parquet(f"{work}/level-{hop}")
        found = F.lit(False) if target is None else (F.col("node") == target)
        new_nodes, hit = step.agg(F.count("*"), F.max(found)).first()
        if new_nodes == 0:
            break
        levels.append(step)
        if snapshot_dir:
            (reduce(DataFrame.unionByName, levels)
             .write.mode("overwrite").csv(f"{snapshot_dir.rstrip('/')}/iter-{hop}"))
        if hit:
            break
    return reduce(DataFrame.unionByName, levels)


def path_to(reached: DataFrame, start: str, target: str) -> DataFrame:
    """``(step, node)`` rows of the path from ``start`` to ``target`` recorded
    in a search result, start first; no rows when ``target`` was not reached.

    The path is walked back from the target with one filtered read of a level per
    hop, so the work grows with the number of hops."""
    path, node = [], target
    found = reached.where(F.col("node") == target).select("source", "distance").first()
    step = found["distance"] if found else -1
    while step > 0:
        path.append((step, node))
        at_step = (F.col("node") == node) & (F.col("distance") == step)
        node, step = reached.where(at_step).first()["source"], step - 1
    if step == 0:
        path.append((0, start))
    return reached.sparkSession.createDataFrame(path[::-1], "step int, node string")
