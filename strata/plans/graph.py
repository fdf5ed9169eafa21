"""Directed-graph jobs over adjacency lines ``node: n1 n2 ...``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import WHITESPACE_CLASS
from strata.operators.graph import StoredEdges
from strata.operators.graph import bfs_distances as _bfs
from strata.operators.graph import path_to
from strata.session import scratch_path
from strata.tables import load_table

DEFAULT_START = "1"
DEFAULT_TARGET = "7"
_WS_RUN = f"[{WHITESPACE_CLASS}]+"
_TRIM = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"


def _trim(col):
    return F.regexp_replace(col, _TRIM, "")


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Distinct edges ``(src, dst)``. A line is ``node: targets``; lines
    without a colon are ignored, every line of a node counts and repeated
    targets count once."""
    if "line" not in lines.columns:
        lines = lines.withColumnRenamed("value", "line")
    line = F.col("line")
    colon = F.instr(line, ":")
    node = _trim(F.substring_index(line, ":", 1))
    targets = F.split(_trim(F.expr("substr(line, instr(line, ':') + 1)")), _WS_RUN)
    return (lines.where(colon > 0)
            .select(node.alias("src"), F.explode(targets).alias("dst"))
            .where(F.col("dst") != "")
            .distinct())


_SQL_WS = (r"\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
           r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")

# Distinct edges of the adjacency lines.
EDGES_SQL = f"""
WITH a AS (
  SELECT regexp_replace(split_part(line, ':', 1), '^[{_SQL_WS}]+|[{_SQL_WS}]+$', '', 'g') AS src,
         regexp_replace(substr(line, strpos(line, ':') + 1), '^[{_SQL_WS}]+|[{_SQL_WS}]+$', '', 'g')
           AS rest
  FROM adjacency WHERE strpos(line, ':') > 0),
edges AS (
  SELECT DISTINCT src, dst FROM (
    SELECT src, unnest(regexp_split_to_array(rest, '[{_SQL_WS}]+')) AS dst FROM a)
  WHERE dst <> '')
"""

PARSE_ADJACENCY_SQL = EDGES_SQL + "SELECT src, dst FROM edges"


def run_parse_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_adjacency(load_table(spark, data_dir, "adjacency"))


def bfs_levels_sql(start: str, max_hops: int) -> str:
    """Reference SQL of the search: one CTE per hop, unrolled."""
    parts = [EDGES_SQL, f", d0 AS (SELECT '{start}' AS node, '-' AS source, 0 AS distance)"]
    for h in range(1, max_hops + 1):
        seen = " UNION ALL ".join(f"SELECT node FROM d{i}" for i in range(h))
        parts.append(
            f", d{h} AS (SELECT e.dst AS node, MIN(e.src) AS source, {h} AS distance "
            f"FROM edges e JOIN d{h - 1} p ON e.src = p.node "
            f"WHERE e.dst NOT IN ({seen}) GROUP BY e.dst)")
    parts.append(", reached AS (" + " UNION ALL ".join(
        f"SELECT * FROM d{i}" for i in range(max_hops + 1)) + ")\n")
    return "\n".join(parts)


def bfs_distances(edges: DataFrame, start: str = DEFAULT_START, target: str | None = None,
                  max_hops: int = 6, snapshot_dir: str | None = None) -> DataFrame:
    """``(node, source, distance)`` of nodes reached from ``start``."""
    return _bfs(edges, start, target, max_hops, snapshot_dir)


BFS_DISTANCES_SQL = bfs_levels_sql(DEFAULT_START, 6) + \
    "SELECT node, source, CAST(distance AS BIGINT) AS distance FROM reached"


def run_bfs_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return bfs_distances(parse_adjacency(load_table(spark, data_dir, "adjacency")))


def shortest_path(edges: DataFrame, start: str = DEFAULT_START, target: str = DEFAULT_TARGET,
                  max_hops: int = 6) -> DataFrame:
    """``(step, node)`` of a shortest path from ``start`` to ``target`` within
    ``max_hops`` hops, following the smallest parent at each step; no rows
    when the target is not reached."""
    reached = _bfs(edges, start, target, max_hops)
    return path_to(reached, start, target)


def run_shortest_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortest_path(parse_adjacency(load_table(spark, data_dir, "adjacency")))


def reachable_within_hops(edges: DataFrame, start: str = DEFAULT_START,
                          max_hops: int = 6) -> DataFrame:
    """``(distance, nodes)``: how many nodes lie at each hop distance."""
    reached = _bfs(edges, start, None, max_hops)
    return (reached.groupBy(F.col("distance").cast("int").alias("distance"))
            .agg(F.count("*").alias("nodes")))


SHORTEST_PATH_SQL = bfs_levels_sql(DEFAULT_START, 6).replace("WITH ", "WITH RECURSIVE ", 1) + f"""
, path AS (
  SELECT distance AS step, node, source FROM reached WHERE node = '{DEFAULT_TARGET}'
  UNION ALL
  SELECT p.step - 1, r.node, r.source FROM path p JOIN reached r ON r.node = p.source
  WHERE p.step > 0)
SELECT CAST(step AS INTEGER) AS step, node FROM path ORDER BY step
"""


REACHABLE_WITHIN_HOPS_SQL = bfs_levels_sql(DEFAULT_START, 6) + \
    "SELECT CAST(distance AS INTEGER) AS distance, COUNT(*) AS nodes FROM reached GROUP BY distance"


def run_reachable_within_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    return reachable_within_hops(parse_adjacency(load_table(spark, data_dir, "adjacency")))


def node_in_degree(edges: DataFrame) -> DataFrame:
    """``(node, in_degree)``: distinct nodes linking to each node."""
    return edges.groupBy(F.col("dst").alias("node")).agg(
        F.count_distinct("src").alias("in_degree"))


NODE_IN_DEGREE_SQL = EDGES_SQL + \
    "SELECT dst AS node, COUNT(DISTINCT src) AS in_degree FROM edges GROUP BY dst"


def run_node_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return node_in_degree(parse_adjacency(load_table(spark, data_dir, "adjacency")))


def page_rank(lines: DataFrame, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """``(node, rank)`` after ``rounds`` rounds; the ranks sum to 1.

    A node passes its rank on in equal parts along its edges, one without edges to
    all nodes. The edges are stored by source once, so a round shuffles ranks only, and is stored in the shared checkpoint folder, so a lost
    executor repeats one round only."""
    spark, work = lines.sparkSession, scratch_path(lines.sparkSession, "page-rank")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    if "line" not in lines.columns:
        lines = lines.withColumnRenamed("value", "line")
    stored_edges = StoredEdges(parse_adjacency(lines), work)
    edges = stored_edges.edges
    listed = lines.where(F.instr("line", ":") > 0).select(
        _trim(F.substring_index("line", ":", 1)).alias("node"))
    nodes = listed.unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    leaving = edges.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("leaving"))
    nodes = stored(nodes.join(leaving, "node", "left"), "nodes")
    n = max(nodes.count(), 1)
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    for step in range(rounds):
        stuck = F.coalesce(ranks.where("leaving is null").agg(F.sum("rank")).scalar(), F.lit(0.0))
        shares = ranks.where("leaving is not null").select(F.col("node").alias("src"),
                                                           (F.col("rank") / F.col("leaving")).alias("share"))
        received = (stored_edges.leaving(shares).groupBy(F.col("dst").alias("node"))
                    .agg(F.sum("share").alias("received")))
        rank = (1 - damping) / n + damping * (F.coalesce("received", F.lit(0.0)) + stuck / n)
        ranks = stored(ranks.join(received, "node", "left").select("node", "leaving", rank.alias("rank")),
                       f"round-{step + 1}")
    return ranks.select("node", "rank")


def run_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_rank(load_table(spark, data_dir, "adjacency"))
