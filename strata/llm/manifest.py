"""A Merkle tree over a data set: one digest vouches for every row.

Rows are leaves, in order, below a tree of their own for every source; the roots of
these trees are the leaves of one more. A node is the SHA-256 of the hex digests of
up to three children. While a parent is hashed, it keeps a copy of the hash state
before each child. To fold a changed leaf up to the root, the state before its slot
resumes with the new digest and the siblings to its right; whatever lies to the left
is never hashed again.

Trees are built in blocks some levels high, one task call each, so a source of any
size spreads over the cluster, and a few passes reach the root. On the way down each
block is told the siblings above it once.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import scratch_path

FAN_OUT = 3
BLOCK_LEVELS = 7

NODE = "tree long, pos long, n long, digest string"
PATH = "tree long, pos long, digest string, subroot string, left array<string>, right array<string>"
FOLD = "id long, leaf string, subroot string, proof_sha256 string, folded_root string"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or
    ``-`` for null, so no two different rows are written alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _in_order(rows: DataFrame, by: list[str], store: str) -> DataFrame:
    """``rows`` with their place ``at`` (from 0) in the order of ``by``. They are sorted in
    ranges; the sizes of the ranges, one number for each partition, give the places."""
    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(ranges, *by).sortWithinPartitions(*by)
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(store))
    stored = spark.read.parquet(store).withColumn("range", F.shiftright("at", 33))
    sizes = stored.groupBy("range").count()
    before = sizes.select("range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("before"))
    return (stored.join(F.broadcast(before), "range")
            .withColumn("at", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("range", "before"))


def _grow(nodes: pd.DataFrame, high: int) -> tuple[list[list[str]], list[list]]:
    """Digests level by level, and for each level the hash states before every child.
    A block of a larger tree is ``high`` levels high; a whole tree ends at its root."""
    levels, states = [nodes["digest"].tolist()], []
    part = nodes["n"].iat[0] > FAN_OUT ** high
    while len(levels) <= high if part else len(levels[-1]) > 1:
        parents, before = [], []
        for first in range(0, len(levels[-1]), FAN_OUT):
            state = sha256()
            for child in levels[-1][first:first + FAN_OUT]:
                before.append(state.copy())
                state.update(child.encode())
            parents.append(state.hexdigest())
        levels.append(parents)
        states.append(before)
    return levels, states


def _siblings(level: list[str], i: int) -> tuple[str, str]:
    first = i - i % FAN_OUT
    return "".join(level[first:i]), "".join(level[i + 1:first + FAN_OUT])


def _top(nodes: pd.DataFrame, high: int) -> pd.DataFrame:
    nodes = nodes.sort_values("pos")
    levels, _ = _grow(nodes, high)
    tree, pos, n = nodes[["tree", "pos", "n"]].iloc[0]
    width = FAN_OUT ** high
    return pd.DataFrame({"tree": [tree], "pos": [pos // width], "n": [-(-n // width)], "digest": levels[-1]})


def _paths(nodes: pd.DataFrame, above: pd.DataFrame, high: int) -> pd.DataFrame:
    """Siblings of every node on its way to the root, level by level."""
    nodes, above = nodes.sort_values("pos"), above.iloc[0]
    levels, _ = _grow(nodes, high)
    rows = []
    for i, (tree, pos, digest) in enumerate(zip(nodes["tree"], nodes["pos"], nodes["digest"])):
        own = [_siblings(level, i // FAN_OUT ** k) for k, level in enumerate(levels[:-1])]
        rows.append((tree, pos, digest, above["subroot"], [a for a, _ in own] + list(above["left"]),
                     [b for _, b in own] + list(above["right"])))
    return pd.DataFrame(rows, columns=["tree", "pos", "digest", "subroot", "left", "right"])


def _fold(nodes: pd.DataFrame, above: pd.DataFrame, high: int) -> pd.DataFrame:
    """Root that each leaf leads to as it was found, and the digest of its proof."""
    nodes, above = nodes.sort_values("pos"), above.iloc[0]
    levels, states = _grow(nodes, high)
    inside = [[(state, *_siblings(level, i)) for i, state in enumerate(before)]
              for level, before in zip(levels, states)]
    outside = [(sha256(left.encode()), left, right) for left, right in zip(above["left"], above["right"])]
    rows = []
    for i, (key, leaf, digest) in enumerate(zip(nodes["id"], nodes["digest"], nodes["found"])):
        proof = []
        for state, left, right in [*(level[i // FAN_OUT ** k] for k, level in enumerate(inside)), *outside]:
            proof += left, right
            resumed = state.copy()
            resumed.update((digest + right).encode())
            digest = resumed.hexdigest()
        rows.append((key, leaf, above["subroot"], sha256("".join(proof).encode()).hexdigest(), digest))
    return pd.DataFrame(rows, columns=["id", "leaf", "subroot", "proof_sha256", "folded_root"]).astype(
        {"id": "Int64"})


def verify_rows(rows: DataFrame, recorded: Column, found: Column, id_col: str = "doc_id",
                source: str = "source", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the tree over the digests ``recorded`` and test the digests ``found`` against it.

    Both are columns of ``rows``, made by ``row_digest``: a row as it was recorded and as
    it is now. Returns for every row ``id``, its ``leaf``, the ``subroot`` of its source, the
    ``root``, ``proof_sha256`` (digest of all siblings from the leaf to the root, left to
    right), ``folded_root`` (the root that the found digest leads to) and ``verified``.

    Leaves of a source are in the order of their integer ids, null first. Rows that share
    an id are all leaves, in the order of their digests. A null source comes first and is
    a source like any other. An empty table has an empty result. Other columns are not read."""
    spark = rows.sparkSession
    work = scratch_path(spark, "manifest")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    digests = stored(rows.select(F.col(source).alias("source"), F.col(id_col).cast("long").alias("id"),
                                 recorded.alias("digest"), found.alias("found")), "digests")
    leaves = _in_order(digests, ["source", "id", "digest", "found"], f"{work}/leaves")
    sources = leaves.groupBy("source").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    sources = _in_order(sources, ["first"], f"{work}/sources")
    leaves = (leaves.alias("l").join(sources.alias("s"), F.expr("l.source <=> s.source"))
              .selectExpr("s.at AS tree", "l.at - s.first AS pos", "s.n AS n", "digest", "found", "id"))

    def block(nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("block", F.expr(f"pos div {FAN_OUT ** block_levels}"))

    def climb(nodes: DataFrame, name: str) -> list[DataFrame]:
        """Nodes at the foot of the blocks, pass by pass; at last one for each tree."""
        passes = [nodes]
        while len(passes) == 1 or (passes[-1].agg(F.max("n")).first()[0] or 1) > 1:
            blocks = block(passes[-1].select("tree", "pos", "n", "digest")).groupBy("tree", "block")
            passes.append(stored(blocks.applyInPandas(lambda nodes: _top(nodes, block_levels), NODE),
                                 f"{name}-{len(passes)}"))
        return passes

    def meet(nodes: DataFrame, above: DataFrame, task, schema: str) -> DataFrame:
        above = above.withColumnRenamed("pos", "block")
        return (block(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
                .applyInPandas(lambda lower, upper: task(lower, upper, block_levels), schema))

    trees = climb(leaves, "trees")
    size = sources.count()
    tops = climb(trees[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"),
                                  F.lit(size).cast("long").alias("n"), "digest"), "roots")
    root = tops[-1].select("digest").first()
    root = F.lit(root["digest"] if root else None).cast("string")

    none = F.array().cast("array<string>")
    paths = tops[-1].select("tree", "pos", "digest", F.lit("").alias("subroot"), none.alias("left"), none.alias("right"))
    for nodes in reversed(tops[:-1]):
        paths = meet(nodes, paths, _paths, PATH)
    paths = paths.select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("pos"), "digest",
                         F.col("digest").alias("subroot"), "left", "right")
    for nodes in reversed(trees[1:-1]):
        paths = meet(nodes, paths, _paths, PATH)
    return (meet(leaves, paths, _fold, FOLD)
            .select("id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                    (F.col("folded_root") == root).alias("verified")))
