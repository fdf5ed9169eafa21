"""Exact set-similarity self-join of documents on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; linked documents form groups. The join never compares all pairs:

1. Equal sets become one. A set with too many shingles that occur nowhere else
   cannot reach the threshold with any partner and leaves (first judged on a
   hash sample of the shingles, which errs only towards staying, then on all).
2. The shingles' hash order is cut by position into blocks, a few more than the
   number of shingles in which two linked sets can differ. Linked sets therefore
   agree in at least one whole block, so an index list per block position and
   content finds every link, and all other blocks are skipped unread.
3. Each list compares its members with one leader, the set with the fewest
   shingles of its own. What is known about the leader then answers for the
   others: members linked to it are already connected, and the difference to it
   bounds the difference between two members from below, as do their own
   shingles and the parities of small hash ranges. Only pairs that this leaves
   open, and that lie in different groups, are compared themselves.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.shingles import U64, ShingleHasher, mix, shared_keys
from strata.session import scratch_path
from strata.tables import load_table

PARITY_BITS = 1024


@cache
def _classes(percent: int) -> list[int]:
    """Lower bounds of size classes; linked sets lie in the same or in
    neighbouring classes."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 100 // percent)))
    return bounds


def _block_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the blocks of one set: own size class and the next.

    With ``k`` shingles of difference at most, ``k + spare`` blocks leave at least
    ``spare`` in agreement. Should a set have that many empty blocks, an agreement
    could hide in them; it then adds keys of another hash order, and so on until
    enough blocks are filled."""
    bounds, out = _classes(percent), []
    own = int(np.searchsorted(bounds, len(hashes), "right")) - 1
    for size_class in (own, own + 1):
        most = 2 * (bounds[size_class + 1] - 1) * (100 - percent) // (100 + percent)
        blocks = most + 1 + most * (100 - percent) // 50
        for seed in range(1 << 20):
            order = hashes if not seed else np.sort(mix(hashes ^ mix(np.array([seed], U64))))
            block = ((order >> U64(32)) * U64(blocks)) >> U64(32)
            starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
            content = np.add.reduceat(mix(order + U64(1)), starts)
            name = mix(np.array([size_class * (1 << 20) + seed], U64))
            out.append(mix(content ^ mix(block[starts] + name)))
            if blocks - len(starts) < blocks - most:
                break
    return np.concatenate(out)


def _content(hashes: np.ndarray) -> int:
    """A 64-bit name of a whole set."""
    return int(mix(hashes + U64(7)).sum(dtype=U64).view(np.int64))


def _parity(hashes: np.ndarray) -> np.ndarray:
    odd = np.bincount((hashes % U64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def _measured(texts: DataFrame, shingle: int, sample_below: np.uint64) -> DataFrame:
    """Size, content and sampled shingles of every text's set."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = ShingleHasher(shingle)
        for b in batches:
            sets = [hasher(t) for t in b["text"]]
            yield pd.DataFrame({"id": b["id"], "text_hash": b["text_hash"], "n": [len(s) for s in sets],
                                "sampled": [int(np.searchsorted(s, sample_below)) for s in sets],
                                "content": [_content(s) for s in sets]})

    return (texts.withColumn("text_hash", F.xxhash64("text"))
            .mapInPandas(measure, "id long, text_hash long, n long, sampled long, content long"))


def _sets(texts: DataFrame, shingle: int) -> DataFrame:
    """``(id, n, shingles, parity)`` of the texts whose set is the one named
    ``content``, which is its id from here on. ``parity`` has a bit for each of ``PARITY_BITS`` hash ranges: whether
    the set has an odd number of shingles there."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = ShingleHasher(shingle)
        for b in batches:
            sets = [hasher(t) for t in b["text"]]
            rows = [(c, len(s), s.view(np.int64), _parity(s)) for s, c in zip(sets, b["content"])
                    if _content(s) == c]
            yield pd.DataFrame(rows, columns=["id", "n", "shingles", "parity"])

    return texts.mapInPandas(build, "id long, n long, shingles array<long>, parity array<long>")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) with ``differ``, the number of shingles in one set only,
    and whether they link."""
    side = lambda c: sets.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"),
                                 F.col("shingles").alias(f"s_{c}"))
    common = F.size(F.array_intersect("s_a", "s_b"))
    total = F.col("n_a") + F.col("n_b")
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .select("a", "b", total.alias("total"), common.alias("common"))
            .select("a", "b", (F.col("total") - 2 * F.col("common")).alias("differ"),
                    (100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).alias("linked")))


def link_documents(docs: DataFrame, shingle: int = 5, percent: int = 80,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, text_hash)`` for every document with an id.

    ``component_id`` is the smallest id reachable by links, the document's own
    included. Null, empty and blank texts have no shingles and link with nothing.
    Ids are integers; rows with a null id are left out. Different texts under one id are
    compared each on its own; ``text_hash``, their ``xxhash64``, tells them apart. Texts are
    compared whole."""
    spark = docs.sparkSession
    work = scratch_path(spark, "near-duplicates")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # The sample holds the shingles with the smallest hashes, as a share of all.
    sample_below = U64(int(min(1.0, (100 - percent) / 40) * (2 ** 64 - 1)))
    measured = stored(_measured(texts, shingle, sample_below), "measured")

    def sampled(batch: pd.DataFrame):
        hasher = ShingleHasher(shingle)
        for s in map(hasher, batch["text"]):
            yield _content(s), s[:np.searchsorted(s, sample_below)]

    seen = shared_keys(texts, sampled, buckets, count_only=True).withColumnRenamed("owner", "content")
    alone = F.col("sampled") - F.coalesce("shared", F.lit(0))
    likely = (measured.where("n > 0").groupBy("content", "n", "sampled").agg(F.min("id").alias("id"))
              .join(seen, "content", "left").where(100 * alone <= (100 - percent) * F.col("n"))
              .select("id", "content"))
    # Texts meet the short list of ids by shuffling, at any size, and need no sorting for it.
    sets = stored(_sets(texts.join(stored(likely, "likely").hint("shuffle_hash"), "id"), shingle)
                  .dropDuplicates(["id"]), "sets")

    shared = (shared_keys(sets.select("id", "shingles"),
                          lambda b: ((i, s.view(U64)) for i, s in zip(b["id"], b["shingles"])),
                          buckets, count_only=True).withColumnRenamed("owner", "id"))
    members = stored(sets.select("id", "n", "parity").join(shared, "id")
                     .where(100 * F.col("shared") >= percent * F.col("n")), "members")
    blocks = stored(shared_keys(
        sets.join(members.select("id"), "id").select("id", "shingles"),
        lambda b: ((i, _block_keys(s.view(U64), percent)) for i, s in zip(b["id"], b["shingles"])),
        buckets).withColumnRenamed("owner", "id"), "blocks")

    leaders = (blocks.join(members, "id").groupBy("key")
               .agg(F.min(F.struct((F.col("n") - F.col("shared")).alias("own"), "id"))["id"].alias("a")))
    led = stored(blocks.withColumnRenamed("id", "b").join(leaders, "key"), "led")
    compared = stored(_links(led.where("a != b").select("a", "b").distinct(), sets, percent), "compared")
    groups = stored(connected_components(compared.where("linked")), "groups")

    # Members of a list that are in different groups and that the leader leaves open.
    known = (led.join(compared.select("a", "b", "differ"), ["a", "b"], "left")
             .join(members.withColumnRenamed("id", "b"), "b")
             .join(groups.withColumnRenamed("node", "b"), "b", "left")
             .select("key", "a", "b", "n", "shared", "parity", F.coalesce("differ", F.lit(0)).alias("differ"),
                     F.coalesce("component", "b").alias("component")))
    # Most members of a list share one group; only those apart from it start comparisons.
    main = (known.groupBy("key", "component").count().groupBy("key")
            .agg(F.max(F.struct("count", "component"))["component"].alias("main"), F.count("*").alias("groups"))
            .where("groups > 1"))
    known = stored(known.join(main, "key").where("a != b")
                   .withColumn("apart", F.col("component") != F.col("main")).drop("a", "main", "groups"), "open")
    x, y = known.alias("x"), known.where("apart").alias("y")
    total = F.col("x.n") + F.col("y.n")
    most = F.least("x.shared", "y.shared", "x.n", "y.n")
    # Every hash range of unlike parity holds a shingle that only one of the two has.
    unlike = reduce(operator.add, [F.bit_count(F.get("x.parity", i).bitwiseXOR(F.get("y.parity", i)))
                                   for i in range(PARITY_BITS // 64)])
    possible = ((F.col("x.component") != F.col("y.component")) & (~F.col("x.apart") | (F.col("x.b") < F.col("y.b")))
                & (100 * most >= percent * (total - most))
                & (F.abs(F.col("x.differ") - F.col("y.differ")) * (100 + percent)
                   <= total * (100 - percent))
                & (unlike * (100 + percent) <= total * (100 - percent)))
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & possible).select(
        F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")).distinct()
    found = _links(pairs, sets, percent).where("linked").select("a", "b")
    joined = connected_components(compared.where("linked").select("a", "b").unionByName(found))

    names = measured.where("n > 0").groupBy("content").agg(F.min("id").alias("first"))
    names = stored(names.join(joined.withColumnRenamed("node", "content"), "content", "left")
                   .withColumn("component", F.coalesce("component", "content")), "names")
    smallest = names.groupBy("component").agg(F.min("first").alias("component_id"))
    names = names.join(smallest, "component").select("content", "component_id")
    return (measured.join(names, "content", "left")
            .select("id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
                    "text_hash"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 percent."""
    linked = link_documents(load_table(spark, data_dir, "documents"), shingle=3, percent=90)
    return linked.withColumnRenamed("id", "doc_id").drop("text_hash")
