"""Near duplicates by HyperMinHash sketches.

A sketch deals the hashes of a set's word shingles out to registers and keeps the
smallest of each as its number of leading zeros and its next bits: two bytes in
place of eight. While registers are empty, the set is dealt out again by other
hashes, so short texts fill them all and any register of two sets agrees about as
often as the sets overlap.

1. Texts with equal sets become one. Bands of registers are looked up among all
   sets; whatever shares a band joins the list of the band's leader.
2. Each member of a list is compared with its leader: by the sketches first, where
   the share of equal registers, less the expected chance collisions, estimates the
   overlap, then on the full sets. Links form groups.
3. Members of a list that are still in different groups are compared with each other
   in the same way, the smaller groups against the rest, in blocks of bounded size.

Sets of 85 percent overlap share no band once in 400 million pairs; the estimate
loses a link at the threshold about once in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.shingles import U64, ShingleHasher, mix, shared_keys
from strata.session import scratch_path
from strata.tables import load_table

REGISTERS = 256
BAND = 6
VALUE_BITS, MANTISSA_BITS = 40, 10
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 22


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a set of distinct 64-bit hashes, which must not be empty."""
    registers, empty, first = np.zeros(REGISTERS, np.uint16), np.ones(REGISTERS, bool), 0
    while empty.any():
        rounds = np.arange(first, first + -(-8 * REGISTERS // len(shingles)), dtype=U64)
        hashes = mix(shingles ^ mix(rounds)[:, None])
        # Register, then round, then value: sorted, the first of a register is its least.
        placed = np.sort(((hashes % U64(REGISTERS)) << U64(56) | rounds[:, None] << U64(VALUE_BITS)
                          | hashes >> U64(64 - VALUE_BITS)).ravel())
        register = (placed >> U64(56)).astype(int)
        least = np.flatnonzero(np.r_[True, register[1:] != register[:-1]])
        least = least[empty[register[least]]]
        placed, register = placed[least], register[least]
        fraction, exponent = np.frexp((placed & U64((1 << VALUE_BITS) - 1)).astype(float))
        mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64) % (1 << MANTISSA_BITS)
        turn = (placed >> U64(VALUE_BITS) & U64(0xFFFF)).astype(np.int64)  # tells rounds apart
        registers[register] = (VALUE_BITS - exponent) << MANTISSA_BITS | (mantissa + turn) % (1 << MANTISSA_BITS)
        empty[register] = False
        first += len(rounds)
    return registers


def _chance(n: np.ndarray | int) -> np.ndarray:
    """Share of the registers of two unrelated sets of ``n`` shingles that agree."""
    load = np.maximum(np.asarray(n, float), REGISTERS)[..., None] / REGISTERS
    edges = np.exp(-load * 0.5 ** np.arange(VALUE_BITS))
    return (np.diff(edges, axis=-1) ** 2).sum(axis=-1) / (1 << MANTISSA_BITS)


def estimate(a: np.ndarray, b: np.ndarray, n: np.ndarray | int) -> np.ndarray:
    """Jaccard similarity of two sketched sets of about ``n`` shingles."""
    chance = _chance(n)
    return ((a == b).mean(axis=-1) - chance) / (1 - chance)


def _bands(registers: np.ndarray) -> np.ndarray:
    bands = registers[:REGISTERS // BAND * BAND].astype(U64).reshape(-1, BAND)
    return mix((mix(bands + U64(1)) * (mix(np.arange(BAND, dtype=U64)) | U64(1))).sum(axis=1, dtype=U64)
               + mix(np.arange(len(bands), dtype=U64)))


def _least_estimate(percent: int) -> float:
    """Estimates fall below this in one of a million pairs that reach ``percent``."""
    share = percent / 100
    return share - 5 * np.sqrt(share * (1 - share) / REGISTERS)


def _content(shingles: np.ndarray) -> int:
    """A 64-bit name of a whole set."""
    return int(mix(shingles + U64(11)).sum(dtype=U64).view(np.int64))


def _read(column: pd.Series, kind=U64) -> list[np.ndarray]:
    return [np.frombuffer(b, kind) for b in column]


def _sketched(texts: DataFrame, shingle: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = ShingleHasher(shingle)
        for b in batches:
            sets = [hasher(t) for t in b["text"]]
            yield pd.DataFrame({"id": b["id"], "n": [len(s) for s in sets], "content": [_content(s) for s in sets],
                                "sketch": [sketch(s).tobytes() if len(s) else None for s in sets]})

    return texts.mapInPandas(run, "id long, n long, content long, sketch binary")


def _full_sets(texts: DataFrame, shingle: int) -> DataFrame:
    """Sets of the texts that are still what ``content`` names."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = ShingleHasher(shingle)
        for b in batches:
            sets = [(c, hasher(t)) for c, t in zip(b["content"], b["text"])]
            yield pd.DataFrame([(c, s.tobytes()) for c, s in sets if _content(s) == c], columns=["content", "shingles"])

    return texts.mapInPandas(run, "content long, shingles binary")


def _linked(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sorted sets ``others`` link with the sorted set ``one``."""
    sizes = np.array([len(o) for o in others])
    every = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, every), len(one) - 1)] == every
    common = np.add.reduceat(found, np.r_[0, np.cumsum(sizes)[:-1]], dtype=np.int64)
    return 100 * common >= percent * (len(one) + sizes - common)


def _compare_groups(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between members of different groups: those marked ``apart`` against the others.
    A link makes two groups one, which need no second."""
    sketches = np.stack(_read(block["sketch"], np.uint16))
    sets, sizes, names = _read(block["shingles"]), block["n"].to_numpy(), block["content"].to_numpy()
    group, least, links = block["component"].to_numpy().copy(), _least_estimate(percent), []
    others = np.flatnonzero(~block["apart"])
    for x in np.flatnonzero(block["apart"]):
        rest = others[group[others] != group[x]]
        rest = rest[estimate(sketches[rest], sketches[x], sizes[x]) >= least]
        if len(rest):
            for y in rest[_linked(sets[x], [sets[y] for y in rest], percent)]:
                if group[y] != group[x]:
                    links.append((names[x], names[y]))
                    group[group == group[y]] = group[x]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def find_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row with an id.

    Texts link when their sets of lower-cased word shingles overlap to ``percent``;
    ``component_id`` is the smallest id reachable by links, the row's own included. A text
    of fewer words than a shingle is one shingle. Null, empty and blank texts have none
    and link with nothing. Ids are integers; rows with a null id are left out. Rows that
    share an id are texts of their own. Texts are compared whole."""
    spark = docs.sparkSession
    work = scratch_path(spark, "hyperminhash")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(_sketched(texts, shingle), "rows")
    keys = shared_keys(rows.where("n > 0").select("content", "sketch"),
                       lambda b: ((c, _bands(s)) for c, s in zip(b["content"], _read(b["sketch"], np.uint16))), buckets)
    keys = stored(keys.withColumnRenamed("owner", "member"), "bands")
    leaders = keys.groupBy("key").agg(F.min("member").alias("leader"))
    lists = stored(keys.join(leaders, "key").where("leader != member").select("leader", "member").distinct(), "lists")

    names = lists.select(F.col("member").alias("content")).union(lists.select("leader")).distinct()
    chosen = stored(rows.join(names, "content").groupBy("content", "n").agg(F.min("id").alias("id")), "chosen")
    sketches = stored(rows.join(chosen.select("content", "id"), ["content", "id"]).dropDuplicates(["content"])
                      .select("content", "n", "sketch"), "sketches")
    # Texts meet the short list of ids by shuffling, at any size, and need no sorting for it.
    sets = stored(_full_sets(texts.join(chosen.select("id", "content").hint("shuffle_hash"), "id"), shingle)
                  .dropDuplicates(["content"]), "sets")

    def side(frame: DataFrame, name: str) -> DataFrame:
        return frame.select(*[F.col(c).alias(name if c == "content" else f"{name}_{c}") for c in frame.columns])

    least = _least_estimate(percent)

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                a, m = (np.stack(_read(b[f"{c}_sketch"], np.uint16)) for c in ("leader", "member"))
                yield b.loc[estimate(a, m, b["leader_n"].to_numpy()) >= least, ["leader", "member"]]

    def confirmed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            links = [bool(_linked(a, [m], percent)[0])
                     for a, m in zip(_read(b["leader_shingles"]), _read(b["member_shingles"]))]
            yield b.loc[links, ["leader", "member"]]

    pair = "leader long, member long"
    near = (lists.join(side(sketches, "leader"), "leader").join(side(sketches, "member"), "member")
            .mapInPandas(alike, pair))
    links = stored(stored(near, "near").join(side(sets, "leader"), "leader").join(side(sets, "member"), "member")
                   .mapInPandas(confirmed, pair).toDF("a", "b"), "links")
    groups = stored(connected_components(links).withColumnRenamed("node", "content"), "groups")

    # Lists whose members are in several groups: all groups but the largest are apart.
    members = lists.select("leader", F.col("member").alias("content"))
    members = members.join(groups, "content", "left").withColumn("component", F.coalesce("component", "content"))
    members = stored(members.join(sketches.select("content", "n"), "content"), "members")
    parts = members.groupBy("leader", "component").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles"))
    blocks = lambda sets, shingles: F.ceil(F.greatest(sets / BLOCK_SETS, shingles / BLOCK_SHINGLES))
    lists = parts.groupBy("leader").agg(
        F.max(F.struct("sets", "shingles", "component")).alias("main"), F.count("*").alias("groups"),
        F.sum("sets").alias("sets"), F.sum("shingles").alias("shingles")).where("groups > 1").select(
        "leader", F.col("main.component").alias("main"), blocks(F.col("sets"), F.col("shingles")).alias("rest_blocks"),
        blocks(F.col("sets") - F.col("main.sets"), F.col("shingles") - F.col("main.shingles")).alias("apart_blocks"))
    several = members.join(lists, "leader")
    spot = lambda count: F.pmod(F.xxhash64("content"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    columns = ["leader", "content", "component", "n"]
    apart = (several.where("component != main").withColumn("i", spot("apart_blocks"))
             .select(*columns, "i", every("rest_blocks").alias("j"), F.lit(True).alias("apart")))
    rest = (several.withColumn("j", spot("rest_blocks"))
            .select(*columns, every("apart_blocks").alias("i"), "j", F.lit(False).alias("apart")))
    more = (apart.unionByName(rest).join(sketches.drop("n"), "content").join(sets, "content")
            .groupBy("leader", "i", "j").applyInPandas(lambda b: _compare_groups(b, percent), "a long, b long"))
    joined = connected_components(links.unionByName(stored(more, "more")))

    copies = rows.where("n > 0").groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    known = copies.join(joined.withColumnRenamed("node", "content"), "content", "left").where(
        "copies > 1 or component is not null").withColumn("component", F.coalesce("component", "content"))
    known = stored(known, "known")
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    return (rows.join(known.join(smallest, "component").select("content", "component_id"), "content", "left")
            .select("id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id")).alias("component_id")))


def run_sketched_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap to 85 percent; the first of each stays."""
    found = find_near_duplicates(load_table(spark, data_dir, "documents"), percent=85)
    return found.withColumnRenamed("id", "doc_id").withColumn("kept", F.expr("doc_id = component_id"))
