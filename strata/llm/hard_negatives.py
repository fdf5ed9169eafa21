"""Hard negatives for contrastive training: rows of another label that score close
to a positive, but not too close.

Anchors are compared with all rows, block by block. For segments of the vectors of
a block, means and deviations are known. Over a segment of length m,
the inner product lies within m * (mean * mean +- deviation * deviation), so a short
product bounds the score of every row. Rows that cannot be among the answers leave;
for the rest, shorter segments bound the score more closely, and only what still
remains is scored exactly. The bounds lose no answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import scratch_path

SEGMENT_LENGTHS = (8, 2)
# Every pair of blocks reports answers for all its anchors, so large blocks keep these few.
# Smaller tables are cut finer, for all cores to have work.
ROWS_PER_BLOCK = 1 << 15
LEAST_ROWS_PER_BLOCK = 1 << 11
ANSWERS_AT_ONCE = 50_000
ANCHORS_AT_ONCE = 32
PROBES = 4
SCALE = 256

BLOCK = "part long, ids binary, labels binary, number string, vectors binary"
POSITIVE = "part long, anchor_id long, positive_id long, positive_score long"
NEGATIVE = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"


def _summary(vectors: np.ndarray, length: int) -> np.ndarray:
    """Means, then deviations of all segments, times the root of the segment's length."""
    cuts = np.arange(0, vectors.shape[1], length)
    sizes = np.diff(np.r_[cuts, vectors.shape[1]])
    means = np.add.reduceat(vectors, cuts, axis=1) / sizes
    squares = np.add.reduceat((vectors - np.repeat(means, sizes, axis=1)) ** 2, cuts, axis=1)
    return np.hstack([means * np.sqrt(sizes), np.sqrt(squares)])


def _pack(rows: pd.DataFrame, width: int) -> pd.DataFrame:
    """The rows of a block as one row of arrays."""
    most = int(2 ** 31 / np.sqrt(width))
    vectors = np.zeros((len(rows), width))
    for i, v in enumerate(rows["vector"]):
        vectors[i, :len(v)] = v
    vectors = np.clip(np.floor(SCALE * vectors), -most, most)
    number = np.min_scalar_type(-int(np.abs(vectors).max(initial=0)) - 1)
    return pd.DataFrame({"part": rows["part"].iloc[:1].to_list(),
                         "ids": [rows["id"].to_numpy(np.int64).tobytes()],
                         "labels": [rows["label"].to_numpy(np.int64).tobytes()],
                         "number": [number.name], "vectors": [vectors.astype(number).tobytes()]})


class _Block:
    """The arrays of a packed block."""

    def __init__(self, packed: dict):
        self.ids, self.labels = np.frombuffer(packed["ids"], np.int64), np.frombuffer(packed["labels"], np.int64)
        self.vectors = np.frombuffer(packed["vectors"], packed["number"]).reshape(len(self.ids), -1)
        self.summaries = [_summary(self.vectors.astype(float), n) for n in SEGMENT_LENGTHS]


class _Scores:
    """Scores of the rows of one block for the anchors of another."""

    def __init__(self, rows: _Block, anchors: _Block):
        self.rows, self.anchors = rows, anchors
        # Doubles hold sums of products exactly as long as these stay below 2 ** 53.
        peak = np.prod([np.abs(b.vectors.astype(float)).max(initial=1) for b in (rows, anchors)])
        kind = np.float64 if peak * rows.vectors.shape[1] < 2 ** 52 else np.int64
        self.left, self.right = rows.vectors.astype(kind), anchors.vectors.astype(kind)
        self.known: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}
        self.scored = -1, np.empty(0)

    def _exact(self, a: int, left: np.ndarray) -> np.ndarray:
        """Scores of the rows ``left``; where the bounds spare few, those of many anchors at once."""
        group, place = divmod(a, ANCHORS_AT_ONCE)
        if self.scored[0] != group:
            if len(left) < len(self.left) // 16:
                return self.left[left] @ self.right[a]
            some = self.right[group * ANCHORS_AT_ONCE:(group + 1) * ANCHORS_AT_ONCE]
            self.scored = group, some @ self.left.T
        return self.scored[1][place, left]

    def _bounds(self, level: int, a: int) -> tuple[np.ndarray, np.ndarray]:
        """Middle and reach of the scores of all rows, taken for many anchors at once:
        one product of matrices costs far less than a product for each anchor."""
        group, place = divmod(a, ANCHORS_AT_ONCE)
        if level not in self.known or self.known[level][0] != group:
            rows = self.rows.summaries[level]
            anchors = self.anchors.summaries[level][group * ANCHORS_AT_ONCE:(group + 1) * ANCHORS_AT_ONCE]
            half = rows.shape[1] // 2
            middle = anchors[:, :half] @ rows[:, :half].T
            reach = anchors[:, half:] @ rows[:, half:].T
            reach += 0.5 + 1e-9 * (np.abs(middle) + reach)  # room for rounding
            self.known[level] = group, middle, reach
        _, middle, reach = self.known[level]
        return middle[place], reach[place]

    def best(self, a: int, among: np.ndarray, most: int, low: float = -np.inf, high: float = np.inf,
             cap: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores, from ``low`` to ``high``, of rows ``among`` (a mask). For any limit from
        ``cap`` up, they hold the ``most`` best rows that score no more than it."""
        left = np.flatnonzero(among)
        for level in range(len(SEGMENT_LENGTHS)):
            if len(left) <= most:
                break
            middle, reach = (bound[left] for bound in self._bounds(level, a))
            # A few likely answers, scored exactly, set the score that others must reach.
            worth = np.where(middle <= cap, middle, -np.inf)
            likely = np.argpartition(worth, -min(PROBES * most, len(worth)))[-PROBES * most:]
            known = self.left[left[likely]] @ self.right[a]
            known = known[known <= cap]
            if len(known) >= most:
                low = max(low, np.partition(known, -most)[-most])
            left = left[(middle + reach >= low) & (middle - reach <= high)]
        scores = self._exact(a, left).astype(np.int64)
        fits = (scores >= low) & (scores <= high)
        return self.rows.ids[left[fits]], scores[fits]


def _first(ids: np.ndarray, scores: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """The highest scores with their ids; ties go to the smaller id."""
    best = np.lexsort((ids, -scores))[:most]
    return zip(ids[best].tolist(), scores[best].tolist())


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90), id_col: str = "vec_id", label: str = "label",
                        vector: str = "embedding") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Every row that meets the condition ``anchors`` gets its first ``positives`` other rows of
    the same label, and for each of them the first ``negatives`` rows of another label whose
    score lies within ``percent`` of the positive's. Higher scores come first, then smaller
    ids. A score is the inner product of ``floor(256 * component)``, in whole numbers.

    Ids and labels are integers. Rows with a null id, label or vector, or a component that is
    null or not finite, take no part. Of rows that share an id, the one of smallest label and
    vector counts. Shorter vectors are filled up with zeros; components above some millions
    count as that limit. Anchors without positives or negatives have no rows."""
    spark = rows.sparkSession
    work = scratch_path(spark, "hard-negatives")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    faulty = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = (rows.select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                         F.col(vector).alias("vector"), anchors.alias("anchor"))
             .where("id is not null and label is not null and vector is not null").where(~faulty)
             .groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"))
    valid = stored(valid, "valid")
    total, chosen, width = valid.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    width = max(1, width or 1)

    def packed(frame: DataFrame, size: int, name: str, wanted: int = 1) -> tuple[DataFrame, int]:
        parts = max(1, -(-size // ROWS_PER_BLOCK), min(wanted, size // LEAST_ROWS_PER_BLOCK))
        blocks = frame.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))).groupBy("part")
        return stored(blocks.applyInPandas(lambda b: _pack(b, width), BLOCK), name), parts

    row_blocks, row_parts = packed(valid, total, "rows", 2 * spark.sparkContext.defaultParallelism)
    anchor_blocks, anchor_parts = packed(valid.where("anchor"), chosen, "anchors")

    def compared(anchor_side: DataFrame, task, schema: str) -> DataFrame:
        """``task`` on each block of anchors with each block of rows."""
        columns = lambda frame: F.struct(*[c for c in frame.columns if c != "part"])
        every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1)))
        left = row_blocks.select(F.col("part").alias("row_part"), columns(row_blocks).alias("rows"),
                                 every(anchor_parts).alias("part"))
        right = anchor_side.select("part", columns(anchor_side).alias("anchors"), every(row_parts).alias("row_part"))
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), row_parts * anchor_parts)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            names = [field.split()[0] for field in schema.split(", ")]
            for batch in batches:
                for part, ours, theirs in zip(batch["part"], batch["rows"], batch["anchors"]):
                    scores = _Scores(_Block(ours), _Block(theirs))
                    answers = task(part, scores, theirs)
                    while some := list(islice(answers, ANSWERS_AT_ONCE)):
                        yield pd.DataFrame(some, columns=names)

        # Spark takes the repeated anchors for as small as their file and would broadcast them.
        return (left.repartition(tasks, "row_part", "part").join(right.hint("merge"), ["row_part", "part"])
                .select("part", "rows", "anchors").mapInPandas(run, schema))

    def find_positives(part: int, scores: _Scores, _) -> Iterator[tuple]:
        ids, labels = scores.rows.ids, scores.rows.labels
        for a, (anchor, own) in enumerate(zip(scores.anchors.ids, scores.anchors.labels)):
            found = scores.best(a, (labels == own) & (ids != anchor), positives)
            for other, score in _first(*found, positives):
                yield part, anchor, other, score

    def find_negatives(part: int, scores: _Scores, packed_anchors: dict) -> Iterator[tuple]:
        of_anchor: dict[int, list[tuple[int, int]]] = {}
        for p in packed_anchors["positives"]:
            if p["positive_score"] >= 0:
                of_anchor.setdefault(p["anchor_id"], []).append((p["positive_id"], p["positive_score"]))
        least, greatest = percent
        for a, (anchor, own) in enumerate(zip(scores.anchors.ids.tolist(), scores.anchors.labels)):
            known = of_anchor.get(anchor)
            if not known:
                continue
            weakest, strongest = min(s for _, s in known), max(s for _, s in known)
            ids, found = scores.best(a, scores.rows.labels != own, negatives, -(-least * weakest // 100),
                                     greatest * strongest // 100, greatest * weakest // 100)
            for positive, score in known:
                fits = (found >= -(-least * score // 100)) & (found <= greatest * score // 100)
                for other, negative in _first(ids[fits], found[fits], negatives):
                    yield anchor, positive, other, score, negative

    def ranked(frame: DataFrame, group: list[str], score: str, other: str, most: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(score), other)
        return frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    near = ranked(compared(anchor_blocks, find_positives, POSITIVE), ["part", "anchor_id"],
                  "positive_score", "positive_id", positives)
    near = near.groupBy("part").agg(F.collect_list(F.struct("anchor_id", "positive_id", "positive_score"))
                                    .alias("positives"))
    known = stored(anchor_blocks.join(near, "part"), "anchors-with-positives")
    return ranked(compared(known, find_negatives, NEGATIVE), ["anchor_id", "positive_id"],
                  "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
