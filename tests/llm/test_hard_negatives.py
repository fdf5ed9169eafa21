"""Hard negatives against a comparison of all pairs, on random vectors made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives
from strata.llm.hard_negatives import _Block, _pack, _Scores, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, part string"


def plain(rows, anchors):
    whole = {i: (l, [math.floor(256 * float(np.float32(x))) for x in v]) for i, l, v in rows}
    dot = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    out = []
    for a in filter(anchors, whole):
        ranked = sorted((-dot(a, b), b) for b in whole if b != a)
        for p, positive in [(-s, b) for s, b in ranked if whole[b][0] == whole[a][0]][:5]:
            fits = [(-s, b) for s, b in ranked if whole[b][0] != whole[a][0] and 30 * p <= -100 * s <= 90 * p]
            out += [(a, positive, k + 1, b, p, s) for k, (s, b) in enumerate(fits[:10])]
    return sorted(out)


def vectors(n, width, size=1.0, seed=1):
    rnd = random.Random(seed)
    rows = [(i, rnd.randrange(4), [rnd.gauss(0, size) for _ in range(width)]) for i in range(n)]
    # Copies give ties; some labels stand alone or with one other row.
    rows += [(n + i, l, v) for i, (_, l, v) in enumerate(rows[:30])]
    return rows + [(2 * n, 8, rows[0][2]), (2 * n + 1, 9, rows[1][2]), (2 * n + 2, 9, rows[2][2]), (-10, 1, [0.0] * width)]


@pytest.mark.parametrize("width, size", [(64, 0.1), (5, 3.0), (1, 1.0), (3, 1e5)])
def test_matches_all_pairs(spark, width, size):
    rows = vectors(150, width, size)
    odd = [(None, 1, rows[0][2]), (7000, None, rows[0][2]), (7010, 1, None), (7020, 1, [None] * width),
           (7030, 1, [float("nan")] * width), (7040, 1, [float("-inf")] * width), rows[3]]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(5)
    got = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == plain(rows, lambda i: i % 10 == 0)


def test_blocks_meet(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 20)
    rows = vectors(120, 6, seed=2)
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = mine_hard_negatives(frame, F.col("vec_id") % 3 == 0).collect()
    assert sorted(map(tuple, got)) == plain(rows, lambda i: i % 3 == 0)


def test_bounds_spare_exact_scores():
    import pandas as pd
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(8, 64))
    rows = pd.DataFrame({"part": 0, "id": range(4000), "label": 1,
                         "vector": list(centres[np.arange(4000) % 8] + rnd.normal(size=(4000, 64)) / 5)})
    block = _Block(_pack(rows, 64).iloc[0])
    found, scores = _Scores(block, block).best(0, block.ids != 0, 5)
    exact = block.vectors.astype(int) @ block.vectors[0].astype(int)
    assert set(np.argsort(-exact)[1:6]) <= set(found) and len(found) < 100


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_repeated_anchors_are_not_broadcast(spark):
    frame = spark.createDataFrame([(*r, "x") for r in vectors(40, 4)], SCHEMA)
    plan = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [row_part" in plan and "BroadcastHashJoin [row_part" not in plan
