"""Sketches and near duplicates against full comparisons, on texts made up for the tests."""

import random

import numpy as np
import pytest

from strata.llm import hyperminhash
from strata.llm.hyperminhash import estimate, find_near_duplicates, sketch

SCHEMA = "doc_id long, text string, n int, content string"


@pytest.mark.parametrize("n, shared", [(1, 1), (12, 6), (300, 240), (300, 0), (20_000, 18_000)])
def test_estimate_is_close(n, shared):
    rnd = np.random.default_rng(n + shared)
    errors = []
    for _ in range(40):
        pool = rnd.integers(0, 2 ** 64, 2 * n, dtype=np.uint64)
        a, b = sketch(pool[:n]), sketch(pool[n - shared:2 * n - shared])
        errors.append(estimate(a, b, n) - shared / (2 * n - shared))
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.04


def plain(rows, size, percent):
    """Groups by comparing every text with every other."""
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    return sorted((r[0], len(s), first[g]) for r, s, g in zip(rows, sets, group))


def texts():
    rnd = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    text = lambda n: [rnd.choice(words) for _ in range(n)]
    base, out = text(200), [None, "", " \t\n", "one", "ONE", "a b", "word " * 300, "x" * 5000]
    for changes in (0, 0, 1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12) * 3:
        near = list(base)
        for _ in range(changes):
            near[rnd.randrange(len(near))] = rnd.choice(words)
        out.append(" ".join(near))
    chain = text(150)  # each text links with the next, the first not with the last
    out += [" ".join(chain[i:i + 100]) for i in range(0, 50, 5)]
    return out + [" ".join(text(40)) for _ in range(20)]


@pytest.mark.parametrize("block", [1024, 4])
def test_groups_match_plain_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(hyperminhash, "BLOCK_SETS", block)
    rows = [(i, t) for i, t in enumerate(texts())]
    # Other texts under ids that are taken, each with a copy elsewhere, and a row given twice.
    rows += [(3, rows[20][1]), (20, rows[-1][1]), (21, "a text of its own"), (500, "a text of its own"), rows[30]]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows + [(None, "one")]], SCHEMA).repartition(5)
    for percent in (85, 80):
        got = find_near_duplicates(frame, percent=percent).collect()
        assert sorted(map(tuple, got)) == plain(rows, 5, percent)


def test_empty_table(spark):
    assert find_near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
