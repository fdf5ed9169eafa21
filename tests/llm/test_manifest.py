"""The manifest against a plain recursive tree, on small rows made up for the tests."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strata.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Root of a list of digests, and the siblings of each on its way there."""
    proofs, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, spot in enumerate(spots):
            first = spot // 3 * 3
            proofs[leaf] += nodes[first:spot] + nodes[spot + 1:first + 3]
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        spots = [s // 3 for s in spots]
    return nodes[0], proofs


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = [(1, "é", None), (None, "", "a"), (1, "é1:", "")]
    frame = spark.createDataFrame(rows, "a long, b string, c string")
    got = [r[0] for r in frame.select(manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [h("1:1", "2:é", "-"), h("-", "0:", "1:a"), h("1:1", "4:é1:", "0:")]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_matches_plain_tree(spark, levels):
    rnd = random.Random(levels)
    sources = ["hot"] * 41 + [None] * 3 + ["a", "é", "z", "z", "B", ""] + ["c"] * 10
    rows = [(i if i != 7 else None, s, h(str(i)), h(str(i), "x" * (i % 3 == 0))) for i, s in enumerate(sources)]
    rows += [rows[0], (1, "hot", h("other row of this id"), h("1"))]
    rnd.shuffle(rows)
    # ``pos`` and ``tree`` are names that the operator uses itself.
    frame = spark.createDataFrame([(*r, 5, "t") for r in rows],
                                  "doc_id long, source string, was string, now string, pos int, tree string")
    got = manifest.verify_rows(frame.repartition(4), F.col("was"), F.col("now"),
                               block_levels=levels).collect()

    trees = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, *r[2:])):
        trees.setdefault(row[1], []).append(row)
    roots = {s: climb([r[2] for r in t]) for s, t in trees.items()}
    root, above = climb([r for r, _ in roots.values()])
    expected = []
    for (source, tree), upper in zip(trees.items(), above):
        subroot, proofs = roots[source]
        for i, (row, proof) in enumerate(zip(tree, proofs)):
            changed, _ = climb([r[3] if j == i else r[2] for j, r in enumerate(tree)])
            folded, _ = climb([changed if s == source else r for s, (r, _) in roots.items()])
            expected.append((row[0], row[2], subroot, root, h(*proof, *upper), folded, row[2] == row[3]))
    key = lambda r: (r[0] is not None, *(str(x) for x in r))
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)


def test_one_row_and_none(spark):
    schema = "doc_id long, source string, was string"
    frame = spark.createDataFrame([(1, None, h("a"))], schema)
    assert [tuple(r) for r in manifest.verify_rows(frame, F.col("was"), F.col("was")).collect()] == [
        (1, h("a"), h("a"), h("a"), h(), h("a"), True)]
    assert manifest.verify_rows(spark.createDataFrame([], schema), F.col("was"), F.col("was")).collect() == []
