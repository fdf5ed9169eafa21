"""Operators against brute-force versions on built data."""

import random
import statistics
from collections import deque

from pyspark.sql import functions as F

from strata.operators.graph import StoredEdges, bfs_distances, path_to
from strata.operators.stats import approx_distinct, exact_median
from strata.operators.top import top_one_per_group, top_ties_per_group


def _medians(rows):
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    return {g: statistics.median(vs) for g, vs in groups.items()}


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.randint(-50, 50)) for _ in range(4001)]       # one group holds most rows
    rows += [("even", v) for v in (1, 2, 2, 9)] + [("one", 5), ("nulls", None), ("nulls", 3)]
    rows += [(f"g{i}", rnd.randint(0, 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v long")
    want = _medians(rows)
    for ranges in (256, 2):
        got = {r["g"]: float(r["median"]) for r in exact_median(df, ["g"], "v", ranges).collect()}
        assert got == {g: float(m) for g, m in want.items()}


def test_approx_distinct_exact_for_small_sets(spark):
    rows = [(g, f"a{g}_{i % (g + 1)}") for g in range(40) for i in range(60)]
    df = spark.createDataFrame(rows + [(0, None)], "g int, a string")
    got = {r["g"]: r["n"] for r in df.groupBy("g").agg(approx_distinct(F.col("a")).alias("n")).collect()}
    assert got == {g: g + 1 for g in range(40)}


def test_top_per_group(spark):
    df = spark.createDataFrame([("h", "b", 5), ("h", "a", 5), ("h", "c", 1), ("k", "z", None),
                                ("k", "y", 2)], "h string, t string, v long")
    ties = sorted(tuple(r) for r in top_ties_per_group(df, ["h"], "v").collect())
    assert ties == [("h", "a", 5), ("h", "b", 5), ("k", "y", 2)]
    one = sorted(tuple(r) for r in top_one_per_group(df, ["h"], "v", "t").collect())
    assert one == [("h", 5, "a"), ("k", 2, "y")]


def _brute_bfs(edges, start, max_hops):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    dist, src = {start: 0}, {start: "-"}
    frontier = deque([start])
    while frontier:
        level = sorted(frontier)
        frontier = deque()
        d = dist[level[0]]
        if d == max_hops:
            break
        found = {}
        for u in level:
            for v in adj.get(u, ()):
                if v not in dist:
                    found[v] = min(found.get(v, u), u)
        for v, u in found.items():
            dist[v], src[v] = d + 1, u
            frontier.append(v)
    return {n: (src[n], dist[n]) for n in dist}


def test_bfs_matches_brute_force_on_random_graphs(spark):
    rnd = random.Random(3)
    for trial in range(3):
        nodes = [str(i) for i in range(60)]
        edges = {(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)}
        df = spark.createDataFrame(sorted(edges), "src string, dst string")
        got = {r["node"]: (r["source"], r["distance"]) for r in bfs_distances(df, "0", None, 6).collect()}
        assert got == _brute_bfs(edges, "0", 6)
        reached = bfs_distances(df, "0", None, 6)
        for target, (_, d) in list(got.items())[:5]:
            path = [r["node"] for r in path_to(reached, "0", target).collect()]
            assert len(path) == d + 1 and path[0] == "0" and path[-1] == target
            assert all((a, b) in edges for a, b in zip(path, path[1:]))


def test_edges_are_not_shuffled_again(spark, tmp_out, capsys):
    """Hubs are dealt over parts, and a join that cannot broadcast shuffles the nodes only."""
    pairs = [("hub", str(i)) for i in range(50)] + [(str(i), "hub") for i in range(9)] + [("a", "b")]
    stored = StoredEdges(spark.createDataFrame(pairs, "src string, dst string"), f"{tmp_out}/edges", edges_per_part=7)
    nodes = spark.createDataFrame([("hub", 1), ("3", 2), ("none", 3)], "src string, rank int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = stored.leaving(nodes).select("src", "dst", "rank")
        got = sorted(map(tuple, found.collect()))
        found.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == sorted([("hub", str(i), 1) for i in range(50)] + [("3", "hub", 2)])
    assert "Bucketed: true" in capsys.readouterr().out
