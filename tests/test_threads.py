"""Reply threads against a plain walk from child to parent; the comments are made up."""

import random

from strata.plans.threads import REPLY_THREADS_SQL, reply_threads, split_threads
from strata.tables import load_table
from tests.oracle import assert_same_rows

SCHEMA = "id string, parent_id string, subreddit string, author string, retrieved_on long"


def walk(rows):
    parent = {r[0]: r[1][3:] if r[1].startswith("t1_") else None for r in rows}
    threads, circular = {}, set()
    for row in rows:
        at, steps = row[0], 0
        while parent[at] in parent and steps <= len(rows):
            at, steps = parent[at], steps + 1
        if steps > len(rows):
            circular.add(row[0])
        else:
            threads.setdefault(at, []).append((steps, row[3]))
    forum = {r[0]: r[2] for r in rows}
    return sorted((root, forum[root], len(t), max(s for s, _ in t), len({a for _, a in t} - {None}))
                  for root, t in threads.items()), circular


def test_threads_match_a_walk(spark):
    rnd = random.Random(4)
    rows = [("c0", "t3_post", "deep", "a", 1)] + [(f"c{i}", f"t1_c{i - 1}", "deep", f"a{i % 7}", 1) for i in range(1, 1000)]
    rows += [(f"r{i}", f"t1_r{rnd.randrange(i)}" if i > 3 else "t1_gone", "wide", rnd.choice(["x", "y", None]), 1)
             for i in range(300)]
    rows += [("self", "t1_self", "f", "a", 1), ("x", "t1_y", "f", "a", 1), ("y", "t1_z", "f", "a", 1),
             ("z", "t1_x", "f", "a", 1), ("under", "t1_x", "f", "a", 1), ("alone", "t3_post", None, None, 1)]
    crawled = rows + [("c5", "t3_elsewhere", "old", "old", 0), rows[3]]
    threads, circular = split_threads(spark.createDataFrame(crawled, SCHEMA).repartition(6))
    expected, lost = walk(rows)
    assert sorted(map(tuple, threads.collect()), key=lambda r: r[0]) == expected
    assert {r["id"] for r in circular.collect()} == lost == {"self", "x", "y", "z", "under"}


def test_threads_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(reply_threads(load_table(spark, folder, "comments")), folder, REPLY_THREADS_SQL)


def test_no_comments(spark):
    assert reply_threads(spark.createDataFrame([], SCHEMA)).collect() == []
