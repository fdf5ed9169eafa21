"""Reply threads of forum comments, however deep.

Every comment starts with a pointer to its parent. Each round replaces the pointer
by the pointer of the comment it leads to, so the distance doubles, and chains of a
million replies are followed to their root in twenty joins. Comments that arrive
leave; a round in which none arrives proves that those left run in circles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedupe import latest_per_key
from strata.session import scratch_path
from strata.tables import load_table


def thread_roots(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(placed, circular)`` for comments ``(id, parent_id, ...)`` with distinct ids.

    ``placed`` is ``(id, root, depth)``: the comment at the top of the thread and the number
    of steps up to it. A comment is a root when its parent is not a comment of the table.
    ``circular`` holds the ids of comments that never reach a root."""
    spark = comments.sparkSession
    work = scratch_path(spark, "threads")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    parent = F.when(F.col("parent_id").startswith("t1_"), F.expr("substring(parent_id, 4)"))
    nodes = comments.select("id", parent.alias("up"))
    present = comments.select(F.col("id").alias("up"), F.lit(True).alias("known"))
    nodes = stored(nodes.join(present, "up", "left"), "nodes")
    placed = nodes.where("known is null").select("id", F.col("id").alias("root"), F.lit(0).cast("long").alias("depth"))
    rounds = 0
    # ``up`` lies ``depth`` steps above ``id``.
    waiting = nodes.where("known").select("id", "up", F.lit(1).cast("long").alias("depth"))
    left, before = waiting.count(), None
    while left and left != before:
        targets = placed.withColumn("arrived", F.lit(True)).unionByName(
            waiting.withColumnRenamed("up", "root").withColumn("arrived", F.lit(False)))
        targets = targets.select(F.col("id").alias("up"), "root", F.col("depth").alias("more"), "arrived")
        rounds += 1
        moved = stored(waiting.join(targets, "up").select(
            "id", "root", (F.col("depth") + F.col("more")).alias("depth"), "arrived"), f"round-{rounds}")
        placed = placed.unionByName(moved.where("arrived").drop("arrived"))
        waiting = moved.where("not arrived").select("id", F.col("root").alias("up"), "depth")
        left, before = waiting.count(), left
    return placed, waiting.select("id")


def split_threads(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(threads, circular)``: one row per thread ``(id, subreddit, comments, depth, authors)``,
    with id and forum of its root, and the comments that belong to none because their
    chain of parents runs in a circle.

    Each comment counts by its latest crawl. Authors are counted per thread and author
    first, so a thread with a large share of all comments stays spread."""
    columns = ["id", "parent_id", "subreddit", "author", "retrieved_on"]
    spark = comments.sparkSession
    store = scratch_path(spark, "thread-comments")
    latest_per_key(comments.select(*columns), ["id"], "retrieved_on").write.parquet(store)
    latest = spark.read.parquet(store)
    placed, circular = thread_roots(latest)
    threads = (placed.join(latest.select("id", "author"), "id").groupBy("root", "author")
               .agg(F.count("*").alias("comments"), F.max("depth").alias("depth"))
               .groupBy("root").agg(F.sum("comments").alias("comments"), F.max("depth").cast("int").alias("depth"),
                                    F.count("author").alias("authors")))
    named = latest.select("id", "subreddit").join(threads.withColumnRenamed("root", "id"), "id")
    return named, latest.join(circular, "id", "left_semi")


def reply_threads(comments: DataFrame) -> DataFrame:
    return split_threads(comments)[0]


REPLY_THREADS_SQL = """
WITH RECURSIVE c AS (
  SELECT id, arg_max(parent_id, retrieved_on) AS parent_id, max_by({'s': subreddit}, retrieved_on).s AS subreddit,
         max_by({'a': author}, retrieved_on).a AS author
  FROM comments GROUP BY id),
p AS (SELECT c.*, u.id AS up FROM c LEFT JOIN c u ON c.parent_id = 't1_' || u.id),
t AS (SELECT id, id AS root, 0 AS depth FROM p WHERE up IS NULL
      UNION ALL SELECT p.id, t.root, t.depth + 1 FROM t JOIN p ON p.up = t.id)
SELECT t.root AS id, any_value(r.subreddit) AS subreddit, COUNT(*) AS comments, MAX(t.depth) AS depth,
       COUNT(DISTINCT c.author) AS authors
FROM t JOIN c ON c.id = t.id JOIN c r ON r.id = t.root GROUP BY t.root
"""


def run_reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return reply_threads(load_table(spark, data_dir, "comments"))
