"""Forum comment jobs: averages, polarity, relative scores, deduplication of
re-crawled records and sketches.

One forum may hold a large share of all records, so no job gathers a forum
into one task: averages and counts combine partially before the shuffle, and
per-forum results are joined back (adaptive execution broadcasts them when
they are small and splits the hot forum's partition otherwise).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numbers import epoch_seconds_to_date, parse_long
from strata.functions.text import word_pieces
from strata.operators.dedupe import latest_per_key
from strata.operators.joins import join_with
from strata.operators.stats import approx_distinct, approx_median, exact_sum
from strata.session import scratch_path
from strata.sinks.files import write_json
from strata.sources.files import read_comments
from strata.sources.schemas import COMMENT_COLUMNS
from strata.sources.versioned import merge_version, read_version
from strata.tables import load_table

def _mean(col):
    return F.try_divide(exact_sum(col).cast("double"), F.count(col))


# --- mean score per forum ---------------------------------------------------

def average_score(comments: DataFrame) -> DataFrame:
    """``(subreddit, average_score)``: mean of the non-null scores of every
    record of a forum, summed exactly (no overflow for huge scores)."""
    return (comments.where(F.col("subreddit").isNotNull())
            .groupBy("subreddit")
            .agg(_mean(F.col("score")).alias("average_score")))


AVERAGE_SCORE_SQL = """
SELECT subreddit, AVG(score) AS average_score
FROM comments WHERE subreddit IS NOT NULL GROUP BY subreddit
"""


def run_average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_score(load_table(spark, data_dir, "comments"))


# --- positive / negative split ----------------------------------------------

def split_comments(comments: DataFrame, contains: str = "e") -> DataFrame:
    """Records of forums whose name contains ``contains`` (case-sensitive)
    with a score, labelled ``positive`` (score > 0) or ``negative``."""
    return (comments.where(F.col("subreddit").contains(contains) & F.col("score").isNotNull())
            .select("subreddit", "score", "author",
                    F.when(F.col("score") > 0, F.lit("positive")).otherwise(F.lit("negative"))
                    .alias("polarity")))


SPLIT_COMMENTS_SQL = """
SELECT subreddit, score, author,
       CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS polarity
FROM comments WHERE contains(subreddit, 'e') AND score IS NOT NULL
"""


def run_split_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_comments(load_table(spark, data_dir, "comments"))


def split_comment_files(spark: SparkSession, lines_path: str, output: str, keep_parsed: bool) -> DataFrame:
    """Split JSON comment records at ``lines_path`` into ``output/positive`` and
    ``output/negative``; returns ``(cached, positive, negative, seconds)``.

    With ``keep_parsed`` the kept records are held in memory for the second output and
    released after; without, both outputs parse the lines."""
    started = time.monotonic()
    split = split_comments(read_comments(spark, lines_path))
    if keep_parsed:
        split.persist()
    try:
        for polarity in ("positive", "negative"):
            write_json(split.where(F.col("polarity") == polarity).drop("polarity"), f"{output}/{polarity}")
    finally:
        if keep_parsed:
            split.unpersist(blocking=True)
    seconds = time.monotonic() - started
    counts = [spark.read.text(f"{output}/{polarity}").count() for polarity in ("positive", "negative")]
    return spark.createDataFrame([(keep_parsed, *counts, seconds)],
                                 "cached boolean, positive long, negative long, seconds double")


# --- score relative to the forum mean ---------------------------------------

def forum_means(comments: DataFrame) -> DataFrame:
    """``(subreddit, mean)`` for forums with a positive mean score."""
    return (comments.where(F.col("subreddit").isNotNull())
            .groupBy("subreddit").agg(_mean(F.col("score")).alias("mean"))
            .where(F.col("mean") > 0))


def relative_score(comments: DataFrame, strategy: str = "broadcast") -> DataFrame:
    """``(relative_score, author)``: each scored record's score divided by its
    forum's mean, for forums with a positive mean, highest first.
    ``strategy`` picks the join of the means (auto, broadcast or shuffle);
    all give the same rows. By default the means, one row per forum, are broadcast
    after a check of their number, so comments are not shuffled by forum."""
    scored = (comments.where(F.col("subreddit").isNotNull() & F.col("score").isNotNull())
              .select("subreddit", "score", "author"))
    joined = join_with(scored, forum_means(comments), "subreddit", strategy=strategy)
    return (joined.select((F.col("score") / F.col("mean")).alias("relative_score"), "author")
            .orderBy(F.desc("relative_score")))


RELATIVE_SCORE_SQL = """
WITH m AS (
  SELECT subreddit, AVG(score) AS mean FROM comments
  WHERE subreddit IS NOT NULL GROUP BY subreddit HAVING AVG(score) > 0)
SELECT c.score / m.mean AS relative_score, c.author
FROM comments c JOIN m ON c.subreddit = m.subreddit
WHERE c.score IS NOT NULL
ORDER BY relative_score DESC
"""


def run_relative_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return relative_score(load_table(spark, data_dir, "comments"))


def top_relative_comment_per_subreddit(comments: DataFrame) -> DataFrame:
    """One record per forum with a positive mean: the greatest relative score,
    ties to the smallest id, then to that id's latest crawl.

    With a positive mean the greatest relative score is the greatest score, so one
    aggregation finds both the mean and the winner, combined partially before its
    only shuffle."""
    first = F.min(F.struct((-F.col("score")).alias("neg_score"), "id",
                           (-F.col("retrieved_on")).alias("neg_retrieved"), "author")).alias("w")
    return (comments.where(F.col("subreddit").isNotNull() & F.col("score").isNotNull())
            .groupBy("subreddit").agg(_mean(F.col("score")).alias("mean"), first)
            .where(F.col("mean") > 0)
            .select("subreddit", F.col("w.id").alias("id"), F.col("w.author").alias("author"),
                    (-F.col("w.neg_score")).alias("score"),
                    (-F.col("w.neg_score") / F.col("mean")).alias("relative_score")))


TOP_RELATIVE_COMMENT_PER_SUBREDDIT_SQL = """
WITH s AS (SELECT * FROM comments WHERE subreddit IS NOT NULL AND score IS NOT NULL),
m AS (SELECT subreddit, AVG(score) AS mean FROM s GROUP BY subreddit HAVING AVG(score) > 0),
r AS (SELECT s.subreddit, s.id, s.author, s.score, s.retrieved_on,
             s.score / m.mean AS relative_score
      FROM s JOIN m ON s.subreddit = m.subreddit),
k AS (SELECT *, row_number() OVER (PARTITION BY subreddit
                 ORDER BY relative_score DESC, id ASC, retrieved_on DESC) AS rn FROM r)
SELECT subreddit, id, author, score, relative_score FROM k WHERE rn = 1
"""


def run_top_relative_comment_per_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_relative_comment_per_subreddit(load_table(spark, data_dir, "comments"))


# --- re-crawled records -----------------------------------------------------

def latest_comments(comments: DataFrame) -> DataFrame:
    """One record per comment id: its latest crawl (greatest retrieved_on),
    all 21 columns unchanged."""
    return latest_per_key(comments.select(*COMMENT_COLUMNS), ["id"], "retrieved_on")


LATEST_COMMENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn
  FROM comments) WHERE rn = 1
"""


def run_latest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_comments(load_table(spark, data_dir, "comments"))


def upsert_comments(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of crawled records into the comment table stored at
    ``table_path`` (keyed by id), the newest crawl of each id winning. The first
    batch creates the table; a merge that breaks off leaves it as it was."""
    merge_version(batch.select(*COMMENT_COLUMNS), table_path, ["id"], "retrieved_on")
    return read_version(spark, table_path)


def merge_monthly_crawls(comments: DataFrame, table_path: str) -> DataFrame:
    """Merge the crawls of each calendar month (UTC), in order, into the comment table at
    ``table_path``. Returns one row per month ``(month, records, inserted, replaced, stored)``:
    its records, the ids that were new or changed, and the size of the table then. On a
    rerun after a break the months already merged change nothing."""
    spark = comments.sparkSession
    months = scratch_path(spark, "monthly-crawls")
    crawled = F.date_from_unix_date(F.floor(F.col("retrieved_on") / 86400).cast("int"))
    batches = comments.select(*COMMENT_COLUMNS, F.date_format(crawled, "yyyy-MM").alias("_month"))
    # Written by month once, so each merge reads its own batch only.
    batches.write.partitionBy("_month").parquet(months)
    counts = batches.groupBy("_month").count().orderBy("_month").collect()
    report = []
    for month, records in counts:
        batch = spark.read.schema(comments.select(*COMMENT_COLUMNS).schema).parquet(f"{months}/_month={month}")
        report.append((month, records, *merge_version(batch, table_path, ["id"], "retrieved_on")))
    return spark.createDataFrame(report, "month string, records long, inserted long, replaced long, stored long")


MERGE_MONTHLY_CRAWLS_SQL = """
WITH m AS (SELECT DISTINCT id, retrieved_on, strftime(epoch_ms(retrieved_on * 1000), '%Y-%m') AS month FROM comments),
f AS (SELECT id, month, lag(month) OVER (PARTITION BY id ORDER BY month) AS earlier FROM m GROUP BY id, month),
n AS (SELECT month, COUNT(*) FILTER (earlier IS NULL) AS inserted, COUNT(earlier) AS replaced FROM f GROUP BY month)
SELECT month, (SELECT COUNT(*) FROM comments WHERE strftime(epoch_ms(retrieved_on * 1000), '%Y-%m') = month) AS records,
       inserted, replaced, CAST(SUM(inserted) OVER (ORDER BY month) AS BIGINT) AS stored
FROM n
"""


def run_merge_monthly_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_monthly_crawls(load_table(spark, data_dir, "comments"), scratch_path(spark, "comment-table"))


# --- counts and sketches ----------------------------------------------------

def subreddit_polarity_counts(comments: DataFrame) -> DataFrame:
    """``(subreddit, positive, negative)`` record counts by score sign."""
    return (comments.where(F.col("subreddit").isNotNull())
            .groupBy("subreddit")
            .agg(F.count_if(F.col("score") > 0).alias("positive"),
                 F.count_if(F.col("score") <= 0).alias("negative")))


SUBREDDIT_POLARITY_COUNTS_SQL = """
SELECT subreddit, COUNT(*) FILTER (WHERE score > 0) AS positive,
       COUNT(*) FILTER (WHERE score <= 0) AS negative
FROM comments WHERE subreddit IS NOT NULL GROUP BY subreddit
"""


def run_subreddit_polarity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return subreddit_polarity_counts(load_table(spark, data_dir, "comments"))


def comment_counts_by_day(comments: DataFrame) -> DataFrame:
    """``(subreddit, day, comments)``: distinct comment ids per forum and UTC
    day of creation; records with a non-integer creation time are ignored."""
    day = epoch_seconds_to_date(parse_long(F.col("created_utc")))
    return (comments.where(F.col("subreddit").isNotNull())
            .select("subreddit", day.alias("day"), "id")
            .where(F.col("day").isNotNull())
            .groupBy("subreddit", "day")
            .agg(F.count_distinct("id").alias("comments")))


COMMENT_COUNTS_BY_DAY_SQL = """
SELECT subreddit,
       DATE '1970-01-01' + CAST(floor(TRY_CAST(created_utc AS BIGINT) / 86400) AS INTEGER) AS day,
       COUNT(DISTINCT id) AS comments
FROM comments
WHERE subreddit IS NOT NULL AND regexp_full_match(created_utc, '[+-]?[0-9]+')
  AND TRY_CAST(created_utc AS BIGINT) IS NOT NULL
GROUP BY ALL
"""


def run_comment_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return comment_counts_by_day(load_table(spark, data_dir, "comments"))


def approx_distinct_authors(comments: DataFrame) -> DataFrame:
    """``(subreddit, authors)``: sketch estimate of distinct authors."""
    return (comments.where(F.col("subreddit").isNotNull())
            .groupBy("subreddit")
            .agg(approx_distinct(F.col("author")).alias("authors")))


def run_approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_authors(load_table(spark, data_dir, "comments"))


def approx_median_score(comments: DataFrame) -> DataFrame:
    """``(subreddit, scores, median_score)``: exact count of scores and a
    sketch median whose rank is within 0.01% of the middle."""
    return (comments.where(F.col("subreddit").isNotNull() & F.col("score").isNotNull())
            .groupBy("subreddit")
            .agg(F.count(F.col("score")).alias("scores"),
                 approx_median(F.col("score")).alias("median_score")))


def run_approx_median_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_median_score(load_table(spark, data_dir, "comments"))


# --- words that set a forum apart -------------------------------------------

def forum_keywords(comments: DataFrame, k: int = 10) -> DataFrame:
    """``(subreddit, word, count, excess, rank)``: each forum's words that occur most
    beyond what their share in all forums would give there, ties kept.

    Every comment counts once, by its latest crawl. The excess is compared as a whole
    number, scaled by the number of all words, so equal words tie exactly."""
    latest = latest_per_key(comments.select("id", "retrieved_on", "subreddit", "body"), ["id"], "retrieved_on")
    counts = (latest.where("subreddit is not null and body is not null and body != '[deleted]'")
              .select("subreddit", F.explode(word_pieces(F.col("body"))).alias("word")).where("word != ''")
              .groupBy("subreddit", F.lower("word").alias("word")).agg(F.count("*").alias("count")))
    words = counts.groupBy("word").agg(F.sum("count").alias("everywhere"))
    forums = counts.groupBy("subreddit").agg(F.sum("count").alias("forum_words"))
    whole = forums.agg(F.sum("forum_words")).scalar()
    times = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(18,0)")
    scaled = (counts.join(words, "word").join(forums, "subreddit").withColumn("all_words", whole)
              .withColumn("scaled", times("count", "all_words") - times("forum_words", "everywhere"))
              .where("scaled > 0"))
    largest = Window.partitionBy("subreddit").orderBy(F.desc("scaled"))
    return (scaled.withColumn("rank", F.rank().over(largest)).where(F.col("rank") <= k)
            .select("subreddit", "word", "count",
                    (F.col("scaled").cast("double") / F.col("all_words")).alias("excess"), "rank"))


def run_forum_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return forum_keywords(load_table(spark, data_dir, "comments"))
