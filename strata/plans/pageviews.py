"""Hourly page-view jobs over raw ``(file_name, line)`` records.

Per-hour winners use ``rank() = 1`` / partial ``min`` aggregates so that a map
task forwards only its local leaders of each hour; the overall top-k keeps the
final single-task step bounded by ``k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.pagecounts import is_article, is_ordinary_page, parse_pagecount_lines
from strata.functions.text import WHITESPACE_CLASS
from strata.operators.top import top_one_per_group, top_ties_per_group
from strata.session import scratch_path
from strata.tables import load_table

# Whitespace for the reference SQL: Python's str.split() set, spelled out for RE2.
_SQL_WS = (r"\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
           r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")
_SQL_PAT = (f"^[{_SQL_WS}]*([^{_SQL_WS}]+)[{_SQL_WS}]+([^{_SQL_WS}]+)[{_SQL_WS}]+"
            f"([0-9]+)[{_SQL_WS}]+([0-9]+)[{_SQL_WS}]*$")

# Well-formed page-view lines as (hour, language, title, views, bytes, article).
PAGECOUNTS_SQL = f"""
WITH p AS (
  SELECT substr(file_name, 12, 11) AS hour,
         regexp_extract(line, '{_SQL_PAT}', 1) AS language,
         regexp_extract(line, '{_SQL_PAT}', 2) AS title,
         TRY_CAST(regexp_extract(line, '{_SQL_PAT}', 3) AS BIGINT) AS views,
         TRY_CAST(regexp_extract(line, '{_SQL_PAT}', 4) AS BIGINT) AS bytes
  FROM pagecounts WHERE regexp_matches(line, '{_SQL_PAT}')),
w AS (
  SELECT *, language = 'en' AND title <> 'Main_Page' AND NOT starts_with(title, 'Special:')
            AS article
  FROM p WHERE views IS NOT NULL AND bytes IS NOT NULL)
"""


def split_pagecounts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)``: typed rows ``(hour, language, title, views, bytes)``
    of well-formed lines, and the ill-formed ``(file_name, line)`` records."""
    parsed = parse_pagecount_lines(raw)
    rows = parsed.where("well_formed").select("hour", "language", "title", "views", "bytes")
    rejects = parsed.where(~F.col("well_formed")).select("file_name", "line")
    return rows, rejects


def parse_pagecounts(raw: DataFrame) -> DataFrame:
    return split_pagecounts(raw)[0]


PARSE_PAGECOUNTS_SQL = PAGECOUNTS_SQL + "SELECT hour, language, title, views, bytes FROM w"


def run_parse_pagecounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_pagecounts(load_table(spark, data_dir, "pagecounts"))


def articles(pagecounts: DataFrame, lang: str = "en") -> DataFrame:
    return pagecounts.where(is_article(F.col("language"), F.col("title"), lang))


def hourly_max_views(pagecounts: DataFrame) -> DataFrame:
    """``(hour, views)``: the largest view count among article lines."""
    return articles(pagecounts).groupBy("hour").agg(F.max("views").alias("views"))


HOURLY_MAX_VIEWS_SQL = PAGECOUNTS_SQL + \
    "SELECT hour, MAX(views) AS views FROM w WHERE article GROUP BY hour"


def run_hourly_max_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_max_views(parse_pagecounts(load_table(spark, data_dir, "pagecounts")))


def hourly_top_page(pagecounts: DataFrame) -> DataFrame:
    """``(hour, views, title)``: one winner per hour, ties to the smallest
    title, ordered by hour."""
    top = top_one_per_group(articles(pagecounts), ["hour"], "views", "title")
    return top.select("hour", "views", "title").orderBy("hour")


HOURLY_TOP_PAGE_SQL = PAGECOUNTS_SQL + """
SELECT hour, views, title FROM (
  SELECT hour, views, title,
         row_number() OVER (PARTITION BY hour ORDER BY views DESC, title) AS rn
  FROM w WHERE article) WHERE rn = 1 ORDER BY hour
"""


def run_hourly_top_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_top_page(parse_pagecounts(load_table(spark, data_dir, "pagecounts")))


def hourly_top_pages(pagecounts: DataFrame) -> DataFrame:
    """``(hour, title, views)``: every article tied for the hour's most views,
    each title once, ordered by hour then title."""
    top = top_ties_per_group(articles(pagecounts), ["hour"], "views")
    return top.select("hour", "title", "views").distinct().orderBy("hour", "title")


HOURLY_TOP_PAGES_SQL = PAGECOUNTS_SQL + """
SELECT DISTINCT hour, title, views FROM (
  SELECT hour, title, views, rank() OVER (PARTITION BY hour ORDER BY views DESC) AS rk
  FROM w WHERE article) WHERE rk = 1 ORDER BY hour, title
"""


def run_hourly_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_top_pages(parse_pagecounts(load_table(spark, data_dir, "pagecounts")))


def hourly_top_pages_by_language(pagecounts: DataFrame) -> DataFrame:
    """``(hour, language, title, views)``: pages tied for the most views per
    hour and language, main and special pages excluded."""
    ordinary = pagecounts.where(is_ordinary_page(F.col("title")))
    top = top_ties_per_group(ordinary, ["hour", "language"], "views")
    return top.select("hour", "language", "title", "views").distinct()


HOURLY_TOP_PAGES_BY_LANGUAGE_SQL = PAGECOUNTS_SQL + """
SELECT DISTINCT hour, language, title, views FROM (
  SELECT *, rank() OVER (PARTITION BY hour, language ORDER BY views DESC) AS rk
  FROM w WHERE title <> 'Main_Page' AND NOT starts_with(title, 'Special:')) WHERE rk = 1
"""


def run_hourly_top_pages_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_top_pages_by_language(parse_pagecounts(load_table(spark, data_dir, "pagecounts")))


def daily_views_by_language(pagecounts: DataFrame) -> DataFrame:
    """``(day, language, views, lines)`` over all well-formed lines."""
    day = F.try_to_date(F.substring("hour", 1, 8), "yyyyMMdd")
    return (pagecounts.select(day.alias("day"), "language", "views")
            .groupBy("day", "language")
            .agg(F.sum("views").alias("views"), F.count("*").alias("lines")))


DAILY_VIEWS_BY_LANGUAGE_SQL = PAGECOUNTS_SQL + """
SELECT CAST(strptime(substr(hour, 1, 8), '%Y%m%d') AS DATE) AS day, language,
       CAST(SUM(views) AS BIGINT) AS views, COUNT(*) AS lines
FROM w GROUP BY ALL
"""


def run_daily_views_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_views_by_language(parse_pagecounts(load_table(spark, data_dir, "pagecounts")))


def top_pages_overall(pagecounts: DataFrame, k: int = 10) -> DataFrame:
    """``(title, views, rank)``: article titles whose total views rank in the
    top ``k`` (rank = 1 + titles with a strictly greater total; ties kept).

    Totals are aggregated per title; the ``k`` largest distinct totals (and
    how many titles share each) are found with a bounded top-k, ranked, and
    broadcast back; that side has at most ``k`` rows by construction."""
    totals = articles(pagecounts).groupBy("title").agg(F.sum("views").alias("views"))
    per_total = totals.groupBy("views").agg(F.count("*").alias("titles"))
    top_totals = per_total.orderBy(F.desc("views")).limit(k)
    above = Window.orderBy(F.desc("views")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (top_totals
              .withColumn("rank", (F.coalesce(F.sum("titles").over(above), F.lit(0)) + 1)
                          .cast("int"))
              .where(F.col("rank") <= k).select("views", "rank"))
    return totals.join(F.broadcast(ranked), "views").select("title", "views", "rank")


TOP_PAGES_OVERALL_SQL = PAGECOUNTS_SQL + """
, t AS (SELECT title, CAST(SUM(views) AS BIGINT) AS views FROM w WHERE article GROUP BY title)
SELECT title, views, rank FROM (
  SELECT title, views, CAST(rank() OVER (ORDER BY views DESC) AS INTEGER) AS rank FROM t)
WHERE rank <= 10
"""


def run_top_pages_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pages_overall(parse_pagecounts(load_table(spark, data_dir, "pagecounts")))


def trending_pages(pagecounts: DataFrame, k: int = 10) -> DataFrame:
    """``(day, title, views, previous, rise, rank)``: the article pages whose views
    rose most against the day before, ties kept. Days that follow a day without any
    article views have nothing to compare with and give no rows.

    Each daily total also counts as the next day's ``previous``, so one aggregation
    takes the place of a join of the table with itself."""
    day = F.try_to_date(F.substring("hour", 1, 8), "yyyyMMdd")
    daily = (articles(pagecounts).select(day.alias("day"), "title", "views").where("day is not null")
             .groupBy("day", "title").agg(F.sum("views").alias("views")))
    none = F.lit(0).cast("long")
    both = (daily.select("day", "title", "views", none.alias("previous"))
            .unionByName(daily.select(F.date_add("day", 1).alias("day"), "title", none.alias("views"),
                                      F.col("views").alias("previous")))
            .groupBy("day", "title").agg(F.sum("views").alias("views"), F.sum("previous").alias("previous"))
            .withColumn("rise", F.col("views") - F.col("previous")).where("rise > 0"))
    comparable = daily.select(F.date_add("day", 1).alias("day")).distinct()
    largest = Window.partitionBy("day").orderBy(F.desc("rise"))
    return (both.join(comparable, "day", "left_semi")
            .withColumn("rank", F.rank().over(largest)).where(F.col("rank") <= k))


TRENDING_PAGES_SQL = PAGECOUNTS_SQL + """
, d AS (SELECT CAST(try_strptime(substr(hour, 1, 8), '%Y%m%d') AS DATE) AS day, title,
               CAST(SUM(views) AS BIGINT) AS views
        FROM w WHERE article GROUP BY 1, 2),
r AS (SELECT d.day, d.title, d.views, COALESCE(p.views, 0) AS previous, d.views - COALESCE(p.views, 0) AS rise
      FROM d LEFT JOIN d p ON p.title = d.title AND p.day = d.day - 1
      WHERE d.day - 1 IN (SELECT day FROM d))
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY rise DESC) AS INTEGER) AS rank FROM r)
WHERE rise > 0 AND rank <= 10
"""


def run_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_pages(parse_pagecounts(load_table(spark, data_dir, "pagecounts")))


def split_archive(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` of archive lines, ``stamp language title views bytes``.

    Rows are typed as in ``parse_pagecounts``; rejects keep their ``line`` unchanged.
    Both have ``hour``, the first 11 characters of the line."""
    stamp = f"^[{WHITESPACE_CLASS}]*[^{WHITESPACE_CLASS}]+[{WHITESPACE_CLASS}]+"
    # Without its stamp, a well-formed line is one of an hourly file.
    parsed = parse_pagecount_lines(lines.select(
        F.col("line").alias("file_name"),
        F.when(F.col("line").rlike(stamp), F.regexp_replace("line", stamp, "")).alias("line")))
    parsed = (parsed.withColumn("hour", F.substring("file_name", 1, 11))
              .withColumn("well_formed", F.coalesce("well_formed", F.lit(False))))
    return (parsed.where("well_formed").select("hour", "language", "title", "views", "bytes"),
            parsed.where("not well_formed").select("hour", F.col("file_name").alias("line")))


def load_pageview_archive(lines: DataFrame, table_path: str, rejects_path: str) -> DataFrame:
    """Write the typed rows and the rejected lines of an archive as Parquet and
    return ``(hour, loaded, rejected, views, bytes)``, read from what was written."""
    spark = lines.sparkSession
    for part, path in zip(split_archive(lines), (table_path, rejects_path)):
        part.write.parquet(path)
    none = F.lit(0).cast("long")
    rows = spark.read.parquet(table_path).select("hour", "views", "bytes", F.lit(1).alias("ok"))
    rejects = spark.read.parquet(rejects_path).select(
        "hour", none.alias("views"), none.alias("bytes"), F.lit(0).alias("ok"))
    total = lambda c: F.sum(F.col(c).cast("decimal(28,0)")).cast("decimal(38,0)").alias(c)
    return rows.unionByName(rejects).groupBy("hour").agg(
        F.count_if(F.col("ok") == 1).alias("loaded"),
        F.count_if(F.col("ok") == 0).alias("rejected"), total("views"), total("bytes"))


DAILY_PAGES_SCHEMA = ("day date, language string, title string, views decimal(38,0), "
                      "hours array<decimal(38,0)>")


def daily_pages(raw: DataFrame) -> DataFrame:
    """``(day, language, title, views, hours)`` of hourly files: a page's views on a day, and
    in each of its 24 hours. Ill-formed lines and files without a valid day and hour in their
    name are ignored."""
    hour = F.substring("hour", 10, 2)
    lines = parse_pagecounts(raw).where(F.col("hour").rlike("^[0-9]{8}.([01][0-9]|2[0-3])$")).select(
        F.try_to_date(F.substring("hour", 1, 8), "yyyyMMdd").alias("day"), "language", "title",
        hour.cast("int").alias("hour"), F.col("views").cast("decimal(28,0)").alias("views"))
    hourly = [F.coalesce(F.sum(F.when(F.col("hour") == h, F.col("views"))), F.lit(0)).cast("decimal(38,0)")
              for h in range(24)]
    return lines.where("day is not null").groupBy("day", "language", "title").agg(
        F.sum("views").cast("decimal(38,0)").alias("views"), F.array(*hourly).alias("hours"))


def daily_page_archive(raw: DataFrame, path: str) -> DataFrame:
    """Store the daily pages of ``raw`` at ``path``, a folder for each day, and return the whole
    archive. Days that ``raw`` holds replace their former rows; other days stay as they are."""
    (daily_pages(raw).write.partitionBy("day").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))
    archive = raw.sparkSession.read.schema(DAILY_PAGES_SCHEMA).parquet(path)
    return archive.select("day", "language", "title", "views", "hours")


def run_daily_page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_page_archive(load_table(spark, data_dir, "pagecounts"), scratch_path(spark, "daily-pages"))
