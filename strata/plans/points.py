"""Point messages ``(partition, offset, timestamp, key, value, topic)`` read
as a static table: parsing and the least-squares fit of y on x."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.messages import decode_points
from strata.operators.stats import ols_intercept, ols_slope
from strata.tables import load_table

MESSAGE_KEY = ["partition", "offset"]


def split_points(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(points, rejects)``: distinct messages (by partition and offset;
    redeliveries are identical copies) decoded to ``(partition, offset, x, y)``,
    and the invalid ones as ``(partition, offset, value)``."""
    decoded = decode_points(messages.dropDuplicates(MESSAGE_KEY))
    points = decoded.where("valid").select("partition", "offset", "x", "y")
    rejects = decoded.where(~F.col("valid")).select("partition", "offset", "value")
    return points, rejects


def parse_points(messages: DataFrame) -> DataFrame:
    return split_points(messages)[0]


_SQL_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
POINTS_SQL = f"""
WITH m AS (SELECT DISTINCT partition, "offset", value FROM points),
f AS (SELECT partition, "offset", string_split(decode(value), ' ') AS f FROM m),
v AS (
  SELECT partition, "offset", TRY_CAST(f[1] AS DOUBLE) AS x, TRY_CAST(f[2] AS DOUBLE) AS y
  FROM f WHERE regexp_full_match(f[1], '{_SQL_NUM}') AND regexp_full_match(f[2], '{_SQL_NUM}')),
ok AS (SELECT * FROM v WHERE isfinite(x) AND isfinite(y))
"""

PARSE_POINTS_SQL = POINTS_SQL + 'SELECT partition, "offset", x, y FROM ok'


def run_parse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_points(load_table(spark, data_dir, "points"))


def regression(points: DataFrame) -> DataFrame:
    """``(n, beta, alpha)``: least-squares slope and intercept of y on x over
    decoded points; both null for no points or a constant x."""
    return points.agg(F.count("*").alias("n"),
                      ols_slope(F.col("y"), F.col("x")).alias("beta"),
                      ols_intercept(F.col("y"), F.col("x")).alias("alpha"))


def points_regression(messages: DataFrame) -> DataFrame:
    return regression(parse_points(messages))


POINTS_REGRESSION_SQL = POINTS_SQL + \
    "SELECT COUNT(*) AS n, regr_slope(y, x) AS beta, regr_intercept(y, x) AS alpha FROM ok"


def run_points_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return points_regression(load_table(spark, data_dir, "points"))
