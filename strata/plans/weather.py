"""Weather station jobs over daily readings ``(station, date, observation,
value, mflag, qflag, sflag, obstime)``; values are tenths of a degree and a
reading is valid when ``qflag`` is null or empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.tables import load_table


def valid_reading():
    return F.col("qflag").isNull() | (F.col("qflag") == "")


def weather_tmax(observations: DataFrame, prefix: str = "CA") -> DataFrame:
    """``(station, date, tmax)`` in degrees for valid TMAX readings of stations
    whose id starts with ``prefix``; repeats kept."""
    return (observations
            .where(valid_reading() & (F.col("observation") == "TMAX")
                   & F.col("station").startswith(prefix))
            .select("station", "date", (F.col("value") / 10).alias("tmax")))


WEATHER_TMAX_SQL = """
SELECT station, date, value / 10 AS tmax FROM observations
WHERE (qflag IS NULL OR qflag = '') AND observation = 'TMAX' AND starts_with(station, 'CA')
"""


def run_weather_tmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_tmax(load_table(spark, data_dir, "observations"))


def daily_extremes(observations: DataFrame) -> DataFrame:
    """``(station, date, hi, lo)``: largest valid TMAX and smallest valid TMIN
    value (tenths) of each station-day having both. One aggregation replaces
    a TMAX/TMIN self-join, so repeated readings cannot multiply rows."""
    valid = valid_reading()
    hi = F.max(F.when(valid & (F.col("observation") == "TMAX"), F.col("value")))
    lo = F.min(F.when(valid & (F.col("observation") == "TMIN"), F.col("value")))
    return (observations
            .where(F.col("observation").isin("TMAX", "TMIN"))
            .groupBy("station", "date").agg(hi.alias("hi"), lo.alias("lo"))
            .where(F.col("hi").isNotNull() & F.col("lo").isNotNull()))


def daily_temp_range(observations: DataFrame) -> DataFrame:
    """``(station, date, tmax, tmin, range)`` in degrees, range = tmax - tmin."""
    d = daily_extremes(observations)
    tmax, tmin = F.col("hi") / 10, F.col("lo") / 10
    return d.select("station", "date", tmax.alias("tmax"), tmin.alias("tmin"),
                    (tmax - tmin).alias("range"))


DAILY_TEMP_RANGE_SQL = """
WITH d AS (
  SELECT station, date,
         MAX(value) FILTER (WHERE (qflag IS NULL OR qflag = '') AND observation = 'TMAX') AS hi,
         MIN(value) FILTER (WHERE (qflag IS NULL OR qflag = '') AND observation = 'TMIN') AS lo
  FROM observations GROUP BY station, date)
SELECT station, date, hi / 10 AS tmax, lo / 10 AS tmin, hi / 10 - lo / 10 AS range
FROM d WHERE hi IS NOT NULL AND lo IS NOT NULL
"""


def run_daily_temp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_temp_range(load_table(spark, data_dir, "observations"))


def max_temp_range(observations: DataFrame) -> DataFrame:
    """``(date, station, range)``: for each date every station with the day's
    largest range (largest TMAX - smallest TMIN, in degrees), ordered by date
    and station.

    Ranges are compared as integer tenths; the per-date maxima are a small
    aggregate joined back to the station-days."""
    d = daily_extremes(observations).withColumn("diff", F.col("hi") - F.col("lo"))
    best = d.groupBy("date").agg(F.max("diff").alias("diff"))
    return (d.join(best, ["date", "diff"])
            .select("date", "station", (F.col("diff") / 10).alias("range"))
            .orderBy("date", "station"))


MAX_TEMP_RANGE_SQL = """
WITH d AS (
  SELECT station, date,
         MAX(value) FILTER (WHERE (qflag IS NULL OR qflag = '') AND observation = 'TMAX') -
         MIN(value) FILTER (WHERE (qflag IS NULL OR qflag = '') AND observation = 'TMIN') AS diff
  FROM observations GROUP BY station, date),
m AS (SELECT date, MAX(diff) AS diff FROM d WHERE diff IS NOT NULL GROUP BY date)
SELECT d.date, d.station, d.diff / 10 AS range FROM d JOIN m ON d.date = m.date AND d.diff = m.diff
ORDER BY d.date, d.station
"""


def run_max_temp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_temp_range(load_table(spark, data_dir, "observations"))


def station_coverage(observations: DataFrame) -> DataFrame:
    """``(station, days, tmax_days, tmin_days, flagged)``.

    Two partial aggregations (station-day, then station) replace three
    distinct counts, which Spark would otherwise expand into three copies of
    every row."""
    valid = valid_reading()
    per_day = observations.groupBy("station", "date").agg(
        F.max(valid & (F.col("observation") == "TMAX")).alias("has_tmax"),
        F.max(valid & (F.col("observation") == "TMIN")).alias("has_tmin"),
        F.count_if(~valid).alias("flagged"))
    return per_day.groupBy("station").agg(
        F.count("*").alias("days"),
        F.count_if("has_tmax").alias("tmax_days"),
        F.count_if("has_tmin").alias("tmin_days"),
        F.sum("flagged").alias("flagged"))


STATION_COVERAGE_SQL = """
SELECT station, COUNT(DISTINCT date) AS days,
       COUNT(DISTINCT date) FILTER (WHERE (qflag IS NULL OR qflag = '') AND observation = 'TMAX') AS tmax_days,
       COUNT(DISTINCT date) FILTER (WHERE (qflag IS NULL OR qflag = '') AND observation = 'TMIN') AS tmin_days,
       COUNT(*) FILTER (WHERE NOT (qflag IS NULL OR qflag = '')) AS flagged
FROM observations GROUP BY station
"""


def run_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_coverage(load_table(spark, data_dir, "observations"))
