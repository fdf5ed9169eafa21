"""Web-server log jobs: parsing, loading into a keyed table, per-host and
per-path traffic, the request/bytes correlation and sketches.

One crawler host may send a large share of all requests; every per-host
result is a partial-then-final aggregate, and the keyed table is range
partitioned on ``(host, id)`` so a busy host spreads over several files.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.logs import parse_access_log
from strata.operators.stats import approx_distinct, pearson
from strata.session import scratch_path
from strata.sources.keyed import append_keyed, read_keyed
from strata.tables import load_table

LOG_KEYS = ["host", "id"]

# Parsed log lines (host, datetime, path, bytes) for the reference SQL.
_SQL_PAT = r'^(\S+) - - \[(\S+) [+-][0-9]+\] "[A-Z]+ (\S+) HTTP/[0-9]\.[0-9]" [0-9]+ ([0-9]+)$'
ACCESS_LOGS_SQL = f"""
WITH logs AS (
  SELECT regexp_extract(line, '{_SQL_PAT}', 1) AS host,
         try_strptime(regexp_extract(line, '{_SQL_PAT}', 2), '%d/%b/%Y:%H:%M:%S') AS datetime,
         regexp_extract(line, '{_SQL_PAT}', 3) AS path,
         CAST(regexp_extract(line, '{_SQL_PAT}', 4) AS BIGINT) AS bytes
  FROM log_lines WHERE regexp_matches(line, '{_SQL_PAT}'))
"""


def parse_access_logs(lines: DataFrame) -> DataFrame:
    """``(host, datetime, path, bytes)`` for every line in Common Log Format;
    other lines are dropped. Accepts a ``line`` or a text reader's ``value``
    column, so plain or gzipped log files can be passed straight in."""
    col = "line" if "line" in lines.columns else "value"
    return parse_access_log(lines, col)


PARSE_ACCESS_LOGS_SQL = ACCESS_LOGS_SQL + "SELECT host, datetime, path, bytes FROM logs"


def run_parse_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_logs(load_table(spark, data_dir, "log_lines"))


def with_ids(logs: DataFrame, id_expr: Column | str | None = None) -> DataFrame:
    """``(host, id, bytes, datetime, path)``; ``id_expr`` (a Column or SQL text)
    replaces the default, a random UUID per row, for repeatable loads. The seed of
    the random ids is part of the plan, so a retried task gives the same ones."""
    if id_expr is None:
        ident = F.expr("uuid()")
    elif isinstance(id_expr, str):
        ident = F.expr(id_expr)
    else:
        ident = id_expr
    return logs.select("host", ident.cast("string").alias("id"), "bytes", "datetime", "path")


def load_access_logs(lines: DataFrame, table_path: str,
                     id_expr: Column | str | None = None) -> None:
    """Parse ``lines``, give each row an id and append the rows to the keyed
    table at ``table_path`` (rows grouped by host, sorted by host and id)."""
    append_keyed(with_ids(parse_access_logs(lines), id_expr), table_path, LOG_KEYS)


def run_load_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "access-logs")
    load_access_logs(load_table(spark, data_dir, "log_lines"), path)
    return read_keyed(spark, path)


def host_traffic(logs: DataFrame) -> DataFrame:
    """``(host, count_requests, sum_request_bytes)``."""
    return logs.groupBy("host").agg(F.count("*").alias("count_requests"),
                                    F.sum("bytes").alias("sum_request_bytes"))


HOST_TRAFFIC_SQL = ACCESS_LOGS_SQL + """
SELECT host, COUNT(*) AS count_requests, CAST(SUM(bytes) AS BIGINT) AS sum_request_bytes
FROM logs GROUP BY host
"""


def run_host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_traffic(parse_access_logs(load_table(spark, data_dir, "log_lines")))


def traffic_correlation(logs: DataFrame) -> DataFrame:
    """``(r, r2)``: Pearson correlation across hosts of requests and bytes;
    null for fewer than two hosts or a constant measure."""
    t = host_traffic(logs)
    r = pearson(F.col("count_requests").cast("double"), F.col("sum_request_bytes").cast("double"))
    return t.agg(r.alias("r")).select("r", (F.col("r") * F.col("r")).alias("r2"))


TRAFFIC_CORRELATION_SQL = ACCESS_LOGS_SQL + """
, h AS (SELECT host, COUNT(*)::DOUBLE AS x, SUM(bytes)::DOUBLE AS y FROM logs GROUP BY host),
c AS (SELECT CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS r FROM h)
SELECT r, r * r AS r2 FROM c
"""


def run_traffic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_correlation(parse_access_logs(load_table(spark, data_dir, "log_lines")))


def total_bytes(logs: DataFrame) -> DataFrame:
    """``(bytes)``: the sum over the whole table; null for an empty one."""
    return logs.agg(F.sum("bytes").alias("bytes"))


TOTAL_BYTES_SQL = ACCESS_LOGS_SQL + "SELECT CAST(SUM(bytes) AS BIGINT) AS bytes FROM logs"


def run_total_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log lines into a keyed table, then sum it read in full."""
    return total_bytes(run_load_access_logs(spark, data_dir))


def host_daily_traffic(logs: DataFrame) -> DataFrame:
    """``(host, day, requests, bytes)`` over rows with a valid time."""
    return (logs.where(F.col("datetime").isNotNull())
            .groupBy("host", F.to_date("datetime").alias("day"))
            .agg(F.count("*").alias("requests"), F.sum("bytes").alias("bytes")))


HOST_DAILY_TRAFFIC_SQL = ACCESS_LOGS_SQL + """
SELECT host, CAST(datetime AS DATE) AS day, COUNT(*) AS requests,
       CAST(SUM(bytes) AS BIGINT) AS bytes
FROM logs WHERE datetime IS NOT NULL GROUP BY ALL
"""


def run_host_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_daily_traffic(parse_access_logs(load_table(spark, data_dir, "log_lines")))


def path_traffic(logs: DataFrame) -> DataFrame:
    """``(path, requests, bytes, hosts)``: hosts counts distinct hosts."""
    return logs.groupBy("path").agg(F.count("*").alias("requests"),
                                    F.sum("bytes").alias("bytes"),
                                    F.count_distinct("host").alias("hosts"))


PATH_TRAFFIC_SQL = ACCESS_LOGS_SQL + """
SELECT path, COUNT(*) AS requests, CAST(SUM(bytes) AS BIGINT) AS bytes,
       COUNT(DISTINCT host) AS hosts
FROM logs GROUP BY path
"""


def run_path_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return path_traffic(parse_access_logs(load_table(spark, data_dir, "log_lines")))


def approx_distinct_hosts_per_day(logs: DataFrame) -> DataFrame:
    """``(day, hosts)``: sketch estimate of distinct hosts per day."""
    return (logs.where(F.col("datetime").isNotNull())
            .groupBy(F.to_date("datetime").alias("day"))
            .agg(approx_distinct(F.col("host")).alias("hosts")))


def run_approx_distinct_hosts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_hosts_per_day(parse_access_logs(load_table(spark, data_dir, "log_lines")))


def _join_visits(parts: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Join stretches of requests that follow each other by at most the gap."""
    order = Window.partitionBy(*keys).orderBy("started", "ended")
    silence = F.col("started") - F.lag("ended").over(order)
    begins = F.coalesce(silence > F.make_dt_interval(secs=F.lit(gap_seconds)), F.lit(True))
    return (parts.withColumn("begins", begins.cast("long"))
            .withColumn("visit", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "visit")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                 F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
            .drop("visit"))


def host_visits(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``(host, started, ended, requests, bytes)``: a host's requests belong to one
    visit while each follows the one before by at most ``gap_minutes``.

    Visits are formed within each day first and joined across midnight after that,
    so a busy host's requests spread over as many tasks as there are days."""
    requests = (logs.where(F.col("datetime").isNotNull())
                .groupBy("host", F.col("datetime").alias("started"))
                .agg(F.count("*").alias("requests"), F.sum("bytes").alias("bytes"))
                .select("host", F.to_date("started").alias("day"), "started",
                        F.col("started").alias("ended"), "requests", "bytes"))
    daily = _join_visits(requests, ["host", "day"], 60 * gap_minutes)
    return _join_visits(daily.drop("day"), ["host"], 60 * gap_minutes).select(
        "host", "started", "ended", "requests", "bytes")


HOST_VISITS_SQL = ACCESS_LOGS_SQL + """
, s AS (SELECT *, CASE WHEN datetime - lag(datetime) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
        FROM logs WHERE datetime IS NOT NULL WINDOW w AS (PARTITION BY host ORDER BY datetime)),
v AS (SELECT *, SUM(begins) OVER (PARTITION BY host ORDER BY datetime) AS visit FROM s)
SELECT host, MIN(datetime) AS started, MAX(datetime) AS ended, COUNT(*) AS requests,
       CAST(SUM(bytes) AS BIGINT) AS bytes
FROM v GROUP BY host, visit
"""


def run_host_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_visits(parse_access_logs(load_table(spark, data_dir, "log_lines")))
