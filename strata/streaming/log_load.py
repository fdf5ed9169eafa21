"""A stream of web-server log lines into a stored table, with hourly totals.

Each micro-batch writes its rows and rejects to new folders and then, as its last
step, one small file: the folders' name and the totals so far, its own hours added to
those of the batch before. Rows count once that file exists. A batch that breaks off
before leaves nothing that readers see and is repeated; one that is replayed after it
is skipped. The stream's checkpoint lies beside the table, so the two stay together.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.logs import ACCESS_LOG_PATTERN
from strata.plans.logs import ACCESS_LOGS_SQL, LOG_KEYS, parse_access_logs, with_ids
from strata.session import scratch_path
from strata.tables import read_if_present, table_glob

TOTALS = "array<struct<hour: timestamp_ntz, requests: bigint, bytes: bigint>>"


def _hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour").agg(F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))


def store_batch(lines: DataFrame, batch_id: int, path: str) -> None:
    """Store the ``line``s of one micro-batch in the table at ``path``, once."""
    spark = lines.sparkSession
    done = f"{path}/batches/batch={batch_id}"
    if read_if_present(spark, done) is not None:
        return
    folder = f"{batch_id}-{uuid4().hex}"
    rows = with_ids(parse_access_logs(lines))
    (rows.repartitionByRange(*LOG_KEYS).sortWithinPartitions(*LOG_KEYS)
     .write.parquet(f"{path}/rows/load={folder}"))
    rejects = lines.where(~F.coalesce(F.col("line").rlike(ACCESS_LOG_PATTERN), F.lit(False)))
    rejects.select("line").write.parquet(f"{path}/rejects/load={folder}")

    hours = (spark.read.parquet(f"{path}/rows/load={folder}").where("datetime is not null")
             .select(F.date_trunc("hour", "datetime").cast("timestamp_ntz").alias("hour"),
                     F.lit(1).cast("long").alias("requests"), "bytes"))
    hours = _hourly(hours)
    if batch_id:
        before = spark.read.parquet(f"{path}/batches/batch={batch_id - 1}")
        hours = _hourly(hours.unionByName(before.select(F.inline("hours"))))
    # One row of one file, so it appears whole or not at all. Hours are few: 8,766 a year.
    (hours.agg(F.collect_list(F.struct("hour", "requests", "bytes")).cast(TOTALS).alias("hours"))
     .select(F.lit(folder).alias("load"), "hours").coalesce(1).write.parquet(done))


def start_log_load(lines: DataFrame, path: str, available_now: bool = False) -> StreamingQuery:
    """Load a stream of ``line``s into the table at ``path``, from where it stopped last."""
    writer = (lines.select("line").writeStream.option("checkpointLocation", f"{path}/checkpoint")
              .foreachBatch(lambda batch, batch_id: store_batch(batch, batch_id, path)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _loaded(spark: SparkSession, path: str, part: str) -> DataFrame:
    loads = spark.read.parquet(f"{path}/batches").select("load")
    return spark.read.parquet(f"{path}/{part}").join(loads, "load", "left_semi").drop("load")


def stored_logs(spark: SparkSession, path: str) -> DataFrame:
    """``(host, id, bytes, datetime, path)``: every line that parsed, once."""
    return _loaded(spark, path, "rows")


def rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line)``: every line that did not parse, once."""
    return _loaded(spark, path, "rejects")


def hourly_traffic(spark: SparkSession, path: str) -> DataFrame:
    """``(hour, requests, bytes)`` of all batches so far. Lines of an impossible time are in
    the table but in no hour."""
    batches = spark.read.parquet(f"{path}/batches")
    newest = batches.agg(F.max("batch")).first()[0]
    return batches.where(F.col("batch") == newest).select(F.inline("hours"))


HOURLY_TRAFFIC_SQL = ACCESS_LOGS_SQL + """
SELECT date_trunc('hour', datetime) AS hour, COUNT(*) AS requests, CAST(SUM(bytes) AS BIGINT) AS bytes
FROM logs WHERE datetime IS NOT NULL GROUP BY ALL
"""


def run_live_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ``log_lines`` table of ``data_dir`` into a new stored table; its totals at the end."""
    path = scratch_path(spark, "live-logs")
    lines = spark.readStream.schema("line string").parquet(table_glob(data_dir, "log_lines"))
    start_log_load(lines, path, available_now=True).awaitTermination()
    return hourly_traffic(spark, path)
