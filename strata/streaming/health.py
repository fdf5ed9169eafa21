"""Delivery counts of a message stream, exact without remembering every message.

What has been seen of a partition is kept as ranges of offsets. While offsets arrive
without gaps that is a single range, however long the stream runs; a gap adds one, and
a late message closes it. Each micro-batch stores its own counts and then, as its last
step, one small file with the ranges so far. A batch that breaks off before is repeated
and one that is replayed after it is skipped, so every message counts once.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.messages import decode_points
from strata.plans.points import MESSAGE_KEY
from strata.session import scratch_path
from strata.streaming.regression import message_files
from strata.tables import read_if_present, table_glob

OFFSETS_PER_TASK = 1 << 16


def _joined_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Join ranges ``(keys..., first, last)`` that overlap or follow each other."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("long")
    return (ranges.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
            .groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def count_batch(messages: DataFrame, batch_id: int, path: str) -> None:
    """Add one micro-batch to the counts at ``path``, once."""
    spark = messages.sparkSession
    done = f"{path}/ranges/batch={batch_id}"
    if read_if_present(spark, done) is not None:
        return
    load = f"{batch_id}-{uuid4().hex}"
    seen = (spark.read.parquet(f"{path}/ranges/batch={batch_id - 1}").select("partition", "first", "last") if batch_id
            else spark.createDataFrame([], "partition int, first long, last long"))
    delivered = messages.groupBy(*MESSAGE_KEY).agg(
        F.count("*").alias("deliveries"), F.min(F.struct("timestamp", "value")).alias("message"))
    known = seen.groupBy("partition").agg(F.collect_list(F.struct("first", "last")).alias("seen"))
    is_known = F.exists("seen", lambda r: F.col("offset").between(r["first"], r["last"]))
    new = (~F.coalesce(is_known, F.lit(False))).cast("long")
    judged = decode_points(delivered.join(known, "partition", "left").select(
        *MESSAGE_KEY, "deliveries", "message.*", new.alias("new")))
    minute = F.date_trunc("minute", F.col("timestamp")).cast("timestamp_ntz")
    (judged.groupBy("partition", minute.alias("minute"))
     .agg(F.sum("new").alias("messages"), F.sum(F.col("deliveries") - F.col("new")).alias("redelivered"),
          F.sum(F.when(F.col("valid"), 0).otherwise(F.col("new"))).alias("invalid"))
     .write.parquet(f"{path}/counts/load={load}"))

    # Runs of offsets are formed in short stretches first, so a busy partition is spread.
    stretch = F.floor(F.col("offset") / OFFSETS_PER_TASK).alias("stretch")
    single = messages.select("partition", stretch, F.col("offset").alias("first"), F.col("offset").alias("last")).distinct()
    runs = _joined_ranges(single, "partition", "stretch").drop("stretch")
    (_joined_ranges(runs.unionByName(seen), "partition").withColumn("load", F.lit(load))
     .coalesce(1).write.parquet(done))


def start_stream_health(messages: DataFrame, path: str, available_now: bool = False) -> StreamingQuery:
    """Count a stream of messages at ``path``, from where it stopped last."""
    writer = (messages.writeStream.option("checkpointLocation", f"{path}/checkpoint")
              .foreachBatch(lambda batch, batch_id: count_batch(batch, batch_id, path)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_health(spark: SparkSession, path: str) -> DataFrame:
    """``(partition, minute, messages, redelivered, invalid)`` so far: distinct messages,
    deliveries beyond the first of each, and distinct messages that are no two numbers."""
    loads = spark.read.parquet(f"{path}/ranges").select("load").distinct()
    return (spark.read.parquet(f"{path}/counts").join(loads, "load", "left_semi").groupBy("partition", "minute")
            .agg(*[F.sum(c).alias(c) for c in ("messages", "redelivered", "invalid")]))


def missing_offsets(spark: SparkSession, path: str) -> DataFrame:
    """``(partition, first, last)``: ranges of offsets between a partition's first and last that
    have not arrived."""
    ranges = spark.read.parquet(f"{path}/ranges")
    newest = ranges.where(F.col("batch") == ranges.agg(F.max("batch")).first()[0])
    after = F.lead("first").over(Window.partitionBy("partition").orderBy("first"))
    return (newest.select("partition", (F.col("last") + 1).alias("first"), (after - 1).alias("last"))
            .where("last is not null"))


_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
STREAM_HEALTH_SQL = f"""
WITH m AS (SELECT partition, "offset", any_value(timestamp) AS timestamp, any_value(value) AS value, COUNT(*) AS n
           FROM points GROUP BY ALL),
f AS (SELECT *, string_split(decode(value), ' ') AS f FROM m)
SELECT partition, date_trunc('minute', timestamp::TIMESTAMP) AS minute, COUNT(*) AS messages,
       CAST(SUM(n - 1) AS BIGINT) AS redelivered,
       COUNT(*) FILTER (NOT coalesce(regexp_full_match(f[1], '{_NUMBER}') AND regexp_full_match(f[2], '{_NUMBER}')
         AND isfinite(TRY_CAST(f[1] AS DOUBLE)) AND isfinite(TRY_CAST(f[2] AS DOUBLE)), false)) AS invalid
FROM f GROUP BY ALL
"""


def run_live_stream_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ``points`` table of ``data_dir`` to its end; the counts then."""
    path = scratch_path(spark, "stream-health")
    start_stream_health(message_files(spark, table_glob(data_dir, "points")), path, available_now=True).awaitTermination()
    return stream_health(spark, path)
