"""Running least-squares fit of y on x over a stream of ``x y`` messages.

The query deduplicates redelivered messages by ``(partition, offset)``,
decodes them and keeps one global aggregation state (count plus the
co-moments behind ``regr_slope`` / ``regr_intercept``). After every
micro-batch the updated estimate is handed to the sink. State and source
offsets live in the checkpoint location, so a restarted query resumes without
losing or recounting messages. The deduplication state holds one key per
message ever seen; for long-running topics use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.functions.messages import decode_points
from strata.plans.points import MESSAGE_KEY, regression
from strata.sources.schemas import MESSAGE_SCHEMA

DEFAULT_TIMEOUT = 600


def subscribe(spark: SparkSession, topic: str, bootstrap_servers: str,
              **options) -> DataFrame:
    """A Kafka topic as a streaming DataFrame of messages."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).options(**options).load())


def message_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Message files (Parquet, one folder or glob) as a streaming DataFrame;
    stands in for a topic in tests and replays."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_regression(messages: DataFrame) -> DataFrame:
    """Streaming ``(n, beta, alpha)`` over every valid distinct message so far."""
    decoded = decode_points(messages.dropDuplicates(MESSAGE_KEY))
    return regression(decoded.where("valid"))


def start_regression(messages: DataFrame, checkpoint_location: str,
                     sink: Callable[[DataFrame, int], None] | str = "console",
                     output_mode: str = "update",
                     available_now: bool = False) -> StreamingQuery:
    """Start the running fit. ``sink`` is a ``foreachBatch`` function or a
    sink format name (``console``, ``memory``...)."""
    writer = (stream_regression(messages).writeStream
              .outputMode(output_mode)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.foreachBatch(sink) if callable(sink) else writer.format(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def overwrite_estimate(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink keeping the latest estimate as a one-row table
    at ``path``. Rewriting the whole estimate makes a replayed batch harmless."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("n", "beta", "alpha").write.mode("overwrite").parquet(path)
    return write


def run_for(query: StreamingQuery, timeout: float = DEFAULT_TIMEOUT) -> None:
    """Let ``query`` run for at most ``timeout`` seconds, then stop it."""
    if not query.awaitTermination(timeout):
        query.stop()


def run_stream_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ``points`` table of ``data_dir`` through the running fit
    until every message has arrived; returns the final ``(beta, alpha)``. However
    long that takes, there is no earlier result; a failed stream raises."""
    from strata.session import scratch_path
    from strata.tables import table_glob

    out = scratch_path(spark, "stream-regression")
    query = start_regression(message_files(spark, table_glob(data_dir, "points")),
                             checkpoint_location=out + "/checkpoint",
                             sink=overwrite_estimate(out + "/estimate"),
                             available_now=True)
    query.awaitTermination()
    return spark.read.parquet(out + "/estimate").select("beta", "alpha")


STREAM_REGRESSION_SQL = """
WITH m AS (SELECT DISTINCT partition, "offset", value FROM points),
f AS (SELECT string_split(decode(value), ' ') AS f FROM m),
v AS (
  SELECT TRY_CAST(f[1] AS DOUBLE) AS x, TRY_CAST(f[2] AS DOUBLE) AS y FROM f
  WHERE regexp_full_match(f[1], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(f[2], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
SELECT regr_slope(y, x) AS beta, regr_intercept(y, x) AS alpha
FROM v WHERE isfinite(x) AND isfinite(y)
"""
