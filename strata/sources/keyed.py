"""Keyed tables stored as Parquet.

Rows are range-partitioned and sorted on the key columns, so each file holds
a contiguous key range and Parquet min/max statistics let a key lookup skip
the other files. Range partitioning on the full key also groups rows by the
leading key column while splitting a very frequent leading value across
several files.

External stores (a Cassandra keyspace, a JDBC table) are read and written
through ``read_table`` / ``append_table`` with the connector's format name and
options.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_keyed(df: DataFrame, path: str, keys: Sequence[str], mode: str = "overwrite") -> None:
    """Write ``df`` as a keyed table at ``path`` (``mode`` overwrite or append)."""
    keys = list(keys)
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
       .write.mode(mode).parquet(path))


def append_keyed(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append rows to a keyed table; creates it when absent."""
    write_keyed(df, path, keys, mode="append")


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_table(spark: SparkSession, fmt: str, **options) -> DataFrame:
    """Scan a table of any source, e.g. ``read_table(spark, "org.apache.spark.sql.cassandra",
    keyspace="ks", table="access_logs")``; ``fmt="parquet", path=...`` for files."""
    return spark.read.format(fmt).options(**options).load()


def append_table(df: DataFrame, fmt: str, **options) -> None:
    """Bulk-append ``df`` to a table of any sink format."""
    df.write.format(fmt).options(**options).mode("append").save()
