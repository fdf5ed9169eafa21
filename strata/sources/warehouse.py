"""Catalogue tables: Parquet data registered, read and written by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from strata.tables import table_path


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` where it is missing, at ``location`` or in the session's warehouse."""
    place = " LOCATION '" + location.replace("\\", "\\\\").replace("'", "\\'") + "'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{place}")


def register_tables(spark: SparkSession, database: str, data_dir: str, names: Iterable[str]) -> None:
    """Register the Parquet tables ``names`` of ``data_dir`` in ``database``. The data stays where
    it is; a name that is taken keeps its table."""
    for name in names:
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(f"{database}.{name}", path=table_path(data_dir, name), source="parquet")


def named_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(f"{database}.{name}")


def save_table(frame: DataFrame, database: str, name: str) -> DataFrame:
    """Store ``frame`` as the table ``name`` and return it as read from there. A table of this
    name is replaced, so ``frame`` must not read it."""
    frame.write.mode("overwrite").saveAsTable(f"{database}.{name}")
    return named_table(frame.sparkSession, database, name)
