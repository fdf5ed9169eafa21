"""Access to the Parquet tables of a data folder, one file or folder per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; the scan is lazy, so later
    projections and filters are pushed into it."""
    return spark.read.parquet(table_path(data_dir, name))


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching table ``name`` whether it is stored as one file or as a
    folder; the streaming file source only accepts folders or globs."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet files at ``path``, or None when there are none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
