"""File readers. Each returns a lazy DataFrame; compressed inputs (``.gz``,
``.bz2``, ...) are decoded by the codec matching their extension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.schemas import (COLOUR_SCHEMA, COMMENT_SCHEMA,
                                    OBSERVATION_SCHEMA, TMAX_SCHEMA)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder of text files: ``(value string)``.
    Gzipped logs are read the same way."""
    return spark.read.text(path)


def read_comments(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """JSON-lines comment records by the fixed 21-field schema.

    ``mode`` chooses what happens to a malformed record: ``PERMISSIVE`` turns
    the bad fields into nulls, ``DROPMALFORMED`` drops the record and
    ``FAILFAST`` fails the job."""
    return spark.read.schema(COMMENT_SCHEMA).option("mode", mode).json(path)


def read_observations(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Headerless weather CSV files (optionally gzipped)."""
    return spark.read.schema(OBSERVATION_SCHEMA).option("mode", mode).csv(path)


def read_colours(spark: SparkSession, path: str) -> DataFrame:
    """Headerless colour-answer CSV files."""
    return spark.read.schema(COLOUR_SCHEMA).csv(path)


def read_tmax(spark: SparkSession, path: str) -> DataFrame:
    """Headerless daily maximum-temperature CSV files."""
    return spark.read.schema(TMAX_SCHEMA).csv(path)


def read_pagecount_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw hourly page-view files as ``(file_name, line)``.

    The file name carries the hour, so it is taken from the hidden
    ``_metadata`` column, which (unlike ``input_file_name()``) does not block
    filter pushdown."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_name").alias("file_name"),
                    F.col("value").alias("line")))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Raw adjacency-list text files as ``(line)``."""
    return spark.read.text(path).withColumnRenamed("value", "line")
