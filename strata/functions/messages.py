"""Decoding ``x y`` point messages from a stream payload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import parse_double


def decode_points(messages: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` (doubles) and ``valid`` to raw messages.

    The UTF-8 payload is split at each single space; the message is valid when
    its first two fields are finite decimal numbers (further fields are
    ignored). Empty fields, tabs, comma decimals, nan and inf are invalid."""
    fields = F.split(F.col("value").cast("string"), " ", -1)
    x = parse_double(F.get(fields, 0))
    y = parse_double(F.get(fields, 1))
    finite = F.lit(float("inf"))
    return (messages
            .withColumn("x", x).withColumn("y", y)
            .withColumn("valid", F.coalesce(
                F.col("x").isNotNull() & F.col("y").isNotNull()
                & (F.abs("x") < finite) & (F.abs("y") < finite), F.lit(False))))
