"""Per-group winners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_ties_per_group(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """Rows whose ``by`` equals the largest ``by`` of their group (all ties).

    Planned as ``rank() = 1``, which Spark executes with a partial
    ``WindowGroupLimit`` before the shuffle: every map task keeps only its
    local leaders, so a large group never travels whole. Rows with a null key
    or measure are dropped first."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(by).desc())
    cond = F.col(by).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (df.where(cond)
            .withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def top_one_per_group(df: DataFrame, keys: Sequence[str], by: str, tie_break: str,
                      payload: Sequence[str] = ()) -> DataFrame:
    """One row per group: the largest ``by``, ties going to the smallest
    ``tie_break``. Computed as a partial-then-final ``min`` over a struct, so
    each task pre-reduces its share of a group before the shuffle."""
    keys = list(keys)
    winner = F.min(F.struct((-F.col(by)).alias("neg"), F.col(tie_break).alias("tb"),
                            *[F.col(p) for p in payload])).alias("_w")
    out = df.where(F.col(by).isNotNull()).groupBy(*keys).agg(winner)
    return out.select(*keys, (-F.col("_w.neg")).alias(by), F.col("_w.tb").alias(tie_break),
                      *[F.col(f"_w.{p}").alias(p) for p in payload])
