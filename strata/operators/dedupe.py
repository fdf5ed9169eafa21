"""Latest-record deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    A ``max`` over a struct led by ``order_col`` combines partially on the map
    side, so exact repeats collapse before the shuffle. Ties on ``order_col``
    are broken by the remaining columns, which makes the choice deterministic
    (and irrelevant when tied rows are identical copies)."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    best = F.max(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [order_col] + rest]) \
              .select(*df.columns)
