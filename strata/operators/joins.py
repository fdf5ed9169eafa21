"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import scratch_path


def bounded_broadcast(small: DataFrame) -> DataFrame:
    """Store ``small`` and read it back, so that it is computed once and its size in
    bytes is known when it is joined: up to ``spark.sql.autoBroadcastJoinThreshold``
    Spark broadcasts it, beyond that the join shuffles."""
    store = scratch_path(small.sparkSession, "join-side")
    small.write.parquet(store)
    return small.sparkSession.read.parquet(store)


def join_with(big: DataFrame, small: DataFrame, on, how: str = "inner",
              strategy: str = "auto") -> DataFrame:
    """Join ``big`` with a per-key result ``small``.

    ``strategy``: ``auto`` lets adaptive execution choose from measured sizes
    (broadcast below ``spark.sql.adaptive.autoBroadcastJoinThreshold``,
    otherwise a sort-merge join with skewed partitions split); ``broadcast``
    broadcasts after checking its size in bytes; ``shuffle`` forbids broadcasting.
    All three give the same rows."""
    if strategy == "broadcast":
        small = bounded_broadcast(small)
    elif strategy == "shuffle":
        return big.hint("shuffle_merge").join(small.hint("shuffle_merge"), on, how)
    elif strategy != "auto":
        raise ValueError(f"unknown join strategy {strategy!r}")
    return big.join(small, on, how)
