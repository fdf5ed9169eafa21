"""Shards that all hold the same mixture of sources.

Rows are put in a seeded random order within their source. The row of rank r in
a source of n rows gets the fractional rank (r - 1/2) / n; sorted by it, the
sources interleave in proportion to their sizes, and cutting the order into
equal runs gives shards that each match the mixture.

Ranks come from counts of small ranges plus a rank within the range, so neither
a source that holds most rows nor the global order ever passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.tables import load_table

ROWS_PER_RANGE = 4096


def _ranked(rows: DataFrame, group: list[str], range_col: str, order: list[str],
            rank: str) -> DataFrame:
    """Add ``rank`` (from 1) of each row in its group, and ``_size``, the
    group's rows. ``range_col`` must grow with the order."""
    counts = rows.groupBy(*group, range_col).agg(F.count("*").alias("_in_range"))
    before = Window.partitionBy(*group).orderBy(range_col)
    offsets = counts.select(
        *group, range_col,
        (F.sum("_in_range").over(before) - F.col("_in_range")).alias("_before"),
        F.sum("_in_range").over(Window.partitionBy(*group)).alias("_size"))
    within = Window.partitionBy(*group, range_col).orderBy(*order)
    return (rows.join(offsets, [*group, range_col])
            .withColumn(rank, F.col("_before") + F.row_number().over(within))
            .drop("_before"))


def interleave(rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id",
               seed: int = 0, tie_break: list[Column] | None = None) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (position in the shard, from 0).

    Shard sizes differ by one row at most. Rows with a null source form a source
    of their own. Repeated keys keep their rows; ``tie_break`` orders them (rows
    equal in it too are interchangeable). All columns travel through two
    shuffles, so pass keys and small columns and join the texts when writing."""
    total = rows.count()
    ranges = max(1, total // ROWS_PER_RANGE)
    spread = F.xxhash64(F.lit(seed), F.col(key))
    placed = rows.withColumns({
        "_source": F.xxhash64(F.col(source)), "_order": spread,
        "_range": F.floor((F.shiftrightunsigned(spread, 33) / float(2 ** 31)) * ranges)})
    ties = {f"_tie{i}": c for i, c in enumerate([F.col(key), *(tie_break or [])])}
    placed = placed.withColumns(ties)
    ranked = _ranked(placed, ["_source"], "_range", ["_order", *ties], "_rank")
    fraction = (F.col("_rank") - 0.5) / F.col("_size")
    mixed = (ranked.withColumns({"_fraction": fraction, "_all": F.lit(0),
                                 "_range": F.floor(fraction * ranges)})
             .drop("_rank", "_size"))
    ordered = _ranked(mixed, ["_all"], "_range", ["_fraction", "_source"], "_rank")
    index = F.col("_rank") - 1
    shard = F.floor(index * shards / F.col("_size")) if shards == 1 else \
        F.expr(f"((_rank - 1) * {int(shards)}L) div _size")
    first = F.expr(f"(_shard * _size + {int(shards)}L - 1) div {int(shards)}L")
    return (ordered.withColumn("_shard", shard)
            .select(*[F.col(c) for c in rows.columns], F.col("_shard").cast("int").alias("shard"),
                    (index - first).cast("long").alias("slot")))


def run_interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 16 shards of one mixture."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = load_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = interleave(rows, shards=16, tie_break=[F.col("size"), F.col("text_crc32")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
