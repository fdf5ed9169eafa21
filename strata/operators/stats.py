"""Statistics that stay distributed: correlation, least squares and medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import scratch_path


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as one aggregate; null for fewer than two rows or a
    constant input (``corr`` would raise on the zero division in ANSI mode)."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def ols_slope(y: Column, x: Column) -> Column:
    """Least-squares slope of y on x; null for no rows or constant x."""
    return F.regr_slope(y, x)


def ols_intercept(y: Column, x: Column) -> Column:
    """Least-squares intercept of y on x; null for no rows or constant x."""
    return F.regr_intercept(y, x)


def exact_sum(col: Column) -> Column:
    """Sum of an integral column without overflow (decimal(38,0) buffer)."""
    return F.sum(col.cast("decimal(38,0)"))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, ranges: int = 256) -> DataFrame:
    """Exact median of ``value`` per group: ``(keys..., n, total, median)``.

    Rows are first counted per distinct value, and the counts stored, so neither a large group nor a very
    common value passes through one task. The distinct values of each group are cut
    into ranges, the counts of the ranges tell which of them hold the middle ranks,
    and only their distinct values are ranked, weighted by their counts. For an even
    count the median is the mean of the two middle values."""
    keys = list(keys)
    spark, work = df.sparkSession, scratch_path(df.sparkSession, "median")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    counted = stored(df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v"))
                     .agg(F.count("*").alias("_n")), "counts")
    groups = counted.groupBy(*keys).agg(
        F.sum("_n").alias("n"), F.sum(F.col("_v") * F.col("_n")).alias("total"),
        F.array_distinct(F.percentile_approx("_v", [i / ranges for i in range(1, ranges)])).alias("_cuts"))
    placed = stored(counted.join(groups, keys).withColumn(
        "_range", F.size(F.filter("_cuts", lambda c: c <= F.col("_v")))).drop("_cuts"), "ranges")
    first, second = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    upto = Window.partitionBy(*keys).orderBy("_range")
    sizes = placed.groupBy(*keys, "_range").agg(F.sum("_n").alias("_size"), F.first("n").alias("n"))
    middle = (sizes.withColumn("_before", F.sum("_size").over(upto) - F.col("_size"))
              .where((F.col("_before") < second) & (F.col("_before") + F.col("_size") >= first))
              .select(*keys, "_range", "_before"))
    ranked = placed.join(middle, [*keys, "_range"]).withColumn(
        "_last", F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy("_v")))
    holds = lambda rank: (F.col("_last") - F.col("_n") < rank) & (F.col("_last") >= rank)
    return (ranked.where(holds(first) | holds(second)).groupBy(*keys)
            .agg(F.first("n").alias("n"), F.first("total").alias("total"),
                 ((F.min("_v") + F.max("_v")) / 2).alias("median")))


def approx_median(value: Column, accuracy: int = 10_000) -> Column:
    """A value whose rank is within ``n / accuracy`` of the middle; one
    mergeable sketch per group, so skewed groups cost no more than others."""
    return F.percentile_approx(value, 0.5, accuracy)


def approx_distinct(value: Column, lg_k: int = 12) -> Column:
    """Distinct-count estimate from a HyperLogLog sketch (about 1.6% standard
    error at ``lg_k=12``). Small sets are kept as exact coupon lists inside the
    sketch, so counts in the tens come out exact."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k))
