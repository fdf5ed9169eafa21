"""Keyed tables whose merges survive a crash and write only what changes.

Rows lie in a fixed number of buckets by the hash of their key. A merge writes the
changed rows of each bucket to a new folder and then, as its last step, one small file
that says which folders hold each bucket: the new version. Readers follow the newest
such file and take the latest row of each key. A bucket that is small or lies in many
folders is written anew as a whole. A merge that breaks off before its last step leaves
the table as it was, and running it again completes it; buckets without changed keys
keep their files.

Folders of earlier versions stay, so ``read_version`` can also read the past.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession, types as T
from pyspark.sql import functions as F

from strata.operators.dedupe import latest_per_key
from strata.session import scratch_path
from strata.tables import read_if_present

DEFAULT_BUCKETS = 64
SMALL_BUCKET = 1000
MOST_FOLDERS = 32
VERSION_SCHEMA = "bucket int, folder string, rows long, keys array<string>, order_col string"


class Merged(NamedTuple):
    """What a merge changed: keys inserted and replaced, and the rows then in the table."""

    inserted: int
    replaced: int
    stored: int


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    return read_if_present(spark, f"{path}/versions")


def latest_version(spark: SparkSession, path: str) -> int:
    """The newest complete version of the table, 0 when it has none yet."""
    versions = _versions(spark, path)
    return 0 if versions is None else versions.agg(F.max("version")).first()[0]


def _buckets(spark: SparkSession, path: str, version: int) -> dict[int, list[Row]]:
    """The folders of every bucket, each with the number of keys it added."""
    known: dict[int, list[Row]] = {}
    if version:
        entries = spark.read.schema(f"{VERSION_SCHEMA}, version int").parquet(f"{path}/versions")
        for entry in entries.where(F.col("version") == version).drop("version").collect():
            known.setdefault(entry["bucket"], []).append(entry)
    return known


def _publish(spark: SparkSession, path: str, version: int, buckets: dict[int, list[Row]]) -> None:
    """Make a version visible: one file, which appears whole or not at all."""
    rows = [tuple(entry) for entries in buckets.values() for entry in entries]
    spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.parquet(f"{path}/versions/version={version}")


def _folders(buckets: Iterable[list[Row]]) -> list[str]:
    return [entry["folder"] for entries in buckets for entry in entries]


def _read(spark: SparkSession, path: str, folders: Sequence[str], schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{f}" for f in folders])


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table as of ``version``, by default the newest."""
    version = version or latest_version(spark, path)
    known = _buckets(spark, path, version).values()
    if not known:
        raise FileNotFoundError(f"no version {version or ''} of a table at {path}")
    whole, spread = [b for b in known if len(b) == 1], [b for b in known if len(b) > 1]
    schema = spark.read.parquet(f"{path}/{_folders(known)[0]}").schema
    rows = _read(spark, path, _folders(whole), schema)
    if not spread:
        return rows
    latest = latest_per_key(_read(spark, path, _folders(spread), schema), spread[0][0]["keys"], spread[0][0]["order_col"])
    return rows.unionByName(latest) if whole else latest


def merge_version(updates: DataFrame, path: str, keys: Sequence[str], order_col: str,
                  buckets: int = DEFAULT_BUCKETS) -> Merged:
    """Merge ``updates`` into the table at ``path``, which the first merge creates.

    A key counts by its update of greatest ``order_col``. It is inserted when the table
    lacks it and replaces the stored row when greater than that in ``order_col``; null
    keys are equal to each other. Merging the same updates again changes nothing. The
    number of buckets is fixed by the first merge; choose it so that one bucket fits a task."""
    spark, keys = updates.sparkSession, list(keys)
    version = latest_version(spark, path)
    known = _buckets(spark, path, version)
    if known:
        buckets = int(_folders(known.values())[0].split("/")[1].split("-")[0])
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in updates.schema.fields])
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    stored = _read(spark, path, _folders(known.values()), schema)

    # One shuffle brings the updates of a key and the order of its stored rows together.
    rest = [c for c in schema.names if c not in keys and c != order_col]
    update = F.struct(order_col, *rest).alias("_new")
    offered = updates.select(*keys, update, F.lit(None).cast(schema[order_col].dataType).alias("_old"), F.lit(False).alias("_known"))
    there = stored.select(*keys, F.lit(None).cast(offered.schema["_new"].dataType).alias("_new"),
                          F.col(order_col).alias("_old"), F.lit(True).alias("_known"))
    newer = F.col(f"_new.{order_col}") > F.col("_old")
    staged = scratch_path(spark, "merge")
    (offered.unionByName(there).groupBy(*keys)
     .agg(F.max("_new").alias("_new"), F.max("_old").alias("_old"), F.max("_known").alias("_known"))
     .where(F.col("_new").isNotNull())
     .where(~F.col("_known") | newer | (F.col(f"_new.{order_col}").isNotNull() & F.col("_old").isNull()))
     .select(*keys, "_new.*", (~F.col("_known")).alias("_inserted")).write.parquet(staged))
    changes = spark.read.parquet(staged)
    rows = changes.select(*schema.names)
    changed = {r["bucket"]: r for r in changes.groupBy(bucket.alias("bucket"))
               .agg(F.count("*").alias("rows"), F.count_if("_inserted").alias("inserted")).collect()}
    size = lambda b: sum(entry["rows"] for entry in known.get(b, []))
    folder = f"data/{buckets}-{version + 1}-{uuid4().hex}"
    entry = lambda b, count: Row(bucket=b, folder=f"{folder}/_bucket={b}", rows=count, keys=keys, order_col=order_col)
    if not changed and known:
        return Merged(0, 0, sum(map(size, known)))
    if not changed:  # a first merge without rows still makes a table
        rows.write.parquet(f"{path}/{folder}/_bucket=0")
        _publish(spark, path, version + 1, {0: [entry(0, 0)]})
        return Merged(0, 0, 0)

    anew = [b for b in changed if b in known and (size(b) <= SMALL_BUCKET or len(known[b]) >= MOST_FOLDERS)]
    written = rows
    if anew:
        kept = _read(spark, path, _folders(known[b] for b in anew), schema)
        written = (rows.where(~bucket.isin(anew))
                   .unionByName(latest_per_key(kept.unionByName(rows.where(bucket.isin(anew))), keys, order_col)))
    (written.withColumn("_bucket", bucket).repartition(len(changed), "_bucket")
     .sortWithinPartitions("_bucket", *keys).write.partitionBy("_bucket").parquet(f"{path}/{folder}"))
    for b, r in changed.items():
        known[b] = [entry(b, size(b) + r["inserted"])] if b in anew else [*known.get(b, []), entry(b, r["inserted"])]
    _publish(spark, path, version + 1, known)
    inserted = sum(r["inserted"] for r in changed.values())
    return Merged(inserted, sum(r["rows"] for r in changed.values()) - inserted, sum(map(size, known)))
