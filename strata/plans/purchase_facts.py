"""The wide purchase table of the warehouse: every purchase with its customer's
region, payment type and place, and the purchases that point to missing rows."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.purchases import _SQL_PREFIXES, DEFAULT_PREFIXES, region_flag
from strata.session import scratch_path
from strata.sources.warehouse import create_database, named_table, register_tables, save_table

SOURCES = ["purchases", "customers", "paymentmethods", "amenities"]
COLUMNS = ["purchid", "pdate", "amount", "custid", "province", "in_vancouver", "mtype", "amenity", "cuisine"]


def _one_per_key(rows: DataFrame, *keys: str) -> DataFrame:
    """A row per key, so that no join doubles a purchase; also marks the key as known."""
    rest = F.min(F.struct(*[c for c in rows.columns if c not in keys])).alias("row")
    return rows.groupBy(*keys).agg(rest).select(*keys, "row.*", F.lit(True).alias(f"has_{keys[0]}"))


def purchase_facts(purchases: DataFrame, customers: DataFrame, methods: DataFrame, amenities: DataFrame,
                   prefixes: Sequence[str] = DEFAULT_PREFIXES) -> DataFrame:
    """One row per purchase: ``COLUMNS`` and ``faults``, an array of what it points to in vain
    (``customer``, ``payment method``, ``amenity``). Values of a missing row are null. A payment
    method counts only when it belongs to the purchaser; cash purchases have none."""
    people = customers.select("custid", "province", region_flag(F.col("postalcode"), prefixes).alias("in_vancouver"))
    places = amenities.select("amenid", "amenity", F.try_element_at("tags", F.lit("cuisine")).alias("cuisine"))
    joined = (purchases.select("purchid", "pdate", "amount", "custid", "pmid", "amenid")
              .join(_one_per_key(people, "custid"), "custid", "left")
              .join(_one_per_key(methods.select("pmid", "custid", "mtype"), "pmid", "custid"), ["pmid", "custid"], "left")
              .join(_one_per_key(places, "amenid"), "amenid", "left"))
    faults = F.array_compact(F.array(
        F.when(F.col("has_custid").isNull(), "customer"),
        F.when(F.col("pmid").isNotNull() & F.col("mtype").isNull(), "payment method"),
        F.when(F.col("has_amenid").isNull(), "amenity")))
    return joined.select(*COLUMNS, faults.alias("faults"))


def build_purchase_facts(spark: SparkSession, database: str) -> tuple[DataFrame, DataFrame]:
    """Build ``purchase_facts`` and ``faulty_purchases`` (``purchid``, ``faults``) in ``database`` from
    its tables ``purchases``, ``customers``, ``paymentmethods`` and ``amenities``; returns both."""
    facts = purchase_facts(*[named_table(spark, database, name) for name in SOURCES])
    checked = save_table(facts, database, "purchase_facts")
    faulty = save_table(checked.where(F.size("faults") > 0).select("purchid", "faults"), database, "faulty_purchases")
    return checked, faulty


PURCHASE_FACTS_SQL = f"""
SELECT p.purchid, p.pdate, p.amount, p.custid, c.province,
       CASE WHEN c.custid IS NULL THEN NULL WHEN substr(c.postalcode, 1, 3) IN {_SQL_PREFIXES} THEN 1 ELSE 0 END
         AS in_vancouver,
       m.mtype, a.amenity, a.tags['cuisine'] AS cuisine
FROM purchases p LEFT JOIN customers c USING (custid)
LEFT JOIN paymentmethods m ON m.pmid = p.pmid AND m.custid = p.custid
LEFT JOIN amenities a USING (amenid)
"""


def run_purchase_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facts in a database of their own over the tables of ``data_dir``."""
    database = f"purchases_{uuid4().hex}"
    create_database(spark, database, scratch_path(spark, "warehouse"))
    register_tables(spark, database, data_dir, SOURCES)
    return build_purchase_facts(spark, database)[0].select(*COLUMNS)
