"""Purchase analytics over ``purchases`` and its dimensions ``customers``,
``paymentmethods`` and ``amenities``.

The fact table is reduced before it shuffles: purchases are pre-aggregated
on the key of the next join (``(custid, pmid)``, ``custid``, ``amenid``) so
the join moves one row per key instead of one per purchase, and the partial
aggregation also absorbs customers with very many purchases. Dimensions are
joined to each other first, while they are small.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import WHITESPACE_CLASS
from strata.operators.stats import exact_median
from strata.tables import load_table

# Metro-area postal prefixes: 'V' followed by 5, 6 or 7 and a capital letter.
DEFAULT_PREFIXES = [f"V{d}{c}" for d in "567" for c in string.ascii_uppercase]
_SQL_PREFIXES = "(" + ", ".join(f"'{p}'" for p in DEFAULT_PREFIXES) + ")"


def _tables(spark: SparkSession, data_dir: str):
    return lambda name: load_table(spark, data_dir, name)


def _mean_of(total, n):
    return F.try_divide(total.cast("double"), n)


def _partials(purchases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., n, total)``: purchase count and exact amount sum per key."""
    return purchases.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("amount").alias("total"))


# --- region flag ------------------------------------------------------------

def region_flag(postalcode, prefixes: Sequence[str] = DEFAULT_PREFIXES):
    """1 when the first three characters of the postal code (as given) are a
    listed prefix, else 0 (also for a null code). The list becomes an ``IN``
    set inside the projection, so no join is needed."""
    return F.when(F.substring(postalcode, 1, 3).isin(sorted(set(prefixes))), 1).otherwise(0)


def customer_region_flag(customers: DataFrame, prefixes: Sequence[str] = DEFAULT_PREFIXES,
                         view_name: str | None = "customer_region_flag") -> DataFrame:
    """``(custid, in_vancouver)`` for every customer; also registered as the
    temporary view ``view_name`` for reuse from SQL."""
    flags = customers.select("custid", region_flag(F.col("postalcode"), prefixes)
                             .cast("int").alias("in_vancouver"))
    if view_name:
        flags.createOrReplaceTempView(view_name)
    return flags


CUSTOMER_REGION_FLAG_SQL = f"""
SELECT custid, CASE WHEN substr(postalcode, 1, 3) IN {_SQL_PREFIXES} THEN 1 ELSE 0 END AS in_vancouver
FROM customers
"""


def run_customer_region_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_region_flag(load_table(spark, data_dir, "customers"))


def _regions(customers: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    flag = region_flag(F.col("postalcode"), prefixes)
    return customers.select(
        "custid",
        (F.coalesce(F.col("province") == "BC", F.lit(False)) & (flag == 0)).alias("from_bc_non_van"),
        (flag == 1).alias("from_van"))


# --- payment methods --------------------------------------------------------

def _owned_methods(customers: DataFrame, methods: DataFrame) -> DataFrame:
    return methods.select("pmid", "custid", "mtype").join(
        customers.select("custid", "province"), "custid")


def avg_purchase_by_method(purchases: DataFrame, customers: DataFrame, methods: DataFrame,
                           province: str = "ON") -> DataFrame:
    """``(mtype, avg_purchase)`` for customers of ``province`` (exact match),
    counting only purchases paid with a method the purchaser owns."""
    owned = _owned_methods(customers.where(F.col("province") == province), methods)
    joined = _partials(purchases.where(F.col("pmid").isNotNull()), ["custid", "pmid"]) \
        .join(owned, ["custid", "pmid"])
    return joined.groupBy("mtype").agg(_mean_of(F.sum("total"), F.sum("n")).alias("avg_purchase"))


AVG_PURCHASE_BY_METHOD_SQL = """
SELECT m.mtype, AVG(p.amount) AS avg_purchase
FROM purchases p JOIN customers c ON p.custid = c.custid
JOIN paymentmethods m ON m.custid = p.custid AND m.pmid = p.pmid
WHERE c.province = 'ON' GROUP BY m.mtype
"""


def run_avg_purchase_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return avg_purchase_by_method(t("purchases"), t("customers"), t("paymentmethods"))


def province_method_avg(purchases: DataFrame, customers: DataFrame,
                        methods: DataFrame) -> DataFrame:
    """``(province, mtype, purchases, avg_purchase)`` over purchases paid
    with a method the purchaser owns; provinces as given."""
    owned = _owned_methods(customers, methods)
    joined = _partials(purchases.where(F.col("pmid").isNotNull()), ["custid", "pmid"]) \
        .join(owned, ["custid", "pmid"])
    return joined.groupBy("province", "mtype").agg(
        F.sum("n").alias("purchases"),
        _mean_of(F.sum("total"), F.sum("n")).alias("avg_purchase"))


PROVINCE_METHOD_AVG_SQL = """
SELECT c.province, m.mtype, COUNT(*) AS purchases, AVG(p.amount) AS avg_purchase
FROM purchases p JOIN customers c ON p.custid = c.custid
JOIN paymentmethods m ON m.custid = p.custid AND m.pmid = p.pmid
GROUP BY c.province, m.mtype
"""


def run_province_method_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return province_method_avg(t("purchases"), t("customers"), t("paymentmethods"))


def invalid_method_purchases(purchases: DataFrame, methods: DataFrame) -> DataFrame:
    """``(purchid, custid, pmid, owner)``: purchases paid with a method that
    is not the purchaser's; owner is the method's customer (null if unknown).
    Method ids are unique, so one left join finds both cases."""
    owners = methods.select("pmid", F.col("custid").alias("owner"))
    return (purchases.where(F.col("pmid").isNotNull())
            .select("purchid", "custid", "pmid")
            .join(owners, "pmid", "left")
            .where(F.col("owner").isNull() | (F.col("owner") != F.col("custid")))
            .select("purchid", "custid", "pmid", "owner"))


INVALID_METHOD_PURCHASES_SQL = """
SELECT p.purchid, p.custid, p.pmid, o.custid AS owner
FROM purchases p LEFT JOIN paymentmethods o ON o.pmid = p.pmid
WHERE p.pmid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM paymentmethods m WHERE m.pmid = p.pmid AND m.custid = p.custid)
"""


def run_invalid_method_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_method_purchases(load_table(spark, data_dir, "purchases"),
                                    load_table(spark, data_dir, "paymentmethods"))


# --- per customer, month and amenity ---------------------------------------

def customer_spend_summary(purchases: DataFrame) -> DataFrame:
    """``(custid, purchases, total, average)`` per purchasing customer."""
    return purchases.groupBy("custid").agg(
        F.count("*").alias("purchases"),
        F.sum("amount").cast("decimal(22,2)").alias("total"),
        _mean_of(F.sum("amount"), F.count("*")).alias("average"))


CUSTOMER_SPEND_SUMMARY_SQL = """
SELECT custid, COUNT(*) AS purchases, CAST(SUM(amount) AS DECIMAL(22,2)) AS total,
       AVG(amount) AS average
FROM purchases GROUP BY custid
"""


def run_customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend_summary(load_table(spark, data_dir, "purchases"))


def customer_retention(purchases: DataFrame) -> DataFrame:
    """``(cohort, month, size, active, share, total)``: the customers whose first purchase fell
    in month ``cohort``, how many of them bought in ``month``, and for how much.

    Rows without a customer or a date belong to no cohort. Purchases are summed per customer
    and month before anything else, so a busy customer is a few rows."""
    monthly = (purchases.where("custid is not null and pdate is not null")
               .groupBy("custid", F.date_format("pdate", "yyyy-MM").alias("month"))
               .agg(F.sum("amount").alias("amount"))
               .withColumn("cohort", F.min("month").over(Window.partitionBy("custid"))))
    cohorts = monthly.groupBy("cohort", "month").agg(
        F.count("*").alias("active"), F.sum("amount").cast("decimal(22,2)").alias("total"))
    # In its first month every customer of a cohort is active.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active"))).over(Window.partitionBy("cohort"))
    return cohorts.withColumn("size", size).select(
        "cohort", "month", "size", "active", (F.col("active") / F.col("size")).alias("share"), "total")


CUSTOMER_RETENTION_SQL = """
WITH p AS (SELECT *, strftime(pdate, '%Y-%m') AS month FROM purchases
           WHERE custid IS NOT NULL AND pdate IS NOT NULL),
c AS (SELECT custid, MIN(month) AS cohort FROM p GROUP BY custid),
s AS (SELECT cohort, COUNT(*) AS size FROM c GROUP BY cohort)
SELECT cohort, month, size, COUNT(DISTINCT custid) AS active, COUNT(DISTINCT custid) / size AS share,
       CAST(SUM(amount) AS DECIMAL(22,2)) AS total
FROM p JOIN c USING (custid) JOIN s USING (cohort) GROUP BY cohort, month, size
"""


def run_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_retention(load_table(spark, data_dir, "purchases"))


def monthly_spend_by_province(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """``(province, month, purchases, total)``; month is ``yyyy-MM``."""
    monthly = _partials(purchases.withColumn("month", F.date_format("pdate", "yyyy-MM")),
                        ["custid", "month"])
    return (monthly.join(customers.select("custid", "province"), "custid")
            .groupBy("province", "month")
            .agg(F.sum("n").alias("purchases"),
                 F.sum("total").cast("decimal(22,2)").alias("total")))


MONTHLY_SPEND_BY_PROVINCE_SQL = """
SELECT c.province, strftime(p.pdate, '%Y-%m') AS month, COUNT(*) AS purchases,
       CAST(SUM(p.amount) AS DECIMAL(22,2)) AS total
FROM purchases p JOIN customers c ON p.custid = c.custid GROUP BY ALL
"""


def run_monthly_spend_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_spend_by_province(load_table(spark, data_dir, "purchases"),
                                     load_table(spark, data_dir, "customers"))


def amenity_spend(purchases: DataFrame, amenities: DataFrame) -> DataFrame:
    """``(amenity, purchases, average)`` per amenity type (exact match)."""
    per_amenity = _partials(purchases, ["amenid"])
    return (per_amenity.join(amenities.select("amenid", "amenity"), "amenid")
            .groupBy("amenity")
            .agg(F.sum("n").alias("purchases"),
                 _mean_of(F.sum("total"), F.sum("n")).alias("average")))


AMENITY_SPEND_SQL = """
SELECT a.amenity, COUNT(*) AS purchases, AVG(p.amount) AS average
FROM purchases p JOIN amenities a ON p.amenid = a.amenid GROUP BY a.amenity
"""


def run_amenity_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return amenity_spend(load_table(spark, data_dir, "purchases"),
                         load_table(spark, data_dir, "amenities"))


def daily_avg_purchase(purchases: DataFrame, month: int = 8,
                       days: tuple[int, int] = (1, 5)) -> DataFrame:
    """``(pdate, avg)`` for dates in ``month`` with day of month within
    ``days`` (inclusive), in any year, ordered by date."""
    return (purchases
            .where((F.month("pdate") == month) & F.dayofmonth("pdate").between(*days))
            .groupBy("pdate")
            .agg(_mean_of(F.sum("amount"), F.count("*")).alias("avg"))
            .orderBy("pdate"))


DAILY_AVG_PURCHASE_SQL = """
SELECT pdate, AVG(amount) AS avg FROM purchases
WHERE month(pdate) = 8 AND day(pdate) BETWEEN 1 AND 5
GROUP BY pdate ORDER BY pdate
"""


def run_daily_avg_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_avg_purchase(load_table(spark, data_dir, "purchases"))


# --- regions ----------------------------------------------------------------

def _regional(purchases: DataFrame, customers: DataFrame, prefixes) -> DataFrame:
    return purchases.select("custid", "amount").join(_regions(customers, prefixes), "custid")


def spend_by_region(purchases: DataFrame, customers: DataFrame,
                    prefixes: Sequence[str] = DEFAULT_PREFIXES) -> DataFrame:
    """``(from_bc_non_van, from_van, count, average, median)`` for metro
    residents, other BC residents and everyone else, ordered by median.
    The median is exact and computed without gathering a group in one task
    (see ``exact_median``)."""
    keys = ["from_bc_non_van", "from_van"]
    medians = exact_median(_regional(purchases, customers, prefixes), keys, "amount")
    return medians.select(*keys, F.col("n").alias("count"),
                          _mean_of(F.col("total"), F.col("n")).alias("average"),
                          F.col("median").cast("double").alias("median")).orderBy("median")


_REGION_SQL = f"""
WITH r AS (
  SELECT p.amount, c.province = 'BC' AND NOT coalesce(substr(c.postalcode, 1, 3) IN {_SQL_PREFIXES}, false)
           AS from_bc_non_van,
         coalesce(substr(c.postalcode, 1, 3) IN {_SQL_PREFIXES}, false) AS from_van
  FROM purchases p JOIN customers c ON p.custid = c.custid)
"""

SPEND_BY_REGION_SQL = _REGION_SQL + """
SELECT from_bc_non_van, from_van, COUNT(*) AS count, AVG(amount) AS average,
       median(amount::DOUBLE) AS median
FROM r GROUP BY ALL ORDER BY median
"""


def run_spend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_by_region(load_table(spark, data_dir, "purchases"),
                           load_table(spark, data_dir, "customers"))


def approx_spend_by_region(purchases: DataFrame, customers: DataFrame,
                           prefixes: Sequence[str] = DEFAULT_PREFIXES,
                           accuracy: int = 10_000) -> DataFrame:
    """As ``spend_by_region`` with a sketch median (rank within
    ``count / accuracy`` of the middle): one pass, no ranking at all."""
    keys = ["from_bc_non_van", "from_van"]
    return (_regional(purchases, customers, prefixes)
            .groupBy(*keys)
            .agg(F.count("*").alias("count"),
                 _mean_of(F.sum("amount"), F.count("*")).alias("average"),
                 F.percentile_approx("amount", 0.5, accuracy).cast("double").alias("median"))
            .orderBy("median"))


def run_approx_spend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_spend_by_region(load_table(spark, data_dir, "purchases"),
                                  load_table(spark, data_dir, "customers"))


# --- cuisines ---------------------------------------------------------------

def _cuisine_tag():
    return F.try_element_at(F.col("tags"), F.lit("cuisine"))


def cuisine_spend(purchases: DataFrame, customers: DataFrame, amenities: DataFrame,
                  cuisine: str = "sushi",
                  prefixes: Sequence[str] = DEFAULT_PREFIXES) -> DataFrame:
    """``(avg, in_vancouver)``: mean spend of metro residents (1) and others
    (0) at restaurants whose cuisine tag contains ``cuisine``, ignoring case;
    ordered by in_vancouver."""
    restaurants = amenities.where(
        (F.col("amenity") == "restaurant")
        & F.lower(_cuisine_tag()).contains(cuisine.lower())).select("amenid")
    per_customer = _partials(purchases.join(restaurants, "amenid", "left_semi"), ["custid"])
    flags = customer_region_flag(customers, prefixes, view_name=None)
    return (per_customer.join(flags, "custid")
            .groupBy("in_vancouver")
            .agg(_mean_of(F.sum("total"), F.sum("n")).alias("avg"))
            .select("avg", "in_vancouver").orderBy("in_vancouver"))


CUISINE_SPEND_SQL = f"""
SELECT AVG(p.amount) AS avg,
       CASE WHEN substr(c.postalcode, 1, 3) IN {_SQL_PREFIXES} THEN 1 ELSE 0 END AS in_vancouver
FROM purchases p JOIN customers c ON p.custid = c.custid
WHERE p.amenid IN (SELECT amenid FROM amenities WHERE amenity = 'restaurant'
                   AND contains(lower(map_extract_value(tags, 'cuisine')), 'sushi'))
GROUP BY 2 ORDER BY 2
"""


def run_cuisine_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return cuisine_spend(t("purchases"), t("customers"), t("amenities"))


def restaurant_cuisines(amenities: DataFrame) -> DataFrame:
    """``(amenid, cuisine)``: the ``;``-separated pieces of each restaurant's
    cuisine tag, trimmed and lower-cased, each once."""
    piece = F.regexp_replace(F.col("piece"), f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")
    return (amenities.where(F.col("amenity") == "restaurant")
            .select("amenid", F.explode(F.split(_cuisine_tag(), ";")).alias("piece"))
            .select("amenid", F.lower(piece).alias("cuisine"))
            .where(F.col("cuisine") != "")
            .distinct())


def cuisine_spend_all(purchases: DataFrame, customers: DataFrame, amenities: DataFrame,
                      prefixes: Sequence[str] = DEFAULT_PREFIXES) -> DataFrame:
    """``(cuisine, in_vancouver, purchases, avg)`` for every cuisine served at
    restaurants; a purchase at a restaurant with two cuisines counts twice."""
    cuisines = restaurant_cuisines(amenities)
    at_restaurants = purchases.join(cuisines.select("amenid").distinct(), "amenid", "left_semi")
    flags = customer_region_flag(customers, prefixes, view_name=None)
    per_amenity = (_partials(at_restaurants, ["custid", "amenid"])
                   .join(flags, "custid")
                   .groupBy("amenid", "in_vancouver")
                   .agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    return (per_amenity.join(cuisines, "amenid")
            .groupBy("cuisine", "in_vancouver")
            .agg(F.sum("n").alias("purchases"),
                 _mean_of(F.sum("total"), F.sum("n")).alias("avg")))


CUISINE_SPEND_ALL_SQL = f"""
WITH pieces AS (
  SELECT DISTINCT amenid, lower(trim(piece)) AS cuisine FROM (
    SELECT amenid, unnest(string_split(map_extract_value(tags, 'cuisine'), ';')) AS piece
    FROM amenities WHERE amenity = 'restaurant')
  WHERE lower(trim(piece)) <> '')
SELECT k.cuisine,
       CASE WHEN substr(c.postalcode, 1, 3) IN {_SQL_PREFIXES} THEN 1 ELSE 0 END AS in_vancouver,
       COUNT(*) AS purchases, AVG(p.amount) AS avg
FROM purchases p JOIN customers c ON p.custid = c.custid JOIN pieces k ON k.amenid = p.amenid
GROUP BY 1, 2
"""


def run_cuisine_spend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return cuisine_spend_all(t("purchases"), t("customers"), t("amenities"))
