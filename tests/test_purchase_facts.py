"""The purchase table in the warehouse; small rows are made up for the tests."""

import datetime
from decimal import Decimal

from strata.plans.purchase_facts import PURCHASE_FACTS_SQL, build_purchase_facts, run_purchase_facts
from strata.plans.purchases import AVG_PURCHASE_BY_METHOD_SQL
from strata.sources.warehouse import create_database, named_table, register_tables
from tests.oracle import assert_same_rows


def test_facts_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(run_purchase_facts(spark, folder), folder, PURCHASE_FACTS_SQL)


def test_means_by_method_agree(spark, sf001):
    facts = run_purchase_facts(spark, sf001)
    means = facts.where("province = 'ON' AND mtype IS NOT NULL").groupBy("mtype").agg({"amount": "avg"})
    assert_same_rows(means.toDF("mtype", "avg_purchase").selectExpr("mtype", "double(avg_purchase) AS avg_purchase"),
                     sf001, AVG_PURCHASE_BY_METHOD_SQL)


def test_faults_and_names(spark, tmp_out):
    day = datetime.date(2022, 1, 1)
    purchases = [(1, 1, 1, 1), (2, 1, None, 1), (3, 1, 2, 1), (4, 9, 2, 9), (5, 2, 3, 1)]
    tables = {
        "purchases": ([(p, c, m, a, day, Decimal(5)) for p, c, m, a in purchases],
                      "purchid long, custid long, pmid long, amenid long, pdate date, amount decimal(12,2)"),
        "customers": ([(1, "BC", "V5K 1A1"), (2, "ON", None)], "custid long, province string, postalcode string"),
        "paymentmethods": ([(1, 1, "debit"), (2, 2, "credit"), (3, 2, None)], "pmid long, custid long, mtype string"),
        "amenities": ([(1, "cafe", None)], "amenid long, amenity string, tags map<string,string>")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_out}/{name}.parquet")
    create_database(spark, "shop", f"{tmp_out}/it's here")
    register_tables(spark, "shop", tmp_out, tables)
    register_tables(spark, "shop", tmp_out, tables)
    for _ in range(2):  # a rebuild replaces the tables
        build_purchase_facts(spark, "shop")
    facts = {r["purchid"]: r for r in named_table(spark, "shop", "purchase_facts").collect()}
    assert [(facts[i]["province"], facts[i]["in_vancouver"], facts[i]["mtype"], facts[i]["amenity"]) for i in (1, 2, 4, 5)] == [
        ("BC", 1, "debit", "cafe"), ("BC", 1, None, "cafe"), (None, None, None, None), ("ON", 0, None, "cafe")]
    faulty = {r["purchid"]: r["faults"] for r in named_table(spark, "shop", "faulty_purchases").collect()}
    assert faulty == {3: ["payment method"], 4: ["customer", "payment method", "amenity"], 5: ["payment method"]}
