"""Edge cases on small hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions.logs import parse_access_log
from strata.plans import comments, graph, logs, pageviews, purchases, temperature, weather, words
from strata.sources.schemas import COMMENT_SCHEMA, OBSERVATION_SCHEMA


def _docs(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "text string")


def _counts(df):
    return {r["word"]: r["count"] for r in df.collect()}


def test_word_counts_basic(spark):
    docs = _docs(spark, "The cat, the CAT.", None)
    assert _counts(words.word_count_whitespace(docs)) == {"The": 1, "cat,": 1, "the": 1, "CAT.": 1}
    assert _counts(words.word_count(docs)) == {"cat": 2, "the": 2}


def test_word_separators(spark):
    docs = _docs(spark, "don't a_b a—b x y p\x1cq \tz\n")
    got = words.word_count(docs)
    assert [r["word"] for r in got.collect()] == ["a", "a—b", "b", "don", "p", "q", "t",
                                                  "x", "y", "z"]
    ws = _counts(words.word_count_whitespace(_docs(spark, "x y  z\f")))
    assert ws == {"x y": 1, "z": 1}


def _comments(spark, rows):
    full = [{f.name: r.get(f.name) for f in COMMENT_SCHEMA.fields} for r in rows]
    for i, r in enumerate(full):
        r["id"] = r["id"] or f"c{i}"
        r["retrieved_on"] = r["retrieved_on"] or 1
    return spark.createDataFrame(full, COMMENT_SCHEMA)


def test_average_score_no_overflow(spark):
    df = _comments(spark, [{"subreddit": "a", "score": 2_000_000_000},
                           {"subreddit": "a", "score": 2_000_000_000},
                           {"subreddit": "b", "score": None}, {"subreddit": None, "score": 3}])
    got = {r["subreddit"]: r["average_score"] for r in comments.average_score(df).collect()}
    assert got == {"a": 2e9, "b": None}


def test_split_comments(spark):
    df = _comments(spark, [{"subreddit": "ee", "score": 0}, {"subreddit": "Europa", "score": 5},
                           {"subreddit": "ee", "score": 2}, {"subreddit": "ee", "score": None}])
    got = sorted((r["score"], r["polarity"]) for r in comments.split_comments(df).collect())
    assert got == [(0, "negative"), (2, "positive")]


@pytest.mark.parametrize("strategy", ["auto", "broadcast", "shuffle"])
def test_relative_score(spark, strategy):
    df = _comments(spark, [{"subreddit": "a", "score": 1, "author": "x"},
                           {"subreddit": "a", "score": 3, "author": "y"},
                           {"subreddit": "b", "score": -1}, {"subreddit": "b", "score": 1}])
    got = [tuple(r) for r in comments.relative_score(df, strategy).collect()]
    assert got == [(1.5, "y"), (0.5, "x")]


def test_latest_and_top_relative(spark):
    df = _comments(spark, [
        {"id": "b", "subreddit": "s", "score": 5, "retrieved_on": 1},
        {"id": "b", "subreddit": "s", "score": 5, "retrieved_on": 2, "author": "later"},
        {"id": "a", "subreddit": "s", "score": 1, "retrieved_on": 1},
        {"id": "c", "subreddit": "s", "score": 5, "retrieved_on": 1}])
    latest = {r["id"]: r["retrieved_on"] for r in comments.latest_comments(df).collect()}
    assert latest == {"a": 1, "b": 2, "c": 1}
    top = comments.top_relative_comment_per_subreddit(df).collect()
    assert [(r["id"], r["author"]) for r in top] == [("b", "later")]


def _pagecounts(spark, lines, file_name="pagecounts-20160801-120000.gz"):
    return spark.createDataFrame([(file_name, ln) for ln in lines], "file_name string, line string")


def test_hourly_winners_and_ties(spark):
    raw = _pagecounts(spark, ["en A 9 1", "en B 9 1", "en Main_Page 99 1", "en Special:X 99 1",
                              "de Z 99 1", "en C 3 1", "en  bad", "en A x 1"])
    pc = pageviews.parse_pagecounts(raw)
    assert [tuple(r) for r in pageviews.hourly_max_views(pc).collect()] == [("20160801-12", 9)]
    assert [tuple(r) for r in pageviews.hourly_top_page(pc).collect()] == [("20160801-12", 9, "A")]
    assert [r["title"] for r in pageviews.hourly_top_pages(pc).collect()] == ["A", "B"]


def test_pagecount_quotes_and_rejects(spark):
    raw = _pagecounts(spark, ['en "Quoted 5 10', "en three 4", "", "en x y 5 6", "en t 5 6 "])
    rows, rejects = pageviews.split_pagecounts(raw)
    assert sorted((r["title"], r["views"]) for r in rows.collect()) == [('"Quoted', 5), ("t", 5)]
    assert rows.count() + rejects.count() == 5


def _observations(spark, rows):
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def test_weather_edge_cases(spark):
    obs = _observations(spark, [
        ("CA1", "20160101", "TMAX", -15, None, None, None, None),
        ("CA1", "20160101", "TMAX", 50, None, "X", None, None),
        ("US1", "20160101", "TMAX", 10, None, None, None, None)])
    assert [r["tmax"] for r in weather.weather_tmax(obs).collect()] == [-1.5]
    obs = _observations(spark, [
        ("A", "d1", "TMAX", 30, None, None, None, None), ("A", "d1", "TMIN", 10, None, "", None, None),
        ("A", "d1", "TMIN", 10, None, None, None, None),
        ("B", "d1", "TMAX", 25, None, None, None, None), ("B", "d1", "TMIN", 5, None, None, None, None),
        ("C", "d1", "TMAX", 90, None, None, None, None)])
    got = [tuple(r) for r in weather.max_temp_range(obs).collect()]
    assert got == [("d1", "A", 2.0), ("d1", "B", 2.0)]


def test_log_parsing_edge_cases(spark):
    lines = spark.createDataFrame([
        ('h - - [01/Jul/2018:00:00:37 -0700] "GET /a HTTP/1.0" 200 -',),
        ('h - - [01/Jul/2018:00:00:37 -0700] "GET /a" 200 5',),
        ('h - - [31/Feb/2018:00:00:37 -0700] "GET /a HTTP/1.0" 200 5',),
        ('h - - [01/Jul/2018:23:59:59 +0200] "GET /b HTTP/1.1" 404 3000000000',),
        ('h - - [01/Jul/2018:23:59:59 +0200] "get /b HTTP/1.1" 404 3',),
        ('h - - [01/Jul/2018:23:59:59 +0200] "GET /b HTTP/1.1" 404 3 ',)], "line string")
    got = [tuple(r) for r in parse_access_log(lines).collect()]
    assert got == [("h", None, "/a", 5),
                   ("h", dt.datetime(2018, 7, 1, 23, 59, 59), "/b", 3_000_000_000)]


def test_traffic_correlation_degenerate(spark):
    one = spark.createDataFrame([("h", 1), ("h", 2)], "host string, bytes long") \
        .withColumn("datetime", F.lit(None))
    assert logs.traffic_correlation(one).collect()[0]["r"] is None
    equal = spark.createDataFrame([("h", 1), ("g", 5)], "host string, bytes long")
    assert logs.traffic_correlation(equal).collect()[0]["r"] is None


def _edges(spark, text):
    return graph.parse_adjacency(spark.createDataFrame([(ln,) for ln in text], "line string"))


GRAPH = ["1: 2 3", "2: 4", "3: 4", "4:"]


def _path(spark, edges, start, target, hops=6):
    return [r["node"] for r in graph.shortest_path(edges, start, target, hops).collect()]


def test_shortest_paths(spark):
    e = _edges(spark, GRAPH)
    assert _path(spark, e, "1", "4") == ["1", "2", "4"]
    assert _path(spark, e, "4", "1") == []
    assert _path(spark, e, "1", "1") == ["1"]


def test_bfs_cycles_dead_ends_and_limits(spark):
    chain = [f"{i}: {i + 1}" for i in range(1, 8)] + ["3: 1 99", "5:  5  5"]
    e = _edges(spark, chain)
    got = {r["node"]: (r["source"], r["distance"]) for r in graph.bfs_distances(e, "1").collect()}
    assert got["1"] == ("-", 0) and got["99"] == ("3", 3) and got["7"] == ("6", 6)
    assert "8" not in got
    assert _path(spark, e, "1", "7") == ["1", "2", "3", "4", "5", "6", "7"]
    assert _path(spark, e, "1", "8") == []


def test_parse_adjacency_rules(spark):
    e = _edges(spark, ["1: 2 2  3", "1: 4", "no colon here", "5:", " 6 :7"])
    assert sorted(tuple(r) for r in e.collect()) == [("1", "2"), ("1", "3"), ("1", "4"), ("6", "7")]


def _purchase_tables(spark):
    customers = spark.createDataFrame(
        [(1, "ON", "K1A 1A1"), (2, "BC", "V5K 1A1"), (3, "BC", None), (4, "on", "V6B 1A1")],
        "custid long, province string, postalcode string")
    methods = spark.createDataFrame([(10, 1, "debit"), (20, 2, "credit")],
                                    "pmid long, custid long, mtype string")
    p = [(1, 1, 10, 7, dt.date(2021, 8, 5), Decimal("1.00")),
         (2, 1, 20, 7, dt.date(2021, 8, 6), Decimal("2.00")),
         (3, 2, 20, 8, dt.date(2022, 8, 5), Decimal("2.00")),
         (4, 3, None, 9, dt.date(2022, 8, 1), Decimal("4.00"))]
    purch = spark.createDataFrame(p, "purchid long, custid long, pmid long, amenid long, "
                                     "pdate date, amount decimal(12,2)")
    amen = spark.createDataFrame(
        [(7, "restaurant", {"cuisine": "SUSHI;thai"}), (8, "restaurant", {"name": "x"}),
         (9, "Restaurant", {"cuisine": "sushi"})],
        "amenid long, amenity string, tags map<string,string>")
    return customers, methods, purch, amen


def test_purchase_edge_cases(spark):
    customers, methods, purch, amen = _purchase_tables(spark)
    by_method = purchases.avg_purchase_by_method(purch, customers, methods).collect()
    assert [tuple(r) for r in by_method] == [("debit", 1.0)]
    flags = {r["custid"]: r["in_vancouver"]
             for r in purchases.customer_region_flag(customers, ["V5K", "V5K"]).collect()}
    assert flags == {1: 0, 2: 1, 3: 0, 4: 0}
    assert spark.table("customer_region_flag").count() == 4
    regions = {(r["from_bc_non_van"], r["from_van"]): (r["count"], r["median"])
               for r in purchases.spend_by_region(purch, customers, ["V5K"]).collect()}
    assert regions == {(False, False): (2, 1.5), (False, True): (1, 2.0), (True, False): (1, 4.0)}
    sushi = [tuple(r) for r in purchases.cuisine_spend(purch, customers, amen).collect()]
    assert sushi == [(1.5, 0)]
    days = [r["pdate"] for r in purchases.daily_avg_purchase(purch).collect()]
    assert days == [dt.date(2021, 8, 5), dt.date(2022, 8, 1), dt.date(2022, 8, 5)]
    invalid = [tuple(r) for r in purchases.invalid_method_purchases(purch, methods).collect()]
    assert invalid == [(2, 1, 20, 2)]


def test_tmax_features_calendar(spark):
    rows = [("s", dt.date(2015, 12, 31), 1.0, 2.0, 3.0, 10.0), ("s", dt.date(2016, 1, 1), 1.0, 2.0, 3.0, 11.0),
            ("s", dt.date(2016, 1, 3), 1.0, 2.0, 3.0, 12.0)]
    tmax = spark.createDataFrame(rows, "station string, date date, latitude float, longitude float, "
                                       "elevation float, tmax float")
    got = temperature.tmax_features(tmax).collect()
    assert [(r["date"], r["day_of_year"], r["yesterday_tmax"]) for r in got] == \
        [(dt.date(2016, 1, 1), 1, 10.0)]
    prev = {r["date"]: r["gap_days"] for r in temperature.tmax_previous_reading(tmax).collect()}
    assert prev == {dt.date(2015, 12, 31): None, dt.date(2016, 1, 1): 1, dt.date(2016, 1, 3): 2}
