"""Rules of text fields that are easy to get slightly too loose."""

from pyspark.sql import functions as F

from strata.functions.logs import parse_access_log
from strata.functions.numbers import epoch_seconds_to_date, parse_double, parse_long
from strata.plans import temperature, words
from strata.plans.logs import with_ids


def test_line_break_after_a_log_line_is_no_match(spark):
    line = 'h.example - - [01/Jul/2018:00:00:37 -0700] "GET /a HTTP/1.0" 200 51'
    rows = spark.createDataFrame([(line,), (line + "\n",), (line + "\r",)], "line string")
    assert parse_access_log(rows).count() == 1


def test_line_break_after_a_number_is_no_number(spark):
    rows = spark.createDataFrame([("12",), ("12\n",)], "t string")
    got = rows.select(parse_double(F.col("t")), parse_long(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(12.0, 12), (None, None)]


def test_time_beyond_the_calendar_has_no_day(spark):
    rows = spark.createDataFrame([(9_000_000_000_000_000_000,), (86_400,)], "s long")
    got = [r[0] for r in rows.select(epoch_seconds_to_date(F.col("s"))).collect()]
    assert got[0] is None and str(got[1]) == "1970-01-02"


def test_words_are_lowered_one_by_one(spark):
    rows = spark.createDataFrame([("ΟΔΟΣ.Α",)], "text string")
    assert {r["word"] for r in words.word_count(rows).collect()} == {"οδος", "α"}


def test_default_log_ids_are_distinct_uuids(spark):
    rows = spark.range(100).select(F.lit("h").alias("host"), F.lit(1).alias("bytes"),
                                   F.lit(None).alias("datetime"), F.lit("/").alias("path"))
    ids = [r["id"] for _ in range(2) for r in with_ids(rows).collect()]
    assert len(set(ids)) == 200 and all(len(i) == 36 and i.count("-") == 4 for i in ids)


def test_training_rows_never_reach_validation(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = temperature.run_tmax_features(spark, sf001).distinct()
        train, valid = temperature.split_rows(rows)
        assert train.intersect(valid).count() == 0
        assert train.count() + valid.count() == rows.count()
        assert 0.7 < train.count() / rows.count() < 0.8
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
