"""Round trips through every reader and writer, each in a fresh folder."""

import gzip
import os

from pyspark.sql import functions as F

from strata.plans import comments, logs, weather
from strata.sinks.files import (write_csv, write_json, write_json_arrays, write_split,
                                write_tab_separated)
from strata.sources.files import (read_adjacency, read_comments, read_lines, read_observations,
                                  read_pagecount_files)
from strata.sources.keyed import append_keyed, read_keyed, write_keyed
from strata.sources.schemas import COMMENT_COLUMNS
from strata.tables import load_table


def test_comments_json_round_trip(spark, sf0001, tmp_out):
    src = load_table(spark, sf0001, "comments").select(*COMMENT_COLUMNS)
    write_json(src, f"{tmp_out}/c", compression="gzip")
    back = read_comments(spark, f"{tmp_out}/c")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_average_score_csv(spark, sf0001, tmp_out):
    result = comments.average_score(load_table(spark, sf0001, "comments"))
    write_csv(result, f"{tmp_out}/avg", header=True, files=1)
    back = spark.read.option("header", True).schema(result.schema).csv(f"{tmp_out}/avg")
    assert back.exceptAll(result).count() == 0
    assert len([f for f in os.listdir(f"{tmp_out}/avg") if f.endswith(".csv")]) == 1


def test_observations_csv_round_trip(spark, sf0001, tmp_out):
    obs = load_table(spark, sf0001, "observations")
    write_csv(obs, f"{tmp_out}/obs")
    back = read_observations(spark, f"{tmp_out}/obs")
    assert weather.weather_tmax(back).exceptAll(weather.weather_tmax(obs)).count() == 0


def test_split_folders(spark, sf0001, tmp_out):
    split = comments.split_comments(load_table(spark, sf0001, "comments"))
    write_split(split, "polarity", f"{tmp_out}/split")
    assert sorted(os.listdir(f"{tmp_out}/split"))[-2:] == ["polarity=negative", "polarity=positive"]
    pos = spark.read.json(f"{tmp_out}/split/polarity=positive")
    assert pos.count() == split.where("polarity = 'positive'").count()


def test_text_and_json_array_lines(spark, tmp_out):
    df = spark.createDataFrame([("xkcd", 5.2), ("b", 1.0)], "k string, v double")
    write_tab_separated(df, f"{tmp_out}/tsv", ["k", "v"], files=1)
    assert sorted(r.value for r in read_lines(spark, f"{tmp_out}/tsv").collect()) == \
        ["b\t1.0", "xkcd\t5.2"]
    write_json_arrays(df, f"{tmp_out}/arr", ["k", "v"])
    assert sorted(r.value for r in read_lines(spark, f"{tmp_out}/arr").collect()) == \
        ['["b",1.0]', '["xkcd",5.2]']


def test_gzipped_log_files(spark, tmp_out):
    os.makedirs(f"{tmp_out}/logs")
    with gzip.open(f"{tmp_out}/logs/a.log.gz", "wt", encoding="utf-8") as fh:
        fh.write('h - - [01/Jul/2018:00:00:37 -0700] "GET /a HTTP/1.0" 200 7\nbroken line\n')
    parsed = logs.parse_access_logs(read_lines(spark, f"{tmp_out}/logs"))
    assert [(r.host, r.bytes) for r in parsed.collect()] == [("h", 7)]


def test_pagecount_and_adjacency_files(spark, tmp_out):
    os.makedirs(f"{tmp_out}/pc")
    with open(f"{tmp_out}/pc/pagecounts-20160801-120000", "w") as fh:
        fh.write("en A 3 4\n")
    raw = read_pagecount_files(spark, f"{tmp_out}/pc")
    assert [tuple(r) for r in raw.collect()] == [("pagecounts-20160801-120000", "en A 3 4")]
    os.makedirs(f"{tmp_out}/g")
    with open(f"{tmp_out}/g/graph.txt", "w") as fh:
        fh.write("1: 2\n")
    assert read_adjacency(spark, f"{tmp_out}/g").columns == ["line"]


def test_keyed_table_append(spark, tmp_out):
    path = f"{tmp_out}/t"
    base = spark.createDataFrame([("a", 1, "old"), ("b", 1, "keep")], "id string, v long, s string")
    write_keyed(base, path, ["id"])
    append_keyed(base, path, ["id"])
    assert sorted(tuple(r) for r in read_keyed(spark, path).collect()) == [("a", 1, "old")] * 2 + [("b", 1, "keep")] * 2


def test_log_load_ids_unique_and_repeatable(spark, sf0001, tmp_out):
    lines = load_table(spark, sf0001, "log_lines")
    path = f"{tmp_out}/logs"
    logs.load_access_logs(lines, path)
    logs.load_access_logs(lines, path)
    table = read_keyed(spark, path)
    parsed = logs.parse_access_logs(lines).count()
    assert table.count() == 2 * parsed
    assert table.select("id").distinct().count() == 2 * parsed
    fixed = f"{tmp_out}/fixed"
    logs.load_access_logs(lines, fixed, id_expr="sha2(concat_ws('|', host, path, "
                                                "cast(datetime as string)), 256)")
    assert read_keyed(spark, fixed).where(F.length("id") == 64).count() == parsed


def test_split_files_with_and_without_kept_records(spark, sf0001, tmp_out):
    raw = load_table(spark, sf0001, "comments").select(*COMMENT_COLUMNS)
    write_json(raw, f"{tmp_out}/lines")
    expected = comments.split_comments(raw).persist()
    for keep in (True, False):
        row = comments.split_comment_files(spark, f"{tmp_out}/lines", f"{tmp_out}/{keep}", keep).first()
        assert row["cached"] is keep and row["seconds"] > 0
        for polarity in ("positive", "negative"):
            part = expected.where(F.col("polarity") == polarity).drop("polarity")
            back = spark.read.schema(part.schema).json(f"{tmp_out}/{keep}/{polarity}")
            assert row[polarity] == part.count()
            assert back.exceptAll(part).count() == part.exceptAll(back).count() == 0
    expected.unpersist()
