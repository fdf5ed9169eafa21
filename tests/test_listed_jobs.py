"""Jobs without reference SQL, against plain Python on small rows and by their laws."""

from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

import pytest

from strata.plans import comments, graph, pageviews, temperature, words
from strata.tables import load_table


def test_page_rank_follows_the_formula(spark):
    lines = ["a: b c c", "b: c", "c:", "no colon", "d: d a", "a: d"]
    edges = {("a", "b"), ("a", "c"), ("a", "d"), ("b", "c"), ("d", "d"), ("d", "a")}
    out = Counter(s for s, _ in edges)
    want = dict.fromkeys("abcd", 0.25)
    for _ in range(5):
        stuck = sum(r for v, r in want.items() if not out[v])
        want = {v: 0.15 / 4 + 0.85 * (sum(want[s] / out[s] for s, d in edges if d == v) + stuck / 4)
                for v in want}
    frame = spark.createDataFrame([(x,) for x in [*lines, None]], "line string")
    assert {r.node: r["rank"] for r in graph.page_rank(frame, rounds=5).collect()} == pytest.approx(want)
    assert graph.page_rank(frame.where("false"), rounds=1).count() == 0


def test_forum_keywords_rank_by_exact_excess(spark):
    bodies = [("1", 1, "x", "old"), ("1", 2, "x", "Cat cat, dog"), ("2", 1, "y", "dog bird"),
              ("3", 1, "y", "[deleted]"), ("4", 1, None, "cat"), ("5", 1, "x", None)]
    frame = spark.createDataFrame(bodies, "id string, retrieved_on long, subreddit string, body string")
    got = {(r.subreddit, r.word): (r["count"], r.excess, r["rank"]) for r in comments.forum_keywords(frame).collect()}
    share = lambda count, forum, everywhere: float(count - Fraction(forum * everywhere, 5))
    assert got == {("x", "cat"): (2, pytest.approx(share(2, 3, 2)), 1),
                   ("y", "bird"): (1, pytest.approx(share(1, 2, 1)), 1),
                   ("y", "dog"): (1, pytest.approx(share(1, 2, 2)), 2)}


def test_archive_keeps_every_line(spark, tmp_out):
    lines = ["20160801-120000 en Otter 5 41200", '20160801-120000 en "Fox 2 3', "20160801-120000 en Otter 5",
             "20160801-13 en Otter 5 99999999999999999999", " 20160801-1 en Otter 5 7 8", ""]
    frame = spark.createDataFrame([(x,) for x in lines], "line string")
    report = pageviews.load_pageview_archive(frame, f"{tmp_out}/rows", f"{tmp_out}/rejects")
    assert {r.hour: tuple(map(int, r[1:])) for r in report.collect()} == {
        "20160801-12": (2, 1, 7, 41203), "20160801-13": (0, 1, 0, 0), " 20160801-1": (0, 1, 0, 0), "": (0, 1, 0, 0)}
    assert {r.line for r in spark.read.parquet(f"{tmp_out}/rejects").collect()} == set(lines[2:])


def test_page_archive_replaces_loaded_days_only(spark, tmp_out):
    name = "pagecounts-{}0000.gz".format
    rows = [(name("20160801-00"), "en Otter 5 1"), (name("20160801-00"), "en Otter 2 1"), (name("20160801-23"), "en Otter 4 1"),
            (name("20160802-07"), "en Otter 9223372036854775807 1"), (name("20160802-07"), "en Otter 1 1"),
            (name("20160801-24"), "en Otter 5 1"), (name("20160231-01"), "en Otter 5 1"), (name("20160801-01"), "en Otter x 1"),
            (None, "en Otter 5 1"), (name("20160801-01"), None), (name("20160801-01"), "EN otter 0 1")]
    def load(some):
        frame = spark.createDataFrame(some, "file_name string, line string")
        return {(str(r.day), r.language, r.title): (int(r.views), {h: int(v) for h, v in enumerate(r.hours) if v}, len(r.hours))
                for r in pageviews.daily_page_archive(frame, f"{tmp_out}/pages").collect()}
    assert load([]) == {}
    second = {("2016-08-02", "en", "Otter"): (2 ** 63, {7: 2 ** 63}, 24)}
    assert load(rows) == {("2016-08-01", "en", "Otter"): (11, {0: 7, 23: 4}, 24),
                          ("2016-08-01", "EN", "otter"): (0, {}, 24)} | second
    assert load([(name("20160801-02"), "fr Loutre 3 1")]) == {("2016-08-01", "fr", "Loutre"): (3, {2: 3}, 24)} | second


def test_heat_waves_end_at_gaps_and_cross_months(spark):
    day = lambda n: date(2015, 6, 1) + timedelta(n)
    cool = [("s", date(y, m, d), 10.0) for y in (2012, 2013, 2014) for m in (6, 7) for d in range(1, 31)]
    hot = [("s", day(n), 30.0 + n % 3) for n in [*range(3, 7), *range(8, 13), *range(27, 34)]]
    odd = [("s", day(4), 20.0), ("s", day(7), float("nan")), ("s", day(7), None), ("s", None, 40.0), hot[0]]
    frame = spark.createDataFrame(cool + hot + odd, "station string, date date, tmax float")
    got = sorted((r.started, r.ended, r.days, r.peak) for r in temperature.heat_waves(frame).collect())
    assert got == [(day(8), day(12), 5, 32.0), (day(27), day(33), 7, 32.0)]


def test_sorted_files_hold_every_word_once(spark, sf0001, tmp_out):
    docs = load_table(spark, sf0001, "documents").select("text")
    want = {(r.word, r["count"]) for r in words.word_count_whitespace(docs).collect()}
    for n in (1, 4):
        got = words.word_count_sorted_files(docs, f"{tmp_out}/{n}", n).collect()
        assert len(got) == len(want) and {(r.word, r["count"]) for r in got} == want
        for file in range(n):
            stored = [r.value.split("\t")[0] for r in spark.read.text(f"{tmp_out}/{n}/file={file}").collect()]
            assert stored == sorted(stored) and stored
