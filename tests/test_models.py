"""Model jobs: quality floors on held-out rows, save/load equivalence and the
laws tying the outputs together."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from strata.plans import temperature
from strata.tables import load_table


@pytest.fixture(scope="module")
def colour_rows(spark, sf001):
    return load_table(spark, sf001, "colours").cache()


@pytest.fixture(scope="module")
def tmax_rows(spark, sf001):
    return load_table(spark, sf001, "tmax").cache()


def test_temperature_models(spark, tmax_rows, tmp_out):
    path = f"{tmp_out}/tmax"
    _, scores = temperature.train_tmax_model(tmax_rows, path)
    s = scores.first()
    assert s.r2 >= 0.75 and s.rmse <= 6
    _, plain = temperature.train_tmax_model(tmax_rows, None, use_yesterday=False)
    assert plain.first().r2 >= 0.5
    model = PipelineModel.load(path)
    assert temperature.evaluate_tmax_model(model, tmax_rows).first().r2 >= 0.75
    imp = temperature.feature_importances(model).collect()
    assert [r.feature for r in imp] == temperature.FEATURES
    assert abs(sum(r.importance for r in imp) - 1) < 1e-9
    forecast = temperature.forecast_tomorrow(model, tmax_rows)
    last = {r.station: r["max(date)"] for r in tmax_rows.groupBy("station").agg({"date": "max"}).collect()}
    got = forecast.collect()
    assert len(got) == len(last)
    for r in got:
        assert (r.date - last[r.station]).days == 1 and r.prediction == r.prediction


def test_backtest_learns_from_earlier_years_only(spark, sf001):
    tmax = load_table(spark, sf001, "tmax")
    got = {r["year"]: r for r in temperature.backtest_tmax_model(tmax).collect()}
    sizes = {r[0]: r[1] for r in temperature.tmax_features(tmax).groupBy(F.year("date")).count().collect()}
    assert sorted(got) == sorted(sizes)[1:]
    for year, row in got.items():
        assert row["trained"] == sum(n for y, n in sizes.items() if y < year) and row["tested"] == sizes[year]
        assert row["tested"] < 100 or row["rmse"] <= (5 if row["trained"] >= 10000 else 8 if row["trained"] >= 1000 else 99)
        assert row["naive_rmse"] > 0


def test_backtest_is_blind_to_later_years(spark, sf0001):
    tmax = load_table(spark, sf0001, "tmax")
    wrong = tmax.withColumn("tmax", F.when(F.year("date") > 2012, F.lit(500.0)).otherwise(F.col("tmax")).cast("float"))
    score = lambda frame: [tuple(r)[:3] + (round(r["rmse"], 6),) for r in temperature.backtest_tmax_model(frame).collect() if r["year"] <= 2012]
    assert score(wrong.where("year(date) < 2015")) == score(tmax.where("year(date) < 2015"))
