"""Physical plans: no Python evaluation or cartesian products in the jobs,
filters and column pruning reach the Parquet scan."""

import importlib

import pytest

from strata.plans import comments, weather

MODULES = ["comments", "pageviews", "weather", "logs", "purchases", "words", "points"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _runs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"strata.plans.{m}")
        for name in sorted(dir(mod)):
            if name.startswith("run_") and name not in ("run_load_access_logs", "run_total_bytes"):
                out.append(pytest.param(getattr(mod, name), id=name[4:]))
    return out


@pytest.mark.parametrize("run", _runs())
def test_no_python_or_cartesian(spark, sf0001, run):
    plan = _plan(run(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filters_pushed_and_columns_pruned(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(weather.run_weather_tmax(spark, sf0001))
    pushed = plan[plan.index("PushedFilters: ["):]
    pushed = pushed[:pushed.index("]")]
    assert "EqualTo(observation,TMAX)" in pushed and "StringStartsWith(station,CA)" in pushed
    scan = _plan(comments.run_average_score(spark, sf0001))
    assert "ReadSchema: struct<subreddit:string,score:bigint>" in scan
