"""Each job that has reference SQL gives the same rows as DuckDB running that
SQL over the same tables, on the regular tables and on the odd ones (nulls,
repeated rows, repeated keys)."""

import importlib

import pytest

from tests.oracle import assert_same_rows

MODULES = ["comments", "pageviews", "weather", "logs", "graph", "purchases", "words",
           "points", "colours", "temperature"]
ORDERED = {"relative_score": ["relative_score"], "hourly_top_page": ["hour"],
           "hourly_top_pages": ["hour", "title"], "max_temp_range": ["date", "station"],
           "daily_avg_purchase": ["pdate"], "spend_by_region": ["median"],
           "cuisine_spend": ["in_vancouver"], "word_count": ["word"], "shortest_path": ["step"]}


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"strata.plans.{m}")
        for name in sorted(dir(mod)):
            if name.startswith("run_") and hasattr(mod, name[4:].upper() + "_SQL"):
                out.append(pytest.param(getattr(mod, name), getattr(mod, name[4:].upper() + "_SQL"),
                                        name[4:], id=name[4:]))
    return out


PAIRS = _pairs()


def test_every_module_has_reference_sql():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("run,sql,name", PAIRS)
def test_matches_reference_sql(spark, sf001, run, sql, name):
    assert_same_rows(run(spark, sf001), sf001, sql, ordered_by=ORDERED.get(name))


@pytest.mark.parametrize("run,sql,name", PAIRS)
def test_matches_reference_sql_on_odd_tables(spark, odd, run, sql, name):
    assert_same_rows(run(spark, odd), odd, sql, ordered_by=ORDERED.get(name))


def test_stream_matches_reference_sql(spark, sf001):
    from strata.streaming.regression import STREAM_REGRESSION_SQL, run_stream_regression
    assert_same_rows(run_stream_regression(spark, sf001), sf001, STREAM_REGRESSION_SQL)
