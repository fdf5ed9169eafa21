"""Streaming log loads: breaks and restarts neither lose nor repeat a line."""

import pytest

from strata.plans.logs import parse_access_logs
from strata.streaming import log_load
from strata.streaming.log_load import (HOURLY_TRAFFIC_SQL, hourly_traffic, rejected_lines, run_live_log_load,
                                       start_log_load, store_batch, stored_logs)
from strata.tables import load_table
from tests.oracle import assert_same_rows


def stream(spark, folder):
    return spark.readStream.schema("line string").option("maxFilesPerTrigger", 1).parquet(folder)


def test_break_and_restart_give_the_same_table(spark, sf0001, tmp_out, monkeypatch):
    raw = load_table(spark, sf0001, "log_lines")
    raw.repartition(4).write.parquet(f"{tmp_out}/in")
    path, calls = f"{tmp_out}/logs", []

    def breaks(batch, batch_id, target):
        """Ends the third batch before its last step and the fourth right after it."""
        calls.append(batch_id)
        if len(calls) == 3:
            monkeypatch.setattr(log_load, "TOTALS", "no type")
        try:
            store_batch(batch, batch_id, target)
        finally:
            monkeypatch.setattr(log_load, "TOTALS", known)
        if len(calls) == 5:
            raise RuntimeError("stopped after the batch was stored")

    known = log_load.TOTALS
    monkeypatch.setattr(log_load, "store_batch", breaks)
    for _ in range(2):
        with pytest.raises(Exception):
            start_log_load(stream(spark, f"{tmp_out}/in"), path, available_now=True).awaitTermination()
    start_log_load(stream(spark, f"{tmp_out}/in"), path, available_now=True).awaitTermination()
    assert calls == [0, 1, 2, 2, 3, 3]

    assert_same_rows(hourly_traffic(spark, path), sf0001, HOURLY_TRAFFIC_SQL)
    stored, parsed = stored_logs(spark, path), parse_access_logs(raw)
    columns = ["host", "datetime", "path", "bytes"]
    assert stored.select(columns).exceptAll(parsed).count() == parsed.exceptAll(stored.select(columns)).count() == 0
    assert stored.select("id").distinct().count() == parsed.count()
    assert rejected_lines(spark, path).count() == raw.count() - parsed.count()


def test_totals_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(run_live_log_load(spark, folder), folder, HOURLY_TRAFFIC_SQL)
