"""Delivery counts of streams; the messages of the small cases are made up."""

import datetime

import pytest

from strata.sources.schemas import MESSAGE_SCHEMA
from strata.streaming import health
from strata.streaming.health import (STREAM_HEALTH_SQL, count_batch, missing_offsets, run_live_stream_health,
                                     start_stream_health, stream_health)
from strata.streaming.regression import message_files
from strata.tables import load_table
from tests.oracle import assert_same_rows


def test_restart_neither_loses_nor_recounts(spark, sf0001, tmp_out, monkeypatch):
    load_table(spark, sf0001, "points").repartition(4).write.parquet(f"{tmp_out}/in")
    calls = []

    def stops(batch, batch_id, path):
        count_batch(batch, batch_id, path)
        calls.append(batch_id)
        if len(calls) == 2:
            raise RuntimeError("stopped after the batch was counted")

    monkeypatch.setattr(health, "count_batch", stops)
    start = lambda: start_stream_health(message_files(spark, f"{tmp_out}/in", 1), f"{tmp_out}/out", available_now=True)
    with pytest.raises(Exception):
        start().awaitTermination()
    start().awaitTermination()
    assert calls == [0, 1, 1, 2, 3]
    assert_same_rows(stream_health(spark, f"{tmp_out}/out"), sf0001, STREAM_HEALTH_SQL)


def test_gaps_close_and_repeats_count_once(spark, tmp_out):
    at = datetime.datetime(2020, 1, 1, 0, 0, 30)
    batches = [[0, 1, 2, 2, 5], [7, 8, 1], [3, 4, 100_000, 99_999]]
    for i, offsets in enumerate(batches):
        rows = [(p, o, at, None, b"1 2" if o else b"bad", "t") for o in offsets for p in (0, 1)]
        count_batch(spark.createDataFrame(rows, MESSAGE_SCHEMA), i, tmp_out)
    assert [tuple(r)[2:] for r in stream_health(spark, tmp_out).collect()] == [(10, 2, 1)] * 2
    gaps = sorted(tuple(r) for r in missing_offsets(spark, tmp_out).collect())
    assert gaps == [(p, a, b) for p in (0, 1) for a, b in ((6, 6), (9, 99_998))]
    assert spark.read.parquet(f"{tmp_out}/ranges/batch=2").count() == 6  # three ranges for each partition


def test_counts_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(run_live_stream_health(spark, folder), folder, STREAM_HEALTH_SQL)
