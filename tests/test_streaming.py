"""The running fit: per-batch estimates, restart from the checkpoint, and
agreement with the batch computation."""

import datetime as dt
import os

from strata.plans.points import points_regression
from strata.sources.schemas import MESSAGE_SCHEMA
from strata.streaming.regression import message_files, overwrite_estimate, start_regression


def _write_batch(spark, folder, name, start_offset, payloads):
    rows = [(0, start_offset + i, dt.datetime(2024, 1, 1), None, p.encode(), "xy")
            for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _run(spark, folder, ckpt, out):
    q = start_regression(message_files(spark, f"{folder}/*", files_per_batch=1), ckpt,
                         sink=overwrite_estimate(out), available_now=True)
    q.awaitTermination(120)
    return spark.read.parquet(out).first()


def test_running_fit_restarts_without_recount(spark, tmp_out):
    src, ckpt, out = f"{tmp_out}/src", f"{tmp_out}/ckpt", f"{tmp_out}/est"
    os.makedirs(src)
    _write_batch(spark, src, "b1", 0, ["1 3", "2 5", "bad"])
    first = _run(spark, src, ckpt, out)
    assert (first.n, round(first.beta, 9), round(first.alpha, 9)) == (2, 2.0, 1.0)
    # the second file repeats message 0 (a redelivery) and adds two points
    _write_batch(spark, src, "b2", 2, ["bad", "3 7", "4 10"])
    _write_batch(spark, src, "b3", 0, ["1 3"])
    second = _run(spark, src, ckpt, out)
    assert (second.n, round(second.beta, 9), round(second.alpha, 9)) == (4, 2.3, 0.5)
    batch = points_regression(spark.read.parquet(f"{src}/*")).first()
    assert batch.n == 4 and abs(batch.beta - second.beta) < 1e-12


def test_empty_and_constant_inputs_give_nulls(spark):
    rows = [(0, i, dt.datetime(2024, 1, 1), None, p.encode(), "xy")
            for i, p in enumerate(["2 1", "2 5", "nan 1", "inf 2", "1,5 2", "3\t4", "1e999 1"])]
    got = points_regression(spark.createDataFrame(rows, MESSAGE_SCHEMA)).first()
    assert got.n == 2 and got.beta is None and got.alpha is None
    none = points_regression(spark.createDataFrame([], MESSAGE_SCHEMA)).first()
    assert none.n == 0 and none.beta is None
