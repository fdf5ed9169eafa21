"""Merges into versioned tables: breaks, reruns and files left alone."""

import pytest

from strata.plans.comments import LATEST_COMMENTS_SQL, MERGE_MONTHLY_CRAWLS_SQL, merge_monthly_crawls
from strata.sources import versioned
from strata.sources.versioned import Merged, latest_version, merge_version, read_version
from strata.tables import load_table
from tests.oracle import assert_same_rows

SCHEMA = "id string, v long, s string"


def merge(spark, path, rows):
    return merge_version(spark.createDataFrame(rows, SCHEMA), path, ["id"], "v", buckets=8)


def table(spark, path, version=None):
    return sorted(tuple(r) for r in read_version(spark, path, version).collect())


def test_merge_counts_and_rereads(spark, tmp_out):
    path = f"{tmp_out}/t"
    assert merge(spark, path, [("a", 1, "old"), ("b", 5, "keep")]) == Merged(2, 0, 2)
    updates = [("a", 2, "new"), ("a", 3, "newest"), ("b", 4, "late"), ("c", None, "no order")]
    assert merge(spark, path, updates) == Merged(1, 1, 3)
    after = [("a", 3, "newest"), ("b", 5, "keep"), ("c", None, "no order")]
    assert table(spark, path) == after
    assert merge(spark, path, updates) == Merged(0, 0, 3) and latest_version(spark, path) == 2
    assert merge(spark, path, []) == Merged(0, 0, 3)
    assert table(spark, path, 1) == [("a", 1, "old"), ("b", 5, "keep")]


def test_null_keys_are_one_key(spark, tmp_out):
    merge(spark, tmp_out, [(None, 1, "x"), (None, 2, "y")])
    assert merge(spark, tmp_out, [(None, 3, "z"), (None, 1, "x")]) == Merged(0, 1, 1)
    assert table(spark, tmp_out) == [(None, 3, "z")]


def test_first_merge_without_rows(spark, tmp_out):
    assert merge(spark, tmp_out, []) == Merged(0, 0, 0) and table(spark, tmp_out) == []
    assert merge(spark, tmp_out, [("a", 1, "x")]) == Merged(1, 0, 1)
    assert table(spark, tmp_out) == [("a", 1, "x")]


def test_broken_merge_leaves_table_and_completes(spark, tmp_out, monkeypatch):
    merge(spark, tmp_out, [(str(i), 1, "old") for i in range(20)])
    before = table(spark, tmp_out)
    with monkeypatch.context() as broken:
        # The run breaks off when the data is written and the version is not.
        broken.setattr(versioned, "VERSION_SCHEMA", "no schema")
        with pytest.raises(Exception):
            merge(spark, tmp_out, [("3", 2, "new")])
    assert table(spark, tmp_out) == before
    assert merge(spark, tmp_out, [("3", 2, "new")]) == Merged(0, 1, 20)
    assert ("3", 2, "new") in table(spark, tmp_out)


def test_unchanged_buckets_keep_their_files(spark, tmp_out):
    merge(spark, tmp_out, [(str(i), 1, "old") for i in range(50)])
    old = set(read_version(spark, tmp_out).inputFiles())
    merge(spark, tmp_out, [("7", 2, "new"), ("8", 0, "too late")])
    new = set(read_version(spark, tmp_out).inputFiles())
    assert len(old - new) == len(new - old) == 1 and len(old) > 4


def test_large_buckets_gain_files_with_changed_rows_only(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(versioned, "SMALL_BUCKET", 2, raising=False)
    monkeypatch.setattr(versioned, "MOST_FOLDERS", 3, raising=False)
    merge(spark, tmp_out, [(str(i), 1, "old") for i in range(200)])
    old = set(read_version(spark, tmp_out).inputFiles())
    for v in (2, 3):
        assert merge(spark, tmp_out, [("7", v, "new"), (f"more {v}", 1, "x"), ("8", 0, "too late")]) == Merged(1, 1, 199 + v)
        files = set(read_version(spark, tmp_out).inputFiles())
        assert old < files and spark.read.parquet(*(files - old)).count() <= 4
    want = {str(i): (1, "old") for i in range(200)} | {"7": (3, "new"), "more 2": (1, "x"), "more 3": (1, "x")}
    assert table(spark, tmp_out) == sorted((k, *v) for k, v in want.items())
    assert merge(spark, tmp_out, [("7", 4, "last")]) == Merged(0, 1, 202)
    assert table(spark, tmp_out) == sorted((k, *v) for k, v in (want | {"7": (4, "last")}).items())
    assert not old <= set(read_version(spark, tmp_out).inputFiles())


def test_monthly_crawls_build_the_latest_table(spark, sf0001, tmp_out):
    raw = load_table(spark, sf0001, "comments")
    assert_same_rows(merge_monthly_crawls(raw, tmp_out), sf0001, MERGE_MONTHLY_CRAWLS_SQL)
    assert_same_rows(read_version(spark, tmp_out), sf0001, LATEST_COMMENTS_SQL)
    again = merge_monthly_crawls(raw, tmp_out).collect()
    assert all(r["inserted"] == r["replaced"] == 0 for r in again)
