"""Removal of passages that repeat across or within documents, by lines.

Every three consecutive lines of text form a window, whatever blank lines lie between
them. A window that occurs more than once in the corpus is kept where it occurs first
(smallest document id, then smallest position); everywhere else it covers its lines,
and lines covered by any such window go. One or two common lines therefore stay, while
longer repeated passages go whole. Built-in Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import beside
from strata.tables import load_table

WINDOW_LINES = 3


def _line_windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(_id, _text, _at, _end, _window)``: the text's hash, and first and last line and hash
    of every window."""
    numbered = F.transform(F.split(F.col(text_col), "\n"), lambda line, i: F.struct(
        i.alias("at"), F.when(F.btrim(line) != "", F.xxhash64(F.btrim(line))).alias("hash")))
    hashes = docs.where(F.col(text_col).contains("\n")).select(
        F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_text"),
        F.filter(numbered, lambda line: line["hash"].isNotNull()).alias("_lines"))
    last = F.size("_lines") - WINDOW_LINES
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("_lines", i + 1, WINDOW_LINES))
    return (hashes.where(last >= 0).select("_id", "_text", F.explode(windows).alias("_lines"))
            .select("_id", "_text", F.col("_lines")[0]["at"].alias("_at"),
                    F.col("_lines")[WINDOW_LINES - 1]["at"].alias("_end"), F.xxhash64("_lines.hash").alias("_window")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col``, plus
    ``lines_before`` and ``lines_removed``.

    Lines are compared without surrounding spaces; blank lines within a repeated
    passage go with it. Texts of fewer than three lines, null texts and rows without an
    id are returned unchanged. Different texts under one id are documents of their own,
    while a row given twice keeps its lines in both. A hot window costs one row per occurrence: its
    first place is found by partial aggregation, and the join back is split by
    adaptive execution. Input columns named like the two counts give way to them."""
    at_id, at_text = docs.columns.index(id_col), docs.columns.index(text_col)
    return beside(docs, lambda d: _without_repeats(d, d.columns[at_id], d.columns[at_text]),
                  results=["lines_before", "lines_removed"])


def _without_repeats(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    windows = _line_windows(docs, id_col, text_col)
    first = (windows.groupBy("_window")
             .agg(F.min(F.struct("_id", "_text", "_at")).alias("_first"), F.count("*").alias("_n"))
             .where("_n > 1").select("_window", "_first"))
    covered = (windows.join(first, "_window")
               .where(F.col("_id").isNotNull() & (F.struct("_id", "_text", "_at") != F.col("_first")))
               .groupBy("_id", "_text").agg(F.collect_set(F.struct("_at", "_end")).alias("_covered")))
    gone = F.array_distinct(F.flatten(F.transform("_covered", lambda w: F.sequence(w["_at"], w["_end"]))))
    joined = docs.join(covered.select("_id", "_text", gone.alias("_gone")),
                       (F.col(id_col) == F.col("_id")) & (F.xxhash64(text_col) == F.col("_text")), "left")
    split = joined.withColumn("_all", F.split(F.col(text_col), "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_all") - 1), F.col("_gone"))
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("_all", i)), "\n"))
    return split.select(
        *[text.alias(c) if c == text_col else F.col(c) for c in docs.columns],
        F.coalesce(F.size("_all"), F.lit(0)).cast("long").alias("lines_before"),
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("lines_removed"))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repeated three-line passages removed."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
