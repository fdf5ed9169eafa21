"""Word counts over the ``text`` column of a document table.

Splitting and lower-casing run as JVM expressions; the count is a hash
aggregate that combines partially in every map task, so very frequent words
("the") cost one row per task in the shuffle, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import whitespace_tokens, word_pieces
from strata.session import scratch_path
from strata.tables import load_table


def _text_col(lines: DataFrame) -> str:
    return "text" if "text" in lines.columns else "value"


def word_count_whitespace(lines: DataFrame) -> DataFrame:
    """``(word, count)`` of tokens separated by ASCII whitespace, case and
    punctuation kept."""
    tokens = F.explode(whitespace_tokens(F.col(_text_col(lines)))).alias("word")
    return (lines.select(tokens).where(F.col("word") != "")
            .groupBy("word").agg(F.count("*").alias("count")))


WORD_COUNT_WHITESPACE_SQL = r"""
SELECT word, COUNT(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""


def run_word_count_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_whitespace(load_table(spark, data_dir, "documents").select("text"))


def word_count(lines: DataFrame) -> DataFrame:
    """``(word, count)`` of lower-cased words split on ASCII punctuation and
    Unicode whitespace, ordered by word (code-point order)."""
    tokens = F.explode(word_pieces(F.col(_text_col(lines)))).alias("word")
    return (lines.select(tokens).where(F.col("word") != "")
            .groupBy(F.lower("word").alias("word")).agg(F.count("*").alias("count"))
            .orderBy("word"))


_SQL_SEPARATORS = (r"[[:punct:]\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                   r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+")

WORD_COUNT_SQL = f"""
SELECT word, COUNT(*) AS count FROM (
  SELECT lower(unnest(regexp_split_to_array(text, '{_SQL_SEPARATORS}'))) AS word FROM documents)
WHERE word <> '' GROUP BY word ORDER BY word
"""


def run_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(load_table(spark, data_dir, "documents").select("text"))


def word_count_by_language(docs: DataFrame) -> DataFrame:
    """``(lang, word, count)``: words as in ``word_count``, per language."""
    tokens = F.explode(word_pieces(F.col("text"))).alias("word")
    return (docs.select("lang", tokens).where(F.col("word") != "")
            .groupBy("lang", F.lower("word").alias("word")).agg(F.count("*").alias("count")))


WORD_COUNT_BY_LANGUAGE_SQL = f"""
SELECT lang, word, COUNT(*) AS count FROM (
  SELECT lang, lower(unnest(regexp_split_to_array(text, '{_SQL_SEPARATORS}'))) AS word
  FROM documents)
WHERE word <> '' GROUP BY lang, word
"""


def run_word_count_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_by_language(load_table(spark, data_dir, "documents").select("lang", "text"))


def word_count_sorted_files(lines: DataFrame, path: str, files: int = 3) -> DataFrame:
    """Write the whitespace word counts as ``files`` text files of ``word<TAB>count``
    lines, ``file=0`` and so on below ``path``, and return them as ``(file, word, count)``.

    A word's hash selects its file; each file is sorted by word."""
    (word_count_whitespace(lines)
     .select(F.pmod(F.xxhash64("word"), F.lit(files)).cast("int").alias("file"), "word",
             F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value"))
     .repartition(files, "file").sortWithinPartitions("file", "word")
     .select("file", "value").write.partitionBy("file").text(path))
    parts = F.split("value", "\t")
    return lines.sparkSession.read.schema("value string, file int").text(path).select(
        "file", parts[0].alias("word"), parts[1].cast("long").alias("count"))


def run_word_count_sorted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_sorted_files(load_table(spark, data_dir, "documents").select("text"),
                                   scratch_path(spark, "word-counts"))
