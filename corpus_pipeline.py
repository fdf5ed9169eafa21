"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before kept and returns the same
columns; the last adds the token ids as ``tokens`` and the check ``decodes``, which
take the place of input columns with these names. Stages are written as Parquet in the shared
checkpoint folder and read again, so a lost executor never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import encode
from strata.llm.columns import beside
from strata.llm.contamination import drop_contaminated
from strata.llm.language import UNKNOWN_LANGUAGE, predict, train
from strata.llm.lines import drop_repeated_lines
from strata.llm.near_duplicates import link_documents
from strata.session import scratch_path
from strata.tables import load_table

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; texts without letters go. Where no
    document has a label, every text with a letter stays."""
    model = train(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = (F.col("lang_pred") != UNKNOWN_LANGUAGE) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return beside(docs, lambda d: predict(d, model).where(known), keep=["text"])


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeated passages of three lines and more go; so do documents of nothing else."""
    cut = beside(docs, lambda d: drop_repeated_lines(d).where("lines_removed = 0 or btrim(text) != ''"),
                 keep=["doc_id", "text"])
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays, the one of smallest id.
    Of rows with the same id and text, one stays."""
    others = link_documents(docs).where("id != component_id").alias("other")
    is_other = (docs["doc_id"] == F.col("other.id")) & (F.xxhash64(docs["text"]) == F.col("other.text_hash"))
    return docs.join(others, is_other, "left_anti").dropDuplicates(["doc_id", "text"])


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that quote the benchmark at length go."""
    return drop_contaminated(docs, load_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the text again."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return beside(docs, lambda d: encode(d, vocabulary, decoded=True).withColumn("decodes", same),
                  keep=["text"], results=["tokens", "decodes"])


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        store = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(store)
        docs = spark.read.parquet(store)
    return docs
