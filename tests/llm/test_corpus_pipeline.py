"""Stages of the corpus pipeline on small rows made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import bpe, contamination, language, lines

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_stay_where_none_has_a_language_label(spark):
    texts = ["Some plain words", "12 !?", None, "", "日本", "Ünï 7"]
    docs = spark.createDataFrame([(i, t, None, "a", None) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 4, 5]


def test_repeated_rows_stay_once(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "another text of the same id"), (2, "a lone text"), (3, "")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == sorted(set(rows))


def test_unique_text_stays_beside_a_copy_under_its_id(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "a text found nowhere else")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [rows[0], rows[2]]


TAKEN = ["_id", "score", "lang_pred", "matches", "word_count", "words_hit", "contaminated", "lines_removed",
         "decoded", "_all", "Tokens", "_input_0"]


@pytest.fixture(scope="module")
def crowded(spark):
    """Documents with columns of their own under names that operators use."""
    texts = ["one line\nand another\nand a third\nthe end", "one line\nand another\nand a third\nmore here",
             "words of a text that stands alone"]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate(texts)], SCHEMA)
    return docs.select(*[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in TAKEN], "*").persist()


def own_values(frame, without=()):
    names = [c for c in TAKEN if c not in without]
    assert [c for c in frame.columns if c in names] == names
    return all(r[c] == f"{c} {r['doc_id']}" for r in frame.collect() for c in names)


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=lambda s: s.__name__)
def test_stages_keep_columns_of_any_name(spark, sf0001, crowded, stage):
    done = stage(spark, crowded, sf0001)
    last = stage is corpus_pipeline.tokenize
    assert done.columns == ([c for c in crowded.columns if c != "Tokens"] + ["tokens", "decodes"] if last
                            else crowded.columns)
    assert done.count() == 3 and own_values(done, ["Tokens"] if last else [])
    assert not last or done.where("decodes and size(tokens) > 0").count() == 3


def test_operators_put_results_last(spark, sf0001, crowded):
    folder = os.environ["TOKENIZER_DIR"]
    model = language.train(crowded, f"{folder}/byte_bpe_50k.tiktoken")
    items = spark.createDataFrame([("x", "stands alone")], "item_id string, text string")
    path = f"{folder}/byte_bpe_50k.json"
    for done, results in (
            (language.predict(crowded, model), ["lang_pred", "score"]),
            (contamination.find_benchmark_passages(crowded, items),
             ["word_count", "matches", "words_hit", "contaminated"]),
            (lines.drop_repeated_lines(crowded), ["lines_before", "lines_removed"]),
            (bpe.encode(crowded, path), ["tokens"]),
            (bpe.decode(bpe.encode(crowded, path), path), ["tokens", "decoded"])):
        assert done.columns[-len(results):] == results
        assert own_values(done, [*results, *(["Tokens"] if "tokens" in results else [])])
