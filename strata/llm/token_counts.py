"""Number of tokens a unigram tokenizer would make of a text, without making them.

An Aho-Corasick automaton names all vocabulary pieces in a word in one pass; the
best segmentation is found by dynamic programming that carries only the best
score and its number of pieces. Ties go to the longer last piece, and characters
that no piece covers count one token per byte, as in the tokenizer itself.

Scores are whole multiples of 1/64, so sums are exact and do not depend on the
order of addition; and no piece reaches over the start of a word, so each
distinct word is segmented once per task.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.tables import load_table

SPACE = "▁"  # stands for a space in the vocabulary
SCORE_STEPS = 64
UNKNOWN_PENALTY = 10
MEMO_WORDS = 400_000
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def unigram_scores(path: str) -> dict[str, int]:
    """Pieces of a public vocabulary file with unigram scores in steps of 1/64.

    The file ranks its pieces by frequency; a piece of rank r gets the log
    probability of Zipf's law, -log(r)."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): -round(SCORE_STEPS * math.log(i + 1)) for i in range(len(model))
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}


class PieceCounter:
    def __init__(self, scores: dict[str, int]):
        crossing = next((p for p in scores if SPACE in p.lstrip(SPACE)), None)
        if crossing:
            raise ValueError(f"piece {crossing!r} reaches over the start of a word")
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY * SCORE_STEPS
        self.memo: dict[str, int] = {}

    def _word(self, word: str) -> int:
        best: list[int | None] = [0, *[None] * len(word)]
        pieces = [0] * (len(word) + 1)
        matches: list[list[tuple[int, int]]] = [[] for _ in word]
        for last, match in self.automaton.iter(word):
            matches[last].append(match)
        for end, found in enumerate(matches, 1):
            for size, score in found:  # longest first
                total = best[end - size] + score
                if best[end] is None or total > best[end]:
                    best[end], pieces[end] = total, pieces[end - size] + 1
            if not found or found[-1][0] > 1:
                total = best[end - 1] + self.unknown
                if best[end] is None or total > best[end]:
                    best[end] = total
                    pieces[end] = pieces[end - 1] + len(word[end - 1].encode("utf-8", "surrogatepass"))
        return pieces[-1]

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        words = _WORDS.findall(SPACE + text.replace(" ", SPACE))
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        memo = self.memo
        for w in set(words).difference(memo):
            memo[w] = self._word(w)
        return sum(map(memo.__getitem__, words))


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, n_tokens)`` for every row; null and empty texts have none.

    ``vocabulary`` is the path of a piece vocabulary file, read on the driver."""
    sent = docs.sparkSession.sparkContext.broadcast(unigram_scores(vocabulary))
    rows = docs.select(id_col, F.col(text_col).alias("_text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(sent.value)
        for b in batches:
            yield pd.DataFrame({id_col: b[id_col], "n_tokens": [counter(t) for t in b["_text"]]})

    schema = docs.select(id_col).withColumn("n_tokens", F.lit(0).cast("long")).schema
    return rows.mapInPandas(run, schema)


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document under the public piece vocabulary."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(load_table(spark, data_dir, "documents"), vocabulary)
