"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The
probability of a word is the sum over all ways to cut it into pieces (the
forward algorithm), so no single segmentation has to be right. Probabilities are
learnt by expectation-maximisation from a bounded sample of labelled texts; the
most probable language of all words of a text together is its prediction.

Words repeat, so each distinct word is scored once per task, for all languages
and in groups of equal length.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import beside
from strata.session import scratch_path
from strata.tables import load_table

UNKNOWN_LANGUAGE = "und"
SAMPLE_TEXTS = 1500  # labelled texts per language to learn from, about
ROUNDS = 4
SMOOTHING = 0.02
WORD_BYTES = 32  # longer words are scored in parts
MEMO_WORDS = 400_000
PART_CHARACTERS = 2 << 20
_CANDIDATES = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    found = _CANDIDATES.findall((text or "").lower())
    if all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


class PieceTable:
    """Word pieces of a rank file, found by the hash of their bytes."""

    FACTOR = np.uint64(0x9E3779B97F4A7C15)
    BITS = 18

    def __init__(self, path: str):
        with open(path, "rb") as f:
            tokens = [base64.b64decode(line.split()[0]) for line in f if line.strip()]
        pieces = [t for t in tokens if len(t) <= WORD_BYTES and len(t) > 0 and not any(
            b < 97 or 122 < b < 128 for b in t.removeprefix(b" "))]
        self.size = len(pieces)
        self.longest = max(map(len, pieces))
        hashes = np.zeros(self.size, np.uint64)
        for i, piece in enumerate(pieces):
            h = np.zeros(1, np.uint64)
            for b in piece:
                h = self.extend(h, np.uint64(b))
            hashes[i] = h[0]
        self.hashes = hashes

    @cached_property
    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Pieces by the first bits of their hash, as many layers as pieces share them."""
        hashes, layers = self.hashes, []
        slot = (hashes >> np.uint64(64 - self.BITS)).astype(np.int64)
        order = np.argsort(slot, kind="stable")
        depth = np.arange(self.size) - np.searchsorted(slot[order], slot[order])
        for d in range(int(depth.max()) + 1):
            keys, ids = np.zeros(1 << self.BITS, np.uint64), np.full(1 << self.BITS, self.size)
            at = order[depth == d]
            keys[slot[at]], ids[slot[at]] = hashes[at], at
            layers.append((keys, ids.astype(np.int32)))
        return layers

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k != "layers"}

    def extend(self, h: np.ndarray, byte) -> np.ndarray:
        h = (h + byte + np.uint64(1)) * self.FACTOR
        return h ^ (h >> np.uint64(29))

    def find(self, h: np.ndarray) -> np.ndarray:
        """Numbers of the pieces with these hashes; ``size`` where there is none."""
        slot = (h >> np.uint64(64 - self.BITS)).astype(np.int64)
        found = np.full(len(h), self.size, np.int32)
        for keys, ids in self.layers:
            found = np.where(keys[slot] == h, ids[slot], found)
        return found


def _lattices(words: list[str], table: PieceTable) -> Iterator[tuple[np.ndarray, int, dict]]:
    """Groups of word parts of equal length: the words they belong to, the length,
    and for each ``(start, end)`` the piece found there in every part."""
    by_size: dict[int, tuple[list[int], list[bytes]]] = {}
    for i, word in enumerate(words):
        data = b" " + word.encode("utf-8", "surrogatepass")
        for at in range(0, len(data), WORD_BYTES):
            part = data[at:at + WORD_BYTES]
            owners, parts = by_size.setdefault(len(part), ([], []))
            owners.append(i)
            parts.append(part)
    for size, (owners, parts) in by_size.items():
        for at in range(0, len(parts), 20_000):
            some = parts[at:at + 20_000]
            letters = np.frombuffer(b"".join(some), np.uint8).reshape(-1, size).T.astype(np.uint64)
            pieces = {}
            for start in range(size):
                h = np.zeros(len(some), np.uint64)
                for end in range(start + 1, min(size, start + table.longest) + 1):
                    h = table.extend(h, letters[end - 1])
                    pieces[start, end] = table.find(h)
            yield np.array(owners[at:at + 20_000]), size, pieces


def _forward(size: int, pieces: dict, chances: np.ndarray) -> list[np.ndarray]:
    """For each position the summed probability of all segmentations up to it;
    ``chances`` has a row per piece and a column per language."""
    first = next(iter(pieces.values()))
    sums = [np.ones((len(first), chances.shape[1]))]
    for end in range(1, size + 1):
        sums.append(sum(sums[start] * chances[pieces[start, end]]
                        for start in range(end) if (start, end) in pieces))
    return sums


def word_scores(words: list[str], table: PieceTable, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language."""
    out = np.zeros((len(words), chances.shape[1]))
    for owners, size, pieces in _lattices(words, table):
        np.add.at(out, owners, np.log(_forward(size, pieces, chances)[-1]))
    return out


def _expected(words: list[str], weights: np.ndarray, table: PieceTable, chances: np.ndarray) -> np.ndarray:
    """Expected uses of each piece; ``weights`` counts each word by language."""
    used = np.zeros_like(chances)
    for owners, size, pieces in _lattices(words, table):
        before = _forward(size, pieces, chances)
        after = [None] * size + [np.ones_like(before[0])]
        for start in range(size - 1, -1, -1):
            after[start] = sum(chances[pieces[start, end]] * after[end]
                               for end in range(start + 1, size + 1) if (start, end) in pieces)
        share = weights[owners] / before[-1]
        for (start, end), piece in pieces.items():
            some = np.flatnonzero(piece < table.size)
            np.add.at(used, piece[some], (before[start][some] * chances[piece[some]]
                                          * after[end][some] * share[some]))
    return used


class LanguageModel:
    """Languages with their piece probabilities and their share of the labels."""

    def __init__(self, languages: list[str], chances: np.ndarray, priors: np.ndarray, table: PieceTable):
        self.languages, self.chances, self.priors, self.table = languages, chances, priors, table


def _sample(labelled: DataFrame, id_col: str, counts: dict[str, int], texts: int) -> DataFrame:
    """About ``texts`` rows per language, chosen by the hash of their id."""
    share = F.coalesce(*[F.when(F.col("_lang") == lang, min(1.0, texts / n)) for lang, n in counts.items()])
    return labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share * (1 << 20))


def train(labelled: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", sample_texts: int = SAMPLE_TEXTS, rounds: int = ROUNDS) -> LanguageModel:
    """Learn from the rows that have both a text and a language.

    ``vocabulary`` is the path of a rank file of byte pieces. Word counts of the
    sample stay in the shared checkpoint folder; each round sums expected uses in
    the tasks and brings back one number per piece and language."""
    spark = labelled.sparkSession
    table = PieceTable(vocabulary)
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        id_col, F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang"))
    counts = {r["_lang"]: r["count"] for r in rows.groupBy("_lang").count().orderBy("_lang").collect()}
    languages = list(counts)
    if not languages:
        return LanguageModel([], np.zeros((table.size + 1, 0)), np.zeros(0), table)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            seen = Counter((lang, w) for lang, t in zip(b["_lang"], b["_text"]) for w in words_of(t))
            yield pd.DataFrame([(k[0], k[1], n) for k, n in seen.items()], columns=["lang", "word", "n"])

    store = scratch_path(spark, "language-words")
    (_sample(rows, id_col, counts, sample_texts).mapInPandas(count, "lang string, word string, n long")
     .groupBy("word", "lang").agg(F.sum("n").alias("n")).write.parquet(store))
    words = spark.read.parquet(store)
    places = {lang: i for i, lang in enumerate(languages)}
    chances = np.full((table.size + 1, len(languages)), 1.0 / table.size)
    chances[-1] = 0.0
    for _ in range(rounds):
        sent = spark.sparkContext.broadcast((table, chances))

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            table, chances = sent.value
            used = np.zeros_like(chances)
            for b in batches:
                weights = np.zeros((len(b), len(places)))
                weights[np.arange(len(b)), b["lang"].map(places)] = b["n"]
                used += _expected(list(b["word"]), weights, table, chances)
            piece, lang = np.nonzero(used)
            yield pd.DataFrame({"piece": piece, "lang": lang, "n": used[piece, lang]})

        used = (words.mapInPandas(expect, "piece long, lang long, n double")
                .groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas())
        chances = np.full((table.size + 1, len(languages)), SMOOTHING)
        chances[used["piece"], used["lang"]] += used["n"]
        chances[-1] = 0.0
        chances /= chances.sum(0)
    total = np.array([counts[lang] for lang in languages], float)
    return LanguageModel(languages, chances, np.log(total / total.sum()), table)


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability among the languages.

    A null text, a text without letters and any text under a model without
    languages give ``und`` and 0. Only the text is looked at. Input columns named
    like the two give way to them."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    at_text = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(sent.value)
        for b in batches:
            found = [x for part in _parts(b.column(at_text)) for x in judge(part)]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-2], pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=b.schema.names)

    def judged(docs: DataFrame) -> DataFrame:
        result = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"))
        return result.mapInArrow(run, result.schema)

    return beside(docs, judged, results=["lang_pred", "score"])


class _Judge:
    """Predicts texts and remembers the scores of their words."""

    def __init__(self, model: LanguageModel):
        self.model, self.memo = model, {}
        self.scores = np.zeros((0, len(model.languages)))

    def __call__(self, texts: list[str | None]) -> list[tuple[str, float]]:
        model = self.model
        found = [words_of(t) if model.languages else [] for t in texts]
        if len(self.memo) > MEMO_WORDS:
            self.memo, self.scores = {}, self.scores[:0]
        memo = self.memo
        new = [w for w in dict.fromkeys(chain.from_iterable(found)) if w not in memo]
        memo.update(zip(new, range(len(memo), len(memo) + len(new))))
        self.scores = np.concatenate([self.scores, word_scores(new, model.table, model.chances)])
        return [self._best(words) if words else (UNKNOWN_LANGUAGE, 0.0) for words in found]

    def _best(self, words: list[str]) -> tuple[str, float]:
        at = np.fromiter(map(self.memo.__getitem__, words), np.int64, len(words))
        total = self.scores[at].sum(0) + self.model.priors
        best = int(total.argmax())
        return self.model.languages[best], float(1.0 / np.exp(total - total[best]).sum())


def _parts(column: pa.Array) -> Iterator[list[str | None]]:
    """Runs of texts of about ``PART_CHARACTERS`` characters."""
    part, size = [], 0
    for value in column:
        part.append(value.as_py())
        size += len(part[-1] or "")
        if size >= PART_CHARACTERS:
            yield part
            part, size = [], 0
    if part:
        yield part


def held_out(id_col: Column) -> Column:
    """One row in five, by the checksum of its id, is kept from learning."""
    return F.crc32(id_col.cast("string").cast("binary")) % 5 == 0


def run_language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; learnt from the rows not held out."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = load_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))), vocabulary)
    return predict(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"),
                   model).drop("text")
