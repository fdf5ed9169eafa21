"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

The most frequent words of the corpus are encoded once and compiled into a
minimal acyclic transducer: words share prefixes and suffixes, and the number of
words passed on the way gives each word's place in a list of token ids. The
transducer is one flat file that executors fetch once and every task maps into
memory. Words it does not hold are merged pair by pair, exactly as the
vocabulary's merge list says, so the result does not depend on the lexicon.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.columns import beside
from strata.session import scratch_path
from strata.tables import load_table

# Word boundaries of byte-level vocabularies: contractions, letters, digits and
# other signs with an optional leading space, and runs of white space.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
LEXICON_WORDS = 1 << 17
MEMO_PIECES, MEMO_BYTES = 400_000, 16 << 20
LONG_WORD = 64
PART_CHARACTERS = 4 << 20
NO_MERGE = 1 << 40


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary file: printable Latin-1
    characters for themselves, all others counted on from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        plain = {t: bytes(letters[c] for c in t) for t in spec["model"]["vocab"]
                 if all(c in letters for c in t)}
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.tokens[i] = plain.get(token, token.encode())
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.of_byte = [ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        # Merges in order of rank: the merged pairs as one number each, and what they become.
        pairs = {}
        for pair in spec["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            pairs.setdefault((ids[left], ids[right]), (len(pairs), ids[left + right]))
        self.merges = pairs
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        self.rank_of = np.argsort(keys)
        self.pair_keys = keys[self.rank_of]
        self.becomes = np.array([i for _, i in pairs.values()], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if not len(self.pair_keys):
            return np.full(len(left), NO_MERGE)
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.rank_of[at], NO_MERGE)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word. In every word the pair of lowest rank, leftmost
        first, is merged until none is left; all words advance together."""
        short = [w if len(w) <= LONG_WORD else b"" for w in words]
        size = np.fromiter(map(len, short), np.int64, len(short))
        ids = np.array(self.of_byte)[np.frombuffer(b"".join(short), np.uint8)]
        word = np.repeat(np.arange(len(short)), size)
        rank = np.full(len(ids), NO_MERGE)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self._ranks(ids[inner], ids[inner + 1])
        done = []
        while len(ids):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(ids)]))
            ended = lowest == NO_MERGE
            if ended.any():
                done.append((word[ended], ids[ended]))
                ids, word, rank, lowest = (x[~ended] for x in (ids, word, rank, lowest))
            at = np.flatnonzero(rank == lowest)
            at = at[np.r_[True, word[at][1:] != word[at][:-1]]] if len(at) else at
            ids[at] = self.becomes[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            ids, word, rank = ids[keep], word[keep], rank[keep]
            rank[at] = NO_MERGE
            for pair in (at[at > 0] - 1, at[at < len(ids) - 1]):
                pair = pair[word[pair] == word[pair + 1]]
                rank[pair] = self._ranks(ids[pair], ids[pair + 1])
        owner, tokens = (np.concatenate(x) for x in zip(*done)) if done else (word, ids)
        tokens = tokens[np.argsort(owner, kind="stable")]
        found = np.split(tokens, np.cumsum(np.bincount(owner, minlength=len(words)))[:-1]) if words else []
        return [np.array(self._merge_long([self.of_byte[b] for b in w]), np.int64)
                if len(w) > LONG_WORD else f for w, f in zip(words, found)]

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for one word of any length, with a queue of its pairs."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        get, end, queue = self.merges.get, len(ids), []

        def offer(a: int) -> None:
            b = after[a]
            if b < end and (found := get((ids[a], ids[b]))):
                heapq.heappush(queue, (found[0], a, ids[a], ids[b], found[1]))

        for a in range(end - 1):
            offer(a)
        while queue:
            _, a, left, right, merged = heapq.heappop(queue)
            b = after[a] if ids[a] == left else end
            if b >= end or ids[b] != right:
                continue
            ids[a], ids[b], after[a] = merged, -1, after[b]
            if after[b] < end:
                before[after[b]] = a
            offer(a)
            if before[a] >= 0:
                offer(before[a])
        return [i for i in ids if i >= 0]


def build_lexicon(entries: dict[bytes, np.ndarray]) -> np.ndarray:
    """Compile words with their token ids into one array of integers.

    Words are added in order; once a branch is complete, its states are replaced
    by equal ones seen before, so common endings are stored once."""
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []
    words = sorted(entries)

    def settle(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in register:
            register[key] = len(states)
            states.append(key)
        return register[key]

    path, previous = [[False, []]], b""
    for word in words:
        common = len(os.path.commonprefix([word, previous]))
        for depth in range(len(previous), common, -1):
            path[depth - 1][1].append((previous[depth - 1], settle(path.pop())))
        path += [[False, []] for _ in word[common:]]
        path[-1][0], previous = True, word
    for depth in range(len(previous), 0, -1):
        path[depth - 1][1].append((previous[depth - 1], settle(path.pop())))
    root = settle(path[0])
    held, keys, targets, skips = [], [], [], []
    for state, (final, arcs) in enumerate(states):
        seen = int(final)
        for byte, target in arcs:
            keys.append(state << 8 | byte)
            targets.append(target)
            skips.append(seen)
            seen += held[target]
        held.append(seen)
    ids = [entries[w] for w in words]
    parts = [keys, targets, skips, [int(s[0]) for s in states],
             np.cumsum([0, *map(len, ids)]), [i for x in ids for i in x]]
    return np.concatenate([[root, *map(len, parts)], *parts]).astype(np.int64)


class Lexicon:
    """Lookup in a compiled lexicon, for many words at once."""

    def __init__(self, table: np.ndarray):
        self.root, sizes = int(table[0]), table[1:7]
        ends = 7 + np.cumsum(sizes)
        self.keys, self.targets, self.skips, self.final, self.offsets, self.ids = (
            table[e - n:e] for e, n in zip(ends, sizes))

    def find(self, words: list[bytes]) -> np.ndarray:
        """Place of each word, or -1."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        start = np.cumsum(size) - size
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        state, place = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        live = np.arange(len(words)) if len(self.keys) else np.zeros(0, np.int64)
        at, done = 0, np.full(len(words), -1)
        while len(live):
            ended = live[size[live] == at]
            ok = ended[self.final[state[ended]] == 1]
            done[ok] = place[ok]
            live = live[size[live] > at]
            key = state[live] << 8 | data[start[live] + at]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            live, arc = live[known], arc[known]
            state[live] = self.targets[arc]
            place[live] += self.skips[arc]
            at += 1
        return done

    def tokens(self, place: int) -> np.ndarray:
        return self.ids[self.offsets[place]:self.offsets[place + 1]]


class WordSplitter:
    """Cuts texts into pieces that can be encoded on their own, and pieces into
    words and special tokens. Pieces repeat, so each is looked at once."""

    def __init__(self, special: dict[str, int]):
        self.special = special
        self.find_words = regex.compile(WORD_PATTERN).findall
        marks = sorted(special, key=len, reverse=True) or ["(?!)"]
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")").split
        self.cut_spaces = re.compile(r"(?= \S)").split
        self.in_white_space = re.compile(r"\s (?:\s|\Z)").search

    def pieces(self, text: str) -> list[str]:
        """A space before a word always begins a new word, so texts are cut there.
        Spaces within longer white space are not cut off."""
        if any(s in text for s in self.special):
            return [p for i, part in enumerate(self.cut_special(text))
                    for p in ([part] if i % 2 else self._pieces(part))]
        return self._pieces(text)

    def _pieces(self, text: str) -> list[str]:
        if self.in_white_space(text) or "\0" in text:
            return self.cut_spaces(text)
        return text.replace(" ", "\0 ").split("\0")

    def words(self, piece: str) -> list[str]:
        if piece in self.special or piece.removeprefix(" ").isalpha():
            return [piece]
        return self.find_words(piece)


def frequent_words(docs: DataFrame, special: dict[str, int], most: int = LEXICON_WORDS,
                   text_col: str = "text") -> list[str]:
    """Words that occur so often in all texts that at most ``most`` others do, and more
    than once. Their least count is found first, so the driver gets no others."""

    def words(splitter: WordSplitter, pieces: Counter) -> pd.DataFrame:
        seen = Counter()
        for piece, n in pieces.items():
            for word in splitter.words(piece):
                seen[word] += n
        return pd.DataFrame(seen.items(), columns=["word", "n"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        splitter, seen = WordSplitter(special), Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(splitter.pieces(text or ""))
                if len(seen) > MEMO_PIECES:
                    yield words(splitter, seen)
                    seen.clear()
        yield words(splitter, seen)

    counts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    store = scratch_path(docs.sparkSession, "word-counts")
    (counts.where(F.length("word") <= LONG_WORD).groupBy("word").agg(F.sum("n").alias("n"))
     .where("n > 1").write.parquet(store))
    counted = docs.sparkSession.read.parquet(store)
    upto = Window.orderBy(F.desc("n"))
    least = (counted.groupBy("n").count().withColumn("words", F.sum("count").over(upto))
             .where(F.col("words") <= most).agg(F.min("n")).first()[0])
    return [r["word"] for r in counted.where(F.col("n") >= least).select("word").collect()
            if r["word"] not in special] if least else []


def share_lexicon(spark: SparkSession, table: np.ndarray) -> str:
    """Write a lexicon to the shared checkpoint folder and have every executor
    fetch it; returns the name to open it by."""
    target = scratch_path(spark, "lexicon")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(table.tobytes())
    out.close()
    spark.sparkContext.addFile(target)
    return os.path.basename(target)


def _parts(column: pa.Array) -> Iterator[list[str]]:
    """Runs of texts of about ``PART_CHARACTERS`` characters; null becomes empty."""
    part, size = [], 0
    for value in column:
        part.append(value.as_py() or "")
        size += len(part[-1])
        if size >= PART_CHARACTERS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _texts(tokens: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """The texts that lists of token ids stand for."""
    found = pc.take(pieces, tokens.flatten())
    starts = np.frombuffer(found.buffers()[1], np.int64)[found.offset:][:len(found) + 1] \
        if len(found) else np.zeros(1, np.int64)
    data = memoryview(found.buffers()[2] or b"") if len(found) else memoryview(b"")
    sizes = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
    ends = starts[np.cumsum([0, *sizes])]
    return pa.array([str(data[a:b], "utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())],
                    pa.string())


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text",
           lexicon_words: int = LEXICON_WORDS, decoded: bool = False) -> DataFrame:
    """``docs`` with ``tokens``, the ids of each whole text, and on request also ``decoded``,
    the text that these ids stand for, from the same pass.

    ``vocabulary`` is the path of a byte-level tokenizer file, read on the driver.
    Special tokens written out in a text become their ids. Null and empty texts
    give no tokens. An input column with the name of a result gives way to it."""
    spark = docs.sparkSession
    vocab = Vocabulary(vocabulary)
    words = frequent_words(docs, vocab.special, lexicon_words, text_col)
    raw = [w.encode() for w in words]
    name = share_lexicon(spark, build_lexicon(dict(zip(raw, vocab.merge(raw)))))
    sent = spark.sparkContext.broadcast(vocab)
    at_text = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, lexicon = sent.value, Lexicon(np.memmap(SparkFiles.get(name), np.int64, "r"))
        splitter, memo, held = WordSplitter(vocab.special), {}, 0
        pieces_of_ids = pa.array(vocab.tokens, pa.large_binary()) if decoded else None

        def learn(pieces: list[str]) -> None:
            words = [splitter.words(p) for p in pieces]
            distinct = list(dict.fromkeys(w for ws in words for w in ws))
            raw = [w.encode("utf-8", "surrogatepass") for w in distinct]
            place = lexicon.find(raw)
            unseen = np.flatnonzero(place < 0)
            ids = {distinct[i]: lexicon.tokens(place[i]).astype(np.int32).tobytes()
                   for i in np.flatnonzero(place >= 0).tolist()}
            for i, found in zip(unseen.tolist(), vocab.merge([raw[i] for i in unseen.tolist()])):
                ids[distinct[i]] = found.astype(np.int32).tobytes()
            ids |= {s: np.int32(i).tobytes() for s, i in vocab.special.items()}
            memo.update((p, b"".join(map(ids.__getitem__, ws))) for p, ws in zip(pieces, words))

        for batch in batches:
            rows = []
            for part in _parts(batch.column(at_text)):
                found = [splitter.pieces(text) for text in part]
                if len(memo) > MEMO_PIECES or held > MEMO_BYTES:
                    memo.clear()
                    held = 0
                new = [p for p in dict.fromkeys(chain.from_iterable(found)) if p not in memo]
                learn(new)
                held += sum(map(len, new))
                rows += [b"".join(map(memo.__getitem__, pieces)) for pieces in found]
            sizes = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
            ids = pa.array(np.frombuffer(b"".join(rows), np.int32))
            tokens = pa.ListArray.from_arrays(pa.array(sizes), ids)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2 if decoded else -1], tokens, *([_texts(tokens, pieces_of_ids)] if decoded else [])],
                names=batch.schema.names)

    def encoded(docs: DataFrame) -> DataFrame:
        result = docs.withColumn("tokens", F.array().cast("array<int>"))
        if decoded:
            result = result.withColumn("decoded", F.lit(None).cast("string"))
        return result.mapInArrow(run, result.schema)

    return beside(docs, encoded, results=["tokens", "decoded"] if decoded else ["tokens"])


def decode(docs: DataFrame, vocabulary: str, tokens_col: str = "tokens") -> DataFrame:
    """``docs`` with ``decoded``, the text that ``tokens_col`` stands for.

    Bytes that are no UTF-8 become replacement characters; null gives an empty
    text. Ids outside the vocabulary raise an error. An input column named
    ``decoded`` gives way to the result."""
    sent = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary).tokens)
    at_tokens = docs.columns.index(tokens_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(sent.value, pa.large_binary())
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], _texts(batch.column(at_tokens), pieces)],
                                             names=batch.schema.names)

    def decoded(docs: DataFrame) -> DataFrame:
        result = docs.withColumn("decoded", F.lit(None).cast("string"))
        return result.mapInArrow(run, result.schema)

    return beside(docs, decoded, results=["decoded"])


def run_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode(docs, vocabulary, decoded=True).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
