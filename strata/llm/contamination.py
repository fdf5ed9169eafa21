"""Finding benchmark passages in documents with suffix arrays.

Every task turns its share of the documents into arrays of word numbers, sorts
the suffixes that could hold a benchmark window, and looks all benchmark
suffixes up in them by binary search. That gives every verbatim match with its
place in the document and in the benchmark item. Documents are read once and
never shuffled.

Benchmark items are a stated query set: they are sent to the tasks in blocks of
bounded size, one pass over the documents per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import beside
from strata.tables import load_table

WINDOW_WORDS = 13
BLOCK_BYTES = 16 << 20
SHARD_WORDS = 1 << 20

# Bytes that are part of a word after lower-casing A-Z: digits, a-z and all of a
# non-ASCII character; the rest becomes a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
                    else 32 for b in range(256))

MATCH = pa.struct([("item_id", pa.string()), ("item_start", pa.int64()), ("start", pa.int64()),
                   ("n_words", pa.int64())])
MATCHES_TYPE = "array<struct<item_id:string,item_start:bigint,start:bigint,n_words:bigint>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class BenchmarkIndex:
    """The words and windows of some benchmark items."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        rows, self.places = {}, []
        for item_id, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            size = min(window, len(ids))
            for at in range(len(ids) - size + 1 if ids else 0):
                key = tuple(ids[at:at + size])
                if key not in rows:
                    rows[key] = len(rows)
                    self.places.append([])
                self.places[rows[key]].append((item_id, at))
        self.lengths = np.array([len(k) for k in rows], np.int64)
        self.windows = np.zeros((len(rows), window), np.int64)
        for key, r in rows.items():
            self.windows[r, :len(key)] = key
        self.shortest = int(self.lengths.min()) if len(rows) else 1

    def _suffixes(self, ids: np.ndarray) -> np.ndarray:
        """Starts of the suffixes that begin with enough known words, sorted by
        their first ``window`` words. Ranks of doubled length are built from
        pairs of shorter ones."""
        padded = np.r_[ids, np.zeros(self.window, np.int64)]
        unknown = np.flatnonzero(padded == 0)
        run = unknown[np.searchsorted(unknown, np.arange(len(ids)))] - np.arange(len(ids))
        starts = np.flatnonzero(run >= self.shortest)
        rank, known = padded, 1
        while known < self.window and len(starts):
            step = min(known, self.window - known)
            pair = rank[:len(rank) - step] * (int(rank.max()) + 1) + rank[step:]
            rank = np.unique(pair, return_inverse=True)[1]
            known += step
        return starts[np.argsort(rank[starts], kind="stable")]

    def search(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(window row, place in ids)`` of every occurrence of a window."""
        order = self._suffixes(ids)
        low = np.zeros(len(self.windows), np.int64)
        high = np.full(len(self.windows), len(order))
        padded = np.r_[ids, np.zeros(self.window, np.int64)]
        for depth in range(self.window):
            live = np.flatnonzero((low < high) & (self.lengths > depth))
            if not len(live):
                break
            want, bounds = self.windows[live, depth], []
            for after in (False, True):
                a, b = low[live].copy(), high[live].copy()
                while (a < b).any():
                    middle = (a + b) // 2
                    seen = padded[order[np.minimum(middle, len(order) - 1)] + depth]
                    right = (a < b) & ((seen <= want) if after else (seen < want))
                    b = np.where((a < b) & ~right, middle, b)
                    a = np.where(right, middle + 1, a)
                bounds.append(a)
            low[live], high[live] = bounds
        found = high - low
        rows = np.repeat(np.arange(len(found)), found)
        offset = np.arange(len(rows)) - np.repeat(np.cumsum(found) - found, found)
        return rows, order[low[rows] + offset] if len(rows) else rows

    def matches(self, texts: list[str | None]) -> tuple[list[int], dict[int, list[dict]]]:
        """Word counts of the texts and, for those with any, their matches."""
        get, parts, counts = self.numbers.get, [], []
        for text in texts:
            words = words_of(text)
            counts.append(len(words))
            parts.append(np.fromiter((get(w, 0) for w in words), np.int64, len(words)))
            parts.append(np.zeros(1, np.int64))
        starts = np.cumsum([0] + [c + 1 for c in counts])
        rows, places = self.search(np.concatenate(parts))
        hits: dict[tuple, list[int]] = {}
        for row, place in zip(rows.tolist(), places.tolist()):
            text = int(np.searchsorted(starts, place, "right")) - 1
            at = place - int(starts[text])
            for item_id, item_at in self.places[row]:
                hits.setdefault((text, item_id, at - item_at, int(self.lengths[row])), []).append(at)
        found: dict[int, list[dict]] = {}
        for (text, item_id, shift, size), ats in sorted(hits.items()):
            ats = np.sort(ats)
            for run in np.split(ats, np.flatnonzero(np.diff(ats) > 1) + 1):
                found.setdefault(text, []).append(
                    {"item_id": item_id, "item_start": int(run[0]) - shift, "start": int(run[0]),
                     "n_words": int(run[-1] - run[0]) + size})
        return counts, found


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("i"),
                             F.col(text_col).alias("t")).where("t is not null").distinct()
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))  # words are counted without items too
    for block in range(blocks):
        yield [tuple(r) for r in items.where(
            F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block).collect()]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                            text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text") -> DataFrame:
    """``docs`` with ``word_count``, ``matches``, ``words_hit`` and ``contaminated``.

    ``matches`` lists the longest verbatim matches of at least ``window`` words
    (a shorter item matches whole) with their places. ``words_hit`` counts the
    document's words inside any match; a document is contaminated when they are
    at least one in twenty. Null and empty texts have no words and no matches; an
    empty benchmark matches nothing. Items without an id count as one item
    named by the empty string. Row order, repeated rows and other columns stay;
    only input columns named like the four give way to them."""
    at_text = docs.columns.index(text_col)
    return beside(docs, lambda d: _with_matches(d, at_text, _blocks(benchmark, item_col, item_text_col), window),
                  results=["word_count", "matches", "words_hit", "contaminated"])


def _with_matches(docs: DataFrame, at_text: int, blocks: Iterator[list[tuple[str, str]]],
                  window: int) -> DataFrame:
    result = docs.select("*", F.lit(0).cast("long").alias("word_count"),
                         F.array().cast(MATCHES_TYPE).alias("matches"))
    context = docs.sparkSession.sparkContext
    for items in blocks:
        sent = context.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(sent.value, window)
            for batch in batches:
                counts, lists = [], []
                for part in _by_words(batch.column(at_text)):
                    n, found = index.matches(part)
                    counts += n
                    lists += [found.get(i, []) for i in range(len(part))]
                earlier = batch.column(batch.num_columns - 1)
                if len(earlier.flatten()):
                    lists = [a + b for a, b in zip(earlier.to_pylist(), lists)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-2], pa.array(counts, pa.int64()), pa.array(lists, pa.list_(MATCH))],
                    names=batch.schema.names)

        result = result.mapInArrow(search, result.schema)
    hit = F.aggregate(
        F.array_sort(F.transform("matches", lambda m: F.struct(
            m["start"].alias("s"), (m["start"] + m["n_words"]).alias("e")))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, m: F.struct(
            (a["n"] + F.greatest(m["e"] - F.greatest(m["s"], a["end"]), F.lit(0).cast("long"))).alias("n"),
            F.greatest(a["end"], m["e"]).alias("end")), lambda a: a["n"])
    result = result.withColumn("words_hit", hit)
    return result.withColumn("contaminated", (F.col("words_hit") > 0)
                             & (20 * F.col("words_hit") >= F.col("word_count")))


def _by_words(column: pa.Array) -> Iterator[list[str | None]]:
    """Runs of texts of about ``SHARD_WORDS`` words; a longer text stands alone."""
    part, size = [], 0
    for value in column:
        text = value.as_py()
        part.append(text)
        size += len(text or "") // 6
        if size >= SHARD_WORDS:
            yield part
            part, size = [], 0
    if part:
        yield part


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the contaminated ones, columns as they were."""
    at_text = docs.columns.index(text_col)
    return beside(docs, lambda d: find_benchmark_passages(
        d, benchmark, text_col=d.columns[at_text], **options).where("not contaminated"))


def run_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = find_benchmark_passages(load_table(spark, data_dir, "documents").select("doc_id", "text"),
                                    load_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id", F.col("word_count").alias("n_words"), F.col("words_hit").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")
