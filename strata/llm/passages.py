"""Removal of repeated passages of at least ``width`` bytes.

Every position of every text begins a suffix, and only its first ``width`` bytes
matter: positions that agree in them are repeated windows. The suffixes are
therefore told apart by most-significant-digit passes that stop at that depth and
go on only with groups that may still hold equals:

1. The first digit is the window's smallest k-gram hash. Neighbouring windows
   mostly share it, so a run of them travels as one entry with a hash of all its
   bytes. A run that equals an earlier run is repeated throughout and is done;
   a run whose digit occurs nowhere else holds no repeated window.
2. Runs that share the digit but differ somewhere are resolved window by window,
   by a hash of all ``width`` bytes.

Within a batch only the first of equal entries is sent on, the others are known
to be repeats. A passage that every document holds therefore costs each task of
the next step one entry per batch. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shingles import U64, mix
from strata.session import scratch_path
from strata.tables import load_table

WIDTH = 100
GRAM = 32
PIECE_BYTES = 1 << 17
PORTION = 1 << 18
FACTOR = 0x9E3779B97F4A7C15
# A place holds the number of a text within its id above these bits; no text is longer.
PLACE_BITS = 31

# What is known of a run of windows: to be compared, open, or repeated.
COMPARE, OPEN, REPEATED = 0, 1, 2


class RollingHash:
    """Hashes of any stretch of a byte string, from prefix sums."""

    def __init__(self, most: int):
        inverse = pow(FACTOR, -1, 1 << 64)
        self.powers = np.full(most + 1, FACTOR, U64)
        self.inverses = np.full(most + 1, inverse, U64)
        self.powers[0] = self.inverses[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        np.multiply.accumulate(self.inverses, out=self.inverses)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, U64)
        np.cumsum((data.astype(U64) + U64(1)) * self.powers[:len(data)], out=out[1:])
        return out

    def stretch(self, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((prefix[end] - prefix[start]) * self.inverses[start])


def _pieces(docs: Iterator[tuple[int, int, bytes]], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to pieces of about ``PIECE_BYTES``: the bytes, and for each
    position its document and place. Long texts are cut with an overlap, so each
    window lies in one piece."""
    parts, size = [], 0
    for doc, begin, data in docs:
        for at in range(0, max(1, len(data) - width + 1), PIECE_BYTES):
            parts.append((doc, begin + at, data[at:at + PIECE_BYTES + width - 1]))
            size += len(parts[-1][2])
            if size >= PIECE_BYTES:
                yield _joined(parts)
                parts, size = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(p[2]) for p in parts])
    starts = np.cumsum(sizes) - sizes
    return (np.frombuffer(b"".join(p[2] for p in parts), np.uint8),
            np.repeat(np.array([p[0] for p in parts], np.int64), sizes),
            np.arange(sizes.sum()) + np.repeat(np.array([p[1] for p in parts]) - starts, sizes))


def _portions(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of entries joined to portions of about ``PORTION`` entries, so that the
    memory for comparing them does not grow with the texts of a batch."""
    parts, size = [], 0
    for columns in found:
        parts.append(columns)
        size += len(columns[0])
        if size >= PORTION:
            yield tuple(np.concatenate(x) for x in zip(*parts))
            parts, size = [], 0
    if parts:
        yield tuple(np.concatenate(x) for x in zip(*parts))


def _window_runs(docs, width: int, gram: int, rolling: RollingHash) -> Iterator[tuple[np.ndarray, ...]]:
    """``(digit, content, doc, start, count)`` of every run of windows with one
    smallest k-gram, piece by piece."""
    for data, doc, place in _pieces(docs, width):
        n = len(data) - width + 1
        if n <= 0:
            continue
        prefix = rolling.prefix(data)
        at = np.arange(len(data) - gram + 1)
        low = grams = rolling.stretch(prefix, at, at + gram)
        span, reach = width - gram + 1, 1
        while reach < span:
            step = min(reach, span - reach)
            low = np.minimum(low[:-step], low[step:])
            reach += step
        whole = (doc[:n] == doc[width - 1:]) & (place[width - 1:] - place[:n] == width - 1)
        # A window that starts with its smallest k-gram is the last with it, so
        # equal windows always lie in different runs.
        new = np.ones(n, bool)
        new[1:] = (grams[:n - 1] == low[:n - 1]) | (low[1:n] != low[:n - 1]) | (place[1:n] != place[:n - 1] + 1) | (whole[1:] != whole[:-1])
        start = np.flatnonzero(new)
        count = np.diff(np.r_[start, n])
        start, count = start[whole[start]], count[whole[start]]
        yield (low[start], rolling.stretch(prefix, start, start + count + width - 1),
               doc[start], place[start], count)


def _first_of_equal(keys: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Marks, for each distinct key, its earliest place, as often as that is given."""
    order = np.lexsort((start, doc, keys))
    first = np.zeros(len(keys), bool)
    if len(keys):
        k, d, s = keys[order], doc[order], start[order]
        heads = np.flatnonzero(np.r_[True, k[1:] != k[:-1]])
        head = np.repeat(heads, np.diff(np.r_[heads, len(k)]))
        first[order] = (d == d[head]) & (s == s[head])
    return first


def _rank_in_group(keys: np.ndarray) -> np.ndarray:
    """Place of each entry among those with its key, in their order."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.arange(len(keys)) - np.searchsorted(ordered, ordered)
    return rank


def _planes(column: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones, and so on. The high bytes
    of ids, places and counts are mostly alike, so in this order they compress away."""
    return np.ascontiguousarray(column).view(np.uint8).reshape(len(column), -1).T.tobytes()


def _packed(bucket: np.ndarray, kind: np.ndarray, columns: list[np.ndarray], hashes: int = 0) -> Iterator[tuple]:
    """One tuple of packed columns per bucket and kind. The first ``hashes`` columns
    only serve comparison, so they are left empty where the kind is known."""
    order = np.lexsort((kind, bucket))
    b, k = bucket[order], kind[order]
    for part in np.split(order, np.flatnonzero((b[1:] != b[:-1]) | (k[1:] != k[:-1])) + 1):
        if len(part):
            known = hashes if kind[part[0]] != COMPARE else 0
            yield (int(bucket[part[0]]), int(kind[part[0]]), *[b""] * known,
                   *(_planes(c[part]) for c in columns[known:]))


def _read(rows: pd.DataFrame, column: str, kind) -> np.ndarray:
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(x, np.uint8).reshape(width, -1).T for x in rows[column]]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel()


def _run_rows(kind: np.ndarray, doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> pd.DataFrame:
    rows = pd.DataFrame({"kind": kind, "doc": doc, "start": start, "count": count})
    return rows[rows["kind"] != COMPARE]


def _texts(batch: pd.DataFrame) -> Iterator[tuple[int, int, bytes]]:
    """Id, first place and bytes of every text."""
    return ((int(d), int(v) << PLACE_BITS, t)
            for d, v, t in zip(batch["doc"], batch["version"], batch["text"]))


def _with_versions(texts: DataFrame, store: str) -> DataFrame:
    """``texts`` with ``version``, which numbers the different texts of an id from 0
    in the order of their hashes. Only versions above 0 are stored and joined."""
    versions = Window.partitionBy("doc").orderBy("content")
    texts = texts.withColumn("content", F.xxhash64("text"))
    (texts.where("doc is not null").select("doc", "content").distinct()
     .withColumn("version", F.row_number().over(versions).cast("long") - 1)
     .where("version > 0").write.parquet(store))
    return (texts.join(texts.sparkSession.read.parquet(store), ["doc", "content"], "left")
            .select("doc", F.coalesce("version", F.lit(0).cast("long")).alias("version"), "text"))


def _by_text(runs: DataFrame) -> DataFrame:
    """The different runs of every text, counted from its beginning, as ``starts`` and
    ``counts``: two arrays of numbers take a task far less memory than one of structs."""
    start = F.col("start").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("start")
    return (runs.groupBy("doc", F.shiftright("start", PLACE_BITS).alias("version"))
            .agg(F.collect_set(F.struct(start, "count")).alias("runs"))
            .select("doc", "version", F.col("runs.start").alias("starts"), F.col("runs.count").alias("counts")))


def _covered(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """The longest stretches that the given ones cover together."""
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.r_[True, start[1:] > end[:-1]]
    return list(zip(start[new].tolist(), end[np.r_[new[1:], True]].tolist()))


RUN_ROWS = "kind int, doc long, start long, count long"
SENT = "bucket int, kind int, digit binary, content binary, doc binary, start binary, count binary"


def _first_pass(texts: DataFrame, width: int, gram: int, buckets: int) -> DataFrame:
    """Runs that are repeated throughout, and runs left open."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rolling = RollingHash(2 * PIECE_BYTES + 2 * width)
        for batch in batches:
            texts = _texts(batch.drop_duplicates(["doc", "version"]))
            for digit, content, doc, start, count in _portions(_window_runs(texts, width, gram, rolling)):
                first = _first_of_equal(content, doc, start)
                # Of many different runs with one digit, two prove to others that it
                # is shared; the rest are known to be open.
                rank = np.zeros(len(digit), np.int64)
                rank[first] = _rank_in_group(digit[first])
                kind = np.where(~first, REPEATED, np.where(rank < 2, COMPARE, OPEN))
                home = (digit % U64(buckets)).astype(np.int64)
                bucket = np.where(kind == COMPARE, home, (home + rank) % buckets)
                short = (digit // U64(buckets)).astype(np.uint32)
                yield pd.DataFrame(_packed(bucket, kind, [short, content, doc, start, count.astype(np.uint32)], hashes=2),
                                   columns=["bucket", "kind", "digit", "content", "doc", "start", "count"])

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        kind = np.repeat(group["kind"].to_numpy(), group["doc"].map(len).to_numpy() // 8)
        digit, content = _read(group, "digit", np.uint32), _read(group, "content", U64)
        doc, start = _read(group, "doc", np.int64), _read(group, "start", np.int64)
        at = np.flatnonzero(kind == COMPARE)
        first = _first_of_equal(content, doc[at], start[at])
        different = np.unique(np.rec.fromarrays([digit[first], content[first]]))["f0"]
        values, n = np.unique(different, return_counts=True)
        shared = np.isin(digit, values[n > 1])
        kind = kind.copy()
        kind[at] = np.where(~first, REPEATED, np.where(shared, OPEN, COMPARE))
        return _run_rows(kind, doc, start, _read(group, "count", np.uint32).astype(np.int64))

    return texts.mapInPandas(spread, SENT).groupBy("bucket").applyInPandas(meet, RUN_ROWS)


def _by_document(packed: DataFrame) -> DataFrame:
    """``(doc, start, count)`` of every run of neighbouring windows, from packed rows of
    a part of the documents each."""

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        doc, start = _read(group, "doc", np.int64), _read(group, "start", np.int64)
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        head = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)])
        last = np.r_[head[1:], len(doc)] - 1
        return pd.DataFrame({"doc": doc[head], "start": start[head], "count": start[last] - start[head] + 1})

    return packed.groupBy("part").applyInPandas(gather, "doc long, start long, count long")


def _second_pass(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    """Runs of repeated windows among the open runs; ``texts`` has these as ``starts``
    and ``counts``."""

    def windows(batch: pd.DataFrame) -> Iterator[tuple[int, int, int, bytes]]:
        for (doc, begin, data), starts, counts in zip(_texts(batch), batch["starts"], batch["counts"]):
            for first, n in zip(starts.tolist(), counts.tolist()):
                for start in range(first, first + n, PIECE_BYTES):
                    count = min(PIECE_BYTES, first + n - start)
                    yield doc, begin + start, count, data[start:start + count + width - 1]

    def hashed(parts: list[tuple[int, int, int, bytes]], rolling: RollingHash) -> tuple[np.ndarray, ...]:
        counts = np.array([p[2] for p in parts])
        begins = np.cumsum([0, *(len(p[3]) for p in parts)])[:-1]
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(begins, counts) + step
        prefix = rolling.prefix(np.frombuffer(b"".join(p[3] for p in parts), np.uint8))
        return (rolling.stretch(prefix, at, at + width),
                np.repeat(np.array([p[0] for p in parts], np.int64), counts),
                np.repeat(np.array([p[1] for p in parts], np.int64), counts) + step)

    def pieces(batch: pd.DataFrame, rolling: RollingHash) -> Iterator[tuple[np.ndarray, ...]]:
        parts, size = [], 0
        for part in windows(batch):
            parts.append(part)
            size += len(part[3])
            if size >= PIECE_BYTES:
                yield hashed(parts, rolling)
                parts, size = [], 0
        if parts:
            yield hashed(parts, rolling)

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rolling = RollingHash(2 * PIECE_BYTES + 2 * width)
        for batch in batches:
            for content, doc, start in _portions(pieces(batch, rolling)):
                kind = np.where(_first_of_equal(content, doc, start), COMPARE, REPEATED)
                bucket = (content % U64(buckets)).astype(np.int64)
                yield pd.DataFrame(_packed(bucket, kind, [content, doc, start], hashes=1),
                                   columns=["bucket", "kind", "content", "doc", "start"])

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        kind = np.repeat(group["kind"].to_numpy(), group["doc"].map(len).to_numpy() // 8)
        content, doc, start = (_read(group, c, t) for c, t in
                               (("content", U64), ("doc", np.int64), ("start", np.int64)))
        at = np.flatnonzero(kind == COMPARE)
        again = np.ones(len(kind), bool)
        again[at] = ~_first_of_equal(content, doc[at], start[at])
        doc, start = doc[again], start[again]
        rows = _packed(mix(doc.view(U64)) % U64(buckets), np.zeros(len(doc), int), [doc, start])
        return pd.DataFrame([(part, d, s) for part, _, d, s in rows], columns=["part", "doc", "start"])

    sent = "bucket int, kind int, content binary, doc binary, start binary"
    return _by_document(texts.mapInPandas(spread, sent).groupBy("bucket")
                        .applyInPandas(meet, "part int, doc binary, start binary"))


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, removed, kept)`` for every row of ``docs``.

    A byte is removed when a string of ``width`` bytes that covers it also starts
    earlier: in a document with a smaller id, or earlier in the same one. Strings
    never reach from one document into the next and are judged on the input.
    ``removed`` lists the longest runs of removed bytes as ``start`` and ``end``,
    ``kept`` holds the other bytes (a cut may fall inside a character). Null and
    empty texts have no bytes; texts shorter than ``width`` stay whole. Ids are
    integers; rows with a null id are returned whole. A row given several times counts
    as one document, and each of its copies has the same result. Different texts
    with one id are documents of their own, the one of smaller hash first."""
    spark = docs.sparkSession
    gram = min(GRAM, width)
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    work = scratch_path(spark, "passages")
    texts = _with_versions(docs.select(F.col(id_col).cast("long").alias("doc"),
                                       F.col(text_col).cast("binary").alias("text")), f"{work}/versions")
    reaches = F.col("doc").isNotNull() & (F.coalesce(F.octet_length("text"), F.lit(0)) >= width)
    long, short = texts.where(reaches), texts.where(~reaches)

    _first_pass(long, width, gram, buckets).write.parquet(f"{work}/runs")
    runs = spark.read.parquet(f"{work}/runs")
    open_runs = _by_text(runs.where(F.col("kind") == OPEN))
    windows = _second_pass(long.join(open_runs, ["doc", "version"]), width, buckets)
    repeated = _by_text(runs.where(F.col("kind") == REPEATED).select("doc", "start", "count")
                        .unionByName(windows))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts, counts in zip(batch["text"], batch["starts"], batch["counts"]):
                data = text or b""
                spans = [] if starts is None else _covered(starts, starts + counts + width - 1)
                edges = [0, *(x for s in spans for x in s), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(data), [{"start": a, "end": b} for a, b in spans], kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "removed", "kept"])
            out.insert(0, "doc", batch["doc"].to_numpy())
            yield out

    # Both joins take the same texts by the same keys, so Spark shuffles the texts once.
    none = F.lit(None).cast("array<long>")
    result = (long.join(repeated, ["doc", "version"], "left").select("doc", "text", "starts", "counts")
              .unionByName(short.select("doc", "text", none.alias("starts"), none.alias("counts")))
              .mapInPandas(cut, "doc long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"))
    return result.withColumnRenamed("doc", id_col)


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages of 100 bytes."""
    cut = remove_repeated_passages(load_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
