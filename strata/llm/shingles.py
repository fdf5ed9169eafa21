"""Numpy helpers for sets of word shingles and for keys that several owners share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

U64 = np.uint64
MEMO_WORDS = 500_000


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one (the splitmix64 finaliser)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


class ShingleHasher:
    """Turns texts into sorted arrays of distinct shingle hashes.

    Words are what lies between ASCII white space after lower-casing A-Z. A text
    of fewer words than a shingle gives its whole sequence as one shingle."""

    def __init__(self, size: int):
        self.size = size
        self.factors = mix(np.arange(1, size + 1, dtype=U64)) | U64(1)
        self.memo: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        memo = self.memo
        for w in set(words).difference(memo):
            memo[w] = xxhash.xxh3_64_intdigest(w)
        h = np.fromiter(map(memo.__getitem__, words), U64, len(words))
        if not len(h):
            return h
        size = min(self.size, len(h))
        total = np.zeros(len(h) - size + 1, U64)
        for i in range(size):
            total += h[i:len(h) - size + 1 + i] * self.factors[i]
        return np.unique(mix(total))


def _pack(bucket: int, keys: np.ndarray, owners: np.ndarray) -> tuple[int, bytes, bytes, bytes]:
    """Keys with their owners; each owner is stored once with its number of keys."""
    order = np.argsort(owners, kind="stable")
    who, counts = np.unique(owners[order], return_counts=True)
    return bucket, keys[order].tobytes(), who.tobytes(), counts.astype(np.uint32).tobytes()


def _unpack(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(rows["keys"]), U64)
    who = np.frombuffer(b"".join(rows["owners"]), np.int64)
    return keys, np.repeat(who, np.frombuffer(b"".join(rows["counts"]), np.uint32))


def _sorted_groups(keys: np.ndarray, owners: np.ndarray):
    """Distinct (key, owner) pairs in order, with each pair's place in its key's
    group and the size of that group."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    keys, owners = keys[new], owners[new]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(keys)])
    place = np.arange(len(keys)) - np.repeat(starts, sizes)
    return keys, owners, place, np.repeat(sizes, sizes)


def shared_keys(rows: DataFrame, keys_of, buckets: int, count_only: bool = False) -> DataFrame:
    """Keys that at least two owners hold.

    ``keys_of`` maps a pandas batch of ``rows`` to an iterator of
    ``(owner, array of 64-bit keys)``. Returns ``(key, owner)`` rows, or with
    ``count_only`` one row ``(owner, shared)`` for each owner of such keys.

    Keys travel packed, one row per batch and bucket. A batch that sees a key with
    many owners sends two of them to the key's bucket, which proves to all others
    that the key is shared, and deals the rest out freely: however common a key
    is, its bucket gets two entries per batch."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(o, k) for o, k in keys_of(batch) if len(k)]
            if not found:
                continue
            keys = np.concatenate([k for _, k in found])
            owners = np.repeat(np.array([o for o, _ in found], np.int64), [len(k) for _, k in found])
            keys, owners, place, _ = _sorted_groups(keys, owners)
            home = (keys % U64(buckets)).astype(np.int64)
            bucket = np.where(place < 2, home, buckets + (home + place) % buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order])) + 1
            yield pd.DataFrame([_pack(int(bucket[p[0]]), keys[p], owners[p])
                                for p in np.split(order, cuts)],
                               columns=["bucket", "keys", "owners", "counts"])

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        keys, owners = _unpack(group)
        if group["bucket"].iat[0] < buckets:
            keys, owners, _, sizes = _sorted_groups(keys, owners)
            keys, owners = keys[sizes > 1], owners[sizes > 1]
        if count_only:
            # Counts leave packed as well, by what owners they are for.
            who, n = np.unique(owners, return_counts=True)
            place = who % buckets
            order = np.argsort(place, kind="stable")
            cuts = np.flatnonzero(np.diff(place[order])) + 1
            return pd.DataFrame([(int(place[p[0]]), who[p].tobytes(), n[p].tobytes())
                                 for p in np.split(order, cuts) if len(p)], columns=["place", "owners", "counts"])
        return pd.DataFrame({"key": keys.view(np.int64), "owner": owners})

    packed = rows.mapInPandas(spread, "bucket int, keys binary, owners binary, counts binary")
    if not count_only:
        return packed.groupBy("bucket").applyInPandas(meet, "key long, owner long")

    def total(group: pd.DataFrame) -> pd.DataFrame:
        owners, counts = (np.frombuffer(b"".join(group[c]), np.int64) for c in ("owners", "counts"))
        who, place = np.unique(owners, return_inverse=True)
        return pd.DataFrame({"owner": who, "shared": np.bincount(place, counts).astype(np.int64)})

    met = packed.groupBy("bucket").applyInPandas(meet, "place int, owners binary, counts binary")
    return met.groupBy("place").applyInPandas(total, "owner long, shared long")
