"""Byte-level BPE encoding and decoding with a given rank table.

A text is cut into pieces by the split pattern.  A piece that is itself in the
vocabulary is found by a minimal perfect hash; any other piece is merged from
its bytes, lowest rank first, with a heap over a linked list, which takes
n log n steps however long the piece is.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_MASK = (1 << 64) - 1


def _place(key_hash: int, seed: int, size: int) -> int:
    x = (key_hash ^ (seed * 0x9E3779B97F4A7C15)) & _MASK
    x = ((x ^ (x >> 31)) * 0xBF58476D1CE4E5B9) & _MASK
    return (x ^ (x >> 29)) % size


class PerfectHash:
    """Minimal perfect hash of distinct keys: n keys fill n slots.

    Keys that share a bucket are placed together by a seed that finds free
    slots for all of them; a key alone in its bucket gets a free slot directly,
    stored as a negative number.
    """

    def __init__(self, items: dict[bytes, int]) -> None:
        self.size = n = len(items)
        buckets: dict[int, list[tuple[int, bytes]]] = {}
        for key in items:
            h = xxhash.xxh3_64_intdigest(key)
            buckets.setdefault(h % n, []).append((h, key))
        self.seeds = [0] * n
        self.keys: list[bytes | None] = [None] * n
        self.values = [0] * n
        alone = []
        for b, members in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(members) == 1:
                alone.append((b, members[0][1]))
                continue
            seed = 1
            while True:
                slots = [_place(h, seed, n) for h, _ in members]
                if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                    break
                seed += 1
            self.seeds[b] = seed
            for s, (_, key) in zip(slots, members, strict=True):
                self.keys[s], self.values[s] = key, items[key]
        free = (s for s, key in enumerate(self.keys) if key is None)
        for (b, key), s in zip(alone, list(free), strict=True):
            self.seeds[b] = -s - 1
            self.keys[s], self.values[s] = key, items[key]

    def get(self, key: bytes) -> int | None:
        if not self.size:
            return None
        h = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[h % self.size]
        slot = -seed - 1 if seed < 0 else _place(h, seed, self.size)
        return self.values[slot] if self.keys[slot] == key else None


class _Pieces(dict):
    """Encoded pieces seen lately; forgets all of them when it is full."""

    def __init__(self, codec: Codec, most: int) -> None:
        self.codec, self.most = codec, most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = array("I", self.codec.encode_piece(piece.encode()))
        if sys.byteorder == "big":
            ids.byteswap()
        found = self[piece] = ids.tobytes()
        return found


class Codec:
    """Encoder and decoder for one rank table, which must hold all 256 bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = 300_000) -> None:
        self.ranks, self.pattern, self.remembered = ranks, pattern, remembered
        self._prepare()

    def __getstate__(self) -> tuple:
        return self.ranks, self.pattern, self.remembered

    def __setstate__(self, state: tuple) -> None:
        self.ranks, self.pattern, self.remembered = state
        self._prepare()

    def _prepare(self) -> None:
        self.whole = PerfectHash(self.ranks)
        self.split = regex.compile(self.pattern)
        self.tokens = {i: token for token, i in self.ranks.items()}
        self.bytes = [self.ranks[bytes([b])] for b in range(256)]
        #: (left id, right id) to the id of both joined, for every split of every token
        self.merges = {
            (self.ranks[token[:k]], self.ranks[token[k:]]): i
            for token, i in self.ranks.items()
            for k in range(1, len(token))
            if token[:k] in self.ranks and token[k:] in self.ranks
        }
        self.pieces = _Pieces(self, self.remembered)

    @classmethod
    def from_file(cls, path: str) -> Codec:
        lines = Path(path).read_bytes().splitlines()
        return cls({base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x)})

    def encode_piece(self, piece: bytes) -> list[int]:
        known = self.whole.get(piece)
        return [known] if known is not None else self._merge(piece)

    def _merge(self, piece: bytes) -> list[int]:
        find = self.merges.get
        ids = [self.bytes[b] for b in piece]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        #: what each item and the one after it merge to, if they do
        pair = [*map(find, zip(ids, ids[1:], strict=False)), None]
        heap = [merged * n + k for k, merged in enumerate(pair) if merged is not None]
        heapify(heap)
        while heap:
            merged, k = divmod(heappop(heap), n)
            if pair[k] != merged:
                continue  # one side has been merged since
            gone = after[k]
            ids[k], ids[gone], pair[gone] = merged, None, None
            after[k] = following = after[gone]
            pair[k] = None
            if following < n:
                before[following] = k
                if (m := find((merged, ids[following]))) is not None:
                    pair[k] = m
                    heappush(heap, m * n + k)
            if (p := before[k]) >= 0:
                pair[p] = m = find((ids[p], merged))
                if m is not None:
                    heappush(heap, m * n + p)
        return [i for i in ids if i is not None]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def rank_file(folder: str | None = None) -> str:
    """Path of the multilingual rank table in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(docs: DataFrame, codec: Codec, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``ids`` (little-endian unsigned
    32-bit integers) and ``decoded`` (the bytes that the ids stand for).

    A null or empty text has no ids.  Repeated rows and null ids are kept as
    they are; other columns are ignored.  The rank table (under 2 MB) is
    broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            ids = [codec.encode(t or "") for t in batch.column(1).to_pylist()]
            out = [batch.column(0), pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.binary())]
            yield pa.RecordBatch.from_arrays(out, ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary, decoded binary")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded bytes per document."""
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
