"""Two Bloom filters that tell which hashes occur more than once.

One filter holds what has been seen, the other what has been seen again.  Tasks
send only the bits that they set; parts of the filters are merged apart from
each other.  The second filter has a fixed size, so that it can be broadcast at
any amount of data; a fuller one lets more single hashes through, but never
loses a repeated one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame

from marketstar.llm.text import slices

#: Bits of each filter, at most: 32 MB.
FILTER_BITS = 1 << 28
_LEAST_BITS = 1 << 12
_PARTS = 64
#: Hashes that a task gathers before it turns them into bits; more would take more memory.
_FLUSH = 1 << 19


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Part of the filter and the two bits within it for each hash."""
    size = np.uint64(bits // _PARTS)
    return (hashes >> np.uint64(58)).astype(np.int64), hashes % size, (hashes >> np.uint64(29)) % size


def _set_bits(hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bits to set for what this task has seen once and seen again, by part."""

        def flush(pending: list[np.ndarray]) -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(pending), return_counts=True)
            part, a, b = _places(found, bits)
            rows = []
            for p in np.unique(part):
                own = part == p
                again = own & (counts > 1)
                rows.append((int(p), *(np.concatenate([a[m], b[m]]).astype("<u4").tobytes() for m in (own, again))))
            columns = zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["part", "once", "again"])

        pending, size = [], 0
        for batch in slices(batches):
            for hashes in hashes_of(batch):
                if len(hashes):
                    pending.append(hashes)
                    size += len(hashes)
                if size >= _FLUSH:
                    yield flush(pending)
                    pending, size = [], 0
        if pending:
            yield flush(pending)

    return build


def _merge(bits: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, new, repeated in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part not in filters:
                    filters[part] = tuple(np.zeros(bits // _PARTS, bool) for _ in range(2))
                once, again = filters[part]
                places = np.frombuffer(new, "<u4")
                again[places[once[places]]] = True
                again[np.frombuffer(repeated, "<u4")] = True
                once[places] = True
        for part, (_, again) in filters.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(again).tobytes()], pa.binary())], ["part", "again"])

    return merge


class SeenAgain:
    """The second filter; ask it about many hashes at a time."""

    def __init__(self, filled: Broadcast, bits: int) -> None:
        self.filled, self.bits = filled, bits

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        part, *places = _places(hashes, self.bits)
        held = np.ones(len(hashes), bool)
        for place in places:
            at = part * (self.bits // _PARTS) + place.astype(np.int64)
            held &= (self.filled.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
        return held


def seen_again(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int = FILTER_BITS) -> SeenAgain:
    """``hashes_of`` gives the 64-bit hashes of a batch of ``rows``."""
    parts = rows.mapInArrow(_set_bits(hashes_of, bits), "part int, once binary, again binary").repartition(_PARTS, "part").mapInArrow(_merge(bits), "part int, again binary")
    merged = np.zeros(bits // 8, np.uint8)
    size = bits // 8 // _PARTS
    for row in parts.toLocalIterator():
        merged[row.part * size : (row.part + 1) * size] = np.frombuffer(row.again, np.uint8)
    # Halves of a sparse filter fit into one, as if it had been built that size.
    while bits > _LEAST_BITS and 64 * int(np.bitwise_count(merged).sum()) < bits:
        halves = merged.reshape(_PARTS, 2, -1)
        merged, bits = (halves[:, 0] | halves[:, 1]).ravel(), bits // 2
    return SeenAgain(rows.sparkSession.sparkContext.broadcast(merged), bits)
