"""Exact search for the vectors with the largest inner products.

A vector-approximation file holds one byte for each component: the number of the cell
that the component lies in.  Cells alone bound a query's score with a vector from
both sides.  A task scans the cells of its part of the file, and reads exact vectors
in the order of their upper bounds until no bound reaches the last of the best
scores; so the result is that of comparing everything.

Queries go out in blocks of a bounded size, and each block's search is one scan.
The work is the number of queries times the number of vectors, as every exact
search in many dimensions, but a query costs a byte of memory traffic per component.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketstar.llm.text import written

#: Components become whole numbers, the floor of this many times their value.
SCALE = 256
#: Queries in one scan (broadcast: a few bytes per component each), and in one matrix product.
BLOCK, _PRODUCT = 16_384, 256
_CELLS = 256
#: Whole components must be smaller, so that scores are exact.
_LARGEST = 1 << 20
_NONE = np.iinfo(np.int64).min

#: The search of ``embeddings`` for every fiftieth of them, comparing all pairs, for DuckDB.
SEARCH_SQL = Path(__file__).with_name("vector_search.sql").read_text()


def _whole(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """A row of whole components for each vector; shorter ones end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lengths), int(lengths.max(initial=0)) if width is None else width))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    if np.abs(rows).max(initial=0) >= _LARGEST:
        raise ValueError(f"a vector has a component of {_LARGEST // SCALE} or more")
    return rows.astype(np.int64)


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smallest and largest component at each position, zero included."""
    low = high = np.zeros(0, np.int64)
    for batch in batches:
        rows = _whole(batch.column(1))
        grown = max(len(low), rows.shape[1])
        low, high = (np.pad(x, (0, grown - len(x))) for x in (low, high))
        low[: rows.shape[1]] = np.minimum(low[: rows.shape[1]], rows.min(axis=0, initial=0))
        high[: rows.shape[1]] = np.maximum(high[: rows.shape[1]], rows.max(axis=0, initial=0))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(low))), pa.array(low), pa.array(high)], ["position", "low", "high"])


def _fixed(rows: np.ndarray) -> pa.Array:
    """Each row's bytes as one binary value."""
    rows = np.ascontiguousarray(rows)
    size = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(np.arange(len(rows) + 1, dtype=np.int32) * np.int32(size)), pa.py_buffer(rows)])


def _rows(column: pa.Array, kind: str, width: int) -> np.ndarray:
    size = width * np.dtype(kind).itemsize
    return np.frombuffer(column.buffers()[2] or b"", kind, len(column) * width, column.offset * size).reshape(-1, width)


class _Grid:
    """Cells of equal width at each position."""

    def __init__(self, low: np.ndarray, high: np.ndarray) -> None:
        self.low, self.size = low, -(-(high - low + 1) // _CELLS)

    def file(self, k: int):
        """Rows of the file: id, cells and exact components.

        ``k`` others with smaller ids stand before any further copy of a vector,
        whatever the query, so a batch keeps the first ``k + 1`` of each.
        """

        def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, rows = batch.column(0).to_numpy(), _whole(batch.column(1), len(self.low)).astype("<i4")
                order = np.argsort(ids, kind="stable")
                ids, rows = ids[order], rows[order]
                if rows.shape[1]:
                    _, group = np.unique(rows.view(f"V{4 * rows.shape[1]}").ravel(), return_inverse=True)
                else:
                    group = np.zeros(len(rows), np.int64)
                order = np.argsort(group, kind="stable")
                nth = np.arange(len(order)) - np.searchsorted(group[order], group[order])
                kept = np.sort(order[nth <= k])
                cells = ((rows[kept] - self.low) // self.size).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([pa.array(ids[kept]), _fixed(cells), _fixed(rows[kept])], ["vec_id", "cells", "exact"])

        return approximate

    def search(self, queries, k: int):
        """The ``k`` best of a task's vectors for each of the broadcast queries."""

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, vectors = queries.value
            weights = vectors * self.size
            base = vectors @ self.low + np.maximum(vectors, 0) @ (self.size - 1)  # upper bound of the cells numbered 0
            slack = np.abs(vectors) @ (self.size - 1)  # between upper and lower bound
            exact_in = np.float32 if (np.abs(weights).sum(axis=1) * _CELLS).max(initial=0) < 1 << 24 else np.float64
            weights = weights.astype(exact_in).T
            scores, ids = (np.full((len(query_ids), k), fill, np.int64) for fill in (_NONE, np.iinfo(np.int64).max))
            for batch in batches:
                own = batch.column(0).to_numpy()
                cells = _rows(batch.column(1), "u1", len(self.low)).astype(exact_in)
                exact = _rows(batch.column(2), "<i4", len(self.low))
                for start in range(0, len(query_ids), _PRODUCT):
                    bounds = np.ascontiguousarray((cells @ weights[:, start : start + _PRODUCT]).T)
                    for q, upper in enumerate(bounds, start):
                        scores[q], ids[q] = _best(upper, base[q], slack[q], query_ids[q], vectors[q], own, exact, scores[q], ids[q])
            found = scores > _NONE
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, found.sum(axis=1))), pa.array(ids[found]), pa.array(scores[found])], ["query_id", "vec_id", "score"])

        return scan


def _best(upper, base, slack, query_id, query, own, exact, scores, ids) -> tuple[np.ndarray, np.ndarray]:
    """The best of ``scores`` and ``ids`` (best first) and of a batch.

    ``upper + base`` are the batch's upper bounds, ``slack`` less its lower ones.
    """
    k, least = len(scores), scores[-1]
    if least == _NONE and len(upper) > k + 1:
        # k vectors besides the query's own score at least as much as this.
        least = int(np.partition(upper, len(upper) - k - 1)[len(upper) - k - 1]) + base - slack
    open_ = np.flatnonzero(upper >= float(least) - float(base))
    open_ = open_[own[open_] != query_id]
    if len(open_) > 4 * k:
        open_ = open_[np.argsort(-upper[open_], kind="stable")]
    step = 4 * k
    while len(open_):
        part, open_ = open_[:step], open_[step:]
        all_scores = np.concatenate([scores, exact[part].astype(np.int64) @ query])
        all_ids = np.concatenate([ids, own[part]])
        order = np.lexsort([all_ids, -np.maximum(all_scores, _NONE + 1)])[:k]
        scores, ids = all_scores[order], all_ids[order]
        # Certain once even the next bound is below the last of the best.
        if len(open_) and int(upper[open_[0]]) + base < scores[-1]:
            break
        step *= 2
    return scores, ids


def search_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """For each query the ``k`` vectors with the highest scores: ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``.  A score is the inner
    product of components turned into whole numbers; ties go to the smaller
    ``vec_id``.  A vector is never a result of the query with its own id.  Rows without
    an id, and vectors that are null or hold a null, NaN or infinite component,
    take no part; shorter vectors count as if they ended in zeros, so an empty one
    scores 0.  Repeated rows are results of their own; of several queries with one
    id, the smallest vector counts.  A component of 4,096 or more is an error.
    Other columns are ignored.
    """
    usable = "vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    vectors, queries = (x.selectExpr("CAST(vec_id AS long) vec_id", "embedding").where(usable) for x in (vectors, queries))
    sizes = vectors.unionByName(queries).mapInArrow(_ranges, "position long, low long, high long")
    ranges = sizes.groupBy("position").agg(F.min("low"), F.max("high")).orderBy("position").collect()
    grid = _Grid(*(np.array([r[c] for r in ranges], np.int64) for c in (1, 2)))
    file = written(vectors.mapInArrow(grid.file(k), "vec_id long, cells binary, exact binary"))
    queries = written(queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    blocks, found = -(-queries.count() // block), None
    for number in range(max(blocks, 1)):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))) == number).toArrow().combine_chunks()
        whole = _whole(pa.chunked_array(own["embedding"]).combine_chunks(), len(ranges)) if len(own) else np.zeros((0, len(ranges)), np.int64)
        sent = vectors.sparkSession.sparkContext.broadcast((own["vec_id"].to_numpy(), whole))
        part = written(file.select("vec_id", "cells", "exact").mapInArrow(grid.search(sent, k), "query_id long, vec_id long, score long"))
        sent.destroy()
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
