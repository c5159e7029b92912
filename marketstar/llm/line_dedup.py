"""Removal of lines that many documents share.

Two Bloom filters over line hashes, one of hashes seen once and one of hashes
seen again, are built where the documents lie.  Only lines that the second
filter suspects are shuffled, counted exactly and given to the last document
that holds them.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from marketstar.llm.seen_again import FILTER_BITS, SeenAgain, seen_again
from marketstar.llm.text import utf8, written

#: Lines that count as common, at most.
_COMMON = 10_000


def _keys(text: bytes, min_chars: int) -> set[bytes]:
    keys = {line.strip().lower() for line in text.split(b"\n")}
    return {k for k in keys if len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode()) >= min_chars)}


def _hashes(keys: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _suspects(repeated: SeenAgain, min_chars: int):
    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                own = _keys(text, min_chars)
                ids += [doc_id] * len(own)
                keys += own
            held = np.flatnonzero(repeated(_hashes(keys))).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[k] for k in held], pa.int64()), pa.array([xxhash.xxh3_128_digest(keys[k]) for k in held], pa.binary())],
                ["doc_id", "line"],
            )

    return suspects


_CLEANED = StructType().add("text", StringType()).add("n_lines", LongType()).add("n_dropped", LongType())


@F.pandas_udf(_CLEANED)
def _without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for text, lines in zip(texts, dropped, strict=True):
        own = (text or "").split("\n")
        kept = own
        if lines is not None and len(lines):
            gone = set(map(bytes, lines))
            kept = [x for x in own if xxhash.xxh3_128_digest(x.encode().strip().lower()) not in gone]
        rows.append(("\n".join(kept), len(own), len(own) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with one more column, ``cleaned``: the remaining text, its
    number of lines before and the number dropped.

    A line's key is the line stripped and lower-cased.  Keys of at least
    ``min_chars`` characters that occur in at least ``min_docs`` documents stay
    only in the largest ``doc_id`` that holds them; there all their lines stay.
    A null or empty text is one empty line.  Each row counts as a document;
    rows that repeat the largest ``doc_id`` all keep the line.  Rows without a
    ``doc_id`` neither count nor lose lines.  A column of ``docs`` that is itself
    named ``cleaned`` is replaced.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    hashes_of = lambda batch: (_hashes(_keys(text, min_chars)) for text in utf8(batch.column(1)))
    repeated = seen_again(rows, hashes_of, filter_bits)
    suspects = written(rows.mapInArrow(_suspects(repeated, min_chars), "doc_id long, line binary"))
    shared = written(suspects.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")).where(F.col("n_docs") >= min_docs))
    # Common lines must not meet in one task.  At most _COMMON lines can each hold one
    # part in _COMMON of all suspects, so they are few enough to go to the suspects instead.
    total = shared.agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    is_common = F.col("n_docs") * _COMMON >= total
    common = F.broadcast(shared.where(is_common).select("line", F.col("last_doc").alias("common_doc")))
    placed = suspects.join(common, "line", "left")
    lost = placed.where("doc_id < common_doc").select("doc_id", "line").unionByName(
        placed.where("common_doc is null").join(shared.where(~is_common), "line").where("doc_id < last_doc").select("doc_id", "line")
    )
    losses = lost.groupBy(F.col("doc_id").alias("_loser")).agg(F.collect_set("line").alias("_lines"))
    return (
        docs.join(losses.hint("shuffle_hash"), docs["doc_id"] == losses["_loser"], "left")
        .withColumn("cleaned", _without(docs["text"], losses["_lines"]))
        .drop(losses["_loser"], losses["_lines"])
    )


def line_digests(cleaned: DataFrame) -> DataFrame:
    """Counts of lines and SHA-256 of the remaining text per document."""
    return cleaned.select(
        "doc_id", "cleaned.n_lines", "cleaned.n_dropped",
        F.sha2(F.col("cleaned.text").cast("binary"), 256).alias("kept_sha256"),
    )
