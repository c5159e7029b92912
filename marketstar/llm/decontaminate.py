"""Benchmark items that documents contain, in whole or with small changes.

A document is compared with an item through windows of the item's size.  Only
windows that share a five-word shingle with some item can be similar, so only
those are looked at.  Each gets a SimHash fingerprint; a multi-index over
fingerprint blocks returns every item within a Hamming radius, and the exact
weighted similarity of the shingles decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.text import bound

SHINGLE = 5
#: At a similarity of 0.8, fingerprints differ in 10 of 64 bits on average, with
#: a standard deviation of 3; one pair in a million differs in more than 23.
RADIUS = 23
BLOCKS, BLOCK_BITS = 8, 8
#: Up to so many item shingles, documents are searched with a bitmap and a
#: broadcast join; beyond, all shingles are joined by shuffling.
BROADCAST_SHINGLES = 1_000_000


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words."""
    last = F.size(words) - SHINGLE
    return F.when(
        last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))))
    ).otherwise(F.array().cast("array<bigint>"))


def _text_shingles(text: Column) -> Column:
    """Words are runs of letters and digits in lower case: punctuation, quotes
    and symbols around a passage don't hide it."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")
    return bound(words, _shingles)


def fingerprint(shingles: Column) -> Column:
    """SimHash: bit k is set if it is set in most of the hashes.

    The bits are counted two at a time in the halves of a long.
    """
    ones = 0x0000000100000001

    def ones_at(k: int) -> Column:
        add = lambda sum_, h: sum_ + F.shiftrightunsigned(h, k).bitwiseAND(F.lit(ones))
        return F.aggregate(shingles, F.lit(0).cast("bigint"), add)

    lift = (F.lit(0x3FFFFFFF) - F.floor(F.size(shingles) / 2)) * F.lit(ones)
    result = F.lit(0).cast("bigint")
    for k in range(32):
        most = F.shiftrightunsigned(ones_at(k) + lift, 30).bitwiseAND(F.lit(ones))
        result = result.bitwiseOR(F.shiftleft(most, k))
    return result


def _block(of: Column, k: int) -> Column:
    return F.shiftrightunsigned(of, k * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def _similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity; a shingle weighs as often as it occurs."""
    times = lambda of, x: F.size(F.filter(of, lambda y: y == x))
    both = F.aggregate(F.array_distinct(b), F.lit(0), lambda sum_, x: sum_ + F.least(times(a, x), times(b, x)))
    return both / (F.size(a) + F.size(b) - both)


def _may_match(items: DataFrame, n_shingles: int):
    """A test of single hashes that no shingle of an item fails."""
    if n_shingles > BROADCAST_SHINGLES:
        return lambda h: F.lit(True)
    longs = max(1 << 10, 1 << (n_shingles * 16).bit_length() >> 2)
    bits = [0] * longs
    for row in items.select(F.explode("shingles").alias("h")).toLocalIterator():
        bits[(row.h >> 6) % longs] |= 1 << (row.h & 63)
    signed = (b - (1 << 64) if b >> 63 else b for b in bits)
    bitmap = F.split(F.lit(",".join(map(str, signed))), ",").cast("array<bigint>")
    return lambda h: F.getbit(F.get(bitmap, F.pmod(F.shiftright(h, 6), F.lit(longs)).cast("int")), h.bitwiseAND(F.lit(63)).cast("int")) == 1


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per document and benchmark item that it contains.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Returns ``doc_id``, ``item_id``, ``similarity`` of the best window (``least`` or
    more), ``start_word``, its place among the document's words, and ``n_windows``.  Null and empty texts, and items of
    under five words, match nothing.  Repeated rows are found once; other
    columns are ignored.
    """
    items = benchmark.select("item_id", _text_shingles(F.col("text")).alias("shingles")).where(F.size("shingles") > 0)
    items = items.withColumn("size", F.size("shingles")).cache()
    n_shingles, longest = items.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(1))).first()
    may_match = _may_match(items, n_shingles)

    def candidates(shingles: Column) -> Column:
        """Places of shingles that an item may hold, with an item's length around each."""
        places = F.filter(F.sequence(F.lit(0), F.size(shingles) - 1), lambda i: may_match(F.get(shingles, i)))
        near = lambda i: F.slice(shingles, F.greatest(F.lit(1), i + 2 - longest), 2 * longest)
        found = F.transform(places, lambda i: F.struct(i.alias("place"), F.get(shingles, i).alias("h"), near(i).alias("near")))
        return F.when(F.size(shingles) > 0, found)

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.inline(bound(_text_shingles(F.col("text")), candidates)))

    parts = items.select("size", F.posexplode("shingles").alias("item_place", "h")).distinct()
    start = F.greatest(F.lit(0), F.col("place") - F.col("item_place"))
    first_near = F.greatest(F.lit(0), F.col("place") + 1 - longest)
    windows = (
        found.join(F.broadcast(parts) if n_shingles <= BROADCAST_SHINGLES else parts, "h")
        .select("doc_id", "size", start.alias("start"), F.slice("near", start - first_near + 1, F.col("size")).alias("window"))
        .withColumn("window_key", F.xxhash64("window"))
        .dropDuplicates(["doc_id", "size", "start", "window_key"])
        .withColumn("mark", fingerprint(F.col("window")))
    )

    flips = [0, *(1 << a for a in range(BLOCK_BITS)), *(1 << a | 1 << b for a, b in combinations(range(BLOCK_BITS), 2))]
    blocks = lambda of, change: F.array(*(F.struct(F.lit(k).alias("block"), _block(of, k).bitwiseXOR(change).alias("value")) for k in range(BLOCKS)))
    index = (
        items.withColumn("item_mark", fingerprint(F.col("shingles")))
        .withColumn("flip", F.explode(F.array(*(F.lit(f).cast("bigint") for f in flips))))
        .select("item_id", "size", "item_mark", F.inline(blocks(F.col("item_mark"), F.col("flip"))))
    )
    near = (
        windows.select("doc_id", "size", "start", "window", "window_key", "mark", F.inline(blocks(F.col("mark"), F.lit(0).cast("bigint"))))
        .join(index, ["size", "block", "value"])
        .where(F.bit_count(F.col("mark").bitwiseXOR(F.col("item_mark"))) <= RADIUS)
        .dropDuplicates(["doc_id", "start", "window_key", "item_id"])
    )
    return (
        near.join(items.select("item_id", "shingles"), "item_id")
        .withColumn("similarity", _similarity(F.col("window"), F.col("shingles")))
        .where(F.col("similarity") >= least)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"), F.count("*").alias("n_windows"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start_word"), "n_windows")
    )
