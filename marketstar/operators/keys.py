"""Dense, repeatable surrogate keys.

A warehouse key numbers a table's rows ``start .. start+n-1`` in ascending
order of all columns (left to right, NULL first, text by code point, numbers
by value).  Rows that tie are identical, so the keyed table does not depend on
input order or partitioning.

A global ``row_number`` would run in one task.  Instead the rows are
range-partitioned and sorted on all columns (plus a random last key that
spreads runs of identical rows), each row takes its index within
its partition (``monotonically_increasing_id`` packs partition id and index),
and the sorted rows are checkpointed so that the partition sizes counted next
describe exactly the rows being numbered.  Each partition's offset is the sum
of the sizes before it: a table with one row per partition, so broadcasting
it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.session import ensure_checkpoint_dir

_ROW = "__row_id"
_SALT = "__salt"
_SEED = 42
_SALTS = 256
_PART = "__part"
_OFFSET = "__offset"
_VALUES = 400_000  # values of a whole-number first column in a partition of a large table
_FEWEST_VALUES = 10_000
_INDEX_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def key_order(df: DataFrame, columns: Sequence[str] | None = None) -> list[Column]:
    """Ascending, NULL-first sort order over ``columns`` (default: all columns)."""
    return [F.col(c).asc_nulls_first() for c in (columns or df.columns)]


def _spread(df: DataFrame, order_by: Sequence[str] | None) -> DataFrame:
    """``df`` sorted over all partitions."""
    # Identical rows share every sort key, so a range partition could not
    # split a large group of copies; a seeded random last key spreads them over
    # partitions.  Copies are interchangeable, so the keyed table is the same.
    # One byte is enough for that; a whole random number is a third of what a
    # narrow row weighs in the shuffle.
    salted = df.withColumn(_SALT, F.floor(F.rand(_SEED) * _SALTS).cast("smallint"))
    return salted.orderBy(*key_order(df, order_by), F.col(_SALT)).drop(_SALT)


def surrogate_keys(
    df: DataFrame,
    key: str = "sk",
    start: int = 1,
    order_by: Sequence[str] | None = None,
    last: int | None = None,
) -> DataFrame:
    """Add ``key`` (bigint) numbering the rows ``start .. start+n-1``, first column.

    ``order_by`` defaults to every column of ``df`` in table order, which makes
    the result fully determined.  Appends pass ``start`` = existing maximum + 1.

    With ``last``, the first ordering column holds whole numbers from 0 to
    ``last``, each on few rows (a key of another table).  Its value then tells a
    row's partition, which saves computing all rows once more to sample them.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = list(df.columns)
    if last is not None:
        parallelism = spark.sparkContext.defaultParallelism
        parts = min(max(parallelism, last // _VALUES), last // _FEWEST_VALUES + 1)
        place = F.floor(F.col((order_by or cols)[0]) * parts / (last + 1)).cast("int")
        ordered = df.repartitionById(parts, place).sortWithinPartitions(*key_order(df, order_by))
    else:
        ordered = _spread(df, order_by)
    staged = ordered.withColumn(_ROW, F.monotonically_increasing_id()).checkpoint(eager=True)

    part = F.shiftright(F.col(_ROW), _INDEX_BITS)
    # Counted once here, and not again by every use of the keyed table.
    sizes = staged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("__n")).orderBy(_PART).collect()
    before = accumulate((r["__n"] for r in sizes), initial=0)
    offsets = spark.createDataFrame([(r[_PART], n) for r, n in zip(sizes, before)], f"{_PART} long, {_OFFSET} long")

    index = F.col(_ROW).bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    start_col = F.lit(int(start))
    keyed = staged.join(F.broadcast(offsets), part == F.col(_PART), "inner")
    return keyed.select(
        (start_col.cast("long") + F.col(_OFFSET) + index).alias(key), *[F.col(c) for c in cols]
    )


def lookup_keys(
    df: DataFrame, dim: DataFrame, natural_key: str, surrogate: str, alias: str | None = None
) -> DataFrame:
    """Attach every surrogate key of ``df``'s natural key (left join).

    A natural key on ``k`` dimension rows gives ``k`` rows; a miss gives NULL.
    NULL natural keys never match.
    """
    keys = dim.select(F.col(natural_key), F.col(surrogate).alias(alias or surrogate))
    return df.join(keys, on=natural_key, how="left")
