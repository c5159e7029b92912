"""The previous row in a global order, without a window per group.

``lag`` over ``Window.partitionBy(group).orderBy(t)`` sends every row of a
group to one task, so a group holding a large share of all rows becomes one
huge task.  Here the rows are range-partitioned and sorted on (group, t)
instead, which splits a large group over many partitions; the sorted rows are
checkpointed so that their positions are fixed, and each row is joined to the
row just before it by position (an equi-join on evenly spread ids).  The
first row of a partition takes the last row of the nearest non-empty
partition before it, from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.session import ensure_checkpoint_dir

_ID = "__pos"
_PART = "__part"
_BITS = 33


def with_previous(df: DataFrame, group: Sequence[str], order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """``df`` plus ``prev_<c>`` for each column in ``carry``: the value on the
    row before it in ascending (group, order) order when that row is in the
    same group, else NULL.  Ties in ``order`` keep an arbitrary but fixed
    sequence."""
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in (*group, *order)]
    staged = df.orderBy(*keys).withColumn(_ID, F.monotonically_increasing_id()).checkpoint(eager=True)

    part = F.shiftright(F.col(_ID), _BITS)
    index = F.col(_ID).bitwiseAND(F.lit((1 << _BITS) - 1))
    # One row per non-empty partition: its first and last position.
    bounds = staged.groupBy(part.alias(_PART)).agg(F.min(_ID).alias("first"), F.max(_ID).alias("last"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    links = bounds.select("first", F.max("last").over(before).alias("prev_last"))

    with_prev_id = staged.join(F.broadcast(links), F.col(_ID) == F.col("first"), "left").select(
        *staged.columns,
        F.when(index > 0, F.col(_ID) - 1).otherwise(F.col("prev_last")).alias("__prev_pos"),
    )
    previous = staged.select(
        F.col(_ID).alias("__prev_pos"),
        *[F.col(c).alias(f"__prev_group_{i}") for i, c in enumerate(group)],
        *[F.col(c).alias(f"prev_{c}") for c in carry],
    )
    joined = with_prev_id.join(previous, "__prev_pos", "left")
    same_group = F.lit(True)
    for i, c in enumerate(group):
        same_group = same_group & F.col(c).eqNullSafe(F.col(f"__prev_group_{i}"))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(same_group, F.col(f"prev_{c}")).alias(f"prev_{c}") for c in carry],
    )
