"""Data-quality audits: repeats, key rules and foreign keys.

The warehouse tables are plain Parquet, which enforces no primary or foreign
key; these audits report violations instead of rejecting rows.  Every audit is
an aggregation that is combined map-side, so identical rows or a hot key
shrink to one partial row per task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Dimensions with at most this many keys are looked up where the fact is read.
_FEW_KEYS = 100_000


def duplicate_audit(df: DataFrame) -> DataFrame:
    """One row: ``rows_before``, ``duplicates`` (copies beyond the first of each
    distinct row, NULLs comparing equal) and ``rows_after`` (distinct rows)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("duplicates"),
        F.count(F.lit(1)).cast("long").alias("rows_after"),
    )


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """One row: ``repeated_keys``, the values of ``column`` on more than one row."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    return counts.agg(F.count_if(F.col(column).isNotNull() & (F.col("__n") > 1)).cast("long").alias("repeated_keys"))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """One row about a whole-number key: ``present`` and ``absent`` values, ``different``
    ones, and the ``first`` and ``last``.

    Different values are counted exactly, as bits: surrogate keys are dense, so
    32,768 of them travel as one bitmap instead of one row each."""
    buckets = df.groupBy(F.bitmap_bucket_number(key)).agg(
        F.count(key).alias("present"), F.count_if(F.col(key).isNull()).alias("absent"),
        F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("bits"),
        F.min(key).alias("first"), F.max(key).alias("last"),
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return buckets.agg(
        total("present").alias("present"), total("absent").alias("absent"),
        total(F.bitmap_count("bits")).alias("different"),
        F.min("first").cast("long").alias("first"), F.max("last").cast("long").alias("last"),
    )


def primary_key_check(df: DataFrame, key: str, table: str) -> DataFrame:
    """Two rows for ``table``: rule ``duplicate`` (non-null key values minus
    distinct non-null values) and rule ``null`` (rows whose key is NULL)."""
    stats = key_counts(df, key).select(
        (F.col("present") - F.col("different")).alias("duplicate"), F.col("absent").alias("null"))
    return stats.select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
        F.explode(F.array(
            F.struct(F.lit("duplicate").alias("rule"), F.col("duplicate").alias("violations")),
            F.struct(F.lit("null").alias("rule"), F.col("null").alias("violations")),
        )).alias("r"),
    ).select("table_name", "key_column", "r.rule", "r.violations")


def foreign_key_check(
    fact: DataFrame, links: Sequence[tuple[str, str, DataFrame, str]]
) -> DataFrame:
    """Per fact column: values not found in the referenced key column, split
    into ``missing`` (0 or NULL) and ``orphans`` (any other value).

    ``links`` holds (fact column, dimension table name, dimension, key column).
    A dimension whose keys leave no gap holds every value between its first and
    last key, so its fact columns are checked while the fact is read, as are those
    of dimensions with few keys, such as a calendar.  Columns of
    other dimensions are looked up (see :func:`_look_up`).
    """
    spark = fact.sparkSession
    names = spark.createDataFrame([(fk, table) for fk, table, _, _ in links], "fk_column string, dim_table string")
    keys = {table: (dim, key) for _, table, dim, key in links}
    counts = {table: key_counts(dim, key).first() for table, (dim, key) in keys.items()}
    dense = {t: (c.first, c.last) for t, c in counts.items() if c.different and c.different == c.last - c.first + 1}

    parts, found = [], {}
    for fk, table, dim, key in links:
        if table in dense:
            found[fk] = F.col(fk).isNull() | ~F.col(fk).cast("long").between(*dense[table])
        elif counts[table].different <= _FEW_KEYS:
            known = f"__{fk}"
            keyed = dim.select(F.col(key).cast("long").alias(known)).distinct()
            fact = fact.join(F.broadcast(keyed), F.col(fk).cast("long") == F.col(known), "left")
            found[fk] = F.col(known).isNull()
    if found:
        tests = []
        for fk, unmatched in found.items():
            value = F.coalesce(F.col(fk).cast("long"), F.lit(0))
            tests.append(F.struct(
                F.lit(fk).alias("fk_column"), F.count_if(unmatched & (value == 0)).alias("missing"),
                F.count_if(unmatched & (value != 0)).alias("orphans")))
        parts.append(fact.agg(F.array(*tests).alias("found")).select(F.inline("found")))
    others = [link for link in links if link[0] not in found]
    if others:
        parts.append(_look_up(fact, others))
    return names.join(reduce(DataFrame.unionByName, parts), "fk_column", "left").select(
        "fk_column", "dim_table",
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
        F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans"),
    )


def _look_up(fact: DataFrame, links: Sequence[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """``fk_column``, ``missing`` and ``orphans`` by a join with the dimensions' keys.

    The fact columns are unpivoted and counted per distinct value first
    (map-side combined), so the lookup joins distinct values, not fact rows;
    each dimension's keys enter the lookup once, however many columns refer
    to it.
    """
    stacked = fact.select(F.explode(F.array(*[
        F.struct(F.lit(fk).alias("fk_column"), F.lit(table).alias("dim_table"),
                 F.col(fk).cast("long").alias("value"))
        for fk, table, _, _ in links
    ])).alias("s")).select("s.fk_column", "s.dim_table", "s.value")
    counts = stacked.groupBy("fk_column", "dim_table", "value").agg(F.count(F.lit(1)).alias("n"))

    dims: dict[str, DataFrame] = {}
    for _, table, dim, key in links:
        dims.setdefault(table, dim.select(F.lit(table).alias("dim_table"), F.col(key).cast("long").alias("value")))
    keys = None
    for k in dims.values():
        keys = k if keys is None else keys.unionByName(k)
    found = keys.distinct().withColumn("found", F.lit(True))
    joined = counts.join(found, ["dim_table", "value"], "left")
    unmatched = F.col("found").isNull()
    zero = F.col("value").isNull() | (F.col("value") == 0)
    return joined.groupBy("fk_column").agg(
        F.coalesce(F.sum(F.when(unmatched & zero, F.col("n"))), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.sum(F.when(unmatched & ~zero, F.col("n"))), F.lit(0)).cast("long").alias("orphans"),
    )


def natural_key_audit(df: DataFrame, natural_key: str, table: str) -> DataFrame:
    """Natural keys that hold several rows: distinct keys, repeated keys, extra
    rows (rows beyond one per key, NULL keys aside) and the most rows of a key."""
    per_key = df.groupBy(natural_key).agg(F.count(F.lit(1)).alias("__n"))
    known = F.col(natural_key).isNotNull()
    return per_key.agg(
        F.count_if(known).cast("long").alias("natural_keys"),
        F.count_if(known & (F.col("__n") > 1)).cast("long").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(known, F.col("__n") - 1)), F.lit(0)).cast("long").alias("extra_rows"),
        F.coalesce(F.max(F.when(known, F.col("__n"))), F.lit(0)).cast("long").alias("max_rows"),
    ).select(F.lit(table).alias("dim_table"), "*")
