"""Ids in their short form, and keys given along another table's."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketstar.functions import full_id, short_id
from marketstar.operators.keys import surrogate_keys

# Made up for the test: digests, near misses and odd text.
IDS = ["0123456789abcdef" * 2, "0" * 32, "0123456789ABCDEF" * 2, "g" * 32, "0" * 31, "0" * 33, "", " ", "x" * 16, "é", "\x00" * 17, "abc", None]


def test_short_ids_are_short_distinct_and_reversible(spark):
    df = spark.createDataFrame([(i,) for i in IDS], "id string").select("id", short_id("id").alias("short"))
    rows = df.select("id", "short", full_id("short").alias("full")).collect()
    assert [r.full for r in rows] == IDS
    assert len({r.short and bytes(r.short) for r in rows}) == len(IDS)
    assert [len(r.short) for r in rows[:2]] == [16, 16]


def test_keys_along_another_key_equal_sampled_ones(spark):
    rows = spark.range(60_000).select((F.col("id") % 50_001).alias("k"), F.hash("id").alias("x"), F.lit(None).cast("int").alias("n"))
    keyed = surrogate_keys(rows, "sk", 5, ["k", "x"], last=50_000)
    assert keyed.rdd.getNumPartitions() > 1
    assert not keyed.exceptAll(surrogate_keys(rows, "sk", 5, ["k", "x"])).count() and keyed.count() == 60_000


def test_keys_along_another_key_compute_the_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    surrogate_keys(spark.range(1000).mapInArrow(count, "id long"), "sk", last=1000)
    assert seen.value == 1000
