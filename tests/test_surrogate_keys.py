"""Surrogate keys are dense, start where asked and do not depend on input
order or partitioning; they equal a brute-force global row number."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketstar.operators.keys import surrogate_keys

# Made-up rows with repeats, NULLs, case and space variants.
ROWS = [
    ("b", 2, "Kota X"), ("a", 1, "kota x"), ("a", 1, "kota x"), (None, 5, "y"), ("a", None, "z"),
    ("c", 3, " Kota X"), ("b", 2, "Kota X "), ("é", 1, "x"), ("Z", 0, None), ("b", 10, "q"),
] * 7


def keyed(spark, partitions, seed):
    df = spark.createDataFrame(ROWS, "k string, n int, city string")
    return surrogate_keys(df.orderBy(F.rand(seed)).repartition(partitions), "sk")


def test_dense_and_unique(spark):
    out = keyed(spark, 5, 1)
    keys = sorted(r.sk for r in out.select("sk").collect())
    assert keys == list(range(1, len(ROWS) + 1))


def test_independent_of_order_and_partitioning(spark):
    a = sorted(tuple(r) for r in keyed(spark, 1, 3).collect())
    b = sorted(tuple(r) for r in keyed(spark, 13, 7).collect())
    assert a == b


def test_equals_global_row_number(spark):
    df = spark.createDataFrame(ROWS, "k string, n int, city string")
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    brute = df.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("sk"), *df.columns)
    assert sorted(tuple(r) for r in brute.collect()) == sorted(tuple(r) for r in keyed(spark, 4, 9).collect())


def test_code_point_order_and_nulls_first(spark):
    out = {r.sk: r.k for r in keyed(spark, 3, 2).collect()}
    ordered = [out[i] for i in sorted(out)]
    firsts = []
    for k in ordered:
        if not firsts or firsts[-1] != k:
            firsts.append(k)
    assert firsts == [None, "Z", "a", "b", "c", "é"]


def test_start_continues_keys(spark):
    df = spark.createDataFrame([("x",), ("y",)], "k string")
    assert sorted(r.sk for r in surrogate_keys(df, "sk", start=4).collect()) == [4, 5]


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert surrogate_keys(df, "sk").count() == 0


def test_a_large_group_of_copies_is_split(spark):
    # One made-up row repeated many times next to a few distinct rows.
    rows = [("hot", 1)] * 3000 + [(f"k{i}", i) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, n int").repartition(8)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = surrogate_keys(df, "sk")
        per_task = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert max(r["count"] for r in per_task) < 3000
        keys = sorted(r.sk for r in out.filter(F.col("k") == "hot").collect())
        assert keys == list(range(keys[0], keys[0] + 3000))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
