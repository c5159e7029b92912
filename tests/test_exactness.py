"""Exact integer means, strict ends of timestamps, quoted CSV and many states."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketstar.functions.timekeys import integer_average, integer_divide, parse_timestamp_lenient
from marketstar.sources.extracts import read_extract


def test_integer_mean_of_a_large_group_truncates(spark):
    values = spark.range(3_000_000).select(F.when(F.col("id") == 0, 2).otherwise(3).alias("x"))
    assert values.agg(integer_average("x")).first()[0] == 2
    pairs = spark.createDataFrame([(-7, 2), (7, -2), (9223372036854775807, 1), (-9223372036854775807, 3), (5, 0), (None, 3)], "a long, b long")
    assert [r[0] for r in pairs.select(integer_divide("a", "b")).collect()] == [-3, -3, 9223372036854775807, -3074457345618258602, None, None]


def test_timestamp_with_trailing_line_break_is_not_a_timestamp(spark):
    rows = spark.createDataFrame([("2018-01-01 10:00:00\n",), ("2018-01-01 10:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp_lenient("t")).collect()] == [True, False]


HEADER = "seller_id,seller_zip_code,seller_city,seller_state\n"


def sellers(spark, tmp_path, text, **options):
    (tmp_path / "shop_sellers.csv").write_text(HEADER + text)
    return [tuple(r) for r in read_extract(spark, str(tmp_path), "shop_sellers", "csv", **options).collect()]


def test_quoted_csv(spark, tmp_path):
    assert sellers(spark, tmp_path, 'a,10000,"Kota ""Baru"", X",Y\n') == [("a", 10000, 'Kota "Baru", X', "Y")]


def test_line_breaks_in_quotes_need_the_option(spark, tmp_path):
    assert sellers(spark, tmp_path, 'a,10000,"Kota\nBaru",Y\n', multi_line=True) == [("a", 10000, "Kota\nBaru", "Y")]


def test_malformed_csv_row_fails(spark, tmp_path):
    with pytest.raises(Exception, match="(?i)malformed"):
        sellers(spark, tmp_path, "a,10000,Kota\n")
