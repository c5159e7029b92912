"""Edge cases of the Column expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketstar.functions import (
    clock_label, date_key, day_period, duration_label, integer_average, key_to_date,
    parse_timestamp_lenient, parse_timestamp_strict, season, time_key, truncate_to_int, zero_if_missing,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()[0]


@pytest.mark.parametrize("text, expected", [
    ("2018-01-10 10:59:50", dt.datetime(2018, 1, 10, 10, 59, 50)),
    ("2018-02-28 23:59:59", dt.datetime(2018, 2, 28, 23, 59, 59)),
    ("2018-02-29 10:00:00", None),       # not a real date
    ("0000-00-00 00:00:00", None),
    ("N/A", None),
    ("not yet", None),
    ("2018-01-01 10:00:00x", None),      # trailing junk
    ("2018-01-01", None),                # date only
    ("2018-01-01 24:00:00", None),
    (None, None),
])
def test_lenient_parse(spark, text, expected):
    assert one(spark, parse_timestamp_lenient("v"), text) == expected


def test_lenient_parse_round_trips(spark):
    text = "2019-07-04 05:06:07"
    got = one(spark, F.date_format(parse_timestamp_lenient("v"), "yyyy-MM-dd HH:mm:ss"), text)
    assert got == text


def test_strict_parse_fails_on_junk(spark):
    df = spark.createDataFrame([("2018-01-01 00:00:00",), ("junk",)], "v string")
    with pytest.raises(Exception, match="unparseable timestamp in column v"):
        df.select(parse_timestamp_strict("v", "v")).collect()


def test_strict_parse_keeps_null_and_valid(spark):
    df = spark.createDataFrame([("2018-01-01 00:00:00",), (None,)], "v string")
    got = [r[0] for r in df.select(parse_timestamp_strict("v", "v")).collect()]
    assert got == [dt.datetime(2018, 1, 1), None]


def test_time_key_ignores_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert one(spark, time_key(parse_timestamp_lenient("v")), "2018-03-11 02:30:00") == 23000
        assert one(spark, date_key(parse_timestamp_lenient("v")), "2018-03-11 02:30:00") == 20180311
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize("key, expected", [
    (0, None), (20180230, None), (20180228, dt.date(2018, 2, 28)), (None, None),
])
def test_key_to_date(spark, key, expected):
    assert one(spark, key_to_date("v"), key, "v int") == expected


def test_calendar_names_and_week_day(spark):
    from marketstar.plans.dimensions import dim_date

    row = dim_date(spark, "2016-01-03", "2016-01-03").first()
    assert (row.dayofweek, row.dayname, row.monthname, row.season) == (1, "Sunday", "January", "Winter")


@pytest.mark.parametrize("key, hour", [(0, 0), (100, 0), (95959, 9), (235959, 23)])
def test_hour_from_time_key(spark, key, hour):
    assert one(spark, (F.col("v") / 10000).cast("int"), key, "v int") == hour


def test_duration_label(spark):
    assert one(spark, duration_label("v"), None, "v bigint") == " min  sec"
    assert one(spark, duration_label("v"), 47979, "v bigint") == "799 min 39 sec"


def test_clock_label_and_period(spark):
    assert one(spark, clock_label("v"), 9, "v int") == "09:00"
    assert [one(spark, day_period("v"), h, "v int") for h in (0, 11, 12)] == ["AM", "AM", "PM"]


@pytest.mark.parametrize("value, expected", [(None, 0), (float("nan"), 0), (float("inf"), 0), (-float("inf"), 0), (2.5, 2.5)])
def test_zero_if_missing(spark, value, expected):
    assert one(spark, zero_if_missing("v"), value, "v double") == expected


def test_truncate_toward_zero(spark):
    assert one(spark, truncate_to_int("v"), 100.9, "v double") == 100
    assert one(spark, truncate_to_int("v"), -100.9, "v double") == -100


def test_integer_average(spark):
    df = spark.createDataFrame([(3,), (4,), (None,)], "v int")
    assert df.agg(integer_average("v")).first()[0] == 3
    empty = spark.createDataFrame([(None,)], "v int")
    assert empty.agg(integer_average("v")).first()[0] is None
    neg = spark.createDataFrame([(-3,), (-4,)], "v int")
    assert neg.agg(integer_average("v")).first()[0] == -3


def test_season_mapping(spark):
    names = [one(spark, season("v"), m, "v int") for m in (12, 1, 3, 6, 9)]
    assert names == ["Winter", "Winter", "Spring", "Summer", "Fall"]
    custom = {m: ("Wet" if m in (11, 12, 1, 2, 3, 4) else "Dry") for m in range(1, 13)}
    assert one(spark, season("v", custom), 7, "v int") == "Dry"
