"""Edge cases of the readers, filters and audits."""

from __future__ import annotations

import uuid

from marketstar.operators import audits
from marketstar.plans.questions import late
from marketstar.sources.extracts import read_extract


def test_csv_binds_by_name_and_casts(spark, scratch):
    folder = scratch / f"csv-{uuid.uuid4().hex[:6]}"
    folder.mkdir()
    # Made-up rows, columns in another order than declared; 40.0 and NA in an int column.
    (folder / "shop_users.csv").write_text(
        "customer_state,customer_city,customer_zip_code,user_name\n"
        "WEST, Alpha ,40.0,u1\n"
        "EAST,Beta,NA,u2\n"
    )
    rows = sorted(tuple(r) for r in read_extract(spark, str(folder), "shop_users", "csv").collect())
    assert rows == [("u1", 40, " Alpha ", "WEST"), ("u2", None, "Beta", "EAST")]


def test_late_rule_on_missing_keys(spark):
    df = spark.createDataFrame([(0, 20180105), (20180105, 0), (20180105, 20180105), (20180106, 20180105)],
                               "delivery_date int, estimated_date_delivery int")
    assert [r[0] for r in df.select(late()).collect()] == [False, True, False, True]


def test_primary_key_audit_counts_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    got = {r.rule: r.violations for r in audits.primary_key_check(df, "k", "t").collect()}
    assert got == {"duplicate": 1, "null": 1}


def test_foreign_key_audit_splits_missing_and_orphans(spark):
    fact = spark.createDataFrame([(0,), (1,), (99,), (None,)], "fk int")
    dim = spark.createDataFrame([(1,)], "k int")
    row = audits.foreign_key_check(fact, [("fk", "dim", dim, "k")]).first()
    assert (row.missing, row.orphans) == (2, 1)


def test_duplicate_audit_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", None), ("b", 1)], "x string, y int")
    assert tuple(audits.duplicate_audit(df).first()) == (4, 2, 2)


def test_natural_key_audit(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,)], "k string")
    row = audits.natural_key_audit(df, "k", "d").first()
    assert (row.natural_keys, row.repeated_keys, row.extra_rows, row.max_rows) == (2, 1, 2, 3)
