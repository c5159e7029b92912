"""Rows travel once where one shuffle serves several steps."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from marketstar.operators.audits import foreign_key_check
from marketstar.plans import audits, dimensions, fact
from marketstar.plans.fact import fact_orders, order_paired_rows
from marketstar.plans.order_paired import OrderPairedCounts
from marketstar.plans.refresh import match_rows
from marketstar.plans.warehouse import COPIES, _new_rows, build_dimensions, build_warehouse
from marketstar.sources.extracts import Extracts
from marketstar.streaming.fact import maintain_fact

from tests.micro import write_extracts


@pytest.fixture
def extracts(spark, scratch):
    path = scratch / f"extract-{uuid.uuid4().hex[:8]}"
    path.mkdir()
    return Extracts(spark, write_extracts(spark, path))


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Joins are planned as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_order_rows(extracts):
    # Orders, payments, users for their repeats and for the join, and the joined rows.
    assert shuffles(dimensions.order_payment_rows(extracts.orders, extracts.users, extracts.payments)) == 5


def test_feedback_forms(spark, extracts):
    keys = spark.createDataFrame([("f1", 1)], "feedback_id string, feedback_sk long")
    assert shuffles(fact.feedback_keys(extracts.feedback, keys)) == 2


def test_sets_of_an_order(spark, extracts):
    counts = OrderPairedCounts(build_warehouse(spark, extracts), extracts)
    assert shuffles(counts.line_sets()) == shuffles(counts.lines)


def test_negative_zero_is_no_item_of_its_own(spark, extracts):
    counts = OrderPairedCounts(build_warehouse(spark, extracts), extracts)
    line = {c: "1" for c in counts.lines.columns} | {"order_id": "'o'", "shipping_cost": "0D"}
    rows = [spark.range(1).selectExpr(*(f"{v} AS {c}" for c, v in (line | {"price": p}).items())) for p in ("0D", "-0D", "double('-0.0')", "double('NaN')", "double('NaN')")]
    counts.lines = rows[0].union(rows[1]).union(rows[2]).union(rows[3]).union(rows[4])
    assert counts.line_sets().first().n_items == 2


def test_repeats_are_counted_while_tables_are_built(spark, extracts):
    built = build_dimensions(spark, extracts)
    orders, w = built["dim_order_payment"], build_warehouse(spark, extracts)
    fact = fact_orders(extracts.orders, extracts.lines, extracts.feedback, w.dim_feedback, w.dim_seller, w.dim_product, w.dim_order_payment, copies=COPIES)
    assert orders.agg(F.sum(COPIES)).first()[0] == audits.order_dim_duplicate_audit(extracts).first().rows_before
    assert fact.agg(F.sum(COPIES)).first()[0] == audits.fact_duplicate_audit(extracts, w).first().rows_before


def test_dense_keys_are_checked_without_a_join(spark):
    fact = spark.createDataFrame([(0,), (1,), (3,), (9,), (None,)], "fk long")
    keys = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    for dim, orphans in ((keys, 1), (keys.where("k <> 3"), 2), (keys.where("k <> 2"), 1), (keys.where("k = 2"), 3)):
        assert tuple(foreign_key_check(fact, [("fk", "d", dim, "k")]).first()) == ("fk", "d", 2, orphans)
    assert "explode" not in foreign_key_check(fact, [("fk", "d", keys, "k")])._jdf.queryExecution().optimizedPlan().toString()


def test_order_pairs_build_the_lines_once(spark, extracts):
    counts = OrderPairedCounts(build_warehouse(spark, extracts), extracts)
    keys, orders = counts.feedback, counts.order_rows
    # Each input once; feedback keys and order rows are then spread by order.
    assert shuffles(order_paired_rows(counts.lines, keys, orders)) == sum(map(shuffles, (counts.lines, keys, orders))) + 2


def test_fact_of_one_commit_is_read_as_it_is(spark, extracts, scratch):
    root = scratch / uuid.uuid4().hex
    fact = maintain_fact(spark, extracts.source, f"{root}/state", f"{root}/checkpoint").fact()
    assert fact.count() and not shuffles(fact)


def test_old_and_new_rows_meet_once(spark):
    old = spark.createDataFrame([(1, "a")], "k long, x string")
    kept, added = match_rows(old, old.select("x"), "k")
    assert (shuffles(kept), shuffles(added)) == (1, 1)


def test_counts_of_orders_and_repeats_join_short_ids(spark, extracts):
    w = build_warehouse(spark, extracts)
    for df in (OrderPairedCounts(w, extracts).lines, audits.fact_rows_before_dedup(extracts, w)):
        assert "unhex" in df._jdf.queryExecution().optimizedPlan().toString()


def test_columns_without_nulls_are_compared_plainly(spark):
    old = spark.createDataFrame([(0, 1), (1, 2), (None, 3)], "id long, k long")
    new = _new_rows(spark.range(3), old, "k")
    assert [r.id for r in new.collect()] == [2]
    assert "coalesce(" not in new._jdf.queryExecution().executedPlan().toString()
