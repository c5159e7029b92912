"""The five-order extract: hand-computed answers for both pairings."""

from __future__ import annotations

import pytest

from marketstar.plans import audits, order_paired as OP, questions as Q
from marketstar.plans.fact import fact_orders
from marketstar.plans.warehouse import Warehouse, ensure_warehouse
from marketstar.sources.extracts import Extracts

from tests.micro import write_extracts


@pytest.fixture(scope="module")
def source(spark, scratch):
    folder = scratch / "micro"
    folder.mkdir()
    return write_extracts(spark, folder)


@pytest.fixture(scope="module")
def wh(spark, source) -> Warehouse:
    return ensure_warehouse(spark, source)


@pytest.fixture(scope="module")
def wh_order(spark, source, wh) -> Warehouse:
    ex = Extracts(spark, source)
    fact = fact_orders(ex.orders, ex.lines, ex.feedback, wh.dim_feedback, wh.dim_seller, wh.dim_product,
                       wh.dim_order_payment, pairing="order")
    return Warehouse(wh.dim_date, wh.dim_time, wh.dim_feedback, wh.dim_seller, wh.dim_product,
                     wh.dim_order_payment, fact)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fact_sizes(wh, wh_order):
    assert wh.fact_orders.count() == 10
    assert wh_order.fact_orders.count() == 16


def test_order_dimension_audit(spark, source):
    got = audits.order_dim_duplicate_audit(Extracts(spark, source)).first()
    assert tuple(got) == (9, 3, 6)


def test_item_pairing_answers(wh):
    assert rows(Q.peak_season(wh)) == [("Summer", 5)]
    assert rows(Q.peak_order_hour(wh)) == [(3, 10)]
    assert rows(Q.preferred_payment_type(wh)) == [("credit_card", 3)]
    assert rows(Q.usual_installments(wh)) == [(1, 3)]
    assert rows(Q.avg_approval_gap(wh)) == [("799 min 39 sec",)]
    assert rows(Q.orders_by_state(wh)) == [("EAST", 1), ("NORTH", 1), ("WEST", 3)]
    assert rows(Q.busiest_route(wh)) == [("Port", "Alpha", 4)]
    assert rows(Q.late_delivery_count(wh)) == [(2,)]
    assert rows(Q.late_feedback_scores(wh)) == [(1, 2)]
    assert rows(Q.delivery_delay_by_state(wh)) == sorted([("EAST", 4), ("NORTH", None), ("WEST", 16)])
    assert rows(Q.estimate_gap_by_state(wh)) == sorted([("EAST", 0), ("NORTH", None), ("WEST", 9)])
    assert rows(Q.season_distribution(wh)) == [("Spring", 2), ("Summer", 5), ("Winter", 2)]
    assert [tuple(r)[:2] for r in Q.hourly_orders(wh).collect()] == [(0, 1), (10, 3), (23, 1)]
    assert rows(Q.payment_type_share(wh)) == [("credit_card", 5, 71.4), ("voucher", 2, 28.6)]
    assert rows(Q.state_distribution(wh)) == [("EAST", 1), ("NORTH", 1), ("WEST", 3)]
    assert rows(Q.late_feedback_distinct(wh)) == [(1, 1)]


def test_order_pairing_answers(wh_order):
    w = wh_order
    assert rows(Q.peak_season(w)) == [("Winter", 8)]
    assert rows(Q.busiest_route(w)) == [("Port", "Alpha", 7)]
    assert rows(Q.late_delivery_count(w)) == [(8,)]
    assert rows(Q.late_feedback_scores(w)) == [(1, 8)]
    assert rows(Q.season_distribution(w)) == [("Spring", 2), ("Summer", 5), ("Winter", 8)]
    assert rows(Q.payment_type_share(w)) == [("credit_card", 11, 84.6), ("voucher", 2, 15.4)]
    assert rows(Q.delivery_delay_by_state(w)) == sorted([("EAST", 4), ("NORTH", None), ("WEST", 14)])
    assert rows(Q.estimate_gap_by_state(w)) == sorted([("EAST", 0), ("NORTH", None), ("WEST", 5)])
    # Questions on distinct values agree across pairings.
    assert rows(Q.peak_order_hour(w)) == [(3, 10)]
    assert rows(Q.orders_by_state(w)) == [("EAST", 1), ("NORTH", 1), ("WEST", 3)]


def test_order_paired_counts_match_the_built_fact(spark, source, wh, wh_order):
    ex = Extracts(spark, source)
    assert rows(OP.busiest_route_order_paired(wh, ex)) == rows(Q.busiest_route(wh_order))
    assert rows(OP.late_delivery_count_order_paired(wh, ex)) == rows(Q.late_delivery_count(wh_order))
    assert rows(OP.season_distribution_order_paired(wh, ex)) == rows(Q.season_distribution(wh_order))
    assert rows(OP.payment_type_share_order_paired(wh, ex)) == rows(Q.payment_type_share(wh_order))
    assert OP.order_paired_row_count(wh, ex) == 16


def test_item_rows_are_order_rows(wh, wh_order):
    cols = [c for c in wh.fact_orders.columns if c != "factid"]
    item = wh.fact_orders.select(*cols)
    order = wh_order.fact_orders.select(*cols)
    assert item.exceptAll(order).count() == 0


def test_fact_duplicate_audit(spark, source, wh):
    ex = Extracts(spark, source)
    item = audits.fact_duplicate_audit(ex, wh, "item").first()
    assert item.rows_before == item.duplicates + item.rows_after and item.rows_after == 10
    order = audits.fact_duplicate_audit(ex, wh, "order").first()
    assert order.rows_before == order.duplicates + order.rows_after and order.rows_after == 16


def test_key_audits_are_clean(wh):
    assert all(r.violations == 0 for r in audits.primary_key_check(wh).collect())
    fk = {r.fk_column: (r.missing, r.orphans) for r in audits.foreign_key_check(wh).collect()}
    # o4 has no lines, so its product, seller and line milestones are 0 (missing).
    assert fk["product_fk"] == (1, 0) and fk["seller_fk"] == (1, 0)
    # o3 and o4 have no feedback.
    assert fk["feedback_fk"] == (2, 0)
    # Time key 0 is midnight, which the clock dimension holds.
    assert fk["order_time"] == (0, 0)


def test_built_tables_equal_written_tables(spark, source, wh):
    from marketstar.plans.warehouse import build_warehouse

    built = build_warehouse(spark, Extracts(spark, source))
    for t in ("dim_feedback", "dim_seller", "dim_product", "dim_order_payment", "fact_orders"):
        assert sorted(tuple(r) for r in built.table(t).collect()) == sorted(tuple(r) for r in wh.table(t).collect())
