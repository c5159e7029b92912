"""Payments by item, expected sales, and promised delivery times."""

from __future__ import annotations

import copy
import uuid

import pytest

from marketstar.plans.deliveries import delivery_promise, delivery_reconciliation
from marketstar.plans.sales import payment_allocation, sales_forecast
from marketstar.sources.extracts import Extracts

from tests.micro import ROWS, write_extracts


@pytest.fixture
def extracts(spark, scratch):
    def write(carrier=(), **changed):
        folder = scratch / f"extract-{uuid.uuid4().hex[:8]}"
        folder.mkdir()
        write_extracts(spark, folder, copy.deepcopy(ROWS) | changed)
        spark.createDataFrame(list(carrier), "order_id string, carrier_delivered_date string").write.parquet(str(folder / "carrier_deliveries.parquet"))
        return Extracts(spark, str(folder))

    return write


def test_payments_are_spread_by_cost(extracts):
    lines = [("a", 1, "p", "s", None, 30.0, None), ("a", 2, "q", "s", None, 5.0, 5.0), ("a", 2, "q", "s", None, 5.0, 5.0), ("b", 1, "p", "s", None, 0.0, None), ("b", 2, "q", "t", None, None, None), ("c", 1, "p", "s", None, 1.0, 1.0)]
    paid = [("a", 1, "card", 1, 8.0), ("a", 2, "voucher", 1, 4.0), ("a", 2, "voucher", 1, 4.0), ("b", 1, None, 1, 3.0), ("c", 1, "card", 1, None), ("d", 1, "card", 1, 9.0)]
    found = payment_allocation(extracts(order_lines=lines, order_payments=paid)).collect()
    assert sorted((r.order_id, r.payment_sequential, r.order_item_id or 0, r.amount) for r in found) == [
        ("a", 1, 1, 6.0), ("a", 1, 2, 2.0), ("a", 2, 1, 3.0), ("a", 2, 2, 1.0), ("b", 1, 1, 1.5), ("b", 1, 2, 1.5), ("d", 1, 0, 9.0)]


def sales(*months):
    """Orders of one line each: (month, product, number)."""
    orders, lines = [], []
    for month, product, n in months:
        for k in range(n):
            name = f"{month}-{product}-{k}"
            orders.append((name, "u1", "delivered", f"{month}-03 10:00:00", None, None, None, None))
            lines.append((name, 1, product, "s1", None, 1.0, 1.0))
    return {"shop_orders": orders, "order_lines": lines}


def test_forecast_is_season_times_growth_times_share(extracts):
    past = [("2018-01", "p1", 4), ("2019-01", "p1", 6), ("2019-03", "p1", 1), ("2019-03", "p2", 1)]
    found = {(r.product_category, str(r.order_month)): (r.lines, r.forecast) for r in sales_forecast(extracts(**sales(*past, ("2020-03", "p1", 5))), "2020-01-01").collect()}
    # Eight lines last year against four before: sales double.  Seven eighths are toys.
    assert len(found) == 24
    assert found["toys", "2020-01-01"] == (0, pytest.approx(6 * 2 * 7 / 8))
    assert found["toys", "2020-03-01"] == (5, pytest.approx(2 * 2 * 7 / 8))
    assert found[None, "2020-03-01"] == (0, pytest.approx(2 * 2 / 8))
    assert found["toys", "2020-12-01"] == (0, 0.0)
    young = {str(r.order_month): r.forecast for r in sales_forecast(extracts(**sales(("2019-05", "p1", 3))), "2020-01-01").collect()}
    assert young["2020-05-01"] == pytest.approx(3.0) and sum(young.values()) == pytest.approx(3.0)
    assert sales_forecast(extracts(**sales(("2020-05", "p1", 3))), "2020-01-01").count() == 0


def test_promise_knows_only_earlier_deliveries(extracts):
    day = lambda name, placed: (name, "u2", "delivered", f"{placed} 23:00:00", None, None, None, None)
    orders = [day(f"j{k}", "2018-01-01") for k in range(10)] + [day("f1", "2018-02-01"), day("f2", "2018-02-01"), day("odd", "2018-02-05")]
    lines = [(o[0], i, "p1", "s1", None, 1.0, 1.0) for o in orders for i in (1, 2)]
    carrier = [(f"j{k}", f"2018-01-{2 + k:02d} 01:00:00") for k in range(9)] + [("j9", "2018-02-20 01:00:00"), ("f1", "2018-02-10 00:00:00"), ("f2", "2018-02-11 00:00:00"), ("odd", "2018-02-04 00:00:00")]
    found = delivery_promise(extracts(carrier, shop_orders=orders, order_lines=lines)).collect()
    # Nine deliveries are known in February; nine tenths of them, rounded up, took nine days at most.
    assert sorted(tuple(map(str, r)) for r in found) == [
        ("WEST", "EAST", "2018-01-01", "0", "None", "10", "None"), ("WEST", "EAST", "2018-02-01", "9", "9", "2", "1")]


def test_records_of_shop_and_carrier_side_by_side(extracts):
    found = delivery_reconciliation(extracts([("o1", "2018-01-17 23:59:59"), ("o2", "soon"), ("o3", "2018-07-21 00:00:00"), ("x", "2018-01-01 00:00:00")])).collect()
    assert {r.order_id: tuple(r)[3:] for r in found} == {
        "o1": (-3, True, False), "o2": (None, False, None), "o3": (None, None, True), "o4": (None, None, None), "o5": (None, False, None), "x": (None, None, None)}
