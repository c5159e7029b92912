"""Changes between two extracts, and buyers erased from a warehouse."""

from __future__ import annotations

import uuid

from marketstar.plans.changes import table_changes
from marketstar.plans.erasure import erase_buyers
from marketstar.plans.questions import orders_by_state
from marketstar.plans.warehouse import Warehouse, load_warehouse
from marketstar.sources.store import WarehouseStore

from tests.micro import write_extracts


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_changes_by_record_and_column(spark):
    columns = "k string, i int, name string, size int"
    old = spark.createDataFrame([("a", 1, "x", 1), ("a", 1, "x", 1), ("a", 2, None, None), ("b", 1, "X", 5), ("gone", 1, "x", 1)], columns)
    new = spark.createDataFrame([("a", 1, "x", 1), ("a", 2, None, 3), ("b", 1, "x", None), ("new", 1, None, None)], columns)
    changed = [
        ("a", "2", "changed", "size", None, None, None, 3.0),
        ("b", "1", "changed", "name", "X", "x", None, None),
        ("b", "1", "changed", "size", None, None, 5.0, None),
    ]
    ends = lambda first, second: [("gone", "1", first, *[None] * 5), ("new", "1", second, *[None] * 5)]
    assert rows(table_changes(old, new, ["k", "i"])) == sorted(changed + ends("removed", "added"), key=repr)
    swapped = [(*r[:4], r[5], r[4], r[7], r[6]) for r in changed]
    assert rows(table_changes(new, old, ["k", "i"])) == sorted(swapped + ends("added", "removed"), key=repr)
    assert table_changes(old, old, ["k", "i"]).count() == 0
    assert table_changes(old.limit(0), new.limit(0), ["k", "i"]).count() == 0


def test_erased_buyers_leave_keys_and_reports(spark, scratch):
    folder = scratch / f"extract-{uuid.uuid4().hex[:8]}"
    folder.mkdir()
    stores = [WarehouseStore(spark, str(scratch / f"store-{uuid.uuid4().hex[:8]}")) for _ in range(3)]
    load_warehouse(spark, write_extracts(spark, folder), stores[0].root)
    names = spark.createDataFrame([("u1",), ("u1",), ("U2",), ("nobody",), (None,)], "name string")
    for before, after in zip(stores, stores[1:], strict=False):
        erase_buyers(before, names, after)
    first, erased, again = (rows(s.read("dim_order_payment")) for s in stores)
    assert erased == again
    assert [(*r[:3], *r[6:]) for r in first] == [(*r[:3], *r[6:]) for r in erased]
    assert {r[3:6] for r in erased} == {(None, None, None), ("u2", 200, "Beta"), ("u3", 300, "Gamma")}
    assert rows(stores[0].read("fact_orders")) == rows(stores[1].read("fact_orders"))
    assert rows(orders_by_state(Warehouse.from_store(stores[0]))) == rows(orders_by_state(Warehouse.from_store(stores[1])))
