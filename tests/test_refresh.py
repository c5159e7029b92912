"""Refreshing a warehouse, setting rows aside, and reporting on a warehouse as it stands."""

from __future__ import annotations

import copy
import json
import uuid

import pytest

from marketstar.plans import warehouse as WH
from marketstar.plans.refresh import QUARANTINE, match_rows, quarantine_load, refresh_load
from marketstar.plans.report import business_report, profile_extracts
from marketstar.sources.extracts import Extracts, UpdatedExtracts
from marketstar.sources.schemas import LOAD_ORDER
from marketstar.sources.store import WarehouseStore

from tests.micro import ROWS, write_extracts


@pytest.fixture
def place(spark, scratch):
    """A new store, and folders with extracts."""

    def folder(rows=None):
        path = scratch / f"extract-{uuid.uuid4().hex[:8]}"
        path.mkdir()
        return write_extracts(spark, path, rows)

    return str(scratch / f"store-{uuid.uuid4().hex[:8]}"), folder


def contents(store: WarehouseStore, table: str) -> list:
    return sorted((tuple(r)[1:] for r in store.read(table).collect()), key=repr)


def test_copies_are_matched_one_by_one(spark):
    old = spark.createDataFrame([(3, "a", None), (1, "a", None), (2, "a", None), (7, "b", 1), (8, "c", 1)], "k long, x string, y int")
    new = spark.createDataFrame([("a", None), ("a", None), ("b", 1), ("b", 1), ("b", None)], "x string, y int")
    kept, added = match_rows(old, new, "k")
    assert sorted(tuple(r) for r in kept.collect()) == [(1, "a", None), (2, "a", None), (7, "b", 1)]
    assert sorted((tuple(r) for r in added.collect()), key=repr) == [("b", 1), ("b", None)]


def test_refresh_equals_a_load_and_keeps_keys(spark, place):
    store, folder = place
    later = copy.deepcopy(ROWS)
    # o1 is gone, o3 has arrived, u2 has moved, p2 has a category, and s3 is new.
    later["shop_orders"] = [r for r in later["shop_orders"] if r[0] != "o1"]
    later["shop_orders"][1] = (*later["shop_orders"][1][:2], "delivered", *later["shop_orders"][1][3:6], "2018-07-25 10:00:00", "2018-07-20 00:00:00")
    later["shop_users"][2] = ("u2", 201, "Delta", "EAST")
    later["shop_products"][1] = ("p2", "books", *[None] * 7)
    later["shop_sellers"] = [("s1", 900, "Port", "WEST"), ("s3", 903, "Lake", "EAST")]
    for table in ("order_lines", "order_payments"):
        later[table] = [r for r in later[table] if r[0] != "o1"]
    later["order_feedback"] = [r for r in later["order_feedback"] if r[1] != "o1"]
    first, second = Extracts(spark, folder()), Extracts(spark, folder(later))
    WH.load_warehouse(spark, first.source, store)
    ws = WarehouseStore(spark, store)
    before = {t: {tuple(r)[1:]: r[0] for r in ws.read(t).collect()} for t in ("dim_seller", "dim_product")}
    report = {r.table_name: tuple(r)[1:] for r in refresh_load(spark, first, second, store).collect()}
    assert report["dim_seller"] == (2, 2, 1, 3) and report["dim_product"] == (2, 1, 1, 2) and report["dim_date"] == (1827, 1827, 0, 1827)
    sellers = {r.seller_id: r.seller_id_sk for r in ws.read("dim_seller").collect()}
    assert sellers == {"s1": 1, "s2": 2, "s3": 3}
    products = {r.product_id: r.product_id_sk for r in ws.read("dim_product").collect()}
    assert products == {"p1": before["dim_product"][tuple(ROWS["shop_products"][0])], "p2": 3}
    # Keys aside, the dimensions are those of a load of both extracts; so is the fact's size.
    whole = WH.build_warehouse(spark, UpdatedExtracts(first, second))
    for t in ("dim_feedback", "dim_seller", "dim_product", "dim_order_payment"):
        assert contents(ws, t) == sorted((tuple(r)[1:] for r in whole.table(t).collect()), key=repr)
    assert ws.read("fact_orders").count() == whole.fact_orders.count() == report["fact_orders"][3]

    newest = ws.latest()
    again = refresh_load(spark, first, second, store).collect()
    assert all(r.rows_added == 0 and r.rows_before == r.rows_kept == r.rows_after for r in again)
    assert ws.latest() == newest


def test_rows_that_break_rules_are_set_aside(spark, place):
    store, folder = place
    rows = copy.deepcopy(ROWS)
    # Made-up faults, one for each rule, and one that breaks none.
    rows["order_feedback"] += [("f3", "o1", 2, "soon", None), ("f" * 51, "o1", 2, "soon", None)]
    rows["shop_sellers"].append(("s9", 1, "x" * 51, None))
    rows["order_lines"].append(("o2", 2, "p1", "s1", "2021-01-01 00:00:00", 1.0, 1.0))
    rows["order_lines"].append(("o2", 3, "p1", None, "later", 1.0, 1.0))
    found = {(r.table_name, r.outcome): r.rows for r in quarantine_load(spark, folder(rows), store).collect()}
    assert len(found) == 28
    assert {k: n for k, n in found.items() if n and k[1] != "accepted"} == {
        ("order_feedback", "bad_timestamp"): 2, ("shop_sellers", "long_text"): 1, ("order_lines", "outside_calendar"): 1}
    assert found["order_lines", "accepted"] == len(ROWS["order_lines"]) + 1
    ws = WarehouseStore(spark, store)
    assert ws.read("dim_feedback").count() == 3 and ws.read("dim_seller").count() == 2
    aside = {(r.table_name, r.rule): json.loads(r.record) for r in ws.read(QUARANTINE).where("table_name != 'order_feedback'").collect()}
    assert aside["order_lines", "outside_calendar"]["order_item_id"] == 2 and aside["shop_sellers", "long_text"]["seller_id"] == "s9"


def test_report_on_a_warehouse_as_it_stands(spark, place):
    store, folder = place
    WH.load_warehouse(spark, folder(), store)
    ws = WarehouseStore(spark, store)
    newest = ws.latest()
    answers = {(r.question, r.key_1, r.key_2): r.answer for r in business_report(WH.Warehouse.from_store(ws)).collect()}
    assert len({question for question, *_ in answers}) == 11
    assert answers["busiest_route", "Port", "Alpha"] and answers["late_delivery_count", None, None] == "2"
    assert answers["orders_by_state", "WEST", None] == "3"
    assert answers["preferred_payment_type", "credit_card", None] == "3"
    assert ws.latest() == newest and all(contents(ws, t) for t in LOAD_ORDER)


def test_profile_of_csv_files(spark, tmp_path):
    text = {
        "shop_sellers": 'seller_state,seller_city,seller_zip_code,seller_id\n"n/a","a, ""b""\nx",10,s1\n NA ,"",20,s2\n#N/A,é,,s2\n',
        "order_lines": "order_id,order_item_id,product_id,seller_id,pickup_limit_date,price,shipping_cost\no,1,,,31/12/2018 10:00:00,1.5,0\no,2,,,2018-12-31 10:00:00,1.5,\n",
        "order_feedback": "feedback_id,order_id,feedback_score,feedback_form_sent_date,feedback_answer_date\n",
        "shop_orders": "order_id,user_name,order_status,order_date,order_approved_date,pickup_date,delivered_date,estimated_time_delivery\n",
        "shop_users": "user_name,customer_zip_code,customer_city,customer_state\n",
        "order_payments": "order_id,payment_sequential,payment_type,payment_installments,payment_value\n",
        "shop_products": "product_id,product_category,product_name_lenght,product_description_lenght,product_photos_qty,product_weight_g,product_length_cm,product_height_cm,product_width_cm\n",
    }
    for name, rows in text.items():
        (tmp_path / f"{name}.csv").write_text(rows)
    ex = Extracts(spark, str(tmp_path), "csv", layout="dd/MM/yyyy HH:mm:ss", multi_line=True)
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile_extracts(ex).collect()}
    assert found["shop_sellers", "seller_state"] == (3, 2, 1, 4)  # " NA " is text
    assert found["shop_sellers", "seller_city"] == (3, 1, 2, 9)
    assert found["shop_sellers", "seller_zip_code"] == (3, 1, 2, None)
    assert found["order_lines", "pickup_limit_date"] == (2, 1, 1, None)
    assert found["order_lines", "product_id"] == (2, 2, 0, 0)
    assert found["shop_users", "customer_city"] == (0, 0, 0, 0) and found["order_feedback", "feedback_score"] == (0, 0, 0, None)
    (tmp_path / "shop_sellers.csv").write_text(text["shop_sellers"] + "a,b,1,c,d\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        profile_extracts(ex).collect()
