"""A five-order shop extract with hand-computed answers.

All ids and values are made up for the tests.  o1 is late and has two
products from two sellers; o2 has a split payment and arrives on the
estimated day; o3 is undelivered, has no feedback and is approved after
midnight; o4 has no items; o5 has no payment and shares a feedback id with
o2.  User u1 is listed twice.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

from marketstar.sources.schemas import EXTRACTS

ROWS = {
    "shop_orders": [
        ("o1", "u1", "delivered", "2018-01-10 10:59:50", "2018-01-10 11:00:10", "2018-01-11 09:00:00", "2018-01-20 12:00:00", "2018-01-17 00:00:00"),
        ("o2", "u2", "delivered", "2018-07-01 10:00:00", "2018-07-01 10:00:30", "2018-07-02 09:00:00", "2018-07-05 18:00:00", "2018-07-05 00:00:00"),
        ("o3", "u1", "shipped", "2018-07-02 23:59:00", "2018-07-03 00:01:00", "2018-07-04 09:00:00", None, "2018-07-20 00:00:00"),
        ("o4", "u3", "canceled", "2018-10-01 08:00:00", None, None, None, "2018-10-15 00:00:00"),
        ("o5", "u1", "delivered", "2018-04-01 10:30:00", "2018-04-01 10:30:05", "2018-04-02 09:00:00", "2018-04-04 09:00:00", "2018-04-20 00:00:00"),
    ],
    "order_lines": [
        ("o1", 1, "p1", "s1", "2018-01-13 00:00:00", 100.9, 10.0),
        ("o1", 2, "p2", "s2", "2018-01-13 00:00:00", 50.0, 5.0),
        ("o2", 1, "p1", "s1", "2018-07-03 00:00:00", 100.0, 10.0),
        ("o3", 1, "p2", "s1", "2018-07-05 00:00:00", 50.0, 5.0),
        ("o5", 1, "p1", "s1", "2018-04-03 00:00:00", 100.0, 10.0),
    ],
    "shop_users": [
        ("u1", 100, "Alpha", "WEST"),
        ("u1", 100, "Alpha", "WEST"),
        ("u2", 200, "Beta", "EAST"),
        ("u3", 300, "Gamma", "NORTH"),
    ],
    "order_payments": [
        ("o1", 1, "credit_card", 3, 165.9),
        ("o2", 1, "credit_card", 1, 80.0),
        ("o2", 2, "voucher", 1, 30.0),
        ("o3", 1, "credit_card", 1, 55.0),
        ("o4", 1, "not_defined", 1, 0.0),
    ],
    "order_feedback": [
        ("f1", "o1", 1, "2018-01-21 00:00:00", "2018-01-22 08:00:00"),
        ("f2", "o2", 5, "2018-07-06 00:00:00", "2018-07-07 08:00:00"),
        ("f2", "o5", 5, "2018-07-06 00:00:00", "2018-07-07 08:00:00"),
    ],
    "shop_sellers": [("s1", 900, "Port", "WEST"), ("s2", 901, "Hill", "EAST")],
    "shop_products": [
        ("p1", "toys", 10, 200, 1, 500, 20, 10, 15),
        ("p2", None, None, None, None, None, None, None, None),
    ],
}


def write_extracts(spark: SparkSession, folder: Path, rows: dict[str, list[tuple]] | None = None) -> str:
    """Write the seven extracts as ``<folder>/<table>.parquet``; returns the folder."""
    for name, schema in EXTRACTS.items():
        data = (rows or ROWS)[name]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("errorifexists").parquet(str(folder / f"{name}.parquet"))
    return str(folder)
