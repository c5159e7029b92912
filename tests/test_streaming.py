"""Running reports: files arrive over time, the job stops and restarts, and
repeats or old orders arrive late; the result equals the batch answer."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from marketstar.sources.schemas import EXTRACTS
from marketstar.streaming import reports as R

# Made-up orders: o2 repeats in a later file, o9 is an old order arriving last.
ORDERS = [
    [("o1", "u1", "delivered", "2018-01-10 10:59:50", None, None, "2018-01-20 12:00:00", "2018-01-17 00:00:00"),
     ("o2", "u2", "delivered", "2018-07-01 10:00:00", None, None, "2018-07-05 18:00:00", "2018-07-05 00:00:00")],
    [("o3", "u1", "shipped", "2018-07-02 23:59:00", None, None, None, "2018-07-20 00:00:00"),
     ("o2", "u2", "delivered", "2018-07-01 10:00:00", None, None, "2018-07-05 18:00:00", "2018-07-05 00:00:00"),
     ("o4", "u3", "delivered", "N/A", None, None, "2018-07-06 01:00:00", "2018-07-01 00:00:00")],
    [("o9", "u4", "delivered", "2017-03-01 10:15:00", None, None, "2018-07-05 08:00:00", "2017-03-20 00:00:00"),
     ("o1", "u1", "delivered", "2018-01-10 10:59:50", None, None, "2018-01-20 12:00:00", "2018-01-17 00:00:00")],
]
PAYMENTS = [
    [("o1", 1, "credit_card", 3, 165.9), ("o2", 1, "credit_card", 1, 80.0)],
    [("o2", 2, "voucher", 1, 30.0), ("o1", 1, "credit_card", 3, 165.9), ("o3", 1, None, 1, 5.5)],
]


def write(spark, folder, name, batches, upto):
    for i, rows in enumerate(batches[:upto]):
        path = folder / f"{name}-{i}.parquet"
        if not path.exists():
            spark.createDataFrame(rows, EXTRACTS[name]).coalesce(1).write.parquet(str(path))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_running_reports_survive_restarts(spark, scratch):
    src = scratch / f"stream-src-{uuid.uuid4().hex[:6]}"
    src.mkdir()
    out = str(scratch / f"stream-out-{uuid.uuid4().hex[:6]}")
    queries = {
        "hourly": lambda: R.hourly_orders_running(R.staged_order_stream(spark, str(src))),
        "late": lambda: R.late_deliveries_running(R.staged_order_stream(spark, str(src))),
        "pay": lambda: R.payment_totals_running(R.extract_stream(spark, str(src), "order_payments")),
    }
    for upto in (1, 2, 3):
        write(spark, src, "shop_orders", ORDERS, upto)
        write(spark, src, "order_payments", PAYMENTS, upto)
        for name, build in queries.items():
            R.publish_running_result(build(), f"{out}/{name}", name, f"{out}/{name}-checkpoint")

    assert rows(R.read_running_result(spark, f"{out}/hourly", "hourly")) == [(10, 3), (23, 1)]
    late = rows(R.read_running_result(spark, f"{out}/late", "late"))
    assert late == [(dt.date(2018, 1, 20), 1, 1), (dt.date(2018, 7, 5), 2, 1), (dt.date(2018, 7, 6), 1, 1)]
    pay = rows(R.read_running_result(spark, f"{out}/pay", "pay").select(
        "payment_type", "payments", F.round("total_value", 2)))
    assert pay == sorted([(None, 1, 5.5), ("credit_card", 2, 245.9), ("voucher", 1, 30.0)], key=repr)

    # Running again with nothing new changes nothing.
    R.publish_running_result(queries["hourly"](), f"{out}/hourly", "hourly", f"{out}/hourly-checkpoint")
    assert rows(R.read_running_result(spark, f"{out}/hourly", "hourly")) == [(10, 3), (23, 1)]
