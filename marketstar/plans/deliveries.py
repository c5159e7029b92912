"""Delivery times by the carrier's own record: where the shop's entries disagree with
it, and what delivery time the shop could have promised on each route."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions import parse_timestamp_lenient
from marketstar.sources.extracts import Extracts, conform_to_schema, extract_path
from marketstar.sources.schemas import CARRIER_DELIVERIES

ROUTE = ["seller_state", "customer_state"]


def carrier_record(ex: Extracts) -> DataFrame:
    """``order_id`` and ``carrier_delivered`` from the carrier's table beside the extracts."""
    rows = conform_to_schema(ex.spark.read.parquet(extract_path(ex.source, "carrier_deliveries")), CARRIER_DELIVERIES)
    return rows.distinct().select("order_id", parse_timestamp_lenient("carrier_delivered_date").alias("carrier_delivered"))


def delivery_reconciliation(ex: Extracts) -> DataFrame:
    """Both records of each order's delivery, how many days they are apart, and whether
    the order was late by either.  Orders that only one side knows are listed too."""
    shop = ex.orders.distinct().select("order_id", F.col("delivered_date").alias("shop_delivered"), F.to_date("estimated_time_delivery").alias("promised"))
    late = lambda delivered: F.to_date(delivered) > F.col("promised")
    return shop.join(carrier_record(ex), "order_id", "full").select(
        "order_id", "shop_delivered", "carrier_delivered",
        F.datediff(F.to_date("carrier_delivered"), F.to_date("shop_delivered")).alias("days_apart"),
        late("shop_delivered").alias("late_by_shop"), late("carrier_delivered").alias("late_by_carrier"),
    )


def delivery_promise(ex: Extracts, percent: int = 90) -> DataFrame:
    """For each route and month, the days within which ``percent`` of the deliveries known
    by then had arrived, and how many of the month's orders kept to that.

    Orders are first counted by route, month and number of days.  Promises are made from
    these counts, whose number depends on the calendar and not on that of the orders.
    """
    region = ex.users.groupBy("user_name").agg(F.min("customer_state").alias("customer_state"), F.max("customer_state").alias("_other"))
    region = region.where("customer_state = _other").drop("_other")
    orders = (
        ex.orders.distinct().select("order_id", "user_name", F.to_date("order_date").alias("placed"))
        .join(carrier_record(ex).select("order_id", F.to_date("carrier_delivered").alias("delivered")), "order_id")
        .where("delivered >= placed").join(region, "user_name")
    )
    states = ex.sellers.where("seller_state IS NOT NULL").select("seller_id", "seller_state").distinct()
    sent_from = ex.raw("order_lines").select("order_id", "seller_id").distinct().join(states, "seller_id").select("order_id", "seller_state").distinct()
    counts = orders.join(sent_from, "order_id").groupBy(
        *ROUTE, F.trunc("placed", "month").alias("order_month"), F.trunc("delivered", "month").alias("delivered_month"), F.datediff("delivered", "placed").alias("days"),
    ).agg(F.count("*").alias("n"))

    placed = counts.groupBy(*ROUTE, "order_month", "days").agg(F.sum("n").alias("n"))
    delivered = counts.groupBy(*ROUTE, "delivered_month", "days").agg(F.sum("n").alias("n"))
    months = placed.select(*ROUTE, "order_month").distinct()
    known = months.join(delivered, ROUTE).where("delivered_month < order_month").groupBy(*ROUTE, "order_month", "days").agg(F.sum("n").alias("n"))
    month = Window.partitionBy(*ROUTE, "order_month")
    within = known.select("*", F.sum("n").over(month.orderBy("days")).alias("within"), F.sum("n").over(month).alias("known"))
    promises = within.groupBy(*ROUTE, "order_month").agg(
        F.max("known").alias("known"), F.min(F.when(100 * F.col("within") >= percent * F.col("known"), F.col("days"))).alias("promise_days"))
    return placed.join(promises, [*ROUTE, "order_month"], "left").groupBy(*ROUTE, "order_month").agg(
        F.coalesce(F.max("known"), F.lit(0)).alias("known"), F.max("promise_days").alias("promise_days"), F.sum("n").alias("orders"),
        F.sum(F.when(F.col("promise_days").isNotNull(), F.when(F.col("days") <= F.col("promise_days"), F.col("n")).otherwise(0))).alias("kept"),
    )
