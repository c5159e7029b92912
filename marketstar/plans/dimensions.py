"""The six warehouse dimensions.

``dim_date`` and ``dim_time`` are generated from ``spark.range`` and are
bounded (one row per calendar day, one per second of the day).  The other four
are built from the extracts and keep every source row, numbered by
:func:`marketstar.operators.keys.surrogate_keys`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions import day_period, full_id, season, short_id, truncate_to_int
from marketstar.operators.keys import surrogate_keys
from marketstar.sources.schemas import EXTRACTS

# Calendar range of the date dimension.
CALENDAR_START = "2016-01-01"
CALENDAR_END = "2020-12-31"


def dim_date(
    spark: SparkSession,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
    seasons: dict[int, str] | None = None,
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    ``dayofweek`` runs Sunday = 1 to Saturday = 7; names are full English
    names; ``season`` follows the month -> season mapping (default: December
    to February is Winter, then Spring, Summer and Fall).
    """
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = (last - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    return (
        spark.range(max(days, 0))
        .select(d.alias("datefull"))
        .select(
            (F.year("datefull") * 10000 + F.month("datefull") * 100 + F.dayofmonth("datefull"))
            .cast("int").alias("datekey"),
            "datefull",
            F.year("datefull").alias("year"),
            F.quarter("datefull").alias("quarter"),
            F.month("datefull").alias("month"),
            F.dayofmonth("datefull").alias("day"),
            F.dayofweek("datefull").alias("dayofweek"),
            F.date_format("datefull", "EEEE").alias("dayname"),
            F.date_format("datefull", "MMMM").alias("monthname"),
            season(F.month("datefull"), seasons).alias("season"),
        )
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """86,400 rows, one per second of the day, keyed ``HHmmss``."""
    s = F.col("id")
    return (
        spark.range(86400)
        .select(
            (s / 3600).cast("int").alias("hour"),
            ((s % 3600) / 60).cast("int").alias("minute"),
            (s % 60).cast("int").alias("second"),
        )
        .select(
            (F.col("hour") * 10000 + F.col("minute") * 100 + F.col("second")).cast("int").alias("timekey"),
            F.format_string("%02d:%02d:%02d", "hour", "minute", "second").alias("timevalue"),
            "hour",
            "minute",
            "second",
            day_period("hour").alias("period"),
        )
    )


def dim_feedback(feedback: DataFrame, start: int = 1) -> DataFrame:
    """Every feedback row's id and score, not de-duplicated, keyed ``feedback_sk``."""
    return surrogate_keys(feedback.select("feedback_id", "feedback_score"), "feedback_sk", start)


def dim_seller(sellers: DataFrame, start: int = 1) -> DataFrame:
    """Seller rows unchanged, keyed ``seller_id_sk``."""
    cols = [f.name for f in EXTRACTS["shop_sellers"]]
    return surrogate_keys(sellers.select(*cols), "seller_id_sk", start)


def dim_product(products: DataFrame, start: int = 1) -> DataFrame:
    """Product rows unchanged, keyed ``product_id_sk``."""
    cols = [f.name for f in EXTRACTS["shop_products"]]
    return surrogate_keys(products.select(*cols), "product_id_sk", start)


def distinct_rows(df: DataFrame, copies: str | None = None) -> DataFrame:
    """Distinct rows; ``copies`` names a column for how often each occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies)) if copies else df.distinct()


def order_payment_rows(
    orders: DataFrame, users: DataFrame, payments: DataFrame, copies: str | None = None
) -> DataFrame:
    """Distinct (order, buyer address, payment) rows before keys and truncation.

    Each side is de-duplicated before the joins.  Distinct orders joined to the
    distinct address rows of their user and the distinct payment rows of the
    order are already distinct (every output row names exactly one row of each
    side, or the single NULL extension of a side without matches), so no
    de-duplication is needed after the joins.

    Orders and payments are spread by order before their repeats are removed, so
    that one shuffle of each serves the de-duplication and the join.

    ``copies`` names a column for the number of joined rows, repeats included,
    that each row stands for.
    """
    side = lambda name: copies and f"__{name}"
    order = short_id("order_id").alias("order_id")
    o = distinct_rows(orders.select(order, F.col("order_status").alias("order_state"),
                                    F.col("user_name").alias("customer_id")).repartition("order_id"), side("orders"))
    u = distinct_rows(users.select(F.col("user_name").alias("customer_id"), "customer_zip_code",
                                   "customer_city", "customer_state"), side("users"))
    p = distinct_rows(payments.select(order, "payment_sequential", "payment_type",
                                      "payment_installments", "payment_value").repartition("order_id"), side("payments"))
    counted = [(F.col("__orders") * F.coalesce("__users", F.lit(1)) * F.coalesce("__payments", F.lit(1))).alias(copies)] if copies else []
    return o.join(p, "order_id", "left").join(u, "customer_id", "left").select(
        full_id("order_id").alias("order_id"), "order_state", "customer_id", "customer_zip_code", "customer_city",
        "customer_state", "payment_sequential", "payment_type", "payment_installments",
        "payment_value", *counted,
    )


def dim_order_payment(
    orders: DataFrame, users: DataFrame, payments: DataFrame, start: int = 1, copies: str | None = None
) -> DataFrame:
    """Each order with its buyer's address rows and its payment rows.

    ``payment_value`` is truncated to an integer after de-duplication, so two
    rows may then differ only in ``order_id_sk``.  ``copies`` is as in
    :func:`order_payment_rows`.
    """
    rows = order_payment_rows(orders, users, payments, copies)
    rows = rows.withColumn("payment_value", truncate_to_int("payment_value"))
    return surrogate_keys(rows, "order_id_sk", start, [c for c in rows.columns if c != copies])
