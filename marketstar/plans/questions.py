"""Business questions over the written warehouse.

``f`` is ``fact_orders`` and ``o`` is ``dim_order_payment``; ``f ⋈ o`` is the
inner join on ``orderuser_fk = order_id_sk``, so fact rows whose order key
is 0 drop out.  Text compares exactly and NULL group keys form a group of
their own unless a report says otherwise.  Column names are the reports'
historical names, and their units are as follows: ``total_users`` in
:func:`peak_season` counts fact rows, late counts are fact rows, and "delay"
includes early arrivals.

``dim_date`` is the only table broadcast: it holds one row per calendar day,
so its size is bounded by the calendar range, not by the data.  Every other
join is left to adaptive execution, which broadcasts a side only after
measuring it and splits skewed partitions.  Distinct counts are planned by
Spark as a two-level aggregate keyed by (group, order_id), so one hot group
never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions import clock_label, day_difference, duration_label, integer_average, key_to_date
from marketstar.operators.ranking import top_k
from marketstar.plans.warehouse import Warehouse


def late() -> F.Column:
    """Late fact row: delivery day key after the estimated day key.  An
    undelivered row (0) is never late; a delivered row without estimate (0) is."""
    return F.col("delivery_date") > F.col("estimated_date_delivery")


def orders_joined(w: Warehouse) -> DataFrame:
    """``f ⋈ o``: fact rows with their order-dimension row."""
    return w.fact_orders.join(w.dim_order_payment, F.col("orderuser_fk") == F.col("order_id_sk"), "inner")


def with_calendar(df: DataFrame, w: Warehouse, key: str = "order_date") -> DataFrame:
    """Inner join to the (bounded, broadcast) calendar on a date key column."""
    return df.join(F.broadcast(w.dim_date), F.col(key) == F.col("datekey"), "inner")


def _order_hour() -> F.Column:
    return (F.col("order_time") / 10000).cast("int")


def peak_season(w: Warehouse) -> DataFrame:
    """Season with the most fact rows by order date; ties to the first season
    name.  Rows with order date 0 or outside the calendar drop out."""
    counts = with_calendar(w.fact_orders, w).groupBy("season").agg(F.count("orderuser_fk").alias("total_users"))
    return top_k(counts, "total_users", ["season"])


def peak_order_hour(w: Warehouse) -> DataFrame:
    """Hour of day with the most distinct orders; ties to the smaller hour.
    A missing order time (0) counts as hour 0, where orders without lines fall."""
    counts = orders_joined(w).groupBy(_order_hour().alias("order_hour")).agg(
        F.count_distinct("order_id").alias("total_users")
    )
    return top_k(counts, "total_users", ["order_hour"]).select("total_users", "order_hour")


def preferred_payment_type(w: Warehouse) -> DataFrame:
    """Payment type on the most distinct orders (an order counts under each of
    its types); ties to the smallest type, NULL first."""
    counts = orders_joined(w).groupBy("payment_type").agg(F.count_distinct("order_id").alias("total_orders"))
    return top_k(counts, "total_orders", ["payment_type"])


def usual_installments(w: Warehouse) -> DataFrame:
    """Installment count on the most distinct orders; ties to the smaller count."""
    counts = orders_joined(w).groupBy("payment_installments").agg(
        F.count_distinct("order_id").alias("total_orders")
    )
    return top_k(counts, "total_orders", ["payment_installments"])


def avg_approval_gap(w: Warehouse) -> DataFrame:
    """Mean of ``|order_time - order_approved_time|`` over distinct (order, diff)
    pairs, as ``'<m div 60> min <m mod 60> sec'``.

    The difference is taken between ``HHmmss`` keys, as this report has always
    been computed, so it is not a duration: 10:59:50 to 11:00:10 gives 4060.  Use
    :func:`marketstar.plans.analytics.approval_duration` for true durations.
    """
    pairs = orders_joined(w).select(
        "order_id", F.abs(F.col("order_time") - F.col("order_approved_time")).cast("long").alias("diff")
    ).distinct()
    return pairs.agg(integer_average("diff").alias("m")).select(duration_label("m").alias("avg_time"))


def orders_by_state(w: Warehouse) -> DataFrame:
    """Distinct orders per customer state, NULL state its own group."""
    return orders_joined(w).groupBy("customer_state").agg(F.count_distinct("order_id").alias("no_orders"))


def busiest_route(w: Warehouse) -> DataFrame:
    """(seller city, customer city) with the most fact rows; ties to the
    smallest seller city, then customer city, NULL first."""
    joined = orders_joined(w).join(w.dim_seller, F.col("seller_fk") == F.col("seller_id_sk"), "inner")
    counts = joined.groupBy("seller_city", "customer_city").agg(F.count(F.lit(1)).alias("route_count"))
    return top_k(counts, "route_count", ["seller_city", "customer_city"])


def late_delivery_count(w: Warehouse) -> DataFrame:
    """Number of late fact rows (rows, not orders); 0 on an empty fact."""
    return w.fact_orders.agg(F.count_if(late()).alias("late_delivered"))


def late_feedback_scores(w: Warehouse) -> DataFrame:
    """Late fact rows per feedback score; rows without feedback drop out and the
    NULL-score group counts 0 (non-null scores are counted)."""
    joined = w.fact_orders.filter(late() & (F.col("feedback_fk") != 0)).join(
        w.dim_feedback, F.col("feedback_fk") == F.col("feedback_sk"), "inner"
    )
    return joined.groupBy("feedback_score").agg(F.count("feedback_score").alias("no_scores"))


def delivery_delay_by_state(w: Warehouse) -> DataFrame:
    """Per state, integer mean of |estimated -> delivered| + |approved -> delivered|
    in days over fact rows where all three date keys decode."""
    delivered, estimated, approved = (key_to_date(c) for c in
                                      ("delivery_date", "estimated_date_delivery", "order_approved_date"))
    d = day_difference(estimated, delivered) + day_difference(delivered, approved)
    return orders_joined(w).groupBy("customer_state").agg(integer_average(d).cast("int").alias("avg_diff"))


def estimate_gap_by_state(w: Warehouse) -> DataFrame:
    """Per state, integer mean of |estimated -> delivered| in days over fact rows
    where both date keys decode; early and late count alike."""
    d = day_difference(key_to_date("estimated_date_delivery"), key_to_date("delivery_date"))
    return orders_joined(w).groupBy("customer_state").agg(integer_average(d).cast("int").alias("diff_days"))


def season_distribution(w: Warehouse) -> DataFrame:
    """Fact rows in every season that has any, by order date."""
    return (
        with_calendar(w.fact_orders, w)
        .groupBy("season").agg(F.count(F.lit(1)).alias("fact_rows"))
        .orderBy("season")
    )


def hourly_orders(w: Warehouse) -> DataFrame:
    """Distinct orders per hour of purchase with an ``HH:00`` label; hours
    without orders are absent."""
    return (
        orders_joined(w)
        .groupBy(_order_hour().alias("order_hour"))
        .agg(F.count_distinct("order_id").alias("unique_orders"))
        .withColumn("hour_label", clock_label("order_hour"))
        .orderBy("order_hour")
    )


def share_of_total(counts: DataFrame, measure: str, pct: str = "pct", digits: int = 1) -> DataFrame:
    """Each group's percentage of the grand total, rounded half away from zero.

    ``counts`` is an already aggregated table with one row per group, so the
    window over all of it holds as many rows as there are groups.
    """
    total = F.sum(measure).over(Window.partitionBy())
    share = F.when(total > 0, F.round(F.col(measure) * 100.0 / total, digits))
    return counts.withColumn(pct, share.cast("double"))


def payment_type_share(w: Warehouse, exclude: tuple[str, ...] = ("not_defined",)) -> DataFrame:
    """Fact rows per payment type and each type's percentage, without the
    excluded labels (a no-op when they are absent) and without NULL types."""
    counts = (
        orders_joined(w)
        .filter(F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(*exclude))
        .groupBy("payment_type").agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    return share_of_total(counts, "fact_rows").orderBy("payment_type")


def state_distribution(w: Warehouse) -> DataFrame:
    """Distinct orders per known customer state, ascending state."""
    return (
        orders_joined(w).filter(F.col("customer_state").isNotNull())
        .groupBy("customer_state").agg(F.count_distinct("order_id").alias("number_of_orders"))
        .orderBy("customer_state")
    )


def late_feedback_distinct(w: Warehouse) -> DataFrame:
    """Distinct feedback ids per (non-null) score among late fact rows."""
    joined = w.fact_orders.filter(late() & (F.col("feedback_fk") != 0)).join(
        w.dim_feedback, F.col("feedback_fk") == F.col("feedback_sk"), "inner"
    )
    return (
        joined.filter(F.col("feedback_score").isNotNull())
        .groupBy("feedback_score").agg(F.count_distinct("feedback_id").alias("feedbacks"))
        .orderBy("feedback_score")
    )


# -- further reports on the warehouse ------------------------------------------

def monthly_orders(w: Warehouse) -> DataFrame:
    """Distinct orders and joined fact rows per calendar month of purchase."""
    return with_calendar(orders_joined(w), w).groupBy("year", "month").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("fact_rows")
    )


def orders_by_weekday(w: Warehouse) -> DataFrame:
    """Distinct orders per day of the week of purchase (Sunday = 1)."""
    return with_calendar(orders_joined(w), w).groupBy("dayofweek", "dayname").agg(
        F.count_distinct("order_id").alias("orders")
    )


def _delivered_and_late(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.when(F.col("delivery_date") != 0, F.col("order_id")).alias("__delivered"),
        F.when(late() & (F.col("delivery_date") != 0), F.col("order_id")).alias("__late"),
    )


def _late_share(group: list[str], df: DataFrame) -> DataFrame:
    # count(DISTINCT x) skips NULLs, so each conditional column counts the
    # orders with at least one delivered (late) row in the group.
    counts = _delivered_and_late(df).groupBy(*group).agg(
        F.count_distinct("__delivered").alias("delivered_orders"),
        F.count_distinct("__late").alias("late_orders"),
    )
    share = F.when(F.col("delivered_orders") > 0, F.col("late_orders") / F.col("delivered_orders"))
    return counts.withColumn("late_share", share.cast("double"))


def late_rate_by_state(w: Warehouse) -> DataFrame:
    """Per customer state: delivered orders, late orders and the late share."""
    return _late_share(["customer_state"], orders_joined(w))


def late_orders_by_seller(w: Warehouse) -> DataFrame:
    """Per seller id: delivered orders, late orders and the late share."""
    joined = orders_joined(w).join(w.dim_seller, F.col("seller_fk") == F.col("seller_id_sk"), "inner")
    return _late_share(["seller_id"], joined)


def state_route_matrix(w: Warehouse) -> DataFrame:
    """Distinct orders per (seller state, customer state) pair."""
    joined = orders_joined(w).join(w.dim_seller, F.col("seller_fk") == F.col("seller_id_sk"), "inner")
    return joined.groupBy("seller_state", "customer_state").agg(F.count_distinct("order_id").alias("orders"))


def installments_distribution(w: Warehouse) -> DataFrame:
    """Distinct orders per (non-null) installment count, ascending."""
    return (
        orders_joined(w).filter(F.col("payment_installments").isNotNull())
        .groupBy("payment_installments").agg(F.count_distinct("order_id").alias("orders"))
        .orderBy("payment_installments")
    )


def approx_orders_by_state(w: Warehouse, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct orders per customer state (HyperLogLog++ with
    relative standard deviation ``rsd``), for very large order volumes: the
    sketch is merged map-side, so no order id is shuffled."""
    return orders_joined(w).groupBy("customer_state").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders")
    )
