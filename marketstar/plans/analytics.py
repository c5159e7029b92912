"""Reports computed straight from the extracts, without fact inflation.

Each report de-duplicates exact repeat rows first where it says so, compares
text exactly, and keeps a NULL group key as a group of its own.  Aggregations
are combined map-side before the shuffle, so a seller or product that holds a
large share of all lines adds rows to partial aggregates, not to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions import parse_timestamp_lenient, parse_timestamp_strict
from marketstar.operators.sequence import with_previous
from marketstar.sources.extracts import Extracts


def _late(delivered: str = "delivered_date", estimated: str = "estimated_time_delivery") -> F.Column:
    """Delivered on a calendar day after the estimated day (both present)."""
    return F.to_date(delivered) > F.to_date(estimated)


def category_sales(ex: Extracts) -> DataFrame:
    """Per product category: distinct lines, orders and revenue (sum of price)."""
    lines = ex.raw("order_lines").distinct()
    products = ex.products.select("product_id", "product_category").distinct()
    return (
        lines.join(products, "product_id", "left")
        .groupBy("product_category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
        )
    )


def payment_value_by_type(ex: Extracts) -> DataFrame:
    """Per payment type as stored: payments, paying orders and amount paid."""
    return ex.payments.distinct().groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("total_value"),
    )


def feedback_score_distribution(ex: Extracts) -> DataFrame:
    """Per feedback score: forms, orders and distinct feedback ids."""
    return ex.raw("order_feedback").distinct().groupBy("feedback_score").agg(
        F.count(F.lit(1)).alias("forms"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("feedback_id").alias("feedback_ids"),
    )


def score_by_lateness(ex: Extracts) -> DataFrame:
    """Average feedback score of late versus on-time delivered orders."""
    orders = (
        ex.orders.distinct()
        .filter(F.col("delivered_date").isNotNull() & F.col("estimated_time_delivery").isNotNull())
        .select("order_id", _late().alias("late"))
        .distinct()
    )
    forms = ex.raw("order_feedback").distinct().filter(F.col("feedback_score").isNotNull())
    return orders.join(forms.select("order_id", "feedback_score"), "order_id").groupBy("late").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("forms"),
        F.avg("feedback_score").alias("avg_score"),
    )


def seller_revenue(ex: Extracts) -> DataFrame:
    """Per seller id: revenue (sum of non-null prices, 0.0 if none) and lines."""
    return ex.raw("order_lines").distinct().groupBy("seller_id").agg(
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_sellers_by_revenue(ex: Extracts, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the highest revenue, ranked 1..k; ties by seller id."""
    order = [F.col("revenue").desc(), F.col("seller_id").asc_nulls_first()]
    top = seller_revenue(ex).orderBy(*order).limit(k)
    # The window ranks the k rows kept by the distributed take-ordered above.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "seller_id", "revenue", "lines"
    )


def customer_summary(ex: Extracts) -> DataFrame:
    """Per buyer account: orders, first and last purchase, and amount paid."""
    orders = ex.orders.filter(F.col("user_name").isNotNull())
    per_user = orders.groupBy("user_name").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    paid_per_order = ex.payments.distinct().groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    paid = (
        orders.select("user_name", "order_id").distinct()
        .join(paid_per_order, "order_id", "left")
        .groupBy("user_name").agg(F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid"))
    )
    return per_user.join(paid, "user_name", "left").select(
        "user_name", "orders", "first_order", "last_order", F.coalesce("paid", F.lit(0.0)).alias("paid")
    )


def seller_scorecard(ex: Extracts) -> DataFrame:
    """Per seller: lines, revenue, orders, late orders and the average feedback
    score over the feedback forms of its orders."""
    lines = ex.raw("order_lines").distinct()
    per_line = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue")
    )
    late_orders = (
        ex.orders.distinct()
        .filter(F.col("delivered_date").isNotNull() & F.col("estimated_time_delivery").isNotNull())
        .groupBy("order_id").agg(F.max(_late()).alias("late"))
    )
    seller_orders = lines.select("seller_id", "order_id").distinct()
    per_order = (
        seller_orders.join(late_orders, "order_id", "left")
        .groupBy("seller_id").agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct(F.when(F.col("late"), F.col("order_id"))).alias("late_orders"),
        )
    )
    forms = ex.raw("order_feedback").distinct().filter(F.col("feedback_score").isNotNull())
    scores = (
        seller_orders.join(forms.select("order_id", "feedback_score"), "order_id")
        .groupBy("seller_id").agg(F.avg("feedback_score").alias("avg_score"))
    )
    out = _join_on_key(_join_on_key(per_line, per_order, "seller_id"), scores, "seller_id")
    return out.select("seller_id", "lines", "revenue", "orders", "late_orders", "avg_score")


def _join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` where a NULL key matches a NULL key (group keys)."""
    r = right.withColumnRenamed(key, "__key")
    return left.join(r, left[key].eqNullSafe(r["__key"]), "left").drop("__key")


def category_by_state(ex: Extracts) -> DataFrame:
    """Distinct orders per (product category, customer state)."""
    lines = ex.raw("order_lines").select("order_id", "product_id").distinct()
    products = ex.products.select("product_id", "product_category").distinct()
    buyers = ex.orders.select("order_id", "user_name").distinct()
    states = ex.users.select("user_name", "customer_state").distinct()
    return (
        lines.join(products, "product_id", "left")
        .join(buyers, "order_id", "left")
        .join(states, "user_name", "left")
        .groupBy("product_category", "customer_state")
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def order_status_counts(ex: Extracts) -> DataFrame:
    """Distinct orders per order status as stored."""
    return ex.raw("shop_orders").groupBy("order_status").agg(F.count_distinct("order_id").alias("orders"))


def pickup_limit_breaches(ex: Extracts) -> DataFrame:
    """Per seller: lines checked against the pickup limit and lines handed to
    the carrier after it."""
    lines = ex.raw("order_lines").distinct().withColumn(
        "pickup_limit_date", parse_timestamp_lenient("pickup_limit_date")
    )
    pickups = ex.orders.distinct().select("order_id", "pickup_date")
    checked = lines.join(pickups, "order_id").filter(
        F.col("pickup_limit_date").isNotNull() & F.col("pickup_date").isNotNull()
    )
    return (
        checked.groupBy("seller_id").agg(
            F.count(F.lit(1)).alias("checked_lines"),
            F.count_if(F.col("pickup_date") > F.col("pickup_limit_date")).alias("breached_lines"),
        )
        .withColumn("breach_share", (F.col("breached_lines") / F.col("checked_lines")).cast("double"))
    )


def repeat_buyers(ex: Extracts) -> DataFrame:
    """How many accounts placed exactly n distinct orders, for each n."""
    per_user = (
        ex.raw("shop_orders").filter(F.col("user_name").isNotNull())
        .groupBy("user_name").agg(F.count_distinct("order_id").alias("order_count"))
    )
    return per_user.groupBy("order_count").agg(F.count(F.lit(1)).alias("users"))


def feedback_response_days(ex: Extracts) -> DataFrame:
    """Per score: forms, answered forms and mean days from sending to answer."""
    forms = ex.raw("order_feedback").distinct()
    forms = forms.withColumns({
        c: parse_timestamp_strict(c, c) for c in ("feedback_form_sent_date", "feedback_answer_date")
    })
    answered = F.col("feedback_answer_date").isNotNull()
    wait = F.timestamp_diff("SECOND", "feedback_form_sent_date", "feedback_answer_date") / 86400.0
    return forms.groupBy("feedback_score").agg(
        F.count(F.lit(1)).alias("forms"),
        F.count_if(answered).alias("answered"),
        F.avg(F.when(answered, wait)).alias("avg_days"),
    )


def split_payment_orders(ex: Extracts) -> DataFrame:
    """How many orders were paid in exactly n payments, for each n."""
    per_order = ex.payments.distinct().groupBy("order_id").agg(
        F.count_distinct("payment_sequential").alias("payments")
    )
    return per_order.groupBy("payments").agg(F.count(F.lit(1)).alias("orders"))


def approval_duration(ex: Extracts) -> DataFrame:
    """True seconds from purchase to payment approval, per hour of purchase."""
    rows = (
        ex.orders.distinct()
        .filter(F.col("order_date").isNotNull() & F.col("order_approved_date").isNotNull())
        .select(
            "order_id",
            F.hour("order_date").alias("order_hour"),
            F.timestamp_diff("SECOND", "order_date", "order_approved_date").alias("seconds"),
        )
        .distinct()
    )
    return rows.groupBy("order_hour").agg(
        F.count_distinct("order_id").alias("orders"),
        F.avg("seconds").alias("avg_seconds"),
        F.max("seconds").cast("long").alias("max_seconds"),
    )


def payment_reconciliation(ex: Extracts, tolerance: float = 0.01) -> DataFrame:
    """Orders whose payments differ from item prices plus freight by more than
    ``tolerance``.  Amounts carry two decimals, so the test is made on exact
    decimal sums; a difference of exactly one cent is within tolerance."""
    cents = "decimal(20,2)"
    order_ids = ex.raw("shop_orders").select("order_id").distinct()
    lines = ex.raw("order_lines").distinct()
    items = lines.groupBy("order_id").agg(
        F.sum(F.coalesce("price", F.lit(0.0)) + F.coalesce("shipping_cost", F.lit(0.0))).alias("items_total"),
        F.sum(F.coalesce(F.col("price").try_cast(cents), F.lit(0))
              + F.coalesce(F.col("shipping_cost").try_cast(cents), F.lit(0))).alias("items_exact"),
    )
    paid = ex.payments.distinct().groupBy("order_id").agg(
        F.sum("payment_value").alias("paid_total"),
        F.sum(F.col("payment_value").try_cast(cents)).alias("paid_exact"),
    )
    totals = order_ids.join(items, "order_id", "left").join(paid, "order_id", "left")
    gap = F.abs(F.coalesce("items_exact", F.lit(0)) - F.coalesce("paid_exact", F.lit(0)))
    return totals.filter(gap > tolerance).select(
        "order_id",
        F.coalesce("items_total", F.lit(0.0)).alias("items_total"),
        F.coalesce("paid_total", F.lit(0.0)).alias("paid_total"),
        (F.coalesce("paid_total", F.lit(0.0)) - F.coalesce("items_total", F.lit(0.0))).alias("difference"),
    )


def user_address_conflicts(ex: Extracts) -> DataFrame:
    """Accounts with more than one distinct address row."""
    address = F.struct("customer_zip_code", "customer_city", "customer_state")
    return (
        ex.users.groupBy("user_name").agg(F.count_distinct(address).alias("addresses"))
        .filter(F.col("addresses") > 1)
    )


def approx_delivery_days_quantiles(ex: Extracts, accuracy: int = 10000) -> DataFrame:
    """Per customer state: delivered orders (exact) and approximate median and
    90th percentile of calendar days from purchase to delivery.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges summaries map-side; its rank error is at most n / ``accuracy``.
    """
    orders = ex.orders.distinct().filter(F.col("order_date").isNotNull() & F.col("delivered_date").isNotNull())
    days = F.datediff(F.to_date("delivered_date"), F.to_date("order_date"))
    # An order counts once for each distinct address row of its buyer.
    rows = orders.join(ex.users.distinct(), "user_name").select("customer_state", "order_id", days.alias("days"))
    # The exact distinct count and the quantile summaries are separate
    # aggregates: combined, Spark would expand every row once per distinct
    # aggregate and carry the summaries through both copies.
    counts = rows.groupBy("customer_state").agg(F.count_distinct("order_id").alias("delivered_orders"))
    quantiles = rows.groupBy("customer_state").agg(
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("q")
    ).withColumnRenamed("customer_state", "__state")
    return counts.join(quantiles, counts.customer_state.eqNullSafe(quantiles.__state)).select(
        "customer_state", "delivered_orders",
        F.col("q")[0].cast("int").alias("p50_days"), F.col("q")[1].cast("int").alias("p90_days"),
    )


def approx_top_products(ex: Extracts, share: float = 0.01) -> DataFrame:
    """Products that fill at least ``share`` of all (distinct) order lines, with
    their line counts.

    Counts are partial-aggregated per task before the shuffle, so the cost is
    one small row per product and task; the counts returned are exact, which
    is within any error bound.
    """
    lines = ex.raw("order_lines").distinct()
    n = lines.count()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.filter(F.col("est_lines") >= F.lit(n * share))


def freight_share_by_route(ex: Extracts) -> DataFrame:
    """Per (seller state, customer state): distinct lines, item value, freight
    and freight as a share of item value, from distinct raw lines.  Lines of
    unknown orders, accounts or sellers fall under a NULL state.  Sellers and
    accounts listed in several states contribute to each."""
    lines = ex.raw("order_lines").distinct()
    sellers = ex.sellers.select("seller_id", "seller_state").distinct()
    buyers = ex.orders.select("order_id", "user_name").distinct()
    states = ex.users.select("user_name", "customer_state").distinct()
    routes = (
        lines.join(sellers, "seller_id", "left")
        .join(buyers, "order_id", "left")
        .join(states, "user_name", "left")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("price"), F.lit(0.0)).alias("item_value"),
            F.coalesce(F.sum("shipping_cost"), F.lit(0.0)).alias("freight"),
        )
    )
    share = F.when(F.col("item_value") > 0, F.col("freight") / F.col("item_value"))
    return routes.withColumn("freight_share", share.cast("double"))


def repeat_purchase_interval(ex: Extracts) -> DataFrame:
    """Per buyer with two or more dated orders: orders, the number of gaps
    between consecutive purchases, and the median and mean gap in days
    (fractional days between purchase times).

    Consecutive purchases come from :func:`operators.sequence.with_previous`,
    which splits a buyer with a very large share of all orders over many
    tasks; the per-buyer median is a quantile summary merged map-side, exact
    for buyers with fewer than ``accuracy`` orders.
    """
    purchases = (
        ex.orders.filter(F.col("user_name").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("user_name", "order_id").agg(F.min("order_date").alias("order_date"))
    )
    paired = with_previous(purchases, ["user_name"], ["order_date", "order_id"], ["order_date"])
    gap = F.timestamp_diff("SECOND", "prev_order_date", "order_date") / 86400.0
    gaps = paired.select("user_name", F.when(F.col("prev_order_date").isNotNull(), gap).alias("gap_days"))
    return (
        gaps.groupBy("user_name")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("gap_days").alias("gaps"),
            F.percentile_approx("gap_days", 0.5, 10000).alias("median_gap_days"),
            F.avg("gap_days").alias("mean_gap_days"),
        )
        .filter(F.col("gaps") > 0)
    )


def seller_handover_days(ex: Extracts, accuracy: int = 10000) -> DataFrame:
    """Per seller: distinct lines whose order has both an approval and a
    carrier pickup, the mean, median and 90th percentile of days from
    approval to pickup, and the share of those lines picked up after the
    seller's pickup limit (lines without a limit count as not late).

    The quantiles are summaries merged map-side, so a seller holding a large
    share of all lines adds partial summaries, not one large task.
    """
    lines = ex.raw("order_lines").distinct().withColumn(
        "pickup_limit_date", parse_timestamp_lenient("pickup_limit_date"))
    orders = ex.orders.select("order_id", "order_approved_date", "pickup_date").distinct().filter(
        F.col("order_approved_date").isNotNull() & F.col("pickup_date").isNotNull())
    days = F.timestamp_diff("SECOND", "order_approved_date", "pickup_date") / 86400.0
    late = F.coalesce(F.col("pickup_date") > F.col("pickup_limit_date"), F.lit(False))
    rows = lines.join(orders, "order_id").select("seller_id", days.alias("days"), late.alias("after_limit"))
    return rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("days").alias("mean_days"),
        F.percentile_approx("days", 0.5, accuracy).alias("median_days"),
        F.percentile_approx("days", 0.9, accuracy).alias("p90_days"),
        F.avg(F.col("after_limit").cast("double")).alias("after_limit_share"),
    )


def category_late_share(ex: Extracts) -> DataFrame:
    """Per product category: distinct lines of orders delivered with a promised
    day, and the share of them delivered on a later calendar day.  Lines of
    unknown products or products without category fall under NULL."""
    lines = ex.raw("order_lines").select("order_id", "order_item_id", "product_id").distinct()
    products = ex.products.select("product_id", "product_category").distinct()
    delivered = (
        ex.orders.filter(F.col("delivered_date").isNotNull() & F.col("estimated_time_delivery").isNotNull())
        .select("order_id", _late().alias("late")).distinct()
    )
    return (
        lines.join(delivered, "order_id").join(products, "product_id", "left")
        .groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("delivered_lines"),
             F.avg(F.col("late").cast("double")).alias("late_share"))
    )


def order_cohort_retention(ex: Extracts) -> DataFrame:
    """Per month of a buyer's first purchase: buyers, and the share who placed
    another order within 30, 90 and 180 days of that first purchase (at the
    same instant counts as within).  Only orders with a parseable purchase
    time count; accounts are compared exactly."""
    purchases = (
        ex.orders.filter(F.col("user_name").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("user_name", "order_id").agg(F.min("order_date").alias("order_date"))
    )
    first = purchases.groupBy("user_name").agg(
        F.min(F.struct("order_date", "order_id")).alias("first"))
    # One row per buyer: the first purchase and the earliest later one.
    again = (
        purchases.join(first, "user_name")
        .filter(F.struct("order_date", "order_id") > F.col("first"))
        .groupBy("user_name").agg(F.min("order_date").alias("next_date"))
    )
    days = F.timestamp_diff("SECOND", F.col("first.order_date"), "next_date") / 86400.0
    buyers = first.join(again, "user_name", "left").select(
        F.date_trunc("month", F.col("first.order_date")).cast("date").alias("cohort_month"), days.alias("gap"))
    within = {n: F.avg(F.coalesce(F.col("gap") <= n, F.lit(False)).cast("double")) for n in (30, 90, 180)}
    return buyers.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("buyers"),
        within[30].alias("again_30d"), within[90].alias("again_90d"), within[180].alias("again_180d"),
    )
