"""Wider tables for planning and dashboards: baskets, backlog, sales cube, address
history, city directory and the order mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.plans.analytics import _late
from marketstar.sources.extracts import Extracts

#: Status of orders that wait for no delivery, though none is recorded.
CLOSED = ["delivered", "canceled", "unavailable"]
CUBE = {"month": "order_month", "category": "product_category", "state": "seller_state"}


def bought_together(ex: Extracts) -> DataFrame:
    """Pairs of products that share an order, with confidence and lift.

    Baskets meet themselves in a join on the order, which adaptive execution splits
    if one of them is very large; no basket is gathered in a row.
    """
    baskets = ex.raw("order_lines").where("product_id IS NOT NULL").select("order_id", "product_id").distinct()
    orders = baskets.select("order_id").distinct().agg(F.count("*")).scalar()
    pairs = baskets.withColumnRenamed("product_id", "product_a").join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
    together = pairs.where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    counts = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    of = lambda side: counts.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"))
    both = F.col("orders_together").cast("double")
    return together.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (both / F.col("orders_a")).alias("confidence_ab"),
        (both / F.col("orders_b")).alias("confidence_ba"),
        (both * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def order_backlog(ex: Extracts) -> DataFrame:
    """For every day, orders placed and delivered, and those waiting at its end, some
    of them past the promised day.

    Every order starts and ends its waiting on some day.  These events are summed up
    by day, and running sums over the calendar give what is open.
    """
    open_ = F.col("delivered_date").isNotNull() | ~F.coalesce(F.col("order_status").isin(CLOSED), F.lit(False))
    orders = ex.orders.distinct().where(F.col("order_date").isNotNull() & open_).select(
        F.to_date("order_date").alias("placed"), F.to_date("delivered_date").alias("delivered"), F.to_date("estimated_time_delivery").alias("promised"))
    waits = F.col("delivered").isNull() | (F.col("delivered") > F.col("placed"))
    overdue = F.greatest("placed", F.date_add("promised", 1))
    is_overdue = waits & F.col("promised").isNotNull() & (F.col("delivered").isNull() | (overdue < F.col("delivered")))

    def event(day: Column, **changes: Column | int) -> Column:
        return F.struct(day.alias("day"), *((changes[c] if isinstance(changes.get(c), Column) else F.lit(changes.get(c, 0))).cast("long").alias(c) for c in ("placed", "delivered", "waiting", "overdue")))

    events = orders.select(F.inline(F.array(
        event(F.col("placed"), placed=1, waiting=waits),
        event(F.col("delivered"), delivered=1, waiting=-waits.cast("int"), overdue=-is_overdue.cast("int")),
        event(F.when(is_overdue, overdue), overdue=1),
    ))).where("day IS NOT NULL")
    by_day = events.groupBy("day").agg(*(F.sum(c).alias(c) for c in ("placed", "delivered", "waiting", "overdue")))
    happened = by_day.where("placed > 0 OR delivered > 0").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = happened.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row for each day of the calendar, however many orders there are.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(by_day, "day", "left").fillna(0).select(
        "day", "placed", "delivered", F.sum("waiting").over(so_far).alias("waiting"), F.sum("overdue").over(so_far).alias("overdue"))


def sales_cube(ex: Extracts) -> DataFrame:
    """Lines, orders and revenue by month, category and seller state, with all subtotals.

    ``level`` tells which dimensions a row is broken down by, so that an unknown value
    (NULL) is never taken for a subtotal.
    """
    months = ex.orders.select("order_id", F.trunc("order_date", "month").alias("order_month")).distinct()
    lines = (
        ex.raw("order_lines").distinct()
        .join(months, "order_id", "left")
        .join(ex.products.select("product_id", "product_category").distinct(), "product_id", "left")
        .join(ex.sellers.select("seller_id", "seller_state").distinct(), "seller_id", "left")
    )
    cube = lines.cube(*CUBE.values()).agg(
        F.concat_ws("+", *(F.when(F.grouping(c) == 0, name) for name, c in CUBE.items())).alias("level"),
        F.count("*").alias("lines"), F.count_distinct("order_id").alias("orders"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
    )
    return cube.where("lines > 0").select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *CUBE.values(), "lines", "orders", "revenue")


def _addresses(ex: Extracts) -> DataFrame:
    buyers = ex.users.select(F.lit("buyer").alias("party"), F.col("user_name").alias("party_id"), F.col("customer_zip_code").alias("zip_code"), F.col("customer_city").alias("city"), F.col("customer_state").alias("state"))
    sellers = ex.sellers.select(F.lit("seller").alias("party"), F.col("seller_id").alias("party_id"), F.col("seller_zip_code").alias("zip_code"), F.col("seller_city").alias("city"), F.col("seller_state").alias("state"))
    return buyers.unionByName(sellers)


def address_history(earlier: Extracts, later: Extracts, earlier_day: str, later_day: str) -> DataFrame:
    """Every address of buyers and sellers with the days it was valid from and to.

    An address is out of date from ``later_day`` on if the later extract knows its
    holder, but not there.
    """
    both = _addresses(earlier).withColumn("_later", F.lit(False)).unionByName(_addresses(later).withColumn("_later", F.lit(True)))
    address = ["party", "party_id", "zip_code", "city", "state"]
    known = both.groupBy(*address).agg(F.max("_later").alias("current"), F.min("_later").alias("new"))
    holder = F.max("current").over(Window.partitionBy("party", "party_id"))
    first, second = (F.lit(day).cast("date") for day in (earlier_day, later_day))
    return known.select(
        *address, F.when(F.col("new"), second).otherwise(first).alias("valid_from"), F.when(holder & ~F.col("current"), second).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def _cleaned(c: str) -> Column:
    """Without outer spaces, and with single ones inside."""
    return F.regexp_replace(F.trim(c), " +", " ")


def _caseless(c: str) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def city_directory(ex: Extracts) -> DataFrame:
    """One row for each city of a state, in the spelling that most addresses use.

    Spellings that differ in the case of A to Z or in spaces are one city or state.
    """
    rows = _addresses(ex).distinct().where("city IS NOT NULL").withColumns({"clean_city": _cleaned("city"), "clean_state": _cleaned("state")})
    rows = rows.withColumns({"city_key": _caseless("clean_city"), "state_key": _caseless("clean_state")})

    def usual(keys: list[str], name: str) -> DataFrame:
        counts = rows.groupBy(*(F.col(k).alias(f"{name}_{k}") for k in keys), f"clean_{name}").agg(F.count("*").alias("n"))
        return counts.groupBy(*(f"{name}_{k}" for k in keys)).agg(F.min(F.struct(-F.col("n"), f"clean_{name}"))[f"clean_{name}"].alias(name))

    cities = rows.groupBy("state_key", "city_key").agg(
        F.count_distinct("city").alias("spellings"),
        F.count_distinct(F.when(F.col("party") == "buyer", F.col("party_id"))).alias("buyers"),
        F.count_distinct(F.when(F.col("party") == "seller", F.col("party_id"))).alias("sellers"),
    )
    return (
        cities.join(usual(["state_key", "city_key"], "city"), F.col("state_key").eqNullSafe(F.col("city_state_key")) & (F.col("city_key") == F.col("city_city_key")))
        .join(usual(["state_key"], "state"), F.col("state_key").eqNullSafe(F.col("state_state_key")))
        .select("state", "city", "spellings", "buyers", "sellers")
    )


def order_mart(ex: Extracts) -> DataFrame:
    """One wide row for each order: status, buyer region, items, money, delivery, feedback.

    Lines, payments and forms are summed up by order before they are joined, so none of
    them counts twice.
    """
    lines = ex.raw("order_lines").distinct().groupBy("order_id").agg(
        F.count("*").alias("lines"), F.count_distinct("seller_id").alias("sellers"), F.sum("price").alias("items_value"), F.sum("shipping_cost").alias("freight"))
    paid = ex.payments.distinct().groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    scores = ex.raw("order_feedback").distinct().groupBy("order_id").agg(F.avg("feedback_score").alias("avg_score"))
    region = ex.users.groupBy("user_name").agg(F.min("customer_state").alias("low"), F.max("customer_state").alias("high"))
    region = region.where("low = high").select("user_name", F.col("low").alias("customer_state"))
    wide = ex.orders.distinct().join(region, "user_name", "left").join(lines, "order_id", "left").join(paid, "order_id", "left").join(scores, "order_id", "left")
    return wide.fillna(0, ["lines", "sellers", "items_value", "freight", "paid"]).select(
        "order_id", "order_status", "user_name", "order_date", "customer_state", "lines", "sellers", "items_value", "freight", "paid",
        F.datediff(F.to_date("delivered_date"), F.to_date("order_date")).alias("delivery_days"), _late().alias("late"), "avg_score")
