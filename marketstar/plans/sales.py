"""Money by item and payment type together, and the demand to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.sources.extracts import Extracts


def payment_allocation(ex: Extracts) -> DataFrame:
    """Every payment spread over the lines of its order, by their price and freight.

    Lines that cost nothing altogether get equal parts.  A payment without lines stays
    whole, in a row without an item.
    """
    lines = ex.raw("order_lines").distinct().select(
        "order_id", "order_item_id", "product_id", "seller_id",
        (F.coalesce("price", F.lit(0.0)) + F.coalesce("shipping_cost", F.lit(0.0))).alias("cost"))
    orders = lines.groupBy("order_id").agg(F.sum("cost").alias("order_cost"), F.count("*").alias("order_lines"))
    shares = lines.join(orders, "order_id").select(
        "order_id", "order_item_id", "product_id", "seller_id",
        F.when(F.col("order_cost") == 0, 1 / F.col("order_lines")).otherwise(F.try_divide("cost", "order_cost")).alias("share"))
    paid = ex.payments.distinct().where("payment_value IS NOT NULL")
    return paid.join(shares, "order_id", "left").select(
        "order_id", "payment_sequential", "order_item_id", "product_id", "seller_id", "payment_type",
        (F.col("payment_value") * F.coalesce("share", F.lit(1.0))).alias("amount"))


def sales_forecast(ex: Extracts, start: str = "2019-11-01") -> DataFrame:
    """Order lines to expect per category in each of the twelve months from ``start`` on,
    beside those that were placed.

    A month is expected to sell what the whole shop sold in it a year before, times the
    shop's growth over the last two years, and a category its share of the last year.
    Single categories sell too little for a season of their own.  Without sales two years
    back, growth is taken as none.
    """
    first = F.trunc(F.lit(start).cast("date"), "month")
    categories = ex.products.select("product_id", "product_category").distinct()
    months = ex.orders.select("order_id", F.trunc("order_date", "month").alias("month")).where("month IS NOT NULL").distinct()
    placed = ex.raw("order_lines").distinct().join(months, "order_id").join(categories, "product_id", "left")
    # One row for each category and month; months count from the start, which is 0.
    ahead = F.months_between("month", first).cast("int")
    counts = placed.groupBy("product_category", ahead.alias("ahead")).agg(F.count("*").alias("n"))

    in_year = lambda k: F.coalesce(F.sum(F.when(F.col("ahead").between(-12 * k, -12 * k + 11), F.col("n"))), F.lit(0))
    sold = counts.where("ahead < 0").groupBy("product_category").agg(in_year(1).alias("last_year"))
    shop = counts.agg(in_year(1).alias("shop_last_year"), in_year(2).alias("shop_year_before"))
    season = counts.where("ahead BETWEEN -12 AND -1").groupBy((F.col("ahead") + 12).alias("ahead")).agg(F.sum("n").alias("season"))
    growth = F.when(F.col("shop_year_before") > 0, 1 / F.col("shop_year_before")).otherwise(F.try_divide(F.lit(1), "shop_last_year"))
    per_line = shop.select(growth).scalar()  # the shop's last year cancels out of share and growth
    year = season.agg(F.map_from_entries(F.collect_list(F.struct("ahead", "season"))))  # twelve entries at most
    expected = sold.select("product_category", "last_year", year.scalar().alias("year"), F.explode(F.sequence(F.lit(0), F.lit(11))).alias("ahead")).select(
        "product_category", "ahead", F.coalesce(F.col("last_year") * F.try_element_at("year", "ahead") * per_line, F.lit(0.0)).alias("forecast"))
    actual = counts.select(F.col("product_category").alias("_category"), F.col("ahead").alias("_ahead"), "n")
    return expected.join(actual, F.col("product_category").eqNullSafe(F.col("_category")) & (F.col("ahead") == F.col("_ahead")), "left").select(
        "product_category", F.add_months(first, F.col("ahead")).alias("order_month"),
        F.coalesce("n", F.lit(0)).alias("lines"), "forecast")
