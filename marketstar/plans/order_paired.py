"""Reports on the order-paired fact, computed without building it.

Inside one order the order-paired fact is the product of six independent,
de-duplicated sets: items, product keys, seller keys, milestone tuples,
feedback key tuples and order-dimension rows.  Its rows are therefore counted
per order as the product of the set sizes, and a report that filters or
groups on one set (late milestone tuples, seller city, payment type) replaces
that set's size with the size of the matching subset.  Only per-order
aggregates are shuffled; the row product (up to n^4 per order) is never
materialised.  The materialised table remains available as
``fact_orders(..., pairing="order")`` and the tests check these counts
against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions import full_id, with_short_ids
from marketstar.operators.ranking import top_k
from marketstar.plans.fact import MILESTONE_FIELDS, feedback_keys, item_fields, order_line_rows
from marketstar.plans.questions import share_of_total
from marketstar.plans.warehouse import Warehouse
from marketstar.sources.extracts import Extracts


def _filled(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0))


class OrderPairedCounts:
    """Per-order set sizes of the order-paired fact of one warehouse."""

    def __init__(self, w: Warehouse, ex: Extracts):
        self.w = w
        # Ids only bring rows together here.
        short = with_short_ids
        self.lines = order_line_rows(short(ex.orders), short(ex.lines), short(w.dim_product), short(w.dim_seller))
        self.feedback = feedback_keys(short(ex.feedback), short(w.dim_feedback))
        self.order_rows = short(w.dim_order_payment)

    def line_sets(self) -> DataFrame:
        """Per order: distinct items, product keys, seller keys, milestone tuples
        (and the late ones).  A struct is never NULL, so a NULL key or an
        item-less order's NULL row counts as one element, as it does in the
        fact.

        The lines already lie together by order and an order has few of them, so
        its sets are gathered in place; distinct counts would copy every line
        once per set and shuffle the copies."""
        late = _filled("delivery_date") > _filled("estimated_date_delivery")
        milestones = F.struct(*MILESTONE_FIELDS)
        distinct = lambda value: F.size(F.collect_set(value)).cast("long")
        return self.lines.groupBy("order_id").agg(
            distinct(item_fields()).alias("n_items"),
            distinct(F.struct("product_fk")).alias("n_products"),
            distinct(F.struct("seller_fk")).alias("n_sellers"),
            distinct(milestones).alias("n_milestones"),
            distinct(F.when(late, milestones)).alias("n_late_milestones"),
        )

    def fan_out(self) -> DataFrame:
        """Per order: feedback tuples and order-dimension rows (1 when none)."""
        fb = self.feedback.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_feedback"))
        od = self.order_rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_order_rows"))
        sets = self.line_sets().join(fb, "order_id", "left").join(od, "order_id", "left")
        return sets.withColumns({
            "n_feedback": F.coalesce("n_feedback", F.lit(1)),
            "n_order_rows": F.coalesce("n_order_rows", F.lit(1)),
        })

    def rows_per_order(self) -> DataFrame:
        """Per order: rows of the order-paired fact."""
        s = self.fan_out()
        rows = (F.col("n_items") * F.col("n_products") * F.col("n_sellers") * F.col("n_milestones")
                * F.col("n_feedback") * F.col("n_order_rows"))
        return s.select(full_id("order_id").alias("order_id"), rows.cast("long").alias("fact_rows"))


def late_delivery_count_order_paired(w: Warehouse, ex: Extracts) -> DataFrame:
    """Late rows of the order-paired fact (delivery key after estimate key)."""
    s = OrderPairedCounts(w, ex).fan_out()
    rows = (F.col("n_items") * F.col("n_products") * F.col("n_sellers") * F.col("n_late_milestones")
            * F.col("n_feedback") * F.col("n_order_rows"))
    return s.agg(F.coalesce(F.sum(rows), F.lit(0)).cast("long").alias("late_delivered"))


def season_distribution_order_paired(w: Warehouse, ex: Extracts) -> DataFrame:
    """Rows of the order-paired fact per season of the order date."""
    c = OrderPairedCounts(w, ex)
    per_day = c.lines.groupBy("order_id", _filled("order_date").alias("order_datekey")).agg(
        F.count_distinct(F.struct(*MILESTONE_FIELDS)).alias("n_day_milestones")
    )
    s = c.fan_out().join(per_day, "order_id")
    rows = (F.col("n_items") * F.col("n_products") * F.col("n_sellers") * F.col("n_day_milestones")
            * F.col("n_feedback") * F.col("n_order_rows"))
    by_day = s.groupBy("order_datekey").agg(F.sum(rows).alias("fact_rows"))
    cal = F.broadcast(w.dim_date.select("datekey", "season"))
    return (
        by_day.join(cal, F.col("order_datekey") == F.col("datekey"), "inner")
        .groupBy("season").agg(F.sum("fact_rows").cast("long").alias("fact_rows"))
        .orderBy("season")
    )


def busiest_route_order_paired(w: Warehouse, ex: Extracts) -> DataFrame:
    """(seller city, customer city) with the most order-paired fact rows; ties to
    the smallest cities, NULL first."""
    c = OrderPairedCounts(w, ex)
    sellers = (
        c.lines.select("order_id", "seller_fk").distinct()
        .join(w.dim_seller, F.col("seller_fk") == F.col("seller_id_sk"), "inner")
        .groupBy("order_id", "seller_city").agg(F.count(F.lit(1)).alias("n_city_sellers"))
    )
    customers = c.order_rows.groupBy("order_id", "customer_city").agg(F.count(F.lit(1)).alias("n_city_rows"))
    s = c.fan_out()
    weight = F.col("n_items") * F.col("n_products") * F.col("n_milestones") * F.col("n_feedback")
    routes = (
        s.select("order_id", weight.alias("w"))
        .join(sellers, "order_id")
        .join(customers, "order_id")
        .groupBy("seller_city", "customer_city")
        .agg(F.sum(F.col("w") * F.col("n_city_sellers") * F.col("n_city_rows")).cast("long").alias("route_count"))
    )
    return top_k(routes, "route_count", ["seller_city", "customer_city"])


def payment_type_share_order_paired(
    w: Warehouse, ex: Extracts, exclude: tuple[str, ...] = ("not_defined",)
) -> DataFrame:
    """Order-paired fact rows per payment type and each type's percentage,
    without NULL and excluded types."""
    c = OrderPairedCounts(w, ex)
    types = (
        c.order_rows.filter(F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(*exclude))
        .groupBy("order_id", "payment_type").agg(F.count(F.lit(1)).alias("n_type_rows"))
    )
    s = c.fan_out()
    weight = F.col("n_items") * F.col("n_products") * F.col("n_sellers") * F.col("n_milestones") * F.col("n_feedback")
    counts = (
        s.select("order_id", weight.alias("w")).join(types, "order_id")
        .groupBy("payment_type").agg(F.sum(F.col("w") * F.col("n_type_rows")).cast("long").alias("fact_rows"))
    )
    return share_of_total(counts, "fact_rows").orderBy("payment_type")


def order_paired_row_count(w: Warehouse, ex: Extracts) -> int:
    """Number of rows the order-paired fact holds."""
    return int(OrderPairedCounts(w, ex).rows_per_order().agg(F.coalesce(F.sum("fact_rows"), F.lit(0))).first()[0])


__all__ = [
    "OrderPairedCounts",
    "busiest_route_order_paired",
    "late_delivery_count_order_paired",
    "order_paired_row_count",
    "payment_type_share_order_paired",
    "season_distribution_order_paired",
]
