"""Audits of the extracts and of the written warehouse.

Repeat counts before de-duplication are computed from per-key multiplicities
(how many user rows a user name has, how many payment rows an order has, ...)
multiplied per order, so the audit never builds the inflated join it counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions import parse_timestamp_lenient, with_short_ids
from marketstar.operators import audits
from marketstar.operators.ranking import limit_rows
from marketstar.plans.dimensions import order_payment_rows
from marketstar.plans.order_paired import OrderPairedCounts
from marketstar.plans.warehouse import Warehouse
from marketstar.sources.extracts import Extracts
from marketstar.sources.schemas import (
    DATE_KEY_COLUMNS, EXTRACTS, FEEDBACK_TIMESTAMPS, NATURAL_KEYS, ORDER_MILESTONES, PRIMARY_KEYS,
    TIME_KEY_COLUMNS,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates into one row (a union of
    NULL-padded rows folded by a global aggregate, so no row pairing is built)."""
    fields = [f for df in frames for f in df.schema]
    padded = [
        df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                    for f in fields])
        for df in frames
    ]
    return _union(padded).agg(*[F.max(f.name).alias(f.name) for f in fields])


def source_duplicate_audit(ex: Extracts) -> DataFrame:
    """Per raw extract: rows, exact repeats, distinct rows and repeated values
    of its first column."""
    parts = []
    for name, schema in EXTRACTS.items():
        raw = ex.raw(name)
        dup = audits.duplicate_audit(raw)
        rep = audits.repeated_values(raw, schema.fieldNames()[0])
        parts.append(side_by_side(dup, rep).select(F.lit(name).alias("table_name"), "*"))
    return _union(parts)


def _multiplicity(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def order_dim_duplicate_audit(
    ex: Extracts, rows_after: int | None = None, before: DataFrame | None = None
) -> DataFrame:
    """Repeats among the joined order rows before the order dimension removes
    them: rows_before = sum over order rows of (user rows, at least 1) x
    (payment rows, at least 1); rows_after = rows of the dimension.  Both are
    counted here unless the caller knows them (``before`` has one row,
    ``rows_before``)."""
    before = before or _order_rows_before_dedup(ex)
    if rows_after is not None:
        return before.select("rows_before", (F.col("rows_before") - F.lit(rows_after)).alias("duplicates"),
                             F.lit(rows_after).cast("long").alias("rows_after"))
    after = order_payment_rows(ex.orders, ex.users, ex.payments).agg(F.count(F.lit(1)).cast("long").alias("rows_after"))
    return side_by_side(before, after).select(
        "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("duplicates"), "rows_after"
    )


def _order_rows_before_dedup(ex: Extracts) -> DataFrame:
    orders = ex.raw("shop_orders").select("order_id", "user_name")
    users = _multiplicity(ex.raw("shop_users"), "user_name", "u")
    pays = _multiplicity(ex.raw("order_payments"), "order_id", "p")
    return (
        orders.join(users, "user_name", "left").join(pays, "order_id", "left")
        .agg(F.coalesce(F.sum(F.coalesce("u", F.lit(1)) * F.coalesce("p", F.lit(1))), F.lit(0)).cast("long").alias("rows_before"))
    )


def fact_rows_before_dedup(ex: Extracts, w: Warehouse, pairing: str = "item") -> DataFrame:
    """One row, ``rows_before``: fact rows before de-duplication, every source
    and dimension row counted with its repeats."""
    short = with_short_ids
    prod = _multiplicity(short(w.dim_product), "product_id", "pk")
    sell = _multiplicity(short(w.dim_seller), "seller_id", "sk")
    lines = (
        short(ex.raw("order_lines")).select("order_id", "product_id", "seller_id")
        .join(prod, "product_id", "left").join(sell, "seller_id", "left")
        .select("order_id", F.coalesce("pk", F.lit(1)).alias("pk"), F.coalesce("sk", F.lit(1)).alias("sk"))
    )
    if pairing == "item":
        per_order = lines.groupBy("order_id").agg(F.sum(F.col("pk") * F.col("sk")).alias("line_rows"))
    else:
        per_order = lines.groupBy("order_id").agg(
            (F.count(F.lit(1)) * F.sum("pk") * F.sum("sk") * F.count(F.lit(1))).alias("line_rows")
        )
    fb_ids = _multiplicity(short(w.dim_feedback), "feedback_id", "d")
    fb = (
        short(ex.raw("order_feedback")).select("order_id", "feedback_id").join(fb_ids, "feedback_id", "inner")
        .groupBy("order_id").agg(F.sum("d").alias("f"))
    )
    od = _multiplicity(short(w.dim_order_payment), "order_id", "m")
    orders = _multiplicity(short(ex.raw("shop_orders")), "order_id", "copies")
    rows = (
        orders.join(per_order, "order_id", "left").join(fb, "order_id", "left").join(od, "order_id", "left")
        .select((F.col("copies") * F.coalesce("line_rows", F.lit(1)) * F.coalesce("f", F.lit(1))
                 * F.coalesce("m", F.lit(1))).alias("r"))
    )
    return rows.agg(F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("rows_before"))


def fact_duplicate_audit(
    ex: Extracts, w: Warehouse, pairing: str = "item", rows_after: int | None = None, before: DataFrame | None = None
) -> DataFrame:
    """Repeats among fact rows before the fact removes them, for a pairing.
    ``before`` is as in :func:`order_dim_duplicate_audit`."""
    before = before or fact_rows_before_dedup(ex, w, pairing)
    if rows_after is not None:
        return before.select(
            F.lit(pairing).alias("pairing"), "rows_before",
            (F.col("rows_before") - F.lit(rows_after)).alias("duplicates"), F.lit(rows_after).cast("long").alias("rows_after"),
        )
    if pairing == "item":
        after = w.fact_orders.agg(F.count(F.lit(1)).cast("long").alias("rows_after"))
    else:
        after = OrderPairedCounts(w, ex).rows_per_order().agg(
            F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("long").alias("rows_after")
        )
    return side_by_side(before, after).select(
        F.lit(pairing).alias("pairing"), "rows_before",
        (F.col("rows_before") - F.col("rows_after")).alias("duplicates"), "rows_after",
    )


def primary_key_check(w: Warehouse) -> DataFrame:
    """Repeated and NULL primary-key values of the seven warehouse tables."""
    return _union([audits.primary_key_check(w.table(t), k, t) for t, k in PRIMARY_KEYS.items()])


def fact_links(w: Warehouse) -> list[tuple[str, str, DataFrame, str]]:
    """The eighteen foreign keys of the fact."""
    links = [
        ("orderuser_fk", "dim_order_payment", w.dim_order_payment, "order_id_sk"),
        ("product_fk", "dim_product", w.dim_product, "product_id_sk"),
        ("feedback_fk", "dim_feedback", w.dim_feedback, "feedback_sk"),
        ("seller_fk", "dim_seller", w.dim_seller, "seller_id_sk"),
    ]
    for c in ["feedback_form_sent_date", "feedback_answer_date"] + DATE_KEY_COLUMNS:
        links.append((c, "dim_date", w.dim_date, "datekey"))
    for c in TIME_KEY_COLUMNS:
        links.append((c, "dim_time", w.dim_time, "timekey"))
    return links


def foreign_key_check(w: Warehouse) -> DataFrame:
    """Missing (0 or NULL) and orphan values of the eighteen fact foreign keys."""
    return audits.foreign_key_check(w.fact_orders, fact_links(w))


def natural_key_audit(w: Warehouse) -> DataFrame:
    """Natural keys that own several rows of a dimension (and so multiply fact rows)."""
    return _union([audits.natural_key_audit(w.table(t), k, t) for t, k in NATURAL_KEYS.items()])


def timestamp_parse_audit(ex: Extracts) -> DataFrame:
    """Per text timestamp column: rows, NULLs and unparseable values."""
    columns = {
        "shop_orders": ORDER_MILESTONES,
        "order_lines": ["pickup_limit_date"],
        "order_feedback": FEEDBACK_TIMESTAMPS,
    }
    parts = []
    for table, cols in columns.items():
        stats = ex.raw(table).agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in cols],
            *[F.count_if(F.col(c).isNotNull() & parse_timestamp_lenient(c).isNull()).alias(f"{c}__bad")
              for c in cols],
        )
        per_column = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                     F.col(f"{c}__bad").alias("unparseable"))
            for c in cols
        ])).alias("s")
        parts.append(stats.select(F.lit(table).alias("table_name"), "rows", per_column).select(
            "table_name", "s.column_name", F.col("rows").cast("long").alias("rows"),
            F.col("s.nulls").cast("long").alias("nulls"), F.col("s.unparseable").cast("long").alias("unparseable"),
        ))
    return _union(parts)


def milestone_rules() -> dict[str, F.Column]:
    """Rule name -> condition on a staged order row."""
    return {
        "approved_before_order": F.col("order_approved_date") < F.col("order_date"),
        "pickup_before_approved": F.col("pickup_date") < F.col("order_approved_date"),
        "delivered_before_pickup": F.col("delivered_date") < F.col("pickup_date"),
        "delivered_without_date": (F.col("order_status") == "delivered") & F.col("delivered_date").isNull(),
        "date_without_delivery": F.col("delivered_date").isNotNull() & ~F.col("order_status").eqNullSafe("delivered"),
    }


def milestone_order_audit(ex: Extracts) -> DataFrame:
    """Per rule, distinct orders whose milestones contradict each other or
    their status; a comparison with a missing side does not count."""
    orders = ex.orders.distinct()
    rules = milestone_rules()
    stats = orders.agg(*[
        F.count_distinct(F.when(F.coalesce(cond, F.lit(False)), F.col("order_id"))).alias(name)
        for name, cond in rules.items()
    ])
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("long").alias("orders")) for name in rules
    ])).alias("r")
    return stats.select(rows).select("r.rule", "r.orders")


def orphan_source_rows(ex: Extracts) -> DataFrame:
    """Raw rows whose references point at nothing in the other extracts (NULL
    references count as orphans)."""
    orders = ex.raw("shop_orders")
    lines = ex.raw("order_lines")
    pays = ex.raw("order_payments")
    order_ids = orders.select("order_id").distinct()

    def missing(df: DataFrame, key: str, ref: DataFrame, ref_key: str, name: str) -> DataFrame:
        refs = ref.select(F.col(ref_key).alias(key)).distinct()
        return df.select(key).join(refs, key, "left_anti").agg(
            F.count(F.lit(1)).cast("long").alias("rows")
        ).select(F.lit(name).alias("check_name"), "rows")

    return _union([
        missing(lines, "order_id", orders, "order_id", "lines_without_order"),
        missing(pays, "order_id", orders, "order_id", "payments_without_order"),
        missing(ex.raw("order_feedback"), "order_id", orders, "order_id", "feedback_without_order"),
        missing(orders, "user_name", ex.raw("shop_users"), "user_name", "orders_without_user"),
        missing(lines, "product_id", ex.raw("shop_products"), "product_id", "lines_without_product"),
        missing(lines, "seller_id", ex.raw("shop_sellers"), "seller_id", "lines_without_seller"),
        missing(order_ids, "order_id", lines, "order_id", "orders_without_lines"),
        missing(order_ids, "order_id", pays, "order_id", "orders_without_payment"),
    ])


def table_preview(w: Warehouse, table: str = "fact_orders", n: int = 5) -> DataFrame:
    """The ``n`` rows of a warehouse table with the smallest surrogate key."""
    return limit_rows(w.table(table), [PRIMARY_KEYS[table]], n)
