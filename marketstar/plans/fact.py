"""The order fact and the key tables it is assembled from.

Grain (``pairing="item"``, the default): one row per order line with its own
product, seller and milestones, times each feedback key of the order, times
each order-dimension row of the order.  ``pairing="order"`` gives the grain of
a load that joins every line-derived attribute on the order id alone: every
item of an order paired with every product, seller and milestone tuple of
that order.

All joins are equi-joins.  Product and seller keys are looked up on the line
(one shuffle each, skew handled by adaptive execution); everything after that
is joined on ``order_id`` so the exchanges on ``order_id`` are shared, and the
whole-row de-duplication needs no exchange of its own because rows are
already clustered by ``order_id``.  De-duplication happens before the
feedback and order-dimension fan-out, on the smaller line-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions import date_key, full_id, time_key, truncate_to_int, with_short_ids, zero_if_missing
from marketstar.operators.keys import lookup_keys, surrogate_keys
from marketstar.plans.dimensions import distinct_rows
from marketstar.sources.schemas import DATE_KEY_COLUMNS, FACT_COLUMNS, MILESTONE_KEYS, TIME_KEY_COLUMNS

LINE_FIELDS = ["order_item_id", "price", "shipping_cost"]
MILESTONE_FIELDS = DATE_KEY_COLUMNS + TIME_KEY_COLUMNS
PAIRINGS = ("item", "order")


def feedback_keys(feedback: DataFrame, dim_feedback: DataFrame, copies: str | None = None) -> DataFrame:
    """Per order with feedback: each feedback key of its feedback id and the
    form-sent and answer date keys of the form; repeats removed.

    ``feedback`` must be staged strictly, so bad timestamp text fails here.
    Forms are de-duplicated on (id, order, date keys) before the key lookup;
    distinct forms then give distinct rows, because different feedback ids
    own disjoint key sets.  Forms are spread by id first: that one shuffle
    serves the de-duplication and the lookup.  ``copies`` names a column for how
    often each row occurs before repeats are removed.
    """
    forms = distinct_rows(feedback.select(
        "feedback_id",
        "order_id",
        date_key("feedback_form_sent_date").alias("feedback_form_sent_date"),
        date_key("feedback_answer_date").alias("feedback_answer_date"),
    ).repartition("feedback_id"), copies)
    keys = dim_feedback.select("feedback_id", "feedback_sk")
    return forms.join(keys, "feedback_id", "inner").select(
        "order_id", "feedback_sk", "feedback_form_sent_date", "feedback_answer_date", *([copies] if copies else [])
    )


def _milestone_columns(has_line: F.Column | None = None) -> list[F.Column]:
    cols = []
    for source, dkey, _ in MILESTONE_KEYS:
        c = date_key(source)
        cols.append((c if has_line is None else F.when(has_line, c)).alias(dkey))
    for source, _, tkey in MILESTONE_KEYS:
        c = time_key(source)
        cols.append((c if has_line is None else F.when(has_line, c)).alias(tkey))
    return cols


def milestone_keys(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order line's six milestones as six ``yyyyMMdd`` date keys and six
    ``HHmmss`` time keys; lines of unknown orders keep NULL order milestones."""
    o = orders.select("order_id", "order_date", "order_approved_date", "pickup_date",
                      "delivered_date", "estimated_time_delivery")
    l = lines.select("order_id", "order_item_id", "pickup_limit_date")
    return l.join(o, "order_id", "left").select(
        "order_id", "order_item_id", *_milestone_columns()
    ).distinct()


def order_line_rows(
    orders: DataFrame, lines: DataFrame, dim_product: DataFrame, dim_seller: DataFrame
) -> DataFrame:
    """Every order joined to its lines (left), each line with every product and
    seller key of its natural keys and its 12 milestone keys.

    Orders without lines keep one row whose line fields and milestone keys are
    NULL.  Lines of orders absent from ``orders`` drop out.  Not de-duplicated.
    """
    keyed = lines.select("order_id", "product_id", "seller_id", "pickup_limit_date", *LINE_FIELDS)
    keyed = lookup_keys(keyed, dim_product, "product_id", "product_id_sk", "product_fk")
    keyed = lookup_keys(keyed, dim_seller, "seller_id", "seller_id_sk", "seller_fk").withColumn("__line", F.lit(True))
    o = orders.select("order_id", "order_date", "order_approved_date", "pickup_date",
                      "delivered_date", "estimated_time_delivery")
    joined = o.join(keyed, "order_id", "left")
    has_line = F.col("__line").isNotNull()
    return joined.select(
        "order_id", *LINE_FIELDS, "product_fk", "seller_fk", *_milestone_columns(has_line)
    )


def _order_keys(dim_order_payment: DataFrame) -> DataFrame:
    return dim_order_payment.select("order_id", F.col("order_id_sk").alias("orderuser_fk"))


def item_paired_rows(
    line_rows: DataFrame, fb_keys: DataFrame, dim_order_payment: DataFrame, copies: str | None = None
) -> DataFrame:
    """Distinct fact rows (with ``order_id``) before missing values become 0.

    With ``copies``, which ``fb_keys`` must have too, a column of that name tells how
    many rows there would be without de-duplication."""
    if not copies:
        return _fan_out(line_rows.distinct(), fb_keys, dim_order_payment)
    rows = _fan_out(distinct_rows(line_rows, "__lines"), fb_keys, dim_order_payment)
    return rows.withColumn(copies, F.col("__lines") * F.coalesce(copies, F.lit(1))).drop("__lines")


def order_paired_rows(
    line_rows: DataFrame, fb_keys: DataFrame, dim_order_payment: DataFrame
) -> DataFrame:
    """Distinct fact rows of the order pairing: inside each order, every distinct
    item with every product key, seller key and milestone tuple of the order.

    The lines of an order lie together and are few, so its sets are gathered and
    combined in place, and the lines are built once.  The combinations of distinct
    components are already distinct.
    """
    sets = {"__milestones": F.struct(*MILESTONE_FIELDS), "__items": item_fields(),
            "__products": F.struct("product_fk"), "__sellers": F.struct("seller_fk")}
    combined = line_rows.groupBy("order_id").agg(*[F.collect_set(fields).alias(name) for name, fields in sets.items()])
    for name in sets:
        combined = combined.select("*", F.inline(name)).drop(name)
    return _fan_out(combined, fb_keys, dim_order_payment)


def item_fields() -> F.Column:
    """An item of an order as a member of a set."""
    # Adding 0 makes -0.0 equal to 0.0, as de-duplication has it.
    return F.struct("order_item_id", *[(F.col(c) + F.lit(0.0)).alias(c) for c in ("price", "shipping_cost")])


def _fan_out(line_level: DataFrame, fb_keys: DataFrame, dim_order_payment: DataFrame) -> DataFrame:
    # Distinct line-level rows x distinct feedback tuples x distinct order keys
    # are distinct: feedback_sk is never NULL in fb_keys, so a NULL extension
    # cannot collide with a match.
    return line_level.join(fb_keys, "order_id", "left").join(_order_keys(dim_order_payment), "order_id", "left")


def fill_fact(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 21 fact columns: missing values (NULL, NaN, infinity) become 0 and
    money is truncated toward zero.  ``keep`` names extra columns to carry."""
    money = {c: F.coalesce(truncate_to_int(zero_if_missing(c)), F.lit(0)) for c in ("price", "shipping_cost")}
    out = []
    for c in FACT_COLUMNS:
        if c in money:
            out.append(money[c].cast("int").alias(c))
        elif c == "orderitem_id":
            out.append(F.coalesce(F.col("order_item_id"), F.lit(0)).cast("int").alias(c))
        elif c in ("orderuser_fk", "product_fk", "feedback_fk", "seller_fk"):
            src = "feedback_sk" if c == "feedback_fk" else c
            out.append(F.coalesce(F.col(src), F.lit(0)).cast("long").alias(c))
        else:
            out.append(F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c))
    return rows.select(*out, *keep)


def finish_fact(rows: DataFrame, last_order: int, start: int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """Filled fact rows with ``factid`` numbering them from ``start``; ``last_order``
    is the largest key of the order dimension."""
    return surrogate_keys(fill_fact(rows, keep), "factid", start, FACT_COLUMNS, last_order)


def fact_rows(
    orders: DataFrame,
    lines: DataFrame,
    feedback: DataFrame,
    dim_feedback: DataFrame,
    dim_seller: DataFrame,
    dim_product: DataFrame,
    dim_order_payment: DataFrame,
    pairing: str = "item",
    copies: str | None = None,
) -> DataFrame:
    """Distinct pre-fill fact rows, with ``order_id``, for either pairing.

    ``copies`` (item pairing only) is as in :func:`item_paired_rows`."""
    if pairing not in PAIRINGS:
        raise ValueError(f"pairing must be one of {PAIRINGS}, not {pairing!r}")
    if copies and pairing != "item":
        raise ValueError("copies are counted for the item pairing only")
    # Ids only bring rows together here.
    orders, lines, feedback, dim_feedback, dim_seller, dim_product, dim_order_payment = map(
        with_short_ids, (orders, lines, feedback, dim_feedback, dim_seller, dim_product, dim_order_payment))
    line_rows = order_line_rows(orders, lines, dim_product, dim_seller)
    fb = feedback_keys(feedback, dim_feedback, copies)
    if pairing == "item":
        rows = item_paired_rows(line_rows, fb, dim_order_payment, copies)
    else:
        rows = order_paired_rows(line_rows, fb, dim_order_payment)
    return rows.withColumn("order_id", full_id("order_id"))


def fact_orders(
    orders: DataFrame,
    lines: DataFrame,
    feedback: DataFrame,
    dim_feedback: DataFrame,
    dim_seller: DataFrame,
    dim_product: DataFrame,
    dim_order_payment: DataFrame,
    pairing: str = "item",
    start: int = 1,
    copies: str | None = None,
) -> DataFrame:
    """The order fact: 21 key and measure columns plus ``factid`` (and ``copies``,
    see :func:`fact_rows`)."""
    rows = fact_rows(orders, lines, feedback, dim_feedback, dim_seller, dim_product,
                     dim_order_payment, pairing, copies)
    last_order = dim_order_payment.agg(F.max("order_id_sk")).first()[0] or 0
    return finish_fact(rows, last_order, start, (copies,) if copies else ())
