"""Declared schemas of the raw extracts and of the warehouse tables.

Extract timestamps arrive as text and stay text here; the staging readers parse
them.  Warehouse column names keep the source spelling (``lenght``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The seven raw extracts, by table name.
EXTRACTS: dict[str, T.StructType] = {
    "shop_orders": _struct(
        ("order_id", S), ("user_name", S), ("order_status", S), ("order_date", S),
        ("order_approved_date", S), ("pickup_date", S), ("delivered_date", S),
        ("estimated_time_delivery", S),
    ),
    "order_lines": _struct(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("pickup_limit_date", S), ("price", D), ("shipping_cost", D),
    ),
    "shop_users": _struct(
        ("user_name", S), ("customer_zip_code", I), ("customer_city", S), ("customer_state", S),
    ),
    "order_payments": _struct(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ),
    "order_feedback": _struct(
        ("feedback_id", S), ("order_id", S), ("feedback_score", I),
        ("feedback_form_sent_date", S), ("feedback_answer_date", S),
    ),
    "shop_sellers": _struct(
        ("seller_id", S), ("seller_zip_code", I), ("seller_city", S), ("seller_state", S),
    ),
    "shop_products": _struct(
        ("product_id", S), ("product_category", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I),
    ),
}

# Text timestamp columns of the extracts.
ORDER_MILESTONES = [
    "order_date", "order_approved_date", "pickup_date", "delivered_date", "estimated_time_delivery",
]
FEEDBACK_TIMESTAMPS = ["feedback_form_sent_date", "feedback_answer_date"]
TIMESTAMPS = {"shop_orders": ORDER_MILESTONES, "order_lines": ["pickup_limit_date"], "order_feedback": FEEDBACK_TIMESTAMPS}

# What each extract's rows belong to; a later extract replaces all rows of one id together.
RECORD_KEYS = {
    "shop_orders": "order_id", "order_lines": "order_id", "order_payments": "order_id", "order_feedback": "order_id",
    "shop_users": "user_name", "shop_sellers": "seller_id", "shop_products": "product_id",
}

# The carrier's own record of deliveries, which lies beside the extracts.
CARRIER_DELIVERIES = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("carrier_delivered_date", T.StringType())])

# Milestone timestamp -> (date key column, time key column) in the fact table.
MILESTONE_KEYS: list[tuple[str, str, str]] = [
    ("order_date", "order_date", "order_time"),
    ("order_approved_date", "order_approved_date", "order_approved_time"),
    ("pickup_date", "pickup_date", "pickup_time"),
    ("delivered_date", "delivery_date", "delivery_time"),
    ("estimated_time_delivery", "estimated_date_delivery", "estimated_time_delivery"),
    ("pickup_limit_date", "pickup_limit_date", "pickup_limit_time"),
]
DATE_KEY_COLUMNS = [d for _, d, _ in MILESTONE_KEYS]
TIME_KEY_COLUMNS = [t for _, _, t in MILESTONE_KEYS]

FACT_COLUMNS = (
    ["orderuser_fk", "orderitem_id", "product_fk", "feedback_fk", "seller_fk",
     "feedback_form_sent_date", "feedback_answer_date"]
    + DATE_KEY_COLUMNS + TIME_KEY_COLUMNS + ["price", "shipping_cost"]
)

WAREHOUSE: dict[str, T.StructType] = {
    "dim_feedback": _struct(("feedback_sk", L), ("feedback_id", S), ("feedback_score", I)),
    "dim_seller": _struct(("seller_id_sk", L), *[(f.name, f.dataType) for f in EXTRACTS["shop_sellers"]]),
    "dim_product": _struct(("product_id_sk", L), *[(f.name, f.dataType) for f in EXTRACTS["shop_products"]]),
    "dim_order_payment": _struct(
        ("order_id_sk", L), ("order_id", S), ("order_state", S), ("customer_id", S),
        ("customer_zip_code", I), ("customer_city", S), ("customer_state", S),
        ("payment_sequential", I), ("payment_type", S), ("payment_installments", I),
        ("payment_value", I),
    ),
    "dim_date": _struct(
        ("datekey", I), ("datefull", T.DateType()), ("year", I), ("quarter", I), ("month", I),
        ("day", I), ("dayofweek", I), ("dayname", S), ("monthname", S), ("season", S),
    ),
    "dim_time": _struct(
        ("timekey", I), ("timevalue", S), ("hour", I), ("minute", I), ("second", I), ("period", S),
    ),
    "fact_orders": _struct(
        ("factid", L), ("orderuser_fk", L), ("orderitem_id", I), ("product_fk", L), ("feedback_fk", L),
        ("seller_fk", L), *[(c, I) for c in FACT_COLUMNS[5:]],
    ),
}

# Surrogate key and the natural key of each warehouse table.
PRIMARY_KEYS = {
    "dim_feedback": "feedback_sk",
    "dim_seller": "seller_id_sk",
    "dim_product": "product_id_sk",
    "dim_order_payment": "order_id_sk",
    "dim_date": "datekey",
    "dim_time": "timekey",
    "fact_orders": "factid",
}
NATURAL_KEYS = {
    "dim_feedback": "feedback_id",
    "dim_seller": "seller_id",
    "dim_product": "product_id",
    "dim_order_payment": "order_id",
}

# Warehouse text columns are declared varchar(50); longer text fails the load.
MAX_TEXT_LENGTH = 50

# Tables in the order a load writes them: dimensions before the fact.
LOAD_ORDER = [
    "dim_date", "dim_time", "dim_feedback", "dim_seller", "dim_product", "dim_order_payment",
    "fact_orders",
]
