"""What changed between two extracts, record by record and column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketstar.sources.extracts import Extracts
from marketstar.sources.schemas import EXTRACTS

#: What tells records apart in the extracts that are compared.
CHANGE_KEYS = {
    "shop_orders": ["order_id"], "order_lines": ["order_id", "order_item_id"], "order_payments": ["order_id", "payment_sequential"],
    "order_feedback": ["feedback_id", "order_id"], "shop_sellers": ["seller_id"], "shop_products": ["product_id"],
}


def _change(kind: str, column: T.StructField | None = None) -> Column:
    """An entry of the list; numbers and text have columns of their own."""
    is_text = column is not None and isinstance(column.dataType, T.StringType)
    value = lambda side, text: F.col(f"{side}.{column.name}") if column is not None and is_text == text else F.lit(None)
    return F.struct(
        F.lit(kind).alias("change"), F.lit(column.name if column is not None else None).cast("string").alias("column_name"),
        *(value(side, True).cast("string").alias(f"{side}_text") for side in ("old", "new")),
        *(value(side, False).cast("double").alias(f"{side}_number") for side in ("old", "new")),
    )


def table_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each record that only one of the tables has, and one for each value
    that differs in a record of both.  Exact repeats count once; NULL equals NULL."""
    side = lambda rows, name: rows.distinct().select(*keys, F.struct(*(c for c in rows.columns if c not in keys)).alias(name))
    differing = [
        F.when(~F.col(f"old.{f.name}").eqNullSafe(F.col(f"new.{f.name}")), _change("changed", f)) for f in new.schema if f.name not in keys
    ]
    changes = (
        F.when(F.col("old").isNull(), F.array(_change("added")))
        .when(F.col("new").isNull(), F.array(_change("removed")))
        .otherwise(F.array_compact(F.array(*differing)))
    )
    key_text = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")]
    return side(old, "old").join(side(new, "new"), keys, "full").select(key_text[0].alias("key_1"), key_text[1].alias("key_2"), F.inline(changes))


def extract_changes(earlier: Extracts, later: Extracts) -> DataFrame:
    """Changes of all records but those of buyers, whose accounts may have several rows."""
    parts = [
        table_changes(earlier.raw(t), later.raw(t), keys).select(F.lit(t).alias("table_name"), "*") for t, keys in CHANGE_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "key_1", "key_2", "change", "column_name", "old_text", "new_text", "old_number", "new_number")
