"""Ids in a short form for joins.

Most ids of the extracts are 32 hexadecimal digits.  These do not compress, and a
build moves every id several times, so the ids travel as the 16 bytes that the
digits stand for.  Any other text is kept as it is, made longer than 16 bytes.
Equal ids have equal short forms and different ids have different ones, but
their order differs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TAIL = 17
ID_COLUMNS = ("order_id", "product_id", "seller_id", "feedback_id")


def short_id(name: str) -> Column:
    """The id text in column ``name`` as bytes; NULL stays NULL."""
    text = F.col(name)
    digits = (F.length(text) == 32) & (F.lower(text) == text) & F.unhex(text).isNotNull()
    return F.when(digits, F.unhex(text)).otherwise(F.concat(text.cast("binary"), F.lit(bytes(_TAIL))))


def full_id(name: str) -> Column:
    """The text that :func:`short_id` was made from."""
    value = F.col(name)
    size = F.octet_length(value)
    return F.when(size == 16, F.lower(F.hex(value))).otherwise(F.substring(value, F.lit(1), size - _TAIL).cast("string"))


def with_short_ids(df: DataFrame) -> DataFrame:
    """``df`` with its :data:`ID_COLUMNS` in their short form."""
    return df.withColumns({c: short_id(c) for c in df.columns if c in ID_COLUMNS})
