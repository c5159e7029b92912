"""Top-k and ordered previews with explicit, deterministic tie rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, ties: Sequence[str], k: int = 1) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties go to the smallest
    ``ties`` values, NULL first.  Planned as a distributed take-ordered (each
    task keeps its own top ``k``), so no task sees more than its input."""
    order = [F.col(measure).desc()] + [F.col(c).asc_nulls_first() for c in ties]
    return df.orderBy(*order).limit(k)


def limit_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ascending ``order_by`` order (a table preview)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
