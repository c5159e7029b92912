"""Timestamp parsing, integer date and time keys, and the small formatting
helpers the reports use.

Every function returns a ``Column`` built from Spark's built-in functions.
Timestamps are zone-less (``timestamp_ntz``), so keys are taken from the clock
time as written, with no time-zone or daylight-saving shift.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Accepted timestamp text: exactly yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_LAYOUT = "yyyy-MM-dd HH:mm:ss"

# Season of each calendar month (northern meteorological seasons).
SEASONS: dict[int, str] = {
    12: "Winter", 1: "Winter", 2: "Winter",
    3: "Spring", 4: "Spring", 5: "Spring",
    6: "Summer", 7: "Summer", 8: "Summer",
    9: "Fall", 10: "Fall", 11: "Fall",
}


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_iso_layout(c: Column, layout: str) -> Column:
    """Text in ``layout`` (``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss`` once each)
    rewritten as ``yyyy-MM-dd HH:mm:ss``; other text gives NULL."""
    parts = re.findall("yyyy|MM|dd|HH|mm|ss", layout)
    if sorted(parts) != sorted(re.findall("[a-zA-Z]+", ISO_LAYOUT)):
        raise ValueError(f"timestamp layout {layout!r} must hold yyyy, MM, dd, HH, mm and ss once each")
    pattern = re.escape(layout)
    for part in parts:
        pattern = pattern.replace(part, f"([0-9]{{{len(part)}}})")
    ordered = re.sub("[a-zA-Z]+", lambda part: f"${parts.index(part[0]) + 1}", ISO_LAYOUT)
    return F.when(c.rlike(f"^{pattern}\\z"), F.regexp_replace(c, f"^{pattern}\\z", ordered))


def parse_timestamp_lenient(c: ColumnOrName, layout: str = ISO_LAYOUT) -> Column:
    """Text in ``layout`` naming a real instant -> ``timestamp_ntz``; NULL and any
    other text (``N/A``, ``0000-00-00 00:00:00``, trailing junk) -> NULL."""
    c = _c(c) if layout == ISO_LAYOUT else _in_iso_layout(_c(c), layout)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_timestamp_strict(c: ColumnOrName, name: str | None = None, layout: str = ISO_LAYOUT) -> Column:
    """Like :func:`parse_timestamp_lenient`, but non-null text that does not parse
    fails the job with an error naming the column."""
    label = name or (c if isinstance(c, str) else "timestamp")
    c = _c(c)
    parsed = parse_timestamp_lenient(c, layout)
    failure = F.raise_error(F.concat(F.lit(f"unparseable timestamp in column {label}: '"), c, F.lit("'")))
    return F.when(c.isNotNull() & parsed.isNull(), failure).otherwise(parsed)


def date_key(ts: ColumnOrName) -> Column:
    """``yyyyMMdd`` integer of a timestamp or date; NULL stays NULL."""
    ts = _c(ts)
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def time_key(ts: ColumnOrName) -> Column:
    """``HHmmss`` integer of the clock time of a timestamp; NULL stays NULL."""
    ts = _c(ts)
    return (F.hour(ts) * 10000 + F.minute(ts) * 100 + F.second(ts)).cast("int")


def key_to_date(k: ColumnOrName) -> Column:
    """Decode a ``yyyyMMdd`` key; 0, NULL and impossible dates (20180230) give NULL."""
    return F.try_to_date(_c(k).cast("string"), "yyyyMMdd")


def day_difference(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Absolute number of days between two dates."""
    return F.abs(F.datediff(_c(end), _c(start)))


def season(month: ColumnOrName, seasons: dict[int, str] | None = None) -> Column:
    """Season name of a month number, by the given month -> season mapping."""
    mapping = seasons or SEASONS
    month = _c(month)
    expr = None
    for m in sorted(mapping):
        expr = F.when(month == m, mapping[m]) if expr is None else expr.when(month == m, mapping[m])
    return expr


def day_period(hour: ColumnOrName) -> Column:
    """``PM`` from noon on, else ``AM``."""
    return F.when(_c(hour) >= 12, "PM").otherwise("AM")


def clock_label(hour: ColumnOrName) -> Column:
    """Two-digit hour followed by ``:00`` (``09:00``)."""
    return F.concat(F.lpad(_c(hour).cast("string"), 2, "0"), F.lit(":00"))


def integer_divide(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Integer quotient truncated toward zero (SQL ``div``), exact for any
    ``bigint``; NULL when either side is NULL or the divisor is 0."""
    a, b = _c(a), _c(b)
    # Decimal division rounds at its last place, so the remainder goes first.
    quotient = (a.cast("decimal(38,0)") - a % b) / b.cast("decimal(38,0)")
    return F.when(b != 0, quotient.cast("long"))


def duration_label(seconds: ColumnOrName) -> Column:
    """``<x div 60> min <x mod 60> sec``; a NULL input leaves both numbers empty."""
    x = _c(seconds).cast("long")
    return F.concat_ws(
        "",
        integer_divide(x, F.lit(60)).cast("string"),
        F.lit(" min "),
        (x % 60).cast("string"),
        F.lit(" sec"),
    )


def integer_average(c: ColumnOrName) -> Column:
    """Aggregate: integer mean that skips NULLs and truncates toward zero,
    as SQL ``AVG`` over integers does; NULL when no value is present."""
    c = _c(c).cast("long")
    return integer_divide(F.sum(c), F.count(c))


def zero_if_missing(c: ColumnOrName) -> Column:
    """NULL, NaN and +-infinity become 0 (fact columns carry no missing values)."""
    c = _c(c)
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")), F.lit(0)).otherwise(c)


def truncate_to_int(c: ColumnOrName) -> Column:
    """Truncate toward zero to an ``int``; NaN, infinity and overflow give NULL."""
    return _c(c).try_cast("int")
