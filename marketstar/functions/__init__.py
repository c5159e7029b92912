"""Column expressions used across the warehouse: all built-in Spark functions,
so they stay inside whole-stage code generation."""

from marketstar.functions.ids import full_id, short_id, with_short_ids
from marketstar.functions.timekeys import (
    SEASONS,
    clock_label,
    date_key,
    day_difference,
    day_period,
    duration_label,
    integer_average,
    integer_divide,
    key_to_date,
    parse_timestamp_lenient,
    parse_timestamp_strict,
    season,
    time_key,
    truncate_to_int,
    zero_if_missing,
)

__all__ = [
    "SEASONS",
    "clock_label",
    "date_key",
    "day_difference",
    "day_period",
    "duration_label",
    "full_id",
    "integer_average",
    "integer_divide",
    "key_to_date",
    "parse_timestamp_lenient",
    "parse_timestamp_strict",
    "season",
    "short_id",
    "time_key",
    "truncate_to_int",
    "with_short_ids",
    "zero_if_missing",
]
