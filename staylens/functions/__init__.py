"""Column expressions used by the operators. All are native Spark expressions."""

from staylens.functions.casts import (
    format_day_month_year,
    parse_day_month_year,
    to_double,
    to_int32,
)
from staylens.functions.months import month_name_es, month_number
from staylens.functions.numbers import percentage, round_half_up, value_text

__all__ = [
    "format_day_month_year",
    "month_name_es",
    "month_number",
    "parse_day_month_year",
    "percentage",
    "round_half_up",
    "to_double",
    "to_int32",
    "value_text",
]
