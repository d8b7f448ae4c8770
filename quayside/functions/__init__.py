"""Column expressions: text cleaning and parsing, calendar keys, safe arithmetic."""

from quayside.functions.arith import ratio_or_null, safe_divide
from quayside.functions.dates import (
    date_from_key, date_key, day_span, month_name, month_span, month_start,
    seconds_between, to_day,
)
from quayside.functions.text import (
    int_text, is_blank, parse_int, parse_iso_date, parse_money, strip_white,
    text_length, trim_spaces,
)

__all__ = [
    "date_from_key", "date_key", "day_span", "int_text", "is_blank", "month_name",
    "month_span", "month_start", "parse_int", "parse_iso_date", "parse_money",
    "ratio_or_null", "safe_divide", "seconds_between", "strip_white", "text_length",
    "to_day", "trim_spaces",
]
