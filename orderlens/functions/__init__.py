"""Column expressions shared by every job."""

from orderlens.functions.display import format_count, format_money, format_pct
from orderlens.functions.money import count_distinct_text, count_rows_where, money_sum, safe_div
from orderlens.functions.parse import (
    amount_is_bad,
    amount_or_null,
    parse_amount,
    parse_timestamp,
    timestamp_is_bad,
)
from orderlens.functions.text import (
    collapse_spaces,
    has_text,
    header_key,
    strip,
    stripped_lower,
    text_or_null,
)

__all__ = [
    "amount_is_bad", "amount_or_null", "collapse_spaces", "count_distinct_text",
    "count_rows_where", "format_count", "format_money", "format_pct", "has_text",
    "header_key", "money_sum", "parse_amount", "parse_timestamp", "safe_div",
    "strip", "stripped_lower", "text_or_null", "timestamp_is_bad",
]
