"""Column-level building blocks: money arithmetic, calendar parsing and text cleaning."""

from tillstack.functions.calendar import calendar_parts, month_index, parse_invoice_time
from tillstack.functions.money import (
    line_amount,
    mean_to_cent,
    money_sum,
    per_unit_to_cent,
    percent,
    share_percent,
)
from tillstack.functions.text import trim_spaces

__all__ = [
    "calendar_parts",
    "line_amount",
    "mean_to_cent",
    "money_sum",
    "month_index",
    "parse_invoice_time",
    "per_unit_to_cent",
    "percent",
    "share_percent",
    "trim_spaces",
]
