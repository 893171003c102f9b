"""Column-level building blocks: each helper maps Columns to a Column with native expressions."""

from lakeworks.functions.labels import classify_congestion, derive_season
from lakeworks.functions.numeric import clip, exact_sum, parse_plain_number, rounded_ratio, to_number
from lakeworks.functions.text import strip_text, title_case
from lakeworks.functions.timestamps import (
    DEFAULT_FORMATS,
    day_start,
    hour_start,
    matched_format,
    month_start,
    parse_timestamp,
)

__all__ = [
    "DEFAULT_FORMATS",
    "classify_congestion",
    "clip",
    "day_start",
    "derive_season",
    "exact_sum",
    "hour_start",
    "matched_format",
    "month_start",
    "parse_plain_number",
    "parse_timestamp",
    "rounded_ratio",
    "strip_text",
    "title_case",
    "to_number",
]
