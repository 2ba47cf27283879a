"""Column-level functions: text cleaning, strict parsing and calendar parts."""

from strata.functions.calendar import calendar_attributes, elapsed_days, year_month
from strata.functions.parse import parse_number, parse_timestamp
from strata.functions.text import MISSING_TOKENS, WHITESPACE, null_if_missing, strip

__all__ = [
    "MISSING_TOKENS",
    "WHITESPACE",
    "calendar_attributes",
    "elapsed_days",
    "null_if_missing",
    "parse_number",
    "parse_timestamp",
    "strip",
    "year_month",
]
