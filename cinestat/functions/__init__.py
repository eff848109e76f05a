"""Column expressions shared by the operators: missing values, tokens, tags, means."""

from cinestat.functions.missing import NA_TOKENS, is_missing, null_if_token, present_text
from cinestat.functions.stats import exact_mean, rounded_mean, as_decimal
from cinestat.functions.text import WHITESPACE, WHITESPACE_RUN, strip_ws, tokens, split_on
from cinestat.functions.web import base_path, counted_visit, hour_of, day_of, minute_of

__all__ = [
    "NA_TOKENS", "is_missing", "null_if_token", "present_text",
    "exact_mean", "rounded_mean", "as_decimal",
    "WHITESPACE", "WHITESPACE_RUN", "strip_ws", "tokens", "split_on",
    "base_path", "counted_visit", "hour_of", "day_of", "minute_of",
]
