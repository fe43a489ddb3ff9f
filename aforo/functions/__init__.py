"""Column-level functions: parsing of feed text, calendar keys, names and URLs."""

from aforo.functions.parsing import (
    clean_numeric_text,
    decimal_text,
    feed_day,
    feed_timestamp,
    key_to_month,
    month_end,
    month_end_of,
    month_index,
    month_start,
    nan_to_null,
    valid_year_month,
    year_month_key,
    year_month_to_date,
)
from aforo.functions.text import fold_names, percent_decode, percent_encode_url

__all__ = [
    "clean_numeric_text",
    "decimal_text",
    "feed_day",
    "feed_timestamp",
    "fold_names",
    "key_to_month",
    "month_end",
    "month_end_of",
    "month_index",
    "month_start",
    "nan_to_null",
    "percent_decode",
    "percent_encode_url",
    "valid_year_month",
    "year_month_key",
    "year_month_to_date",
]
