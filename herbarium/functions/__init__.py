"""Column expressions shared by the jobs: name matching, length rules and strict conversions."""

from herbarium.functions.text import (
    canonical_decimal,
    folded_name,
    is_integer_text,
    match_key,
    parse_request_date,
    request_time_of_day,
    strict_bigint,
    trimmed_length,
)

__all__ = [
    "canonical_decimal",
    "folded_name",
    "is_integer_text",
    "match_key",
    "parse_request_date",
    "request_time_of_day",
    "strict_bigint",
    "trimmed_length",
]
