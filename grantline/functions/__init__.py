"""Column expressions: each function returns a ``pyspark.sql.Column``."""

from grantline.functions.text import (
    MISSING_TOKENS,
    UNICODE_WHITESPACE,
    assignee_name,
    clean_string,
    full_name,
    normalize_name,
    null_tokens,
    trim_unicode,
)
from grantline.functions.dates import DATE_MAX, DATE_MIN, date_status, parse_date
from grantline.functions.numbers import percent, scale_to_max

__all__ = [
    "MISSING_TOKENS",
    "UNICODE_WHITESPACE",
    "DATE_MAX",
    "DATE_MIN",
    "assignee_name",
    "clean_string",
    "date_status",
    "full_name",
    "normalize_name",
    "null_tokens",
    "parse_date",
    "percent",
    "scale_to_max",
    "trim_unicode",
]
