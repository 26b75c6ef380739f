"""Column expressions shared by every job: taxonomy, duration parsing, labels, dates."""

from viewstat.functions.taxonomy import (
    CATEGORIES,
    CATEGORY_CODES,
    ERROR_LABEL,
    MOST_WATCHED_ORDER,
    TASTE_ORDER,
    PLAIN_NAMES,
)
from viewstat.functions.durations import parse_duration, NUMBER_PATTERN
from viewstat.functions.labels import most_watched, customer_taste, with_labels
from viewstat.functions.dates import log_date, day_file_name

__all__ = [
    "CATEGORIES",
    "CATEGORY_CODES",
    "ERROR_LABEL",
    "MOST_WATCHED_ORDER",
    "TASTE_ORDER",
    "PLAIN_NAMES",
    "parse_duration",
    "NUMBER_PATTERN",
    "most_watched",
    "customer_taste",
    "with_labels",
    "log_date",
    "day_file_name",
]
