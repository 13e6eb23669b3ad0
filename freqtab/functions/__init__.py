"""Column expressions shared by the operators; all are built-in Spark functions."""

from freqtab.functions.text import (
    ascii_trim,
    parse_12h_timestamp,
    quote_count,
    split_verbatim,
    unquote_csv_field,
)
from freqtab.functions.labels import report_line, storage_label

__all__ = [
    "ascii_trim",
    "parse_12h_timestamp",
    "quote_count",
    "split_verbatim",
    "unquote_csv_field",
    "report_line",
    "storage_label",
]
