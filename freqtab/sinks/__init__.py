"""Sinks: storage tables (Parquet folders or JDBC) and text reports."""

from freqtab.sinks.storage import JdbcSink, ParquetSink, read_saved, save_all, save_counts, save_table
from freqtab.sinks.text import write_report_text

__all__ = ["JdbcSink", "ParquetSink", "read_saved", "save_all", "save_counts", "save_table", "write_report_text"]
