"""Sources: Parquet tables, CSV files and tables of raw CSV lines."""

from freqtab.sources.tables import load_table

__all__ = ["load_table"]
