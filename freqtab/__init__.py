"""freqtab: categorical frequency analysis on Spark.

Loads raw CSV exports (files or tables of lines) into string-typed tables,
describes them, counts rows by one or more columns with the most frequent
groups first, formats the counts as text reports and saves them as storage
tables. Every operator is a DataFrame transformation; the caller owns the
SparkSession.
"""

from freqtab.operators.counts import (
    count_by,
    count_many,
    describe_table,
    order_by_count,
    top_k,
)

__all__ = ["count_by", "count_many", "describe_table", "order_by_count", "top_k"]
