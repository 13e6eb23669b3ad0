"""Text reports written by the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_report_text(lines: DataFrame, path: str, order_col: str = "line_no", line_col: str = "line",
                      one_file: bool = False) -> None:
    """Write report lines as text, in order.

    The lines are range-partitioned and sorted by ``order_col``; each part
    file holds a consecutive run, and part files read in name order give the
    report top to bottom. No single task holds the whole report, unless
    ``one_file`` asks for a single part file, which suits breakdowns of few groups.
    """
    ordered = lines.coalesce(1).sortWithinPartitions(order_col) if one_file else lines.orderBy(order_col)
    (ordered.select(F.coalesce(F.col(line_col), F.lit("")).alias("value"))
     .write.mode("overwrite").text(path))
