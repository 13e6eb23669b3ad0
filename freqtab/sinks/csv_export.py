"""CSV files for readers that split lines at commas outside double quotes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqtab.names import quote

EXPORT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_csv_files(df: DataFrame, path: str, headers: Mapping[str, str]) -> None:
    """Write the columns named in ``headers`` as CSV files, each starting with the header names.

    Only values with a comma or a double quote are quoted. NULL and the empty string are written as nothing, and a
    line break inside a value becomes a space, so that every record is one line.
    """
    cells = [F.translate(F.col(quote(c)).cast("string"), "\r\n", "  ").alias(name) for c, name in headers.items()]
    df.select(*cells).write.options(**EXPORT_OPTIONS).csv(path)
