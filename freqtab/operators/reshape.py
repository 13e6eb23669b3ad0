"""Reshaping: keyed rows, text report lines and storage rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqtab.functions.labels import report_line, storage_label
from freqtab.names import canonical, check_columns, check_storage_name, quote, storage_name
from freqtab.operators.counts import count_order, number_rows


def key_by(df: DataFrame, *keys: str, map_col: str = "other") -> DataFrame:
    """Each row as its key columns (code-point order) and a map from every
    other column name to that row's value as text, NULL values kept."""
    check_columns(df.columns, keys)
    names = list(dict.fromkeys(canonical(keys)))
    rest = [c for c in df.columns if c not in names]
    entries = []
    for c in rest:
        entries += [F.lit(c), F.col(quote(c)).cast("string")]
    return df.select(*[F.col(quote(k)) for k in names], F.create_map(*entries).alias(map_col))


def report_title(names: Sequence[str]) -> str:
    """Title of a report: names joined by `` x `` and ``!``."""
    return " x ".join(names) + "!"


def report_lines(counts: DataFrame, names: Sequence[str] | None = None,
                 first_line_no: int = 1) -> DataFrame:
    """Text report of a frequency table: ``(title, line_no, line)``.

    One line per group in report order (count descending, keys ascending,
    NULL first): ``value: n`` for one key, ``[a, b]: n`` for several, NULL
    printed as ``null``. ``names`` are the column names for the title
    (defaults to the key columns). Lines are numbered by a distributed sort.
    """
    *keys, n = counts.columns
    title = report_title(list(names) if names else keys)
    lines = counts.select(*[quote(k) for k in keys], quote(n),
                          report_line([F.col(quote(k)) for k in keys], F.col(quote(n))).alias("line"))
    numbered = number_rows(lines, count_order(counts), "line_no", start=first_line_no)
    return numbered.select(F.lit(title).alias("title"), "line_no", "line")


def to_storage_rows(counts: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Storable form of a frequency table: ``(<t>_category, <t>_count)``.

    ``<t>`` is the storage name of the breakdown (names sorted, spaces to
    ``_``, joined by ``_``, lower case). A key part's spaces become ``_`` and
    parts join with ``_``; a NULL part gives a NULL label. Groups are never
    merged, even when two get the same label.
    """
    *keys, n = counts.columns
    table = check_storage_name(storage_name(list(names) if names else keys))
    return counts.select(storage_label([F.col(quote(k)) for k in keys]).alias(f"{table}_category"),
                         F.col(quote(n)).cast("bigint").alias(f"{table}_count"))
