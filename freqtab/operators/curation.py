"""All-text records to typed columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqtab.functions.text import ascii_trim, compose_unicode, parse_12h_timestamp
from freqtab.names import check_columns, quote


def _whole(text: Column, kind: str) -> Column:
    return F.when(F.rlike(text, F.lit("^-?[0-9]+$")), text.try_cast(kind))


def _decimal(text: Column) -> Column:
    value = F.when(F.rlike(text, F.lit(r"^-?[0-9]+(\.[0-9]+)?$")), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def _truth(text: Column) -> Column:
    return F.when(F.lower(text) == "true", True).when(F.lower(text) == "false", False)


#: How a trimmed cell is read as each kind of column; NULL where it can't be.
READERS = {
    "key": lambda text: text,
    "text": lambda text: text,
    "category": lambda text: F.upper(text),
    "time": parse_12h_timestamp,
    "boolean": _truth,
    "int": lambda text: _whole(text, "int"),
    "bigint": lambda text: _whole(text, "bigint"),
    "double": _decimal,
}


def typed_records(df: DataFrame, kinds: Mapping[str, str], texts_col: str | None = None) -> DataFrame:
    """The columns of ``kinds``, typed, and ``unreadable``: the names of those whose text could not be read.

    ``texts_col``, if given, has the texts of those cells as they were, in the same order.

    Cells lose U+0000..U+0020 at both ends and are NULL if nothing is left.
    A kind is one of ``READERS``: a ``key`` isn't even trimmed, ``text`` stays as it is, ``category`` is
    upper-cased and put in Unicode form NFC, ``time`` is a 12-hour time with
    AM or PM, ``boolean`` is true or false in any case, and numbers have
    digits, an optional minus sign and, for ``double``, an optional fraction.
    """
    check_columns(df.columns, kinds)
    trimmed = df.select(*[F.col(quote(c)) if kind == "key" else F.nullif(ascii_trim(quote(c)), F.lit("")).alias(c) for c, kind in kinds.items()],
                        *[F.col(quote(c)).alias(f"_text_{c}") for c in kinds if texts_col])
    read = trimmed.select("*", *[READERS[kind](F.col(quote(c))).alias(f"_typed_{c}") for c, kind in kinds.items()])

    def of_failed(value: Callable[[str], Column]) -> Column:
        cells = [F.when(F.col(quote(c)).isNotNull() & F.col(f"`_typed_{c}`").isNull(), value(c)) for c in kinds]
        return F.filter(F.array(*cells), lambda cell: cell.isNotNull())

    return read.select(*[(compose_unicode(f"`_typed_{c}`") if kind == "category" else F.col(f"`_typed_{c}`")).alias(c)
                         for c, kind in kinds.items()], of_failed(F.lit).alias("unreadable"),
                       *([of_failed(lambda c: F.col(f"`_text_{c}`")).alias(texts_col)] if texts_col else []))


def unreadable_cells(typed: DataFrame, texts_col: str, key_col: str) -> DataFrame:
    """``(key, column_name, text)`` for every cell that ``typed`` could not read, with the text as it was; rows without a key are left out."""
    cells = F.arrays_zip(F.col("unreadable").alias("column_name"), F.col(quote(texts_col)).alias("text"))
    return typed.where(F.col(quote(key_col)).isNotNull()).select(key_col, F.inline(cells).alias("column_name", "text"))
