"""Raw CSV lines of files whose headers differ in names, order, case and columns.

Lines are ``(file_name, line_no, line)`` and read as ordinary CSV. A header
name stands for the known name that it equals when the case of A to Z is
ignored. Cells under other names are dropped and known names that a header
lacks give NULL. A whole file is refused if its header can't be bound safely:
``odd_quotes``, ``repeated_name`` (a known name twice) or ``missing_name``
(the first of the known names, the record's key, is lacking).
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqtab.functions.text import ascii_trim, quote_count, split_verbatim, unquote_csv_field
from freqtab.names import CRIME_COLUMNS
from freqtab.sources.csv_lines import standard_fields


def bind_headers(lines: DataFrame, columns: Sequence[tuple[str, str]] = CRIME_COLUMNS) -> DataFrame:
    """One row per file: ``(file_name, header, positions, refusal)``.

    ``positions`` has the 1-based place of each of ``columns`` in the header, 0 where it is lacking; ``refusal`` is
    NULL for files that can be read.
    """
    names = [name.translate(str.maketrans(ascii_lowercase, ascii_uppercase)) for _, name in columns]
    heads = lines.where("line_no = 1").select(
        "file_name", (quote_count("line") % 2 == 1).alias("odd"), standard_fields(split_verbatim("line")).alias("header"))
    heads = heads.withColumn("folded", F.transform("header", lambda x: F.translate(x, ascii_lowercase, ascii_uppercase)))
    heads = heads.withColumn("known", F.filter("folded", lambda x: x.isin(*names)))
    positions = F.array(*[F.array_position("folded", F.lit(name)).cast("int") for name in names])
    refusal = (F.when(F.col("odd"), "odd_quotes")
               .when(F.size("known") > F.size(F.array_distinct("known")), "repeated_name")
               .when(~F.array_contains("known", F.lit(names[0])), "missing_name"))
    return heads.select("file_name", "header", positions.alias("positions"), refusal.alias("refusal"))


def read_bound_lines(lines: DataFrame, headers: DataFrame, columns: Sequence[tuple[str, str]] = CRIME_COLUMNS) -> DataFrame:
    """Records and refused lines, from one pass: ``(file_name, line_no, *columns, line, reason, refused)``.

    Blank lines and lines that repeat their header are left out. Refused are lines with an odd number of double
    quotes (``odd_quotes``) and all others of a refused file (``bad_header``); they have ``line`` and ``reason`` and no
    cells. Short lines get NULLs and fields beyond the header are dropped. ``headers`` comes from ``bind_headers``.
    """
    split = lines.where("line_no > 1").join(headers, "file_name").select(
        "file_name", "line_no", "line", "header", "positions", "refusal", split_verbatim("line").alias("raw"))
    first = unquote_csv_field(ascii_trim(F.get("raw", F.lit(0))))
    # The first field is compared before all others, which few lines need.
    repeat = ((F.size("raw") == F.size("header")) & first.eqNullSafe(F.get("header", F.lit(0)))
              & standard_fields(F.col("raw")).eqNullSafe(F.col("header")))
    reason = (F.when(quote_count("line") % 2 == 1, "odd_quotes")
              .when(F.col("refusal").isNotNull(), "bad_header")
              .when(repeat, "header_repeat"))
    trimmed = split.where(ascii_trim("line") != "").select(
        "file_name", "line_no", "line", reason.alias("reason"),
        *[ascii_trim(F.get("raw", F.col("positions")[i] - 1)).alias(f"t{i}") for i in range(len(columns))])
    kept = trimmed.where("reason IS NULL OR reason != 'header_repeat'")
    is_record = F.col("reason").isNull()
    return kept.select(
        "file_name", "line_no", *[F.when(is_record, unquote_csv_field(f"t{i}")).alias(c) for i, (c, _) in enumerate(columns)],
        F.when(~is_record, F.col("line")).alias("line"), "reason", (~is_record).alias("refused"))
