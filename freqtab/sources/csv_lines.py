"""Raw CSV delivered as a table of lines: ``(file_name, line_no, line)``.

Each file is read on its own and line 1 is its header. Two readings exist:

* ``verbatim`` keeps the original service's cell values: a line splits at
  every comma followed by an even number of double quotes up to the line
  end, quotes stay in the values and fields are trimmed of U+0000..U+0020;
  an empty field is the empty string.
* ``standard`` is ordinary CSV: enclosing quotes removed, doubled quotes
  decoded, outer U+0000..U+0020 removed, an empty field is NULL.

Each file's header is taken from its line 1 (one small row per file) and
joined back to the file's lines on ``file_name``. The headers are written as
a table first, so Spark plans the join from their real size: it broadcasts
them, leaving the lines where they are, unless there are so many files that
their headers alone exceed its broadcast limit.

Parsing is built-in functions only. Each line is split once with one
possessive regular expression; the bound cells are then trimmed and
unquoted as plain column expressions inside generated code (array lambdas,
which run outside it, are kept to per-file checks and rare paths).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqtab.functions.text import ascii_trim, quote_count, split_verbatim, unquote_csv_field
from freqtab.names import CRIME_COLUMNS, quote
from freqtab.workspace import scratch_path


def split_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with its raw pieces: ``fields`` (quotes kept, untrimmed,
    empty pieces kept) and ``n_fields``. Header and blank lines included."""
    fields = split_verbatim(F.col(line_col))
    return lines.select(*[c for c in lines.columns if c != line_col], fields.alias("fields")).withColumn(
        "n_fields", F.size("fields"))


def _trimmed(fields: Column) -> Column:
    return F.transform(fields, lambda x: ascii_trim(x))


def standard_fields(fields: Column) -> Column:
    """Raw pieces of a line read as ordinary CSV fields."""
    return F.transform(F.transform(fields, lambda x: ascii_trim(x)), lambda x: unquote_csv_field(x))


def _positions(fields: Column, names: Sequence[str]) -> Column:
    # 1-based position of each expected name in the header; 0 when absent
    return F.array(*[F.array_position(fields, F.lit(n)).cast("int") for n in names])


def _exact_names(fields: Column, names: Sequence[str]) -> Column:
    """True when the header holds exactly ``names``, each once, in any order."""
    return F.array_sort(fields) == F.array_sort(F.array(*[F.lit(n) for n in names]))


def file_headers(lines: DataFrame, columns: Sequence[tuple[str, str]] = CRIME_COLUMNS) -> DataFrame:
    """One row per file from its line 1: header fields under both readings,
    whether they are exactly the expected names, and where each name sits."""
    names = [h for _, h in columns]
    head = lines.where(F.col("line_no") == 1)
    raw = split_verbatim(F.col("line"))
    return head.select(
        "file_name",
        _trimmed(raw).alias("h_fields"),
        standard_fields(raw).alias("hs_fields"),
    ).select(
        "file_name", "h_fields", "hs_fields",
        F.size("h_fields").alias("h_n"),
        F.get(F.col("h_fields"), 0).alias("h_first"),
        _exact_names(F.col("h_fields"), names).alias("h_ok"),
        (F.size(F.array_distinct("h_fields")) < F.size("h_fields")).alias("h_dup"),
        _positions(F.col("h_fields"), names).alias("h_pos"),
        _exact_names(F.col("hs_fields"), names).alias("hs_ok"),
        _positions(F.col("hs_fields"), names).alias("hs_pos"),
    )


def parsed_lines(lines: DataFrame, columns: Sequence[tuple[str, str]] = CRIME_COLUMNS,
                 first: DataFrame | None = None) -> DataFrame:
    """Every line split once (``raw_fields``), with its quote parity, blank
    flag, field count and trimmed first field, next to its file's header.

    Fields stay raw here; readings trim and unquote only the fields they
    bind, as plain column expressions inside generated code. ``first`` may
    hold the first line of each file, where that is already known.
    """
    raw = split_verbatim(F.col("line"))
    parsed = lines.select(
        "file_name", "line_no", "line",
        raw.alias("raw_fields"),
        (quote_count(F.col("line")) % 2 == 1).alias("odd_quotes"),
        (ascii_trim(F.col("line")) == "").alias("blank"),
    ).select("*", F.size("raw_fields").alias("n_fields"),
             ascii_trim(F.get(F.col("raw_fields"), 0)).alias("first"))
    path = scratch_path(lines.sparkSession, "csv-headers")
    file_headers(lines if first is None else first, columns).write.parquet(path)
    return parsed.join(lines.sparkSession.read.parquet(path), "file_name")


def _raw_at(positions: str, i: int) -> Column:
    # the raw field sitting where the header holds expected name i
    return F.get(F.col("raw_fields"), F.col(positions)[i] - 1)


def _verbatim_cells(columns: Sequence[tuple[str, str]]) -> list[Column]:
    return [ascii_trim(_raw_at("h_pos", i)).alias(c) for i, (c, _) in enumerate(columns)]


def _trimmed_cells(columns: Sequence[tuple[str, str]], positions: str, prefix: str) -> list[Column]:
    return [ascii_trim(_raw_at(positions, i)).alias(f"{prefix}{i}") for i in range(len(columns))]


def verbatim_outcome(p: DataFrame) -> Column:
    """Why a parsed line is not a verbatim record (NULL when it is one).

    A line that begins like its header is dropped whatever else is wrong with it.
    """
    return (F.when(F.col("line_no") == 1, "header")
            .when(F.col("first") == F.col("h_first"), "header_repeat")
            .when(F.col("odd_quotes"), "odd_quotes")
            .when(F.col("n_fields") > F.col("h_n"), "too_many_fields")
            .when(~F.col("h_ok"), "bad_header"))


def _quoted(name: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))


def _standard_outcome() -> Column:
    """Why a parsed line is not a standard record (NULL when it is one).

    A line repeats the header when it has as many fields and every field
    reads as the header name at its position, bare or quoted (the only two
    spellings that unquote to a name). The cheap test on the first field
    comes first, so the per-field comparison runs only on likely repeats;
    it is one array expression, which keeps the plan's inferred constraints
    small.
    """
    first_name = F.get(F.col("hs_fields"), 0)
    every = F.forall(
        F.arrays_zip(F.transform(F.col("raw_fields"), lambda x: ascii_trim(x)).alias("t"),
                     F.col("hs_fields").alias("h")),
        lambda z: (z["t"] == z["h"]) | (z["t"] == _quoted(z["h"])))
    repeat = ((F.col("n_fields") == F.size("hs_fields"))
              & ((F.col("first") == first_name) | (F.col("first") == _quoted(first_name)))
              & every)
    return (F.when(F.col("line_no") == 1, "header")
            .when(F.col("blank"), "blank")
            .when(F.col("odd_quotes"), "odd_quotes")
            .when(~F.col("hs_ok"), "bad_header")
            .when(repeat, "header_repeat"))


def verbatim_records(p: DataFrame, columns: Sequence[tuple[str, str]] = CRIME_COLUMNS) -> DataFrame:
    """Records with the original cell values; see :func:`ingest_verbatim`."""
    ok = p.where(verbatim_outcome(p).isNull())
    return ok.select("file_name", "line_no", *_verbatim_cells(columns))


def _standard_bound(p: DataFrame, columns: Sequence[tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Standard cells bound to columns, with ``_outcome`` (NULL for records)."""
    # trimmed cells first, in their own projection, so each is computed once
    # however often the unquoting below refers to it
    trimmed = p.select("file_name", "line_no", "line", *keep, _standard_outcome().alias("_outcome"),
                       *_trimmed_cells(columns, "hs_pos", "_s"))
    return trimmed.select(*[c for c in trimmed.columns if not c.startswith("_s")],
                          *[unquote_csv_field(F.col(f"_s{i}")).alias(c) for i, (c, _) in enumerate(columns)])


def standard_records(p: DataFrame, columns: Sequence[tuple[str, str]] = CRIME_COLUMNS) -> DataFrame:
    """Records under ordinary CSV rules; see :func:`ingest_standard`."""
    bound = _standard_bound(p, columns)
    return bound.where(F.col("_outcome").isNull()).select("file_name", "line_no", *[c for c, _ in columns])


def ingest_verbatim(lines: DataFrame, columns: Sequence[tuple[str, str]] = CRIME_COLUMNS) -> DataFrame:
    """Bind each file's lines to its header names with the original cell values.

    Lines whose first field equals the first header name are dropped; lines
    with more fields than names or an odd number of quotes are refused (see
    :func:`quarantine_verbatim`); files whose header is not exactly the
    expected names output nothing. Missing fields are NULL, empty ones the
    empty string; a blank line is a row whose first-named column is empty.
    Reordered headers land in the same columns.
    """
    return verbatim_records(parsed_lines(lines, columns), columns)


def ingest_standard(lines: DataFrame, columns: Sequence[tuple[str, str]] = CRIME_COLUMNS) -> DataFrame:
    """Bind each file's lines to its header names under ordinary CSV rules.

    Blank lines are skipped, lines repeating the header are dropped, lines
    with an odd number of quotes are refused, short lines get NULLs and
    fields past the last name are dropped; files with a bad header output
    nothing.
    """
    return standard_records(parsed_lines(lines, columns), columns)


def quarantine_verbatim(p: DataFrame) -> DataFrame:
    """Lines the verbatim reading refuses, with the reason: ``odd_quotes``,
    ``too_many_fields`` or ``bad_header`` (checked in that order)."""
    reason = verbatim_outcome(p)
    refused = p.select("file_name", "line_no", "line", reason.alias("reason"))
    return refused.where(F.col("reason").isin("odd_quotes", "too_many_fields", "bad_header"))


def quarantine_standard(p: DataFrame, columns: Sequence[tuple[str, str]] = CRIME_COLUMNS) -> DataFrame:
    """Lines the standard reading refuses: ``odd_quotes`` or ``bad_header``."""
    bound = _standard_bound(p, columns)
    return bound.where(F.col("_outcome").isin("odd_quotes", "bad_header")).select(
        "file_name", "line_no", "line", F.col("_outcome").alias("reason"))


def sorted_lines(p: DataFrame, dialect: str, columns: Sequence[tuple[str, str]] = CRIME_COLUMNS) -> DataFrame:
    """Records and refused lines in one table, from one pass over the parsed lines.

    ``refused`` tells them apart: records have their cells, refused lines have ``line`` and ``reason``.
    """
    cells = [c for c, _ in columns]
    if dialect == "verbatim":
        bound = p.select("file_name", "line_no", "line", verbatim_outcome(p).alias("_outcome"), *_verbatim_cells(columns))
        reasons = ("odd_quotes", "too_many_fields", "bad_header")
    elif dialect == "standard":
        bound, reasons = _standard_bound(p, columns), ("odd_quotes", "bad_header")
    else:
        raise ValueError("dialect must be 'verbatim' or 'standard'")
    reason = F.col("_outcome")
    return bound.where(reason.isNull() | reason.isin(*reasons)).select(
        "file_name", "line_no", *[F.when(reason.isNull(), F.col(quote(c))).alias(c) for c in cells],
        F.when(reason.isNotNull(), F.col("line")).alias("line"), reason.alias("reason"), reason.isNotNull().alias("refused"))


def name_fields(p: DataFrame) -> DataFrame:
    """Each line after line 1 as a map from every header name to its value.

    Names beyond the line's fields map to NULL. Lines with more fields than
    names, and every line of a file whose header repeats a name, are left out.
    """
    keep = p.where((F.col("line_no") > 1) & (F.col("n_fields") <= F.col("h_n")) & ~F.col("h_dup"))
    values = F.transform(F.col("h_fields"), lambda _, i: ascii_trim(F.get(F.col("raw_fields"), i)))
    return keep.select("file_name", "line_no", F.map_from_arrays(F.col("h_fields"), values).alias("cells"))


def validate_files(p: DataFrame) -> DataFrame:
    """Per file: header check and counts of each kind of line.

    Lines after line 1 are blank (``n_blank``) or else may repeat the header
    (``n_header``) and have fewer or more fields (``n_short``, ``n_long``).
    ``n_odd_quotes`` counts lines with an odd number of quotes, line 1
    included; ``n_data = n_lines - 1 - n_blank - n_header``; ``crlf`` when
    every line ends in a carriage return. One aggregation per file.
    """
    after_first = F.col("line_no") > 1
    filled = after_first & ~F.col("blank")
    p = p.withColumn("v_fields", _trimmed(F.col("raw_fields")))
    agg = p.groupBy("file_name").agg(
        F.first("h_ok").alias("header_ok"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(after_first & F.col("blank")).alias("n_blank"),
        F.count_if(filled & (F.col("v_fields") == F.col("h_fields"))).alias("n_header"),
        F.count_if(filled & (F.col("n_fields") < F.col("h_n"))).alias("n_short"),
        F.count_if(filled & (F.col("n_fields") > F.col("h_n"))).alias("n_long"),
        F.count_if(F.col("odd_quotes")).alias("n_odd_quotes"),
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
    )
    return agg.select("file_name", "header_ok", "n_lines", "n_blank", "n_header", "n_short", "n_long",
                      "n_odd_quotes", (F.col("n_lines") - 1 - F.col("n_blank") - F.col("n_header")).alias("n_data"),
                      "crlf")


def describe_files(p: DataFrame) -> DataFrame:
    """Per file, the describe answer: header width, rows whose first field
    differs from the first header name (blank lines count), header text."""
    agg = p.groupBy("file_name").agg(
        F.first("h_n").alias("n_columns"),
        F.count_if((F.col("line_no") > 1) & ~F.col("first").eqNullSafe(F.col("h_first"))).alias("n_rows"),
        F.first(F.array_join("h_fields", ", ")).alias("header"),
    )
    return _described(agg)


def _described(files: DataFrame) -> DataFrame:
    return files.select(
        "file_name", F.col("n_columns").cast("bigint").alias("n_columns"), "n_rows", "header",
        F.format_string("Data set dimensions: %d columns x %d rows", F.col("n_columns"), F.col("n_rows")).alias("summary"))


def describe_ingested(first: DataFrame, ingested: DataFrame, columns: Sequence[tuple[str, str]] = CRIME_COLUMNS) -> DataFrame:
    """The same answer as :func:`describe_files`, from what a verbatim ingest has written.

    Records and refused lines together (:func:`sorted_lines`) are the lines
    that don't begin like their header, so that counting them is enough.
    ``first`` has the first line of each file.
    """
    rows = ingested.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"))
    return _described(file_headers(first, columns).join(rows, "file_name", "left").select(
        "file_name", F.col("h_n").alias("n_columns"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.array_join("h_fields", ", ").alias("header")))


def describe_dataset(lines: DataFrame) -> DataFrame:
    """All files read as one data set, as the original start-up does.

    The header is line 1 of the first file by name; every line of every file
    whose first field differs from the header's first name is a row (other
    files' headers with another first name included). The header is found
    by a scalar subquery, so no join and no driver round trip is needed.
    """
    first_file = lines.select(F.min("file_name")).scalar()
    header = (lines.where((F.col("line_no") == 1) & (F.col("file_name") == first_file))
              .select(F.array_join(_trimmed(split_verbatim(F.col("line"))), "\u0001")).scalar())
    first = F.get(_trimmed(split_verbatim(F.col("line"))), 0)
    counted = lines.agg(F.count_if(~first.eqNullSafe(F.split(header, "\u0001")[0])).alias("n_rows"))
    names = F.split(header, "\u0001")
    return counted.select(
        F.size(names).cast("bigint").alias("n_columns"), "n_rows",
        F.array_join(names, ", ").alias("header"),
        F.format_string("Data set dimensions: %d columns x %d rows", F.size(names), F.col("n_rows")).alias("summary"))


def dialect_disagreements(p: DataFrame, columns: Sequence[tuple[str, str]] = CRIME_COLUMNS) -> DataFrame:
    """Lines that both readings output but with different cell values.

    Both readings come from the same parsed line, so no join of the two
    record tables is needed. One row per line and differing column; NULL
    equals NULL and the empty string differs from NULL.
    """
    v = [ascii_trim(_raw_at("h_pos", i)).alias(f"_v{i}") for i in range(len(columns))]
    with_verbatim = p.select("*", *v, verbatim_outcome(p).alias("_verbatim"))
    keep = [f"_v{i}" for i in range(len(columns))] + ["_verbatim"]
    bound = _standard_bound(with_verbatim, columns, keep)
    both = bound.where(F.col("_outcome").isNull() & F.col("_verbatim").isNull())
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_v{i}").alias("verbatim_value"),
                        F.col(quote(c)).alias("standard_value"))
               for i, (c, _) in enumerate(columns)]
    cells = both.select("file_name", "line_no", F.inline(F.array(*entries)))
    return cells.where(~F.col("verbatim_value").eqNullSafe(F.col("standard_value")))
