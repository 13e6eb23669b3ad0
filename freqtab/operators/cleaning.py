"""Cleaning operators: trimming, stray header rows, repeats and incident versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqtab.functions.text import ascii_trim, parse_12h_timestamp
from freqtab.names import check_columns, quote


def trim_fields(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip characters U+0000..U+0020 from both ends of every string cell.

    Inner characters and other Unicode spaces stay, NULL stays NULL, case is
    unchanged. Non-string columns pass through. A narrow projection.
    """
    targets = set(columns or [f.name for f in df.schema.fields if f.dataType.typeName() == "string"])
    return df.select(*[ascii_trim(quote(c)).alias(c) if c in targets else F.col(quote(c)) for c in df.columns])


def drop_header_rows(df: DataFrame, header: Mapping[str, str], match: str = "first") -> DataFrame:
    """Remove stray header rows, keeping everything else unchanged.

    ``header`` maps each column to the text its header cell holds.
    ``match="first"``: drop rows whose first column equals its header name
    (real data that happens to equal it goes too; a NULL is kept).
    ``match="all"``: drop rows where every column equals its header name.
    Comparisons are exact and case-sensitive. A filter, pushed into the scan.
    """
    names = list(header)
    check_columns(df.columns, names)
    if match == "first":
        first = names[0]
        return df.where(~F.col(quote(first)).eqNullSafe(F.lit(header[first])))
    if match == "all":
        every = F.lit(True)
        for c in names:
            every = every & F.col(quote(c)).eqNullSafe(F.lit(header[c]))
        return df.where(~every)
    raise ValueError("match must be 'first' or 'all'")


def distinct_rows(df: DataFrame, count_col: str = "n_copies") -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with the number of copies.

    A group of copies, however large, is collapsed by the partial aggregate
    before the shuffle.
    """
    return df.groupBy(*[quote(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(count_col)).select(
        count_col, *[quote(c) for c in df.columns])


def _version_time(updated_col: str) -> Column:
    return parse_12h_timestamp(F.col(quote(updated_col)))


def latest_versions(df: DataFrame, key_col: str, updated_col: str, skip_key: str | None = None,
                    versions_col: str | None = "n_versions", given: Column | None = None) -> DataFrame:
    """One row per key: the row with the greatest update time, columns unchanged.

    Update times are read as ``MM/DD/YYYY hh:mm:ss AM``; rows whose time does
    not parse are not candidates. Rows equal in key and update text are
    copies, so the number of versions is the number of distinct update texts.
    The winner is a ``max_by`` partial aggregate: copies and old versions of
    a busy key are folded inside each task before the shuffle. Equal times
    with different text are ordered by the text, so the result is
    deterministic, and rerunning on the output plus older rows changes
    nothing. ``given`` restricts which rows count as versions.
    """
    check_columns(df.columns, [key_col, updated_col])
    cols = df.columns
    cand = df.withColumn("_ts", _version_time(updated_col)).where(F.col("_ts").isNotNull())
    if skip_key is not None:
        cand = cand.where(~F.col(quote(key_col)).eqNullSafe(F.lit(skip_key)))
    row = F.struct(*[F.col(quote(c)) for c in cols])
    newest = F.struct(F.col("_ts"), F.col(quote(updated_col)))
    versions = []
    if versions_col:
        counted = F.col(quote(updated_col)) if given is None else F.when(given, F.col(quote(updated_col)))
        versions = [F.size(F.collect_set(counted)).cast("bigint").alias(versions_col)]
    agg = cand.groupBy(F.col(quote(key_col)).alias("_key")).agg(F.max_by(row, newest).alias("_row"), *versions)
    out = [F.col("_row").getField(c).alias(c) for c in cols]
    return agg.select(*([versions_col] if versions_col else []), *out)


def upsert_latest(current: DataFrame, incoming: DataFrame, key_col: str, updated_col: str,
                  skip_key: str | None = None, versions_col: str | None = None) -> DataFrame:
    """Merge new snapshots into a current-row table: a newer update replaces
    the stored row, an older or equal one never does. ``versions_col`` counts
    the versions among ``incoming``; it is 0 for keys that only the table has."""
    cols = [c for c in current.columns if c in incoming.columns]
    both = current.select(*cols, F.lit(False).alias("_given")).unionByName(incoming.select(*cols, F.lit(True).alias("_given")))
    return latest_versions(both, key_col, updated_col, skip_key, versions_col, F.col("_given")).drop("_given")


def version_history(df: DataFrame, key_col: str, updated_col: str, skip_key: str | None = None) -> DataFrame:
    """Audit keys with two or more distinct rows.

    ``n_versions`` counts distinct rows (distinct update texts, since rows
    equal in key and update text are copies); ``first_updated`` and
    ``last_updated`` are the least and greatest parsed update times;
    ``changed`` lists, in table order, the other columns whose values are not
    all equal (NULL equal to NULL). A column differs when its minimum and
    maximum differ, or when it holds both NULL and non-NULL values, so one
    partial aggregate per key answers it without comparing rows pairwise.
    """
    check_columns(df.columns, [key_col, updated_col])
    rows = df if skip_key is None else df.where(~F.col(quote(key_col)).eqNullSafe(F.lit(skip_key)))
    others = [c for c in df.columns if c not in (key_col, updated_col)]
    aggs = [F.count_distinct(F.col(quote(updated_col))).alias("n_versions"),
            F.min(_version_time(updated_col)).alias("first_updated"),
            F.max(_version_time(updated_col)).alias("last_updated"),
            F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(others):
        v = F.col(quote(c))
        aggs += [F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}"), F.count(v).alias(f"_cnt{i}")]
    agg = rows.groupBy(F.col(quote(key_col)).alias(key_col)).agg(*aggs).where(F.col("n_versions") >= 2)
    flags = []
    for i, c in enumerate(others):
        differs = (~F.col(f"_min{i}").eqNullSafe(F.col(f"_max{i}"))) | (
            (F.col(f"_cnt{i}") > 0) & (F.col(f"_cnt{i}") < F.col("_rows")))
        flags.append(F.when(differs, F.lit(c)))
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return agg.select(key_col, "n_versions", "first_updated", "last_updated", changed.alias("changed"))
