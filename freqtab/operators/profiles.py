"""Column profiles: cardinality, missing and padded cells, case variants,
skew and approximate answers. Each profile reads the table once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqtab.functions.text import ascii_trim
from freqtab.names import check_columns, quote
from freqtab.operators.counts import count_by, count_every_column, stack_columns


def column_cardinality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-NULL values per column and whether it holds a NULL.

    Built on the one-way frequency table of every column: each distinct value
    is one group, so counting the non-NULL groups per column gives its
    cardinality; the second aggregation sees at most one row per group.
    """
    freq = count_every_column(df, columns)
    return freq.groupBy("column_name").agg(
        F.count("value").alias("n_distinct"),
        F.max(F.col("value").isNull()).alias("has_null"),
    )


def top_value_per_column(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The most frequent value of each column (NULL counts as a value), its
    count and share of rows; ties go to the smallest value, NULL first.

    The winner is the minimum of ``(-n, value is not null, value)``, a
    partial aggregate, so no column's groups are ever gathered in one task.
    The per-column sum of counts is the row count.
    """
    freq = count_every_column(df, columns)
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").isNotNull().alias("present"),
                          F.col("value").alias("value")))
    agg = freq.groupBy("column_name").agg(best.alias("best"), F.sum("n").alias("n_rows"))
    return agg.select(
        "column_name",
        F.col("best.value").alias("top_value"),
        (-F.col("best.neg_n")).alias("n"),
        ((-F.col("best.neg_n")) / F.col("n_rows")).alias("share"),
    )


def null_and_empty_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, NULL cells, empty cells, blank cells (only characters
    U+0000..U+0020) and padded cells (other text with such a character at an
    end). One global aggregation; no shuffle of the data."""
    columns = list(columns or df.columns)
    check_columns(df.columns, columns)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(columns):
        v = F.col(quote(c))
        t = ascii_trim(v)
        aggs += [
            F.count_if(v.isNull()).alias(f"null_{i}"),
            F.count_if(v == "").alias(f"empty_{i}"),
            F.count_if((v != "") & (t == "")).alias(f"blank_{i}"),
            F.count_if((t != "") & (t != v)).alias(f"padded_{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("n_rows"),
                     F.col(f"null_{i}").alias("n_null"), F.col(f"empty_{i}").alias("n_empty"),
                     F.col(f"blank_{i}").alias("n_blank"), F.col(f"padded_{i}").alias("n_padded"))
            for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*rows)))


def case_variant_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Values of a column that differ only in case or outer white space.

    The normal form trims characters U+0000..U+0020 and upper-cases; no
    Unicode normalisation. Distinct raw values are counted first (a partial
    aggregate), so the grouping by normal form sees one row per raw value.
    """
    freq = count_every_column(df, columns).where(F.col("value").isNotNull())
    normal = freq.withColumn("normal_form", F.upper(ascii_trim("value")))
    grouped = normal.groupBy("column_name", "normal_form").agg(
        F.sort_array(F.collect_list("value")).alias("variants"),
        F.sum("n").alias("n_rows"),
    )
    return grouped.where(F.size("variants") >= 2)


def approx_distinct_per_column(df: DataFrame, columns: Sequence[str] | None = None, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL values per column.

    One pass: each task builds one sketch per column (at most ``2**lg_k``
    bytes each, whatever the data size) and the sketches are merged. With
    ``lg_k=14`` the relative standard error is about 0.8 %. Values are
    sketched behind a letter, because a sketch skips empty strings.
    """
    columns = list(columns or df.columns)
    check_columns(df.columns, columns)
    wide = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col(quote(c)).cast("string")), lg_k)).alias(f"d_{i}")
                    for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"d_{i}").cast("double").alias("approx_distinct"))
            for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*rows)))


def heavy_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of all rows.

    Counts are exact: the partial aggregate leaves at most one row per value
    and task before the shuffle, which is cheaper than a sketch with its
    candidate pass and has no error. NULL is not a value here. The row total
    is a scalar subquery evaluated once.
    """
    check_columns(df.columns, [column])
    total = df.select(F.count(F.lit(1))).scalar()
    counts = count_by(df.where(F.col(quote(column)).isNotNull()), column)
    return counts.where(F.col("n") >= F.lit(min_share) * total).select(
        F.col(quote(column)),
        F.col("n").cast("double").alias("est_n"),
        (F.col("n") / total).alias("share"),
    )


def sampled_counts(df: DataFrame, cols: Sequence[str], fraction: float, seed: int | None = None) -> DataFrame:
    """Estimated counts from a Bernoulli row sample: sample count / fraction.

    Groups absent from the sample are absent from the result.
    """
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = count_by(sample, *cols)
    *keys, n = counts.columns
    return counts.select(*[quote(k) for k in keys], (F.col(n) * F.lit(1.0 / fraction)).alias("est_n"))


__all__ = [
    "approx_distinct_per_column",
    "case_variant_categories",
    "column_cardinality",
    "heavy_values",
    "null_and_empty_profile",
    "sampled_counts",
    "stack_columns",
    "top_value_per_column",
]
