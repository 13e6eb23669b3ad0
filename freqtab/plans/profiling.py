"""Profiles of the crime table's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freqtab.names import CRIME_TABLE_COLUMNS
from freqtab.operators import profiles
from freqtab.plans.crime import crime_records

# Columns whose values are categories typed by people, where case and padding vary.
CASE_CHECKED_COLUMNS = ("primary_type", "description", "location_description", "arrest", "domestic")


def column_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct non-NULL values of each column and whether it holds NULL."""
    return profiles.column_cardinality(crime_records(spark, base_dir), CRIME_TABLE_COLUMNS)


def top_value_per_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most frequent value of each column and its share of rows."""
    return profiles.top_value_per_column(crime_records(spark, base_dir), CRIME_TABLE_COLUMNS)


def null_and_empty_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL, empty, blank and padded cells per column."""
    return profiles.null_and_empty_profile(crime_records(spark, base_dir), CRIME_TABLE_COLUMNS)


def case_variant_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category values that differ only in case or outer white space."""
    return profiles.case_variant_categories(crime_records(spark, base_dir), CASE_CHECKED_COLUMNS)


def approx_distinct_per_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values per column from fixed-size sketches."""
    return profiles.approx_distinct_per_column(crime_records(spark, base_dir), CRIME_TABLE_COLUMNS)


def approx_heavy_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks holding at least one percent of all records, with their counts."""
    return profiles.heavy_values(crime_records(spark, base_dir), "block", 0.01)


def sampled_pair_counts(spark: SparkSession, base_dir: str, seed: int | None = 2015) -> DataFrame:
    """(Location Description, Primary Type) counts estimated from a 10 % row sample."""
    return profiles.sampled_counts(crime_records(spark, base_dir), ["location_description", "primary_type"],
                                   0.1, seed)


_CRIME = "crime_records"
_TRIM_RE = "'^[\\x00-\\x20]+|[\\x00-\\x20]+$'"

COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct, bool_or({c} IS NULL) AS has_null FROM {_CRIME}"
    for c in CRIME_TABLE_COLUMNS)

NULL_AND_EMPTY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} = '') AS n_empty, "
    f"count(*) FILTER (WHERE {c} <> '' AND regexp_replace({c}, {_TRIM_RE}, '', 'g') = '') AS n_blank, "
    f"count(*) FILTER (WHERE regexp_replace({c}, {_TRIM_RE}, '', 'g') <> '' "
    f"AND regexp_replace({c}, {_TRIM_RE}, '', 'g') <> {c}) AS n_padded FROM {_CRIME}"
    for c in CRIME_TABLE_COLUMNS)

TOP_VALUE_PER_COLUMN_SQL = "\nUNION ALL\n".join(
    f"(SELECT '{c}' AS column_name, {c} AS top_value, count(*) AS n, "
    f"count(*) / (SELECT count(*) FROM {_CRIME}) AS share FROM {_CRIME} GROUP BY {c} "
    f"ORDER BY n DESC, {c} ASC NULLS FIRST LIMIT 1)"
    for c in CRIME_TABLE_COLUMNS)

CASE_VARIANT_CATEGORIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, upper(regexp_replace({c}, {_TRIM_RE}, '', 'g')) AS normal_form, "
    f"list_sort(list(DISTINCT {c})) AS variants, count(*) AS n_rows FROM {_CRIME} WHERE {c} IS NOT NULL "
    f"GROUP BY 2 HAVING count(DISTINCT {c}) >= 2"
    for c in CASE_CHECKED_COLUMNS)
