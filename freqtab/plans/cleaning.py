"""Cleaning jobs over the crime table: trimming, stray headers, repeats and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqtab.names import CRIME_COLUMNS, CRIME_TABLE_COLUMNS
from freqtab.operators import cleaning
from freqtab.operators.reshape import key_by
from freqtab.plans.crime import crime_records
from freqtab.sources.tables import read_if_exists
from freqtab.workspace import scratch_path

COMMITS = "_commits"
HEADER_ROW = dict(CRIME_COLUMNS)


def trim_crime_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell without leading and trailing U+0000..U+0020 characters."""
    return cleaning.trim_fields(crime_records(spark, base_dir))


def drop_header_rows_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose ID is not the header text 'ID' (the original rule)."""
    return cleaning.drop_header_rows(crime_records(spark, base_dir), HEADER_ROW, match="first")


def drop_header_rows_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that are not entirely made of the header names."""
    return cleaning.drop_header_rows(crime_records(spark, base_dir), HEADER_ROW, match="all")


def distinct_incident_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated rows merged, with the number of copies."""
    return cleaning.distinct_rows(crime_records(spark, base_dir))


def incident_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-issued incidents: number of versions, update span and changed columns."""
    return cleaning.version_history(crime_records(spark, base_dir), "id", "updated_on", skip_key="ID")


def key_by_primary_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record as its Primary Type and a map of the other 21 columns."""
    return key_by(crime_records(spark, base_dir), "primary_type")


def key_by_type_and_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record as (Location Description, Primary Type) and a map of the other 20 columns."""
    return key_by(crime_records(spark, base_dir), "primary_type", "location_description")


def _newest_version(spark: SparkSession, table_dir: str) -> int | None:
    commits = read_if_exists(spark, f"{table_dir}/{COMMITS}")
    return None if commits is None else commits.agg(F.max("version")).first()[0]


def read_current_incidents(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version of a current-incident table, or None before the first."""
    newest = _newest_version(spark, table_dir)
    return None if newest is None else spark.read.parquet(f"{table_dir}/version={newest}")


def _commit_version(rows: DataFrame, table_dir: str, newest: int | None) -> DataFrame:
    spark = rows.sparkSession
    version = 0 if newest is None else newest + 1
    rows.write.mode("overwrite").parquet(f"{table_dir}/version={version}")
    spark.range(version, version + 1).toDF("version").write.mode("append").parquet(f"{table_dir}/{COMMITS}")
    return spark.read.parquet(f"{table_dir}/version={version}")


def replace_current_incidents(rows: DataFrame, table_dir: str) -> DataFrame:
    """Make ``rows`` the newest committed version of a current-incident table and read it back."""
    return _commit_version(rows, table_dir, _newest_version(rows.sparkSession, table_dir))


def upsert_current_incidents(incoming: DataFrame, table_dir: str) -> DataFrame:
    """Merge incident snapshots into the current-incident table keyed by ID.

    A newer Updated On replaces the stored row, an older or equal one never
    does, so rerunning with the same input leaves the rows unchanged;
    ``n_versions`` counts the versions among ``incoming``. Each upsert writes
    the next numbered version and then commits it by adding its number to a
    small table; readers take the newest committed version, and a version
    left without a commit is written anew by the next upsert.
    """
    spark = incoming.sparkSession
    columns = list(CRIME_TABLE_COLUMNS)
    newest = _newest_version(spark, table_dir)
    if newest is None:
        merged = cleaning.latest_versions(incoming.select(*columns), "id", "updated_on", skip_key="ID")
    else:
        current = spark.read.parquet(f"{table_dir}/version={newest}")
        merged = cleaning.upsert_latest(current.select(*columns), incoming.select(*columns), "id", "updated_on",
                                        skip_key="ID", versions_col="n_versions")
    return _commit_version(merged, table_dir, newest)


def latest_incident_versions(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """One current row per incident, the latest Updated On winning, merged into
    the current-incident table at ``table_dir`` (by default a new one) and read back."""
    return upsert_current_incidents(crime_records(spark, base_dir), table_dir or scratch_path(spark, "current-incidents"))


_CRIME = "crime_records"
_TIME_12H = "'%m/%d/%Y %I:%M:%S %p'"
_ALL = ", ".join(CRIME_TABLE_COLUMNS)

TRIMMED_FIELDS_SQL = "SELECT " + ", ".join(
    f"regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS {c}" for c in CRIME_TABLE_COLUMNS
) + f" FROM {_CRIME}"

DROP_FIRST_HEADER_SQL = f"SELECT * FROM {_CRIME} WHERE id IS DISTINCT FROM 'ID'"

DROP_ALL_HEADER_SQL = f"SELECT * FROM {_CRIME} WHERE NOT coalesce(" + " AND ".join(
    f"{c} = '{h}'" for c, h in CRIME_COLUMNS) + ", false)"

DISTINCT_ROWS_SQL = f"SELECT count(*) AS n_copies, {_ALL} FROM {_CRIME} GROUP BY ALL"

LATEST_VERSIONS_SQL = f"""
WITH candidates AS (
  SELECT *, try_strptime(updated_on, {_TIME_12H}) AS ts FROM {_CRIME} WHERE id <> 'ID'
)
SELECT count(DISTINCT updated_on) OVER (PARTITION BY id) AS n_versions, {_ALL}
FROM candidates WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, updated_on DESC) = 1
"""

VERSION_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM {_CRIME} WHERE id <> 'ID')
SELECT id, count(*) AS n_versions,
       min(try_strptime(updated_on, {_TIME_12H})) AS first_updated,
       max(try_strptime(updated_on, {_TIME_12H})) AS last_updated,
       list_filter([""" + ", ".join(
    f"CASE WHEN count(DISTINCT coalesce({c}, chr(0) || 'null')) > 1 THEN '{c}' END"
    for c in CRIME_TABLE_COLUMNS if c not in ("id", "updated_on")) + """], lambda x: x IS NOT NULL) AS changed
FROM d GROUP BY id HAVING count(*) >= 2
"""
