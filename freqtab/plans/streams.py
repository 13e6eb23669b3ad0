"""Streaming jobs over the data folder's tables, read as streams of appended files.

Each job keeps its checkpoint and maintained table in ``state_dir`` (a fresh
folder under the checkpoint directory by default), processes all available
input, and returns the maintained table read back. Running a job again with
the same ``state_dir`` resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqtab.functions.text import ascii_trim
from freqtab.names import canonical
from freqtab.plans.crime import CRIME_TABLE
from freqtab.sources.tables import stream_table
from freqtab.streaming import jobs
from freqtab.workspace import scratch_path


def _state(spark: SparkSession, name: str, state_dir: str | None) -> str:
    return state_dir or scratch_path(spark, name)


def streaming_count_by_type(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running count of crime records per Primary Type as records arrive."""
    state = _state(spark, "stream-type-counts", state_dir)
    jobs.running_counts(stream_table(spark, base_dir, CRIME_TABLE).select("primary_type"), ["primary_type"], state)
    return jobs.read_running_counts(spark, ["primary_type"], state)


def events_streaming_type_counts(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running count of events per event type, the events table read as a stream."""
    state = _state(spark, "stream-event-counts", state_dir)
    jobs.running_counts(stream_table(spark, base_dir, "events").select("event_type"), ["event_type"], state)
    return jobs.read_running_counts(spark, ["event_type"], state)


def streaming_daily_type_counts(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Records per day of occurrence and Primary Type; late rows update their day."""
    state = _state(spark, "stream-daily-counts", state_dir)
    rows = jobs.daily_counts_stream(stream_table(spark, base_dir, CRIME_TABLE), "incident_date", "primary_type")
    jobs.running_counts(rows, ["day", "primary_type"], state)
    return jobs.read_running_counts(spark, ["day", "primary_type"], state)


def streaming_saved_pair_table(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The stored Location Description by Primary Type table, kept current."""
    state = _state(spark, "stream-pair-table", state_dir)
    cols = ["location_description", "primary_type"]
    jobs.running_counts(stream_table(spark, base_dir, CRIME_TABLE).select(*cols), cols, state)
    return jobs.saved_pair_table(spark, canonical(["Primary Type", "Location Description"]), cols, state)


def streaming_latest_versions(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The current-incident table maintained from a stream of snapshots."""
    state = _state(spark, "stream-current-incidents", state_dir)
    jobs.latest_rows(stream_table(spark, base_dir, CRIME_TABLE), "id", "updated_on", "ID", state)
    return jobs.read_latest_rows(spark, "id", "updated_on", state)


def streaming_arrest_rates(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Incidents, arrests and arrest rate of every Primary Type, corrected versions replacing what was counted before."""
    state = _state(spark, "stream-arrest-rates", state_dir)
    jobs.running_shares(stream_table(spark, base_dir, CRIME_TABLE), "id", "updated_on", F.upper(ascii_trim("primary_type")),
                        F.lower("arrest") == "true", "ID", state)
    return jobs.read_running_shares(spark, state).withColumnsRenamed(
        {"member_of": "primary_type", "n": "n_incidents", "n_flagged": "n_arrests", "share": "arrest_rate"})


def streaming_csv_ingest(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """CSV files ingested under the standard rules as they land, restartable."""
    state = _state(spark, "stream-csv-ingest", state_dir)
    jobs.ingest_csv_stream(stream_table(spark, base_dir, "crime_csv_lines"), state)
    return jobs.read_ingested(spark, state)


# DuckDB statements for the final state of the maintained tables, which
# equals the batch answer over all rows.
DAILY_TYPE_COUNTS_SQL = """
SELECT CAST(try_strptime(incident_date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS day, primary_type, count(*) AS n
FROM crime_records WHERE try_strptime(incident_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL GROUP BY 1, 2
"""

ARREST_RATES_SQL = r"""
WITH latest AS (
  SELECT upper(regexp_replace(primary_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS primary_type,
         coalesce(lower(arrest) = 'true', false)::INT AS arrested
  FROM crime_records
  WHERE id <> 'ID' AND try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC) = 1
)
SELECT primary_type, count(*) AS n_incidents, sum(arrested) AS n_arrests, avg(arrested) AS arrest_rate FROM latest GROUP BY 1
"""

CURRENT_INCIDENTS_SQL = """
SELECT * EXCLUDE (ts) FROM (
  SELECT *, try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') AS ts FROM crime_records WHERE id <> 'ID'
) WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, updated_on DESC) = 1
"""
