"""The nightly refresh of the current incidents, and their publication as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqtab.functions.text import parse_12h_timestamp, split_verbatim
from freqtab.names import COLUMN_TO_HEADER, CRIME_HEADER_NAMES, CRIME_TABLE_COLUMNS
from freqtab.operators.counts import count_by
from freqtab.plans.cleaning import latest_incident_versions, replace_current_incidents
from freqtab.plans.crime import crime_records, with_header_names
from freqtab.plans.csv_ingest import ingest_csv_standard
from freqtab.sinks.csv_export import write_csv_files
from freqtab.sinks.storage import ParquetSink, Sink, save_counts
from freqtab.workspace import scratch_path


def merge_delivered(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per incident out of stored records and newly delivered ones, the latest Updated On winning.

    At equal times a stored record wins, then the greatest file name and line number. ``file_name`` tells where a row
    came from, NULL for stored records. Rows without an ID or a readable Updated On, and stray headers, are left out.
    """
    columns = list(CRIME_TABLE_COLUMNS)
    both = stored.select(*columns, F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no")).unionByName(
        delivered.select(*columns, "file_name", "line_no"))
    at = parse_12h_timestamp("updated_on")
    candidates = both.where((F.col("id") != "ID") & at.isNotNull())
    newest = F.struct(at, F.col("file_name").isNull(), "file_name", "line_no")
    winners = candidates.groupBy(F.col("id").alias("key")).agg(F.max_by(F.struct(*columns, "file_name"), newest).alias("row"))
    return winners.select("row.*")


def refresh_current_incidents(spark: SparkSession, base_dir: str, table_dir: str | None = None, ingest_dir: str | None = None,
                              sink: Sink | None = None) -> DataFrame:
    """Merge new CSV files into the stored records and bring the saved pair counts up to date.

    ``ingest_dir`` gets the lines read, the refused ones with their reason; ``table_dir`` the new version of the
    current-incident table, which is returned; ``sink`` its Location Description by Primary Type counts.
    """
    delivered = ingest_csv_standard(spark, base_dir, ingest_dir)
    merged = merge_delivered(crime_records(spark, base_dir), delivered)
    current = replace_current_incidents(merged, table_dir or scratch_path(spark, "current-incidents"))
    pairs = count_by(with_header_names(current), "Location Description", "Primary Type")
    save_counts(pairs, sink or ParquetSink(scratch_path(spark, "storage")))
    return current


def publish_current_incidents_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current incidents as CSV files with export headers; returns ``(id, line)`` as read back from them."""
    out_dir = out_dir or scratch_path(spark, "published-csv")
    write_csv_files(latest_incident_versions(spark, base_dir), out_dir, COLUMN_TO_HEADER)
    lines = spark.read.option("lineSep", "\n").text(out_dir).where(F.col("value") != ",".join(CRIME_HEADER_NAMES))
    first = F.get(split_verbatim("value"), F.lit(0))
    unquoted = F.when(F.col("first").startswith('"'), F.replace(F.expr("substring(first, 2, length(first) - 2)"), F.lit('""'), F.lit('"')))
    return lines.select("value", first.alias("first")).select(F.coalesce(unquoted, F.col("first")).alias("id"), F.col("value").alias("line"))


_UPDATED = "try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p')"
_COLUMNS = ", ".join(CRIME_TABLE_COLUMNS)

PUBLISHED_LINES_SQL = f"""
SELECT id, concat_ws(',', {", ".join(
    f"CASE WHEN {c} LIKE '%,%' OR {c} LIKE '%\"%' THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE coalesce({c}, '') END"
    for c in CRIME_TABLE_COLUMNS)}) AS line
FROM (
  SELECT {", ".join(f"translate({c}, chr(13) || chr(10), '  ') AS {c}" for c in CRIME_TABLE_COLUMNS)}
  FROM crime_records WHERE id <> 'ID' AND {_UPDATED} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_UPDATED} DESC) = 1
)
"""
