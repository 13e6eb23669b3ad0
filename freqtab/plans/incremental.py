"""Delivery-driven incremental jobs over raw CSV files.

A delivery record says a file arrived. Files are taken in order of their
first delivery; a file delivered again is not taken again, a file without a
delivery row is not taken, a delivery naming no file takes nothing.

Progress lives in ``state_dir``: each increment ``k`` first writes its output
(``records/batch=k`` or ``counts/batch=k``) and then, as its commit, the
list of files it took (``files/batch=k``). Readers only see increments
whose file list exists, so a stop at any point loses nothing and loads
nothing twice: the next run redoes the uncommitted increment with the same
number and overwrites its partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqtab.sources import csv_lines as cl
from freqtab.sources.tables import load_table
from freqtab.streaming.changelog import read_log
from freqtab.workspace import materialize, scratch_path

DELIVERIES_TABLE = "csv_deliveries"
LINES_TABLE = "crime_csv_lines"


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per delivered file with its first delivery time."""
    return deliveries.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))


def pending_files(present: DataFrame, deliveries: DataFrame, taken: DataFrame | None) -> DataFrame:
    """Delivered files that are ``present`` and not yet taken, with first delivery time."""
    pending = first_deliveries(deliveries).join(present, "file_name", "left_semi")
    if taken is not None:
        pending = pending.join(taken.select("file_name"), "file_name", "left_anti")
    return pending


def _committed(spark: SparkSession, state_dir: str) -> DataFrame | None:
    return read_log(spark, f"{state_dir}/files")


def _next_increment(pending: DataFrame, committed: DataFrame | None, max_files: int | None) -> tuple[int, DataFrame]:
    batch = 0 if committed is None else (committed.agg(F.max("batch")).first()[0] + 1)
    chosen = pending
    if max_files is not None:
        # the earliest deliveries first, ties by file name: a per-task top-k and a final merge
        chosen = pending.orderBy(F.col("delivered_at"), F.col("file_name")).limit(max_files)
    return batch, chosen


def present_files(lines: DataFrame) -> DataFrame:
    """The names of all files in a table of lines, stored so that increments don't look for them again."""
    return materialize(lines.select("file_name").distinct())


def lines_of(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """The lines of the chosen files. First and last name reach the scan, which skips what is stored outside of them."""
    first, last = chosen.agg(F.min("file_name"), F.max("file_name")).first()
    return lines.where(F.col("file_name").between(first, last)).join(chosen.select("file_name"), "file_name", "left_semi")


def ingest_increment(lines: DataFrame, deliveries: DataFrame, state_dir: str, max_files: int | None = None,
                     present: DataFrame | None = None) -> int:
    """Load the next delivered files into the records table; returns files taken.

    Records are the standard CSV reading of each file, with the file's first
    delivery time. ``present`` are the names of the files in ``lines``, if known.
    """
    spark = lines.sparkSession
    committed = _committed(spark, state_dir)
    batch, chosen = _next_increment(pending_files(present or present_files(lines), deliveries, committed), committed, max_files)
    chosen = chosen.persist()
    try:
        n = chosen.count()
        if n == 0:
            return 0
        taken_lines = lines_of(lines, chosen)
        records = cl.ingest_standard(taken_lines).join(chosen, "file_name")
        cols = ["file_name", "line_no", "delivered_at"] + [c for c in records.columns
                                                          if c not in ("file_name", "line_no", "delivered_at")]
        records.select(*cols).write.mode("overwrite").parquet(f"{state_dir}/records/batch={batch}")
        chosen.write.mode("overwrite").parquet(f"{state_dir}/files/batch={batch}")
        return n
    finally:
        chosen.unpersist()


def read_records(spark: SparkSession, state_dir: str) -> DataFrame:
    """The records table: rows of committed increments only."""
    committed = _committed(spark, state_dir)
    records = read_log(spark, f"{state_dir}/records")
    if committed is None or records is None:
        raise FileNotFoundError(f"nothing loaded under {state_dir}")
    done = committed.select("batch").distinct()
    # one row per committed increment: a bound set by the number of runs
    return records.join(F.broadcast(done), "batch", "left_semi").drop("batch")


def incremental_csv_ingest(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Load every newly delivered file, ``max_files`` per increment, and
    return the records table."""
    state_dir = state_dir or scratch_path(spark, "incremental-ingest")
    lines, deliveries = load_table(spark, base_dir, LINES_TABLE), load_table(spark, base_dir, DELIVERIES_TABLE)
    present = present_files(lines)
    while ingest_increment(lines, deliveries, state_dir, max_files, present):
        pass
    return read_records(spark, state_dir)


def refresh_increment(lines: DataFrame, deliveries: DataFrame, state_dir: str, keys: list[str],
                      max_files: int | None = None, present: DataFrame | None = None) -> int:
    """Count the next delivered files and merge them into the saved table.

    Only the new files are counted; the new table version is the previous
    committed version plus those counts, summed per group.
    """
    spark = lines.sparkSession
    committed = _committed(spark, state_dir)
    batch, chosen = _next_increment(pending_files(present or present_files(lines), deliveries, committed), committed, max_files)
    chosen = chosen.persist()
    try:
        n = chosen.count()
        if n == 0:
            return 0
        taken_lines = lines_of(lines, chosen)
        delta = cl.ingest_standard(taken_lines).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        if committed is not None:
            previous = read_counts(spark, state_dir)
            delta = previous.unionByName(delta).groupBy(*keys).agg(F.sum("n").alias("n"))
        delta.write.mode("overwrite").parquet(f"{state_dir}/counts/batch={batch}")
        chosen.write.mode("overwrite").parquet(f"{state_dir}/files/batch={batch}")
        return n
    finally:
        chosen.unpersist()


def read_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The saved count table: the version of the latest committed increment."""
    committed = _committed(spark, state_dir)
    if committed is None:
        raise FileNotFoundError(f"nothing counted under {state_dir}")
    latest = committed.agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{state_dir}/counts/batch={latest}")


def incremental_breakdown_refresh(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                                  max_files: int | None = None) -> DataFrame:
    """Keep the Location Description by Primary Type counts current as files
    are delivered, counting each file once; returns the saved table."""
    state_dir = state_dir or scratch_path(spark, "incremental-refresh")
    lines, deliveries = load_table(spark, base_dir, LINES_TABLE), load_table(spark, base_dir, DELIVERIES_TABLE)
    keys = ["location_description", "primary_type"]
    present = present_files(lines)
    while refresh_increment(lines, deliveries, state_dir, keys, max_files, present):
        pass
    return read_counts(spark, state_dir)


def reconcile_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery records against files present: missing, unannounced, resent, ok.

    Both sides are first reduced to one row per file, then joined.
    """
    present = load_table(spark, base_dir, LINES_TABLE).select("file_name").distinct().withColumn("present", F.lit(True))
    delivered = load_table(spark, base_dir, DELIVERIES_TABLE).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"))
    both = present.join(delivered, "file_name", "full_outer")
    n = F.coalesce(F.col("n_deliveries"), F.lit(0)).cast("bigint")
    is_present = F.coalesce(F.col("present"), F.lit(False))
    status = (F.when(~is_present, "missing_file").when(n == 0, "unannounced")
              .when(n > 1, "resent").otherwise("ok"))
    return both.select("file_name", is_present.alias("present"), n.alias("n_deliveries"),
                       "first_delivered_at", "last_delivered_at", status.alias("status"))


RECONCILED_DELIVERIES_SQL = """
WITH p AS (SELECT DISTINCT file_name FROM crime_csv_lines),
d AS (SELECT file_name, count(*) AS n, min(delivered_at) AS f, max(delivered_at) AS l
      FROM csv_deliveries GROUP BY file_name)
SELECT coalesce(p.file_name, d.file_name) AS file_name, p.file_name IS NOT NULL AS present,
       coalesce(d.n, 0) AS n_deliveries, d.f AS first_delivered_at, d.l AS last_delivered_at,
       CASE WHEN p.file_name IS NULL THEN 'missing_file' WHEN coalesce(d.n, 0) = 0 THEN 'unannounced'
            WHEN d.n > 1 THEN 'resent' ELSE 'ok' END AS status
FROM p FULL OUTER JOIN d ON p.file_name = d.file_name
"""
