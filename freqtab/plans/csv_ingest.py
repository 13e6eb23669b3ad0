"""Jobs over raw CSV deliveries stored as a table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freqtab.functions.labels import report_line
from freqtab.operators.counts import count_by
from freqtab.sources import csv_lines as cl
from freqtab.sources.csv_files import read_csv_lines, read_first_lines
from freqtab.sources.tables import load_table
from freqtab.workspace import scratch_path

LINES_TABLE = "crime_csv_lines"


def csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, LINES_TABLE)


def write_ingest(parsed: DataFrame, out_dir: str, dialect: str) -> DataFrame:
    """Write records and refused lines in one pass and return the records.

    The table at ``out_dir`` is partitioned by ``refused`` and replaced as a
    whole, so a rerun after a failure leaves nothing half written.
    """
    cl.sorted_lines(parsed, dialect).write.mode("overwrite").partitionBy("refused").parquet(out_dir)
    return parsed.sparkSession.read.parquet(out_dir).where("NOT refused").drop("line", "reason", "refused")


def read_refused(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that an ingest refused, each with its reason."""
    return spark.read.parquet(out_dir).where("refused = true").select("file_name", "line_no", "line", "reason")


def ingest_csv_verbatim(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw CSV lines to crime records with the original cell values; refused
    lines go to the quarantine with their reason. Returns the written records."""
    out_dir = out_dir or scratch_path(spark, "ingest-verbatim")
    return write_ingest(cl.parsed_lines(csv_lines(spark, base_dir)), out_dir, "verbatim")


def ingest_csv_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """CSV files on disk to crime records with the original cell values, each file under its own header.

    Under ``out_dir``, ``lines`` holds the records and the refused lines with
    their reason (see :func:`read_refused`), and ``files`` the dimensions and
    header of every file. Returns the records.
    """
    out_dir = out_dir or scratch_path(spark, "csv-folder")
    first = read_first_lines(spark, folder)
    records = write_ingest(cl.parsed_lines(read_csv_lines(spark, folder, first), first=first), f"{out_dir}/lines", "verbatim")
    cl.describe_ingested(first, spark.read.parquet(f"{out_dir}/lines")).write.mode("overwrite").parquet(f"{out_dir}/files")
    return records


def ingest_csv_standard(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw CSV lines to crime records under ordinary CSV rules (empties NULL);
    odd-quote lines go to the quarantine. Returns the written records."""
    out_dir = out_dir or scratch_path(spark, "ingest-standard")
    return write_ingest(cl.parsed_lines(csv_lines(spark, base_dir)), out_dir, "standard")


def quarantine_bad_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines the verbatim ingest refuses, each with one reason."""
    return cl.quarantine_verbatim(cl.parsed_lines(csv_lines(spark, base_dir)))


def split_csv_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line cut into its pieces, quotes and empty pieces kept."""
    return cl.split_records(csv_lines(spark, base_dir))


def name_csv_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's fields bound to its file's header names as a map."""
    return cl.name_fields(cl.parsed_lines(csv_lines(spark, base_dir)))


def validate_csv_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: header check and counts of each kind of line."""
    return cl.validate_files(cl.parsed_lines(csv_lines(spark, base_dir)))


def describe_csv_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, the dimensions and header the describe answer reports."""
    return cl.describe_files(cl.parsed_lines(csv_lines(spark, base_dir)))


def describe_csv_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """All delivered files read as one data set, as the original start-up does."""
    return cl.describe_dataset(csv_lines(spark, base_dir))


def dialect_disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells whose verbatim and standard readings differ, per line and column."""
    return cl.dialect_disagreements(cl.parsed_lines(csv_lines(spark, base_dir)))


def csv_lines_per_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every file with a good header, its own text report of Primary Type counts: ``(file_name, line_no, line)``."""
    parsed = cl.parsed_lines(csv_lines(spark, base_dir))
    counts = count_by(cl.verbatim_records(parsed), "file_name", "primary_type")
    # A report has one line per Primary Type of its file.
    order = Window.partitionBy("file_name").orderBy(F.desc("n"), F.asc_nulls_first("primary_type"))
    groups = counts.select("file_name", (F.row_number().over(order) + 1).cast("long").alias("line_no"),
                           report_line([F.col("primary_type")], F.col("n")).alias("line"))
    titles = parsed.where("line_no = 1 AND h_ok").select("file_name", F.lit(1).cast("long").alias("line_no"), F.lit("Primary Type!").alias("line"))
    return titles.unionByName(groups)
