"""Jobs over export files of several years, each with its own header layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqtab.functions.text import ascii_trim, parse_12h_timestamp
from freqtab.names import CRIME_COLUMNS
from freqtab.operators.levels import level_runs
from freqtab.sources.tables import load_table
from freqtab.sources.varied_headers import bind_headers, read_bound_lines
from freqtab.workspace import materialize, scratch_path

LINES_TABLE = "yearly_csv_lines"


def ingest_yearly_exports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export files of all years as one records table, whatever their headers look like.

    ``out_dir`` gets ``files``, with the reason for each file that was refused, and ``lines``, with the records and
    the refused lines. Returns the written records.
    """
    out_dir = out_dir or scratch_path(spark, "yearly-exports")
    lines = load_table(spark, base_dir, LINES_TABLE)
    # Written first, so that the join with the lines is planned from the headers' real size.
    bind_headers(lines).write.mode("overwrite").parquet(f"{out_dir}/files")
    headers = spark.read.parquet(f"{out_dir}/files")
    read_bound_lines(lines, headers).write.mode("overwrite").partitionBy("refused").parquet(f"{out_dir}/lines")
    return spark.read.parquet(f"{out_dir}/lines").where("NOT refused").drop("line", "reason", "refused")


def read_refused_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(file_name, refusal)`` for each file that an ingest refused as a whole."""
    return spark.read.parquet(f"{out_dir}/files").where("refusal IS NOT NULL").select("file_name", "refusal")


def read_refused_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(file_name, line_no, line, reason)`` for each line that an ingest refused."""
    return spark.read.parquet(f"{out_dir}/lines").where("refused = true").select("file_name", "line_no", "line", "reason")


def yearly_incidents(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(primary_type, occurred_at)`` of every incident in the export files, by its latest update."""
    rows = ingest_yearly_exports(spark, base_dir, out_dir).select(
        "id", parse_12h_timestamp("incident_date").alias("occurred_at"), F.upper(ascii_trim("primary_type")).alias("primary_type"),
        F.struct(parse_12h_timestamp("updated_on").alias("at"), "file_name", "line_no").alias("version"))
    usable = rows.where("id IS NOT NULL AND occurred_at IS NOT NULL AND version.at IS NOT NULL")
    return usable.groupBy("id").agg(F.max_by(F.struct("primary_type", "occurred_at"), "version").alias("row")).select("row.*")


def year_over_year_by_type(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Incidents per Primary Type and year, and the change on the year before.

    An incident counts once, by its latest update. Every type has a row for every year that any incident falls in;
    ``previous_n`` is NULL where the year before has no incidents at all.
    """
    latest = yearly_incidents(spark, base_dir, out_dir)
    counts = materialize(latest.groupBy("primary_type", F.year("occurred_at").alias("year")).agg(F.count("*").alias("n")))
    years = counts.agg(F.array_sort(F.collect_set("year"))).scalar()
    # A type has one count a year, so its counts fit a map.
    by_type = counts.groupBy("primary_type").agg(F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("counts"))
    each = by_type.select("primary_type", "counts", years.alias("years")).select("*", F.explode("years").alias("year"))
    before = F.col("year") - 1
    filled = each.select(
        "primary_type", "year", F.coalesce(F.col("counts")[F.col("year")], F.lit(0)).alias("n"),
        F.when(F.array_contains("years", before), F.coalesce(F.col("counts")[before], F.lit(0))).alias("previous_n"))
    change = F.when(F.col("previous_n") > 0, (F.col("n") - F.col("previous_n")) / F.col("previous_n"))
    return filled.withColumn("change", change)


def level_shifts_by_type(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The months in which a Primary Type's number of incidents moved to a new level and stayed there.

    One row per type and run of months at one level, see :func:`level_runs`. Files refused as a whole are reported
    under ``out_dir`` (:func:`read_refused_files`).
    """
    incidents = yearly_incidents(spark, base_dir, out_dir)
    monthly = incidents.groupBy("primary_type", F.trunc("occurred_at", "month").alias("month")).agg(F.count("*").alias("n"))
    return level_runs(materialize(monthly), "primary_type")


# DuckDB statements over the same tables. Lines are cut as the file format states it: a comma is free if an even
# number of double quotes precedes it in the line.
_OUTER = "[\\x00-\\x20]+"


def _field_sql(text: str) -> str:
    trimmed = f"regexp_replace(regexp_replace({text}, '^{_OUTER}', ''), '{_OUTER}$', '')"
    return (f"list_transform([{trimmed}], lambda t: nullif(CASE WHEN length(t) >= 2 AND t[1] = '\"' AND t[-1] = '\"' "
            "THEN replace(t[2:-2], '\"\"', '\"') ELSE t END, ''))[1]")


YEARLY_RECORDS_SQL = f"""
WITH cut AS (
  SELECT file_name, line_no, line, (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS odd,
         list_transform(regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1), lambda f: {_field_sql("f")}) AS fields
  FROM yearly_csv_lines
), head AS (
  SELECT file_name, fields AS header, list_transform(fields, lambda f: upper(f)) AS names
  FROM cut WHERE line_no = 1 AND NOT odd
), good AS (
  SELECT * FROM head
  WHERE list_contains(names, 'ID')
    AND {" AND ".join(f"len(list_filter(names, lambda n: n = '{h.upper()}')) <= 1" for _, h in CRIME_COLUMNS)}
)
SELECT file_name, line_no, {", ".join(f"fields[list_position(names, '{h.upper()}')] AS {c}" for c, h in CRIME_COLUMNS)}
FROM cut JOIN good USING (file_name)
WHERE line_no > 1 AND NOT odd AND fields IS DISTINCT FROM header AND NOT regexp_full_match(line, '[\\x00-\\x20]*')
"""

YEAR_OVER_YEAR_SQL = f"""
WITH records AS ({YEARLY_RECORDS_SQL}), latest AS (
  SELECT year(try_strptime(incident_date, '%m/%d/%Y %I:%M:%S %p')) AS year,
         upper(regexp_replace(primary_type, '^{_OUTER}|{_OUTER}$', '', 'g')) AS primary_type
  FROM records
  WHERE id IS NOT NULL AND try_strptime(incident_date, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
    AND try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') DESC, file_name DESC, line_no DESC) = 1
), filled AS (
  SELECT t.primary_type, CAST(y.year AS INT) AS year, count(l.year) AS n
  FROM (SELECT DISTINCT primary_type FROM latest) t CROSS JOIN (SELECT DISTINCT year FROM latest) y
  LEFT JOIN latest l ON l.primary_type IS NOT DISTINCT FROM t.primary_type AND l.year = y.year
  GROUP BY ALL
)
SELECT a.*, b.n AS previous_n, (a.n - b.n) / nullif(b.n, 0) AS change
FROM filled a LEFT JOIN filled b ON a.primary_type IS NOT DISTINCT FROM b.primary_type AND b.year = a.year - 1
"""
