"""Reports and storage tables: the counting service's text answers and saves.

A report is a title and one line per group in report order. A save writes a
breakdown's storage rows ``(<t>_category, <t>_count)`` to table ``<t>``.
Sinks default to a fresh folder under the checkpoint directory; pass one to
write elsewhere (a Parquet folder or a JDBC database).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqtab.functions.labels import storage_label
from freqtab.names import canonical_breakdowns, check_columns, storage_name
from freqtab.operators.counts import count_by, count_many
from freqtab.operators.reshape import report_lines, report_title, to_storage_rows
from freqtab.plans.crime import crime_records, with_header_names
from freqtab.sinks.storage import (
    ParquetSink,
    Sink,
    read_saved,
    save_all,
    save_breakdown_counts,
    save_counts,
    save_table,
)
from freqtab.sinks.text import write_report_text
from freqtab.sources.tables import load_table
from freqtab.workspace import materialize, scratch_path


def default_sink(spark: SparkSession, name: str) -> ParquetSink:
    return ParquetSink(scratch_path(spark, name))


def breakdown_tables(df: DataFrame, breakdowns: Sequence[Sequence[str]]) -> Iterator[tuple[tuple[str, ...], DataFrame]]:
    """The frequency table of each breakdown, all counted in one scan.

    The counts of every breakdown are computed together and written once to
    the checkpoint folder; each table is a filter of that result, with one
    column per name and the count ``n``.
    """
    canon = canonical_breakdowns(breakdowns)
    many = materialize(count_many(df, canon))
    for b in canon:
        part = many.where(F.col("columns") == F.array(*[F.lit(c) for c in b]))
        yield b, part.select(*[F.col("key")[i].alias(f"k{i}") for i in range(len(b))], "n")


def report_lines_location_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Location Description by Primary Type report, one row per line."""
    counts = count_by(with_header_names(crime_records(spark, base_dir)), "Primary Type", "Location Description")
    return report_lines(counts)


def report_lines_primary_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-way Primary Type report, one row per line."""
    return report_lines(count_by(with_header_names(crime_records(spark, base_dir)), "Primary Type"))


def documents_lang_source_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents counted by language and source, as a text report."""
    return report_lines(count_by(load_table(spark, base_dir, "documents"), "lang", "source"))


def storage_rows_location_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location Description by Primary Type counts as storable label and count rows."""
    counts = count_by(with_header_names(crime_records(spark, base_dir)), "Primary Type", "Location Description")
    return to_storage_rows(counts)


def storage_label_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels that two or more distinct groups of one breakdown would share.

    The three pair breakdowns of Primary Type, Description and Location
    Description are counted in one scan; labels are then grouped per
    breakdown, one row per group entering that aggregation.
    """
    df = with_header_names(crime_records(spark, base_dir))
    names = ["Primary Type", "Description", "Location Description"]
    pairs = [[a, b] for i, a in enumerate(names) for b in names[i + 1:]]
    many = count_many(df, pairs)
    labelled = many.select(F.array_join("columns", " x ").alias("breakdown"),
                           storage_label([F.col("key")[0], F.col("key")[1]]).alias("label"), "n")
    grouped = labelled.where(F.col("label").isNotNull()).groupBy("breakdown", "label").agg(
        F.count(F.lit(1)).alias("n_groups"), F.sum("n").alias("n_rows"))
    return grouped.where(F.col("n_groups") >= 2)


def save_primary_type_counts(spark: SparkSession, base_dir: str, sink: Sink | None = None) -> DataFrame:
    """Save the Primary Type table as storage table ``primary_type`` and read it back."""
    sink = sink or default_sink(spark, "storage")
    counts = count_by(with_header_names(crime_records(spark, base_dir)), "Primary Type")
    table, _ = save_counts(counts, sink)
    return read_saved(spark, sink, table)


def save_location_type_counts(spark: SparkSession, base_dir: str, sink: Sink | None = None) -> DataFrame:
    """Save the Location Description by Primary Type table and read it back."""
    sink = sink or default_sink(spark, "storage")
    counts = count_by(with_header_names(crime_records(spark, base_dir)), "Primary Type", "Location Description")
    table, _ = save_counts(counts, sink)
    return read_saved(spark, sink, table)


SAVED_BREAKDOWNS = (("Primary Type",), ("Location Description",), ("Primary Type", "Location Description"),
                    ("Location Description", "Primary Type"), ("Arrest", "Primary Type"))


def save_all_breakdowns(spark: SparkSession, base_dir: str, sink: Sink | None = None) -> DataFrame:
    """Save several breakdowns, each to its own table; rows written per table."""
    sink = sink or default_sink(spark, "storage")
    return save_all(with_header_names(crime_records(spark, base_dir)), SAVED_BREAKDOWNS, sink)


def report_breakdowns(df: DataFrame, breakdowns: Sequence[Sequence[str]], sink: Sink | None = None) -> DataFrame:
    """The counting service's answer for several breakdowns, as ``(line_no, line)``.

    For each breakdown (canonical, repeats once): an empty line, the title
    and one line per group in report order. With a sink, every breakdown is
    saved to its own table and a last line ``G records saved to db!`` gives
    the rows written. All breakdowns are counted in one scan; each section's
    first line number comes from the group counts (one row per breakdown).
    """
    spark = df.sparkSession
    canon = canonical_breakdowns(breakdowns)
    for b in canon:
        check_columns(df.columns, b)
    many = materialize(count_many(df, canon))
    sizes = {tuple(r.columns): r.n for r in many.groupBy("columns").agg(F.count(F.lit(1)).alias("n")).collect()}
    sections, line_no = [], 1
    for b in canon:
        part = many.where(F.col("columns") == F.array(*[F.lit(c) for c in b]))
        table = part.select(*[F.col("key")[i].alias(f"k{i}") for i in range(len(b))], "n")
        head = spark.createDataFrame([(line_no, ""), (line_no + 1, report_title(list(b)))],
                                     "line_no bigint, line string")
        groups = report_lines(table, b, first_line_no=line_no + 2).select("line_no", "line")
        sections.append(head.unionByName(groups))
        line_no += 2 + sizes.get(b, 0)
    if sink is not None:
        written = sum(r.rows_written for r in save_breakdown_counts(many, canon, sink).collect())
        sections.append(spark.createDataFrame([(line_no, f"{written} records saved to db!")],
                                              "line_no bigint, line string"))
    out = sections[0]
    for section in sections[1:]:
        out = out.unionByName(section)
    return out


def run_report(spark: SparkSession, base_dir: str, sink: Sink | None = None,
               report_dir: str | None = None) -> DataFrame:
    """Count the crime records by Primary Type and Location Description,
    save the table, write the report as text and return its lines."""
    sink = sink or default_sink(spark, "storage")
    report_dir = report_dir or scratch_path(spark, "report")
    records = with_header_names(crime_records(spark, base_dir))
    lines = materialize(report_breakdowns(records, [["Primary Type", "Location Description"]], sink))
    write_report_text(lines, report_dir)
    return lines


EXPORTED_BREAKDOWNS = (("Primary Type",), ("Location Description", "Primary Type"), ("Arrest", "Primary Type"))


def export_report_text(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one text report per breakdown (title first, then groups in
    order) and return all their lines as ``(report, line_no, line)``."""
    out_dir = out_dir or scratch_path(spark, "reports")
    df = with_header_names(crime_records(spark, base_dir))
    results = []
    for names, table in breakdown_tables(df, EXPORTED_BREAKDOWNS):
        title = report_title(list(names))
        groups = report_lines(table, names, first_line_no=2).select("line_no", "line")
        lines = spark.createDataFrame([(1, title)], "line_no bigint, line string").unionByName(groups)
        lines = materialize(lines.select(F.lit(title[:-1]).alias("report"), "line_no", "line"))
        write_report_text(lines, f"{out_dir}/{storage_name(names)}", one_file=True)
        results.append(lines)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def csv_breakdown_report_job(spark: SparkSession, base_dir: str, sink: Sink | None = None,
                             work_dir: str | None = None) -> DataFrame:
    """From raw CSV lines: verbatim ingest (refused lines quarantined), count
    by Primary Type and Location Description, save, and print the report."""
    from freqtab.plans.csv_ingest import csv_lines, write_ingest
    from freqtab.sources.csv_lines import parsed_lines

    work_dir = work_dir or scratch_path(spark, "csv-report")
    sink = sink or ParquetSink(f"{work_dir}/storage")
    records = with_header_names(write_ingest(parsed_lines(csv_lines(spark, base_dir)), f"{work_dir}/ingest", "verbatim"))
    lines = materialize(report_breakdowns(records, [["Primary Type", "Location Description"]], sink))
    write_report_text(lines, f"{work_dir}/report")
    return lines


__all__ = [
    "breakdown_tables", "csv_breakdown_report_job", "documents_lang_source_report", "export_report_text",
    "report_breakdowns", "report_lines_location_type", "report_lines_primary_type", "run_report", "save_all_breakdowns",
    "save_location_type_counts", "save_primary_type_counts", "save_table", "storage_label_collisions",
    "storage_rows_location_type",
]


# DuckDB statements stating what the jobs above return.

def _line_sql(keys: list[str]) -> str:
    parts = [f"coalesce(CAST({k} AS VARCHAR), 'null')" for k in keys]
    if len(keys) == 1:
        return f"{parts[0]} || ': ' || n"
    return "'[' || " + " || ', ' || ".join(parts) + " || ']: ' || n"


def _order_sql(keys: list[str]) -> str:
    return "n DESC, " + ", ".join(f"{k} ASC NULLS FIRST" for k in keys)


def _report_sql(table: str, keys: list[str], title: str, first: int = 1) -> str:
    k = ", ".join(keys)
    return (f"SELECT '{title}' AS title, row_number() OVER (ORDER BY {_order_sql(keys)}) + {first - 1} AS line_no, "
            f"{_line_sql(keys)} AS line FROM (SELECT {k}, count(*) AS n FROM {table} GROUP BY {k})")


def _label_sql(keys: list[str]) -> str:
    return " || '_' || ".join(f"replace({k}, ' ', '_')" for k in keys)


def _storage_sql(keys: list[str], table: str) -> str:
    k = ", ".join(keys)
    return (f"SELECT {_label_sql(keys)} AS {table}_category, count(*) AS {table}_count "
            f"FROM crime_records GROUP BY {k}")


LOCATION_TYPE_REPORT_SQL = _report_sql("crime_records", ["location_description", "primary_type"],
                                       "Location Description x Primary Type!")
PRIMARY_TYPE_REPORT_SQL = _report_sql("crime_records", ["primary_type"], "Primary Type!")
DOCUMENTS_LANG_SOURCE_REPORT_SQL = _report_sql("documents", ["lang", "source"], "lang x source!")
LOCATION_TYPE_STORAGE_ROWS_SQL = _storage_sql(["location_description", "primary_type"],
                                              "location_description_primary_type")
PRIMARY_TYPE_STORAGE_ROWS_SQL = _storage_sql(["primary_type"], "primary_type")

STORAGE_LABEL_COLLISIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{title}' AS breakdown, label, count(*) AS n_groups, sum(n) AS n_rows FROM "
    f"(SELECT {_label_sql([a, b])} AS label, count(*) AS n FROM crime_records GROUP BY {a}, {b}) "
    f"WHERE label IS NOT NULL GROUP BY label HAVING count(*) >= 2"
    for title, a, b in [("Description x Location Description", "description", "location_description"),
                        ("Description x Primary Type", "description", "primary_type"),
                        ("Location Description x Primary Type", "location_description", "primary_type")])

SAVED_BREAKDOWN_ROWS_SQL = """
SELECT 'primary_type' AS table_name, count(DISTINCT primary_type) + max(CASE WHEN primary_type IS NULL THEN 1 ELSE 0 END) AS rows_written FROM crime_records
UNION ALL
SELECT 'location_description', count(DISTINCT location_description) + max(CASE WHEN location_description IS NULL THEN 1 ELSE 0 END) FROM crime_records
UNION ALL
SELECT 'location_description_primary_type', count(*) FROM (SELECT DISTINCT location_description, primary_type FROM crime_records)
UNION ALL
SELECT 'arrest_primary_type', count(*) FROM (SELECT DISTINCT arrest, primary_type FROM crime_records)
"""

RUN_REPORT_SQL = f"""
SELECT 1 AS line_no, '' AS line
UNION ALL SELECT 2, 'Location Description x Primary Type!'
UNION ALL SELECT line_no, line FROM ({_report_sql("crime_records", ["location_description", "primary_type"], "", 3)})
UNION ALL SELECT count(*) + 3, count(*) || ' records saved to db!'
  FROM (SELECT DISTINCT location_description, primary_type FROM crime_records)
"""

EXPORTED_REPORTS_SQL = f"""
SELECT 'Primary Type' AS report, 1 AS line_no, 'Primary Type!' AS line
UNION ALL SELECT 'Primary Type', line_no, line FROM ({_report_sql("crime_records", ["primary_type"], "", 2)})
UNION ALL SELECT 'Location Description x Primary Type', 1, 'Location Description x Primary Type!'
UNION ALL SELECT 'Location Description x Primary Type', line_no, line
  FROM ({_report_sql("crime_records", ["location_description", "primary_type"], "", 2)})
UNION ALL SELECT 'Arrest x Primary Type', 1, 'Arrest x Primary Type!'
UNION ALL SELECT 'Arrest x Primary Type', line_no, line
  FROM ({_report_sql("crime_records", ["arrest", "primary_type"], "", 2)})
"""
