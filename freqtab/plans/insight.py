"""Jobs that look for structure in the current incidents: typed records, patterns, dependencies, misspellings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqtab.names import HEADER_TO_COLUMN
from freqtab.operators.cleaning import latest_versions
from freqtab.operators.curation import typed_records, unreadable_cells
from freqtab.operators.hot_spots import densest_squares
from freqtab.operators.patterns import dependent_columns, frequent_combinations, near_values
from freqtab.plans.crime import crime_records, with_header_names
from freqtab.workspace import materialize, scratch_path

INCIDENT_KINDS = {
    "id": "key", "case_number": "text", "incident_date": "time", "block": "text", "iucr": "text", "primary_type": "category",
    "description": "category", "location_description": "category", "arrest": "boolean", "domestic": "boolean", "beat": "int",
    "district": "int", "ward": "int", "community_area": "int", "fbi_code": "text", "x_coordinate": "bigint", "y_coordinate": "bigint",
    "incident_year": "int", "updated_on": "time", "latitude": "double", "longitude": "double",
}
CATEGORIES = ["Primary Type", "Location Description", "Arrest", "Domestic", "District", "Ward", "Community Area", "FBI Code"]
DESCRIBED = ["iucr", "primary_type", "description", "fbi_code", "location_description", "arrest", "domestic", "beat", "district", "ward", "community_area"]
NAMED = ["primary_type", "description", "location_description"]


def current_incidents(spark: SparkSession, base_dir: str, columns: Iterable[str] = ("*",)) -> DataFrame:
    """One row per incident, the latest update winning, all columns as text.

    Whole rows are moved to find the newest, so callers name the ``columns`` they need, ``id`` and ``updated_on`` included.
    """
    return latest_versions(crime_records(spark, base_dir).select(*columns), "id", "updated_on", skip_key="ID", versions_col=None)


def curated(incidents: DataFrame, texts_col: str | None = None) -> DataFrame:
    """Current incidents with typed columns; ``id`` stays as it is."""
    return typed_records(incidents, INCIDENT_KINDS, texts_col).withColumnsRenamed({"incident_date": "occurred_at", "updated_on": "updated_at"})


def curate_incidents(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current incidents as a typed table, ready for analysis by time, place and category.

    Under ``out_dir``, ``incidents`` holds the table, divided by month of
    occurrence, and ``unreadable`` every cell that could not be read, with its
    incident, column and original text. Returns the table.
    """
    out_dir = out_dir or scratch_path(spark, "curated-incidents")
    # Typed rows are kept with the texts that could not be read, so the report needs no join with the original rows.
    typed = materialize(curated(current_incidents(spark, base_dir, INCIDENT_KINDS), "texts"))
    by_month = typed.drop("texts").withColumn("month", F.date_format("occurred_at", "yyyy-MM"))
    by_month.write.mode("overwrite").partitionBy("month").parquet(f"{out_dir}/incidents")
    unreadable_cells(typed, "texts", "id").write.mode("overwrite").parquet(f"{out_dir}/unreadable")
    return spark.read.parquet(f"{out_dir}/incidents").drop("month")


def frequent_value_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combinations of category values, of any width, that at least one percent of the current incidents share."""
    columns = ["id", "updated_on", *[HEADER_TO_COLUMN[c] for c in CATEGORIES]]
    return frequent_combinations(with_header_names(current_incidents(spark, base_dir, columns)), CATEGORIES)


def column_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which columns of the curated incidents determine others, and how many incidents contradict that."""
    # Only these columns are moved to find the newest versions.
    records = crime_records(spark, base_dir).select("id", "updated_on", *DESCRIBED)
    incidents = latest_versions(records, "id", "updated_on", skip_key="ID", versions_col=None)
    return dependent_columns(typed_records(incidents, {c: INCIDENT_KINDS[c] for c in DESCRIBED}), DESCRIBED)


def suggest_category_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """For category values that look misspelt, the value within two edits that most incidents have."""
    incidents = curated(current_incidents(spark, base_dir)).select(*NAMED)
    cells = incidents.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in NAMED])))
    counts = materialize(cells.where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count("*").alias("n")))
    best = (near_values(counts).where("n_near > n").groupBy("column_name", "value", "n")
            .agg(F.min(F.struct((-F.col("n_near")).alias("less"), "edits", "near")).alias("best")))
    return best.select("column_name", "value", F.col("best.near").alias("suggestion"), "best.edits", "n", (-F.col("best.less")).alias("n_suggestion"))


def hot_spots_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every Primary Type, the square of the city where it is most concentrated compared with all incidents."""
    squares = densest_squares(curated(current_incidents(spark, base_dir)), "primary_type", "x_coordinate", "y_coordinate")
    return squares.withColumnRenamed("side", "side_feet").select(
        "primary_type", "x_min", "y_min", "side_feet", "n_type", "n_all", "expected", "score")
