"""The crime-incident table: loading and naming its columns by export header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqtab.names import COLUMN_TO_HEADER, HEADER_TO_COLUMN, quote
from freqtab.sources.tables import load_table

CRIME_TABLE = "crime_records"


def crime_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, CRIME_TABLE)


def with_header_names(df: DataFrame) -> DataFrame:
    """Rename table columns to export header names (``primary_type`` to ``Primary Type``)."""
    return df.select(*[F.col(quote(c)).alias(COLUMN_TO_HEADER.get(c, c)) for c in df.columns])
