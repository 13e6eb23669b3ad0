"""Frequency tables as they stood at past dates, rebuilt from re-issued records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freqtab.functions.text import parse_12h_timestamp
from freqtab.names import check_columns, quote
from freqtab.workspace import materialize


def _month_end(month: Column) -> Column:
    return F.last_day(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)))


def counts_as_of_month_end(df: DataFrame, key_col: str, updated_col: str, columns: Sequence[str],
                           skip_key: str | None = None) -> DataFrame:
    """``(as_of, *columns, n)``: how many keys had each value combination at the end of every month.

    At a month end each key counts once, with its latest row up to then; the
    months run from the first update to the last without gaps. Rows whose
    update time doesn't parse, or whose key is NULL or ``skip_key``, are
    ignored.

    A key's rows are folded to one per month. Each of these adds one to its
    combination in its own month and takes one away in the month of the next,
    so only changes are shuffled, and a running sum per combination, over one
    row a month at most, gives the tables.
    """
    check_columns(df.columns, [key_col, updated_col, *columns])
    updated = parse_12h_timestamp(F.col(quote(updated_col)))
    values = F.struct(*[F.col(quote(c)).alias(f"v{i}") for i, c in enumerate(columns)])
    rows = df.select(F.col(quote(key_col)).alias("key"), updated.alias("at"), F.col(quote(updated_col)).alias("text"), values.alias("values"))
    rows = rows.where("key IS NOT NULL AND at IS NOT NULL")
    if skip_key is not None:
        rows = rows.where(F.col("key") != skip_key)
    months = (rows.groupBy("key", (F.year("at") * 12 + F.month("at") - 1).alias("month"))
              .agg(F.max_by("values", F.struct("at", "text")).alias("values")))
    months = months.withColumn("next", F.lead("month").over(Window.partitionBy("key").orderBy("month")))
    steps = months.select("values", F.inline(F.array(
        F.struct(F.col("month"), F.lit(1).alias("step")), F.struct(F.col("next").alias("month"), F.lit(-1).alias("step")))))
    changes = materialize(steps.where("month IS NOT NULL").groupBy("values", "month").agg(F.sum("step").alias("step")))
    last = changes.agg(F.max("month")).scalar()
    by_month = Window.partitionBy("values").orderBy("month")
    spans = changes.select("values", "month", F.sum("step").over(by_month).alias("n"),
                           (F.coalesce(F.lead("month").over(by_month), last + 1) - 1).alias("until"))
    return (spans.where("n > 0").select("values", "n", F.explode(F.sequence("month", "until")).alias("month"))
            .select(_month_end(F.col("month")).alias("as_of"), *[F.col(f"values.v{i}").alias(c) for i, c in enumerate(columns)], "n"))
