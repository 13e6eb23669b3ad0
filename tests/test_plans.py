"""Plan shape: pruned scans, map-side aggregation, one scan for many breakdowns, no Python UDFs."""

import inspect

import pytest
from pyspark.sql import functions as F

from freqtab.operators.cleaning import distinct_rows, latest_versions
from freqtab.operators.counts import count_by, count_many, order_by_count
from freqtab.operators.profiles import heavy_values
from freqtab.plans import cleaning, counting, csv_ingest, profiling, reporting


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_count_by_reads_only_keys_and_aggregates_before_shuffle(spark, sf01):
    df = spark.read.parquet(f"{sf01}/crime_records.parquet")
    text = plan(count_by(df, "primary_type", "location_description"))
    assert "partial_count" in text
    scan = [line for line in text.split("\n") if "FileScan" in line][0]
    assert "ReadSchema: struct<primary_type:string,location_description:string>" in scan


def test_count_many_scans_once(spark, sf01):
    df = spark.read.parquet(f"{sf01}/orders.parquet")
    text = plan(count_many(df, [["o_orderstatus"], ["o_orderpriority"], ["o_orderstatus", "o_orderpriority"]]))
    assert text.count("FileScan") == 1


READ_ONLY_JOBS = [f for m in (counting, profiling, cleaning, csv_ingest) for _, f in inspect.getmembers(m, inspect.isfunction)
                  if f.__module__ == m.__name__ and list(inspect.signature(f).parameters)[:2] == ["spark", "base_dir"]
                  and not f.__name__.startswith(("ingest_", "latest_"))]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[f.__name__ for f in READ_ONLY_JOBS])
def test_no_python_udfs(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_report_lines_numbered_without_a_global_window(spark, sf001):
    text = plan(reporting.report_lines_location_type(spark, sf001))
    assert "SinglePartition" not in text.split("BroadcastExchange")[0]


def test_skewed_key_is_counted_exactly(spark):
    # one key holds a third of the rows
    n = 30000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string"))).alias("key"),
        F.when(F.col("id") % 3 == 0, F.lit("ID1")).otherwise(F.col("id").cast("string")).alias("id"),
        F.format_string("01/%02d/2015 01:00:00 PM", (F.col("id") % 28 + 1).cast("int")).alias("updated_on"))
    counts = dict(order_by_count(count_by(df, "key")).collect())
    assert counts["HOT"] == n // 3 and sum(counts.values()) == n
    assert heavy_values(df, "key", 0.3).collect()[0].key == "HOT"
    latest = latest_versions(df, "id", "updated_on").where(F.col("id") == "ID1").first()
    assert latest.n_versions == 28 and latest.updated_on == "01/28/2015 01:00:00 PM"
    assert distinct_rows(df).where(F.col("id") == "ID1").agg(F.sum("n_copies")).first()[0] == n // 3
