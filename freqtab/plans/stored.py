"""Requests answered from a few stored frequency tables instead of from all incident records."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqtab.names import CRIME_HEADER_NAMES
from freqtab.operators.counts import count_many
from freqtab.operators.stored_counts import choose_stored_counts
from freqtab.plans.crime import crime_records, with_header_names
from freqtab.plans.requests import REQUESTS_TABLE
from freqtab.sources.tables import load_table
from freqtab.workspace import scratch_path


def requested_columns(requests: DataFrame) -> DataFrame:
    """``(request_id, columns)`` of each request that names only known columns; a name given twice counts once."""
    known = F.array(*[F.lit(h) for h in CRIME_HEADER_NAMES])
    named = F.forall("cat", lambda name: name.isNotNull() & F.array_contains(known, F.coalesce(name, F.lit(""))))
    return requests.where((F.size("cat") > 0) & named).select("request_id", F.array_sort(F.array_distinct("cat")).alias("columns"))


def store_breakdowns_for_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the five frequency tables that make the logged requests cheapest, and answer the requests from them.

    Under ``out_dir``, each run replaces ``table_1`` to ``table_5`` (columns by header name, and ``n``), ``requests``
    (the columns that each request asks for), ``answers`` (the counts of each requested set of columns, see
    :func:`read_answer`) and ``chosen``, which is returned: per table its ``rank``, ``columns``, ``n_rows`` and
    ``total_cost``, the rows read for all requests with the tables so far.

    Every requested set is counted from the smallest table that has its columns. The plan has one part per table,
    however long the log is.
    """
    out_dir = out_dir or scratch_path(spark, "stored-breakdowns")
    records = with_header_names(crime_records(spark, base_dir))
    requested_columns(load_table(spark, base_dir, REQUESTS_TABLE)).write.mode("overwrite").parquet(f"{out_dir}/requests")
    asked = spark.read.parquet(f"{out_dir}/requests").groupBy("columns").agg(F.count("*").alias("n"))
    # One row per distinct set of requested columns: what people ask for, not how often or of how many records.
    times = {tuple(r.columns): r.n for r in asked.collect()}
    tables = []

    def store(counts: DataFrame) -> DataFrame:
        path = f"{out_dir}/table_{len(tables) + 1}"
        counts.write.mode("overwrite").parquet(path)
        tables.append(spark.read.parquet(path))
        return tables[-1]

    chosen = choose_stored_counts(records, times, store=store)

    sources = defaultdict(list)
    for columns in sorted(times):
        usable = [(table.n_rows, rank) for rank, table in enumerate(chosen, 1) if set(columns) <= set(table.columns)]
        sources[min(usable)[1] if usable else None].append(columns)
    answers = [count_many(records, sets) if rank is None else
               count_many(tables[rank - 1], sets, weight_col="n") for rank, sets in sources.items()]
    nothing = spark.createDataFrame([], "columns array<string>, key array<string>, n bigint")
    reduce(DataFrame.unionByName, answers, nothing).write.mode("overwrite").parquet(f"{out_dir}/answers")

    rows = [(rank, list(t.columns), t.n_rows, t.total_cost) for rank, t in enumerate(chosen, 1)]
    spark.createDataFrame(rows, "rank int, columns array<string>, n_rows bigint, total_cost bigint").write.mode("overwrite").parquet(f"{out_dir}/chosen")
    return spark.read.parquet(f"{out_dir}/chosen")


def read_answer(spark: SparkSession, out_dir: str, request_id: int) -> DataFrame:
    """``(columns, key, n)``: the stored counts that a logged request asked for; no rows if it could not be answered."""
    asked = spark.read.parquet(f"{out_dir}/requests").where(F.col("request_id") == request_id).select("columns").distinct()
    return spark.read.parquet(f"{out_dir}/answers").join(asked, "columns", "left_semi")
