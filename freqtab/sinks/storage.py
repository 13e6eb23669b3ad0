"""Saving frequency tables as storage tables.

A sink is a folder of Parquet tables (``<root>/<table>``) or a JDBC
database. Every save replaces the table; executors write their partitions
directly, and the number of rows written comes from an observed metric of
the same job, so nothing but that number reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from freqtab.functions.labels import storage_label
from freqtab.names import canonical_breakdowns, check_columns, check_storage_name, storage_name
from freqtab.operators.counts import count_many
from freqtab.operators.reshape import to_storage_rows
from freqtab.workspace import scratch_path


@dataclass(frozen=True)
class ParquetSink:
    """Storage tables as Parquet folders under ``root``."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"


@dataclass(frozen=True)
class JdbcSink:
    """Storage tables in a JDBC database. Credentials travel in
    ``properties`` and are never logged. Overwrite drops and recreates the
    table; each partition commits on its own, so a failed save can leave a
    partial table that the next save replaces."""

    url: str
    properties: dict = field(default_factory=dict, repr=False)
    num_partitions: int = 8
    batch_size: int = 1000


Sink = ParquetSink | JdbcSink


def save_table(rows: DataFrame, sink: Sink, table: str) -> int:
    """Replace ``table`` in the sink with ``rows``; returns rows written.

    Errors propagate; no partial success is reported.
    """
    check_storage_name(table)
    obs = Observation(f"save_{table}")
    observed = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
    if isinstance(sink, ParquetSink):
        observed.write.mode("overwrite").parquet(sink.path(table))
    elif isinstance(sink, JdbcSink):
        (observed.write.mode("overwrite")
         .option("numPartitions", sink.num_partitions)
         .option("batchsize", sink.batch_size)
         .jdbc(sink.url, table, properties=dict(sink.properties)))
    else:
        raise TypeError(f"unsupported sink {sink!r}")
    return int(obs.get["rows"])


def read_saved(spark: SparkSession, sink: Sink, table: str) -> DataFrame:
    """Read a storage table back."""
    if isinstance(sink, ParquetSink):
        return spark.read.parquet(sink.path(table))
    return spark.read.jdbc(sink.url, table, properties=dict(sink.properties))


def save_counts(counts: DataFrame, sink: Sink, names: Sequence[str] | None = None) -> tuple[str, int]:
    """Save one frequency table as storage rows; returns (table name, rows written)."""
    rows = to_storage_rows(counts, names)
    table = rows.columns[0][: -len("_category")]
    return table, save_table(rows, sink, table)


def save_all(df: DataFrame, breakdowns: Sequence[Sequence[str]], sink: Sink,
             max_concurrent_writes: int = 8) -> DataFrame:
    """Save the frequency table of every breakdown to its own storage table.

    Breakdowns are canonicalised and repeats collapse. All names are checked,
    and two breakdowns mapping to one table name rejected, before anything is
    written. The counts of all breakdowns come from one scan and are written
    once to the checkpoint folder; each table is then a filter of that
    result. One-way tables are written before two-way ones. Returns
    ``(table_name, rows_written)`` per table.
    """
    canon = canonical_breakdowns(breakdowns)
    for b in canon:
        check_columns(df.columns, b)
    check_tables(canon)
    return save_breakdown_counts(count_many(df, canon), canon, sink, max_concurrent_writes)


def check_tables(canon: Sequence[Sequence[str]]) -> list[str]:
    """Storage names of canonical breakdowns; raises before any write when a
    name is not a plain identifier or two breakdowns share one."""
    tables = [check_storage_name(storage_name(b)) for b in canon]
    if len(set(tables)) != len(tables):
        raise ValueError(f"two breakdowns share a storage table name: {tables}")
    return tables


def save_breakdown_counts(many: DataFrame, breakdowns: Sequence[Sequence[str]], sink: Sink,
                          max_concurrent_writes: int = 8) -> DataFrame:
    """Save breakdowns from an already computed :func:`count_many` result.

    The counts of the breakdowns to save are written once to the checkpoint
    folder, partitioned by breakdown, so each table's write reads only its
    own partition.
    """
    canon = canonical_breakdowns(breakdowns)
    tables = check_tables(canon)
    spark = many.sparkSession
    labels = F.array(*[F.lit("\u0000".join(b)) for b in canon])
    staged_path = scratch_path(spark, "breakdown-counts")
    (many.withColumn("_bd", F.array_position(labels, F.array_join("columns", "\u0000")))
     .where(F.col("_bd") > 0).write.partitionBy("_bd").parquet(staged_path))
    staged = spark.read.parquet(staged_path)

    def write(bt: tuple[tuple[str, ...], str]) -> tuple[str, int]:
        b, table = bt
        part = staged.where(F.col("_bd") == canon.index(b) + 1)
        rows = part.select(storage_label([F.col("key")[i] for i in range(len(b))]).alias(f"{table}_category"),
                           F.col("n").cast("bigint").alias(f"{table}_count"))
        return table, save_table(rows, sink, table)

    written: dict[str, int] = {}
    # tables of one width are independent Spark jobs and run concurrently;
    # all one-way tables are written before any two-way table, and so on
    for width in sorted({len(b) for b in canon}):
        batch = [(b, t) for b, t in zip(canon, tables) if len(b) == width]
        with ThreadPoolExecutor(max_workers=min(max_concurrent_writes, len(batch))) as pool:
            written.update(pool.map(write, batch))
    manifest = [(t, written[t]) for b, t in sorted(zip(canon, tables), key=lambda bt: len(bt[0]))]
    return many.sparkSession.createDataFrame(manifest, "table_name string, rows_written bigint")
