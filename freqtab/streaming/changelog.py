"""Keyed tables maintained by streaming queries.

Each micro-batch writes the rows it changed to ``<path>/batch_id=<id>``,
replacing that folder, so a batch replayed after a failure (Structured
Streaming replays the last uncommitted batch with the same id) rewrites its
own output instead of adding to it. Only rows that changed are written per
batch, never the whole table. Readers see, for each key, the row of the
latest batch (or, for snapshots, the newest version by its own ordering).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freqtab.sources.tables import read_if_exists

BATCH_COL = "batch_id"


def write_batch(changes: DataFrame, path: str, batch_id: int) -> None:
    """Replace the output of micro-batch ``batch_id`` with ``changes``."""
    changes.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}")


SNAPSHOT_DIR = "_snapshot"
SNAPSHOT_COL = "through_batch"


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """All batches written so far, with their ``batch_id``; None before the first.

    Folders starting with ``_`` (snapshots) are not part of the log.
    """
    return read_if_exists(spark, path)


def _latest_snapshot(spark: SparkSession, path: str) -> tuple[int, DataFrame] | None:
    snaps = read_if_exists(spark, f"{path.rstrip('/')}/{SNAPSHOT_DIR}")
    if snaps is None:
        return None
    through = snaps.agg(F.max(SNAPSHOT_COL)).first()[0]
    if through is None:
        return None
    rows = snaps.where(F.col(SNAPSHOT_COL) == through).drop(SNAPSHOT_COL)
    return through, rows.withColumn(BATCH_COL, F.lit(through).cast("int"))


def read_table(spark: SparkSession, path: str, keys: Sequence[str], order: Column | None = None) -> DataFrame | None:
    """The maintained table: the latest snapshot, if any, plus the batches
    after it, resolved to one row per key. Only batches newer than the
    snapshot are read (partition pruning on ``batch_id``)."""
    log = read_log(spark, path)
    if log is None:
        return None
    snap = _latest_snapshot(spark, path)
    if snap is not None:
        through, rows = snap
        log = rows.unionByName(log.where(F.col(BATCH_COL) > through).select(*rows.columns))
    return latest_per_key(log, keys, order)


def compact(spark: SparkSession, path: str, keys: Sequence[str], order: Column | None = None) -> int | None:
    """Write the current table as a snapshot through the newest batch, so
    later reads skip every batch up to it. Returns that batch id.

    Old batch folders stay where they are; removing them is left to the
    storage's own retention.
    """
    log = read_log(spark, path)
    if log is None:
        return None
    through = log.agg(F.max(BATCH_COL)).first()[0]
    current = read_table(spark, path, keys, order)
    (current.write.mode("overwrite")
     .parquet(f"{path.rstrip('/')}/{SNAPSHOT_DIR}/{SNAPSHOT_COL}={through}"))
    return through


def latest_per_key(log: DataFrame, keys: Sequence[str], order: Column | None = None) -> DataFrame:
    """For each key the row with the greatest ``order`` (default: batch id).

    A ``max_by`` partial aggregate: each task folds its rows per key before
    the shuffle, so a key updated in many batches costs one row per task.
    """
    cols = [c for c in log.columns if c != BATCH_COL]
    order = order if order is not None else F.col(BATCH_COL)
    agg = log.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row"))
    return agg.select(*[F.col("_row").getField(c).alias(c) for c in cols])


def run_available(stream: DataFrame, checkpoint: str, handle_batch, output_mode: str = "update",
                  once_per_trigger: bool = False):
    """Run a streaming query over everything available now, then stop.

    Progress and state are kept at ``checkpoint``; starting again with the
    same checkpoint resumes after the last committed batch.
    """
    writer = (stream.writeStream.foreachBatch(handle_batch).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    query = writer.trigger(once=True).start() if once_per_trigger else writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
