"""Streaming jobs over appended rows of the crime, event and CSV line tables.

Every job takes a streaming DataFrame, a ``state_dir`` holding its
checkpoint and its maintained table, and runs until all available input is
processed. Counting jobs keep running counts in the streaming state store
(one entry per group) and write only the groups a batch changed; no
watermark is set, so no row is ever dropped as late and late rows update
earlier groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqtab.functions.labels import storage_label
from freqtab.functions.text import parse_12h_timestamp
from freqtab.names import quote, storage_name
from freqtab.operators.cleaning import latest_versions
from freqtab.sources import csv_lines as cl
from freqtab.streaming.changelog import BATCH_COL, compact, read_log, read_table, run_available, write_batch


def _paths(state_dir: str) -> tuple[str, str]:
    return f"{state_dir.rstrip('/')}/checkpoint", f"{state_dir.rstrip('/')}/table"


def running_counts(stream: DataFrame, keys: Sequence[str], state_dir: str, *, once_per_trigger: bool = False) -> None:
    """Keep ``(keys..., n)`` current as rows arrive; changed groups per batch."""
    checkpoint, table = _paths(state_dir)
    counts = stream.groupBy(*[F.col(quote(k)) for k in keys]).agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    run_available(counts, checkpoint, handle, "update", once_per_trigger)


def read_running_counts(spark, keys: Sequence[str], state_dir: str) -> DataFrame:
    """The maintained count table: each group's count from its latest batch."""
    _, table = _paths(state_dir)
    current = read_table(spark, table, keys)
    if current is None:
        raise FileNotFoundError(f"no batches written under {table}")
    return current


def compact_running_counts(spark, keys: Sequence[str], state_dir: str) -> int | None:
    """Snapshot the count table so reads no longer fold old batches."""
    return compact(spark, _paths(state_dir)[1], keys)


def daily_counts_stream(stream: DataFrame, date_col: str, key: str) -> DataFrame:
    """Rows with a parseable 12-hour timestamp, as ``(day, key)``."""
    day = F.to_date(parse_12h_timestamp(F.col(date_col)))
    return stream.select(day.alias("day"), F.col(quote(key))).where(F.col("day").isNotNull())


def saved_pair_table(spark, names: Sequence[str], columns: Sequence[str], state_dir: str) -> DataFrame:
    """The stored table of a maintained two-way count: ``(<t>_category, <t>_count)``.

    Rows are kept per group (the label alone may repeat), so no group
    appears twice whatever the batching.
    """
    table = storage_name(names)
    current = read_running_counts(spark, columns, state_dir)
    return current.select(storage_label([F.col(quote(c)) for c in columns]).alias(f"{table}_category"),
                          F.col("n").cast("bigint").alias(f"{table}_count"))


def latest_rows(stream: DataFrame, key_col: str, updated_col: str, skip_key: str | None, state_dir: str,
                *, once_per_trigger: bool = False) -> None:
    """Maintain the current row per key from a stream of snapshots.

    Each batch writes only its own winners (the newest snapshot per key in
    the batch); the table resolves keys by update time, so an older snapshot
    arriving after a newer one never replaces it. No streaming state holds a
    second copy of the table.
    """
    checkpoint, table = _paths(state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_versions(batch, key_col, updated_col, skip_key=skip_key, versions_col=None),
                    table, batch_id)

    run_available(stream, checkpoint, handle, "append", once_per_trigger)


def read_latest_rows(spark, key_col: str, updated_col: str, state_dir: str) -> DataFrame:
    _, table = _paths(state_dir)
    current = read_table(spark, table, [key_col], _update_order(updated_col))
    if current is None:
        raise FileNotFoundError(f"no batches written under {table}")
    return current


def _update_order(updated_col: str):
    return F.struct(parse_12h_timestamp(F.col(quote(updated_col))), F.col(quote(updated_col)))


def compact_latest_rows(spark, key_col: str, updated_col: str, state_dir: str) -> int | None:
    """Snapshot the current-row table so reads no longer fold old batches."""
    return compact(spark, _paths(state_dir)[1], [key_col], _update_order(updated_col))


def running_shares(stream: DataFrame, key_col: str, updated_col: str, group: Column, flag: Column, skip_key: str, state_dir: str,
                   *, once_per_trigger: bool = False) -> None:
    """Count keys and flagged keys per group, each key by its newest version, as versions arrive in any order.

    Each batch stores its own newest version per key next to those of earlier
    batches. Only keys of the batch are looked up there: a newer version takes
    back what the old one had counted and adds its own, so that corrections
    replace earlier counts; older versions and copies change nothing. The whole
    table of groups is then written anew: the one of the batch before plus the
    changes. A replayed batch reads only batches before it and rewrites its own
    folders, so it gives the same table again.
    """
    checkpoint, table = _paths(state_dir)
    seen = f"{state_dir.rstrip('/')}/versions"
    versions = stream.where(~F.col(quote(key_col)).eqNullSafe(F.lit(skip_key))).select(
        F.col(quote(key_col)).alias("key"), parse_12h_timestamp(F.col(quote(updated_col))).alias("updated"),
        group.alias("member_of"), F.coalesce(flag, F.lit(False)).alias("flagged")).where("key IS NOT NULL")
    # The whole version is compared, so that the same one wins in every batch.
    version = F.struct("updated", "member_of", "flagged")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Versions without a time sort before all others. Left out here and not before, each time is read from its text once.
        newest = batch.groupBy("key").agg(F.max(version).alias("newest")).select("key", "newest.*").where("updated IS NOT NULL")
        write_batch(newest, seen, batch_id)
        log = read_log(spark, seen)
        arrived = log.where(F.col(BATCH_COL) == batch_id).select("key", version.alias("now"))
        rates = read_log(spark, table)
        last = None if rates is None else rates.where(F.col(BATCH_COL) < batch_id).agg(F.max(BATCH_COL)).first()[0]
        if last is None:
            changes = arrived.select("now.member_of", F.lit(1).alias("n"), F.col("now.flagged").cast("int").alias("n_flagged"))
        else:
            before = (log.where(F.col(BATCH_COL) < batch_id).join(arrived.select("key"), "key", "left_semi")
                      .groupBy("key").agg(F.max(version).alias("before")))
            moved = arrived.join(before, "key", "left").where("before IS NULL OR now > before")
            moves = F.array(F.struct(F.col("now").alias("version"), F.lit(1).alias("n")), F.struct(F.col("before").alias("version"), F.lit(-1).alias("n")))
            changes = (moved.select(F.inline(moves)).where("version IS NOT NULL")
                       .select("version.member_of", "n", (F.col("version.flagged").cast("int") * F.col("n")).alias("n_flagged"))
                       .unionByName(rates.where(F.col(BATCH_COL) == last).drop(BATCH_COL)))
        write_batch(changes.groupBy("member_of").agg(F.sum("n").alias("n"), F.sum("n_flagged").alias("n_flagged")), table, batch_id)

    run_available(versions, checkpoint, handle, "append", once_per_trigger)


def read_running_shares(spark, state_dir: str) -> DataFrame:
    """The groups that have keys now: ``(member_of, n, n_flagged, share)``."""
    log = read_log(spark, _paths(state_dir)[1])
    if log is None:
        raise FileNotFoundError(f"no batches written under {state_dir}")
    last = log.agg(F.max("batch_id")).first()[0]
    return log.where((F.col("batch_id") == last) & (F.col("n") > 0)).select("member_of", "n", "n_flagged", (F.col("n_flagged") / F.col("n")).alias("share"))


def ingest_csv_stream(stream: DataFrame, state_dir: str, *, once_per_trigger: bool = False) -> None:
    """Ingest CSV files arriving whole as lines, under the standard rules.

    Each batch parses its files (header joined per file), skips files
    already loaded by earlier batches, appends its records to
    ``records/batch_id=<id>`` and records the files it loaded under
    ``files/batch_id=<id>``; odd-quote lines go to ``quarantine``. A
    replayed batch rewrites all three of its folders.
    """
    checkpoint = f"{state_dir.rstrip('/')}/checkpoint"
    records, files, quarantine = (f"{state_dir.rstrip('/')}/{p}" for p in ("records", "files", "quarantine"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = read_log(spark, files)
        # a file that comes twice in one batch brings each of its lines twice
        fresh = batch.dropDuplicates(["file_name", "line_no"])
        if done is not None:
            earlier = done.where(F.col("batch_id") < batch_id).select("file_name")
            fresh = fresh.join(earlier, "file_name", "left_anti")
        # the batch feeds three writes; keep it instead of reading the source three times
        fresh = fresh.persist()
        try:
            parsed = cl.parsed_lines(fresh)
            write_batch(cl.standard_records(parsed), records, batch_id)
            write_batch(cl.quarantine_standard(parsed), quarantine, batch_id)
            write_batch(fresh.select("file_name").distinct(), files, batch_id)
        finally:
            fresh.unpersist()

    run_available(stream, checkpoint, handle, "append", once_per_trigger)


def read_ingested(spark, state_dir: str) -> DataFrame:
    log = read_log(spark, f"{state_dir.rstrip('/')}/records")
    if log is None:
        raise FileNotFoundError(f"no batches written under {state_dir}")
    return log.drop("batch_id")
