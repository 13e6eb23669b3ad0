"""Streaming and incremental jobs: stopping and restarting neither loses nor repeats rows."""

import os
import shutil


from freqtab.names import CRIME_COLUMNS
from freqtab.operators.cleaning import latest_versions
from freqtab.operators.counts import count_by
from freqtab.plans import incremental as inc
from freqtab.sources import csv_lines as cl
from freqtab.streaming import jobs


def split_into_files(df, folder, n, by=None):
    """Write ``df`` as ``n`` Parquet files and return their paths in name order."""
    out = f"{folder}/all"
    (df.repartition(n, by) if by else df.repartition(n)).write.parquet(out)
    return sorted(os.path.join(out, p) for p in os.listdir(out) if p.endswith(".parquet"))


def feed(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        shutil.copy(p, folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_running_counts_survive_restart(spark, sf01, scratch):
    crimes = spark.read.parquet(f"{sf01}/crime_records.parquet")
    parts = split_into_files(crimes, scratch, 4)
    src, state = f"{scratch}/src", f"{scratch}/state"
    feed(parts[:2], src)
    stream = lambda: spark.readStream.schema(crimes.schema).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.running_counts(stream().select("primary_type"), ["primary_type"], state)
    feed(parts[2:], src)
    jobs.running_counts(stream().select("primary_type"), ["primary_type"], state)
    got = jobs.read_running_counts(spark, ["primary_type"], state)
    assert rows(got) == rows(count_by(crimes, "primary_type"))


def test_replayed_batch_is_not_counted_twice(spark, sf01, scratch):
    crimes = spark.read.parquet(f"{sf01}/crime_records.parquet")
    parts = split_into_files(crimes, scratch, 3)
    src, state = f"{scratch}/src", f"{scratch}/state"
    feed(parts, src)
    stream = lambda: spark.readStream.schema(crimes.schema).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.running_counts(stream().select("primary_type"), ["primary_type"], state)
    # a batch whose output was written but whose commit was lost runs again with the same id
    commits = f"{state}/checkpoint/commits"
    last = max(int(p) for p in os.listdir(commits) if p.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    jobs.running_counts(stream().select("primary_type"), ["primary_type"], state)
    assert rows(jobs.read_running_counts(spark, ["primary_type"], state)) == rows(count_by(crimes, "primary_type"))


def test_latest_rows_ignore_older_snapshots_arriving_late(spark, sf01, scratch):
    crimes = spark.read.parquet(f"{sf01}/crime_records.parquet")
    want = latest_versions(crimes, "id", "updated_on", skip_key="ID", versions_col=None)
    # the newest snapshots arrive first, every older one afterwards
    older = crimes.exceptAll(want)
    src, state = f"{scratch}/src", f"{scratch}/state"
    feed(split_into_files(want, f"{scratch}/new", 2), src)
    stream = lambda: spark.readStream.schema(crimes.schema).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.latest_rows(stream(), "id", "updated_on", "ID", state)
    feed(split_into_files(older, f"{scratch}/old", 2), src)
    jobs.latest_rows(stream(), "id", "updated_on", "ID", state)
    got = jobs.read_latest_rows(spark, "id", "updated_on", state)
    assert older.count() > 0
    assert rows(got) == rows(want)


def test_csv_stream_loads_each_file_once(spark, sf01, scratch):
    lines = spark.read.parquet(f"{sf01}/crime_csv_lines.parquet")
    parts = split_into_files(lines, scratch, 3, "file_name")
    src, state = f"{scratch}/src", f"{scratch}/state"
    feed(parts[:1], src)
    stream = lambda: spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.ingest_csv_stream(stream(), state)
    feed(parts[1:], src)
    # a file delivered again arrives as a new source file with the same lines
    shutil.copy(parts[0], os.path.join(src, "again.parquet"))
    jobs.ingest_csv_stream(stream(), state)
    got = jobs.read_ingested(spark, state)
    want = cl.ingest_standard(lines)
    assert got.count() == want.count()
    assert rows(got) == rows(want)


def test_file_sent_twice_in_one_batch_is_loaded_once(spark, scratch):
    lines = spark.createDataFrame([("f.csv", 1, ",".join(h for _, h in CRIME_COLUMNS)), ("f.csv", 2, "1,AB1")],
                                  "file_name string, line_no long, line string")
    lines.unionByName(lines).coalesce(1).write.parquet(f"{scratch}/in")
    jobs.ingest_csv_stream(spark.readStream.schema(lines.schema).parquet(f"{scratch}/in"), f"{scratch}/state")
    assert [(r.line_no, r.id) for r in jobs.read_ingested(spark, f"{scratch}/state").collect()] == [(2, "1")]


def test_incremental_ingest_resumes_after_a_stop(spark, sf01, scratch):
    lines = spark.read.parquet(f"{sf01}/crime_csv_lines.parquet")
    deliveries = spark.read.parquet(f"{sf01}/csv_deliveries.parquet")
    assert inc.ingest_increment(lines, deliveries, scratch, max_files=1) == 1
    # a stop after the records of the next increment were written but before it was committed
    spark.read.parquet(f"{scratch}/records").drop("batch").limit(5).write.parquet(f"{scratch}/records/batch=1")
    while inc.ingest_increment(lines, deliveries, scratch, max_files=1):
        pass
    got = inc.read_records(spark, scratch)
    delivered = deliveries.select("file_name").distinct()
    want = cl.ingest_standard(lines.join(delivered, "file_name", "left_semi"))
    assert got.count() == want.count()
    assert rows(got.drop("delivered_at")) == rows(want)


def test_incremental_refresh_equals_counting_at_once(spark, sf01, scratch):
    lines = spark.read.parquet(f"{sf01}/crime_csv_lines.parquet")
    deliveries = spark.read.parquet(f"{sf01}/csv_deliveries.parquet")
    keys = ["location_description", "primary_type"]
    while inc.refresh_increment(lines, deliveries, scratch, keys, max_files=1):
        pass
    delivered = deliveries.select("file_name").distinct()
    want = cl.ingest_standard(lines.join(delivered, "file_name", "left_semi")).groupBy(*keys).count()
    assert rows(inc.read_counts(spark, scratch)) == rows(want)


def test_compaction_keeps_the_table(spark, sf01, scratch):
    crimes = spark.read.parquet(f"{sf01}/crime_records.parquet")
    parts = split_into_files(crimes, scratch, 4)
    src, counts, latest = f"{scratch}/src", f"{scratch}/counts", f"{scratch}/latest"
    feed(parts[:2], src)
    stream = lambda: spark.readStream.schema(crimes.schema).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.running_counts(stream().select("primary_type"), ["primary_type"], counts)
    jobs.latest_rows(stream(), "id", "updated_on", "ID", latest)
    assert jobs.compact_running_counts(spark, ["primary_type"], counts) == 1
    assert jobs.compact_latest_rows(spark, "id", "updated_on", latest) == 1
    feed(parts[2:], src)
    jobs.running_counts(stream().select("primary_type"), ["primary_type"], counts)
    jobs.latest_rows(stream(), "id", "updated_on", "ID", latest)
    assert rows(jobs.read_running_counts(spark, ["primary_type"], counts)) == rows(count_by(crimes, "primary_type"))
    want = latest_versions(crimes, "id", "updated_on", skip_key="ID", versions_col=None)
    assert rows(jobs.read_latest_rows(spark, "id", "updated_on", latest)) == rows(want)
