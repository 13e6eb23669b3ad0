import pytest

from freqtab.names import CRIME_TABLE_COLUMNS
from freqtab.operators.cleaning import latest_versions, version_history
from freqtab.operators.profiles import approx_distinct_per_column
from freqtab.plans import cleaning as cl
from freqtab.plans import profiling as pr
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (pr.column_cardinality, pr.COLUMN_CARDINALITY_SQL),
    (pr.null_and_empty_profile, pr.NULL_AND_EMPTY_PROFILE_SQL),
    (pr.top_value_per_column, pr.TOP_VALUE_PER_COLUMN_SQL),
    (pr.case_variant_categories, pr.CASE_VARIANT_CATEGORIES_SQL),
    (cl.trim_crime_fields, cl.TRIMMED_FIELDS_SQL),
    (cl.drop_header_rows_first, cl.DROP_FIRST_HEADER_SQL),
    (cl.drop_header_rows_all, cl.DROP_ALL_HEADER_SQL),
    (cl.distinct_incident_rows, cl.DISTINCT_ROWS_SQL),
    (cl.latest_incident_versions, cl.LATEST_VERSIONS_SQL),
    (cl.incident_version_history, cl.VERSION_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), odd, sql)


def test_approx_distinct_within_five_percent(spark, sf01):
    exact = {r[0]: r[1] for r in duck_rows(sf01, pr.COLUMN_CARDINALITY_SQL)}
    for row in pr.approx_distinct_per_column(spark, sf01).collect():
        assert abs(row.approx_distinct - exact[row.column_name]) <= 0.05 * exact[row.column_name]


def test_heavy_blocks_bounds(spark, sf01):
    counts = duck_rows(sf01, "SELECT block, count(*) FROM crime_records WHERE block IS NOT NULL GROUP BY 1")
    total = duck_rows(sf01, "SELECT count(*) FROM crime_records")[0][0]
    got = {r.block: r for r in pr.approx_heavy_blocks(spark, sf01).collect()}
    for block, n in counts:
        if n >= 0.01 * total:
            assert block in got and abs(got[block].est_n - n) <= 0.001 * total
        if n < 0.005 * total:
            assert block not in got


def test_sampled_pairs_estimate_large_pairs(spark, sf01):
    est = {(r[0], r[1]): r[2] for r in pr.sampled_pair_counts(spark, sf01, seed=7).collect()}
    true = duck_rows(sf01, "SELECT location_description, primary_type, count(*) FROM crime_records GROUP BY 1, 2")
    assert all(v % 10 == 0 for v in est.values())
    keys = {(a, b) for a, b, _ in true}
    assert set(est) <= keys
    # the largest pair holds several hundred rows here; its estimate is loose but near
    a, b, n = max(true, key=lambda r: r[2])
    assert abs(est[(a, b)] - n) < 0.5 * n


def test_key_by_maps_other_columns(spark, sf01):
    df = cl.key_by_type_and_location(spark, sf01)
    assert df.columns == ["location_description", "primary_type", "other"]
    row = df.first()
    assert len(row.other) == 20 and "primary_type" not in row.other
    assert df.count() == duck_rows(sf01, "SELECT count(*) FROM crime_records")[0][0]


def test_current_incident_upsert(spark, sf01, scratch):
    from pyspark.sql import functions as F

    crimes = spark.read.parquet(f"{sf01}/crime_records.parquet")
    want = latest_versions(crimes, "id", "updated_on", skip_key="ID", versions_col=None)
    older = crimes.exceptAll(want)
    # newest snapshots first, then every older one: nothing may change
    first = cl.upsert_current_incidents(want, scratch)
    again = cl.upsert_current_incidents(older, scratch)
    rows = lambda df: sorted(map(tuple, df.select(*CRIME_TABLE_COLUMNS).collect()), key=repr)
    assert rows(again) == rows(first) == rows(want)
    # a newer snapshot replaces the stored row
    newer = want.limit(1).withColumn("updated_on", F.lit("12/31/2019 11:59:59 PM"))
    third = cl.upsert_current_incidents(newer, scratch)
    key = newer.first().id
    assert third.where(F.col("id") == key).first().updated_on == "12/31/2019 11:59:59 PM"
    assert third.count() == first.count()
    assert cl.read_current_incidents(spark, scratch).count() == first.count()


def test_empty_string_is_a_distinct_value(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "c string")
    assert approx_distinct_per_column(df).first().approx_distinct == pytest.approx(3, abs=0.1)


def _snapshots(spark, rows):
    return spark.createDataFrame([tuple({"id": i, "updated_on": u, "block": b}.get(c) for c in CRIME_TABLE_COLUMNS) for i, u, b in rows],
                                 ", ".join(f"{c} string" for c in CRIME_TABLE_COLUMNS))


def test_older_snapshots_never_replace_newer_ones(spark, scratch):
    table = f"{scratch}/current"
    new = [("1", "02/01/2016 01:00:00 PM", "new"), ("2", "02/01/2016 01:00:00 PM", "two")]
    old = [("1", "02/01/2016 11:00:00 AM", "old"), ("1", "01/01/2016 11:00:00 PM", "older")]
    cl.upsert_current_incidents(_snapshots(spark, new), table)
    # a version that a stopped upsert left without a commit
    _snapshots(spark, old).write.parquet(f"{table}/version=1")
    got = cl.upsert_current_incidents(_snapshots(spark, old), table)
    assert {(r.id, r.block, r.n_versions) for r in got.collect()} == {("1", "new", 2), ("2", "two", 0)}
    assert cl.read_current_incidents(spark, table).count() == 2
    assert cl.read_current_incidents(spark, f"{scratch}/none") is None


def test_times_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        # summer time skips the hour after 02:00 on this day
        rows = _snapshots(spark, [("1", "03/08/2015 02:30:00 AM", "a"), ("1", "03/08/2015 03:15:00 AM", "b"),
                                  ("1", "02/30/2015 03:15:00 AM", "c"), ("1", "03/08/2015 13:15:00 PM", "d")])
        assert [r.block for r in latest_versions(rows, "id", "updated_on").collect()] == ["b"]
        assert dict(version_history(rows, "id", "updated_on").dtypes)["first_updated"] == "timestamp_ntz"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
