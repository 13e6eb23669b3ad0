from collections import Counter

from pyspark.sql import functions as F

from freqtab.names import CRIME_COLUMNS
from freqtab.plans import requests as rq
from tests.oracle import assert_same_rows, duck_rows

HEADER_TO_COLUMN = dict((h, c) for c, h in CRIME_COLUMNS)


def test_validate_matches_sql(spark, sf01):
    assert_same_rows(rq.validate_breakdown_requests(spark, sf01), sf01, rq.VALIDATED_REQUESTS_SQL)


def _group_counts(base_dir):
    """Distinct groups per breakdown, straight from DuckDB."""
    cache = {}

    def groups(cols):
        if cols not in cache:
            keys = ", ".join(HEADER_TO_COLUMN[c] for c in cols)
            cache[cols] = duck_rows(base_dir, f"SELECT count(*) FROM (SELECT DISTINCT {keys} FROM crime_records)")[0][0]
        return cache[cols]
    return groups


def test_replay_matches_sequential_model(spark, sf01):
    reqs = duck_rows(sf01, "SELECT request_id, cat, save FROM breakdown_requests ORDER BY received_at")
    groups = _group_counts(sf01)
    session, want = set(), {}
    for rid, cat, save in reqs:
        if cat and 1 <= len(cat) <= 2 and all(c in HEADER_TO_COLUMN for c in cat):
            session.add(tuple(sorted(cat)))
        if save == "true":
            want[rid] = (len(session), sum(groups(b) for b in session))
    got = {r.request_id: (r.n_tables, r.saved_total) for r in rq.replay_requests_with_session_state(spark, sf01).collect()}
    assert got == want


def test_serve_matches_sequential_model(spark, sf01):
    reqs = duck_rows(sf01, "SELECT request_id, cat, save FROM breakdown_requests")
    groups = _group_counts(sf01)
    got = Counter()
    lines = {}
    for r in rq.serve_breakdown_requests(spark, sf01).collect():
        got[r.request_id] += 1
        lines[(r.request_id, r.line_no)] = r.line
    for rid, cat, save in reqs:
        n = 0
        if cat:
            unknown = [c for c in cat if c not in HEADER_TO_COLUMN]
            if unknown:
                n = 1
                assert lines[(rid, 1)] == "error: unknown column " + unknown[0]
            else:
                g = groups(tuple(sorted(set(cat))) if len(set(cat)) < len(cat) else tuple(sorted(cat)))
                n = g + 2
                assert lines[(rid, 2)] == " x ".join(sorted(cat)) + "!"
        if save == "true":
            written = 0 if not cat or any(c not in HEADER_TO_COLUMN for c in cat) else n - 2
            assert lines[(rid, n + 1)] == f"{written} records saved to db!"
            n += 1
        assert got[rid] == n


def test_responses_list_groups_in_report_order(spark, scratch):
    # Records and requests made up for this test.
    rows = [("THEFT", "7"), ("THEFT", "7"), ("ARSON", None), (None, "7"), ("", "8"), ("ARSON", "8")]
    records = spark.createDataFrame(rows, "primary_type string, ward string")
    others = {c: F.lit("x") for _, c in HEADER_TO_COLUMN.items() if c not in records.columns}
    records.withColumns(others).select(*HEADER_TO_COLUMN.values()).write.parquet(f"{scratch}/crime_records.parquet")
    asked = [(1, ["Ward", "Primary Type"], "true"), (2, ["Primary Type"], None), (3, ["Ward", "Ward"], "yes"), (4, ["ward", "Wart"], "true"),
             (5, None, "true"), (6, ["Primary Type"], "true")]
    spark.createDataFrame(asked, "request_id long, cat array<string>, save string").withColumn(
        "received_at", F.make_timestamp_ntz(F.lit(2015), F.lit(1), F.lit(1), F.lit(0), F.col("request_id").cast("int"), F.lit(0))).write.parquet(f"{scratch}/breakdown_requests.parquet")
    answers = {}
    for r in rq.serve_breakdown_requests(spark, scratch).orderBy("request_id", "line_no").collect():
        answers.setdefault(r.request_id, []).append(r.line)
        assert len(answers[r.request_id]) == r.line_no
    by_type = ["", "Primary Type!", "ARSON: 2", "THEFT: 2", "null: 1", ": 1"]
    assert answers == {
        1: ["", "Primary Type x Ward!", "[THEFT, 7]: 2", "[null, 7]: 1", "[, 8]: 1", "[ARSON, null]: 1", "[ARSON, 8]: 1", "5 records saved to db!"],
        2: by_type, 3: ["", "Ward x Ward!", "[7, 7]: 3", "[8, 8]: 2", "[null, null]: 1"],
        4: ["error: unknown column ward", "0 records saved to db!"], 5: ["0 records saved to db!"], 6: [*by_type, "4 records saved to db!"]}
