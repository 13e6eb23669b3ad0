"""CSV readings checked on lines built here and against a direct model of the splitting rule."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freqtab.functions.text import split_verbatim
from freqtab.plans.csv_ingest import read_refused
from freqtab.sources import csv_lines as cl
from tests.oracle import split_at_free_commas

COLS = [("id", "id"), ("kind", "kind"), ("place", "place")]
LINES = [
    "id,kind,place",
    "1,plain,hall",
    '2,"a, b",hall',
    '3,"say ""hi""",hall',
    "4,\t pad \t,hall",
    '5," in ",hall',
    "6,,hall",
    '7,"",hall',
    "8,tail,",
    "9,short",
    "",
    "id,kind,place",
    "id,real,row",
    ",nokey,hall",
]

VERBATIM = {
    ("1", "plain", "hall"), ("2", '"a, b"', "hall"), ("3", '"say ""hi"""', "hall"), ("4", "pad", "hall"),
    ("5", '" in "', "hall"), ("6", "", "hall"), ("7", '""', "hall"), ("8", "tail", ""), ("9", "short", None),
    ("", None, None), ("", "nokey", "hall"),
}
STANDARD = {
    ("1", "plain", "hall"), ("2", "a, b", "hall"), ("3", 'say "hi"', "hall"), ("4", "pad", "hall"),
    ("5", " in ", "hall"), ("6", None, "hall"), ("7", None, "hall"), ("8", "tail", None), ("9", "short", None),
    ("id", "real", "row"), (None, "nokey", "hall"),
}


def line_table(spark, lines, name="f.csv"):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string")


def values(df):
    return {tuple(r[c] for c, _ in COLS) for r in df.collect()}


def test_line_table_verbatim(spark):
    got = cl.ingest_verbatim(line_table(spark, LINES), COLS)
    assert got.count() == 11
    assert values(got) == VERBATIM


def test_line_table_standard(spark):
    got = cl.ingest_standard(line_table(spark, LINES), COLS)
    assert got.count() == 11
    assert values(got) == STANDARD


def test_refused_lines(spark):
    lines = line_table(spark, ["id,kind,place", "10,long,hall,extra", '11,6" pipe,hall', "12,ok,hall"])
    refused = cl.quarantine_verbatim(cl.parsed_lines(lines, COLS)).collect()
    assert {(r.line_no, r.reason) for r in refused} == {(2, "too_many_fields"), (3, "odd_quotes")}
    assert values(cl.ingest_verbatim(lines, COLS)) == {("12", "ok", "hall")}
    assert values(cl.ingest_standard(lines, COLS)) == {("10", "long", "hall"), ("12", "ok", "hall")}


def test_header_repeats_are_never_refused(spark):
    lines = line_table(spark, ["id,kind,place", "id,kind,place,extra", "1,a,b"])
    odd = line_table(spark, ['i"d,kind', 'i"d,again', "2,c"], "odd.csv")
    parsed = cl.parsed_lines(lines.unionByName(odd), COLS)
    assert [(r.line, r.reason) for r in cl.quarantine_verbatim(parsed).collect()] == [("2,c", "bad_header")]
    assert values(cl.verbatim_records(parsed, COLS)) == {("1", "a", "b")}


def test_file_with_a_blank_header_has_no_negative_count(spark):
    checked = cl.validate_files(cl.parsed_lines(line_table(spark, ["", "", "1,a"]), COLS)).first()
    assert (checked.header_ok, checked.n_lines, checked.n_blank, checked.n_header, checked.n_long, checked.n_data) == (False, 3, 1, 0, 1, 1)


def test_bad_header_file_outputs_nothing(spark):
    lines = line_table(spark, ["id,kind,kind", "1,a,b", "id,x,y", ""])
    assert cl.ingest_verbatim(lines, COLS).count() == 0
    reasons = {(r.line_no, r.reason) for r in cl.quarantine_verbatim(cl.parsed_lines(lines, COLS)).collect()}
    assert reasons == {(2, "bad_header"), (4, "bad_header")}
    assert cl.name_fields(cl.parsed_lines(lines, COLS)).count() == 0


def test_reordered_header_binds_by_name(spark):
    a = line_table(spark, ["id,kind,place", "1,x,y"], "a.csv")
    b = line_table(spark, ["place,id,kind", "y2,2,x2"], "b.csv")
    assert values(cl.ingest_verbatim(a.unionByName(b), COLS)) == {("1", "x", "y"), ("2", "x2", "y2")}


def test_odd_quote_split_keeps_text(spark):
    df = spark.createDataFrame([('11,6" pipe,hall',)], "line string")
    assert df.select(split_verbatim("line")).first()[0] == ['11,6" pipe', "hall"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet='ab,"\t \r', max_size=30), min_size=1, max_size=40))
def test_split_matches_rule(spark, lines):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string")
    got = dict(df.select("i", split_verbatim("line").alias("f")).collect())
    for i, t in enumerate(lines):
        assert got[i] == split_at_free_commas(t), t


def test_split_matches_rule_on_real_lines(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/crime_csv_lines.parquet")
    got = lines.select("line", split_verbatim("line").alias("f")).collect()
    for r in got:
        assert r.f == split_at_free_commas(r.line)


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)


def test_validate_and_describe_files(spark):
    lines = line_table(spark, ["id,kind,place\r", "1,a,b\r", "\r", "id,kind,place\r", "2,a\r", '3,"x,y\r'])
    p = cl.parsed_lines(lines, COLS)
    v = cl.validate_files(p).first()
    assert (v.header_ok, v.n_lines, v.n_blank, v.n_header, v.n_short, v.n_long, v.n_odd_quotes, v.n_data, v.crlf) == (
        True, 6, 1, 1, 2, 0, 1, 3, True)
    d = cl.describe_files(p).first()
    assert (d.n_columns, d.n_rows, d.header) == (3, 4, "id, kind, place")


def test_name_fields_pads_short_lines(spark):
    lines = line_table(spark, ["id,kind,place", "1,a", "2,b,c,d"])
    got = {r.line_no: r.cells for r in cl.name_fields(cl.parsed_lines(lines, COLS)).collect()}
    assert got == {2: {"id": "1", "kind": "a", "place": None}}


def test_dialect_disagreements(spark):
    lines = line_table(spark, ["id,kind,place", '1,"q",', "2,x,y"])
    got = {(r.line_no, r.column_name, r.verbatim_value, r.standard_value)
           for r in cl.dialect_disagreements(cl.parsed_lines(lines, COLS), COLS).collect()}
    assert got == {(2, "kind", '"q"', "q"), (2, "place", "", None)}


def test_lines_stay_where_they_are_for_the_header_join(spark):
    lines = spark.range(100000).select(F.concat(F.lit("f"), F.col("id") % 3).alias("file_name"), F.col("id").alias("line_no"),
                                       F.lit("1,plain,hall").alias("line"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        plan = cl.ingest_verbatim(lines, COLS)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
