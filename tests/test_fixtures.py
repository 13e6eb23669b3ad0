"""Exact expected values on small tables built here, including odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from freqtab.names import storage_name
from freqtab.operators.counts import count_by, count_many, describe_table, order_by_count, top_k
from freqtab.operators.reshape import key_by, report_lines, to_storage_rows
from freqtab.sinks.storage import ParquetSink, read_saved, save_all, save_counts


@pytest.fixture()
def calls(spark):
    # a tie, a null, an empty string and a value that differs only in case
    rows = [("theft", "street", "7"), ("theft", "street", "9"), ("Theft", "street", "7"),
            ("theft", None, "7"), ("arson", "", "7"), ("arson", "park", "9")]
    return spark.createDataFrame(rows, "kind string, place string, hour string")


@pytest.fixture()
def keys(spark):
    return spark.createDataFrame([("A B", "C"), ("A", "B C"), ("A", None)], "a string, b string")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_describe(calls):
    r = describe_table(calls).first()
    assert (r.n_columns, r.n_rows, r.header) == (3, 6, "kind, place, hour")
    assert r.summary == "Data set dimensions: 3 columns x 6 rows"


PAIRS = [("theft", "street", 2), ("Theft", "street", 1), ("arson", "", 1), ("arson", "park", 1), ("theft", None, 1)]


def test_one_and_two_way_counts(calls):
    assert rows(order_by_count(count_by(calls, "kind"))) == [("theft", 3), ("arson", 2), ("Theft", 1)]
    assert rows(order_by_count(count_by(calls, "place"))) == [("street", 3), (None, 1), ("", 1), ("park", 1)]
    assert rows(order_by_count(count_by(calls, "kind", "place"))) == PAIRS
    assert rows(order_by_count(count_by(calls, "place", "kind"))) == PAIRS


def test_report_and_storage_rows(calls):
    counts = count_by(calls, "kind", "place")
    lines = report_lines(counts).orderBy("line_no").collect()
    assert {r.title for r in lines} == {"kind x place!"}
    assert [r.line for r in lines] == ["[theft, street]: 2", "[Theft, street]: 1", "[arson, ]: 1", "[arson, park]: 1",
                                       "[theft, null]: 1"]
    assert sorted(rows(to_storage_rows(counts)), key=str) == [
        ("Theft_street", 1), ("arson_", 1), ("arson_park", 1), ("theft_street", 2), (None, 1)]
    assert to_storage_rows(counts).columns == ["kind_place_category", "kind_place_count"]


def test_save_all_totals(calls, scratch):
    manifest = rows(save_all(calls, [["kind"], ["hour"], ["place", "kind"], ["kind", "place"]], ParquetSink(scratch)))
    assert manifest == [("kind", 3), ("hour", 2), ("kind_place", 5)]
    assert sorted(os.listdir(scratch)) == ["hour", "kind", "kind_place"]


def test_key_by(calls):
    first = key_by(calls, "kind").first()
    assert first.kind == "theft" and first.other == {"place": "street", "hour": "7"}


def test_null_groups_and_repeated_names(keys):
    assert rows(order_by_count(count_by(keys, "b"))) == [(None, 1), ("B C", 1), ("C", 1)]
    twice = order_by_count(count_by(keys, "a", "a"))
    assert twice.columns == ["a", "a_2", "n"]
    assert rows(twice) == [("A", "A", 2), ("A B", "A B", 1)]


def test_bad_names_raise(keys):
    with pytest.raises(ValueError):
        count_by(keys, "A")
    with pytest.raises(ValueError):
        count_by(keys)


def test_null_prints_as_null_and_labels(keys):
    counts = count_by(keys, "a", "b")
    assert [r.line for r in report_lines(counts).orderBy("line_no").collect()] == [
        "[A, null]: 1", "[A, B C]: 1", "[A B, C]: 1"]
    assert sorted(rows(to_storage_rows(counts)), key=repr) == sorted([(None, 1), ("A_B_C", 1), ("A_B_C", 1)], key=repr)


def test_count_many_keeps_null_apart(keys):
    many = rows(count_many(keys, [["a"], ["a", "b"], ["b", "a"]]))
    assert len(many) == 5
    assert (["a"], ["A"], 2) in [(list(c), list(k), n) for c, k, n in many]
    assert (["a", "b"], ["A", None], 1) in [(list(c), list(k), n) for c, k, n in many]


def test_saving_twice_replaces(keys, spark, scratch):
    sink = ParquetSink(scratch)
    counts = count_by(keys, "a", "b")
    assert save_counts(counts, sink) == ("a_b", 3)
    assert save_counts(counts, sink) == ("a_b", 3)
    assert read_saved(spark, sink, "a_b").count() == 3


def test_bad_storage_name_raises_before_writing(keys, scratch):
    renamed = keys.withColumnRenamed("a", "a;b")
    with pytest.raises(ValueError):
        save_all(renamed, [["b"], ["a;b", "b"]], ParquetSink(scratch))
    assert os.listdir(scratch) == []


def test_storage_name_rule():
    assert storage_name(["Primary Type", "Arrest"]) == "arrest_primary_type"


def test_top_k_keeps_rank_order(calls):
    top = rows(top_k(count_by(calls, "kind", "place"), 2))
    assert top == [(1, "theft", "street", 2), (2, "Theft", "street", 1)]


def test_counts_sum_to_rows_and_marginals(spark, sf001):
    df = spark.read.parquet(f"{sf001}/orders.parquet")
    pair = count_by(df, "o_orderstatus", "o_orderpriority")
    assert pair.agg(F.sum("n")).first()[0] == df.count()
    marginal = pair.groupBy("o_orderstatus").agg(F.sum("n").alias("n"))
    assert sorted(rows(marginal)) == sorted(rows(count_by(df, "o_orderstatus")))


def test_report_breakdowns_sections_and_save(calls, scratch):
    from freqtab.plans.reporting import report_breakdowns

    lines = report_breakdowns(calls, [["place", "kind"], ["hour"], ["kind", "place"]], ParquetSink(scratch))
    got = [r.line for r in lines.orderBy("line_no").collect()]
    assert got == ["", "kind x place!", "[theft, street]: 2", "[Theft, street]: 1", "[arson, ]: 1", "[arson, park]: 1",
                   "[theft, null]: 1", "", "hour!", "7: 4", "9: 2", "7 records saved to db!"]
    assert sorted(os.listdir(scratch)) == ["hour", "kind_place"]


def test_failed_jdbc_save_raises(keys):
    from freqtab.sinks.storage import JdbcSink

    # an address no driver accepts: the write fails, and the failure propagates
    sink = JdbcSink("jdbc:nodriver://localhost/none", {"user": "test"})
    with pytest.raises(Exception):
        save_counts(count_by(keys, "a"), sink)
