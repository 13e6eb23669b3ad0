import pytest
from pyspark.sql import functions as F

from freqtab.names import CRIME_TABLE_COLUMNS
from freqtab.operators.counts import count_pairs, pair_association
from freqtab.operators.history import counts_as_of_month_end
from freqtab.plans import counting, current, yearly
from freqtab.sinks.csv_export import write_csv_files
from freqtab.sinks.storage import ParquetSink
from freqtab.sources.varied_headers import bind_headers, read_bound_lines
from tests.oracle import assert_same_rows, split_at_free_commas

CASES = [
    (yearly.ingest_yearly_exports, yearly.YEARLY_RECORDS_SQL),
    (yearly.year_over_year_by_type, yearly.YEAR_OVER_YEAR_SQL),
    (current.publish_current_incidents_csv, current.PUBLISHED_LINES_SQL),
    (counting.category_pair_association, counting.CATEGORY_PAIR_ASSOCIATION_SQL),
    (counting.arrests_as_of_month_end, counting.ARRESTS_AS_OF_MONTH_END_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, data_root, job, sql, folder):
    assert_same_rows(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_headers_of_any_layout(spark):
    # Export lines made up for this test.
    columns = [("id", "ID"), ("kind", "Primary Type"), ("ward", "Ward")]
    files = {
        "plain": ["ID,Primary Type,Ward", "1,THEFT,7", "2", "", "3,\"A, \"\"B\"\"\",,extra", "ID,Primary Type,Ward", "4,6\" PIPE,1"],
        "moved": ["\"PRIMARY TYPE\", Note,iD\r", "THEFT,x,5\r", " \r", "\"PRIMARY TYPE\",Note,iD\r"],
        "twice": ["ID,Ward,WARD", "6,1,2"],
        "keyless": ["Record,Ward", "7,1"],
        "broken": ["ID,\"Ward", "8,1"],
    }
    lines = spark.createDataFrame([(f, i + 1, t) for f, ts in files.items() for i, t in enumerate(ts)], "file_name string, line_no long, line string")
    headers = bind_headers(lines, columns)
    assert {r.file_name: r.refusal for r in headers.collect()} == {
        "plain": None, "moved": None, "twice": "repeated_name", "keyless": "missing_name", "broken": "odd_quotes"}
    read = read_bound_lines(lines, headers, columns)
    assert sorted(tuple(r) for r in read.where("NOT refused").select("file_name", "line_no", "id", "kind", "ward").collect()) == [
        ("moved", 2, "5", "THEFT", None), ("plain", 2, "1", "THEFT", "7"), ("plain", 3, "2", None, None), ("plain", 5, "3", 'A, "B"', None)]
    assert sorted(tuple(r) for r in read.where("refused").select("file_name", "line_no", "line", "reason").collect()) == [
        ("broken", 2, "8,1", "bad_header"), ("keyless", 2, "7,1", "bad_header"), ("plain", 7, '4,6" PIPE,1', "odd_quotes"),
        ("twice", 2, "6,1,2", "bad_header")]


def test_year_over_year_reports_refused_files(spark, sf01, scratch):
    yearly.year_over_year_by_type(spark, sf01, scratch)
    assert {r.refusal for r in yearly.read_refused_files(spark, scratch).collect()} == {"repeated_name", "missing_name"}
    assert yearly.read_refused_lines(spark, scratch).where("reason = 'odd_quotes'").count() > 0


def _records(spark, rows):
    """Records made up for this test: (id, updated_on, primary_type), other columns NULL."""
    df = spark.createDataFrame(rows, "id string, updated_on string, primary_type string")
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in CRIME_TABLE_COLUMNS])


def test_merge_prefers_later_then_stored_then_last_file(spark):
    noon, one = "01/02/2015 12:00:00 PM", "01/02/2015 01:00:00 PM"
    stored = _records(spark, [("a", noon, "stored"), ("b", noon, "stored"), ("ID", "Updated On", "Primary Type"), (None, one, "x"), ("e", "never", "x")])
    new = _records(spark, [("a", noon, "new"), ("b", one, "new"), ("c", noon, "f1"), ("c", noon, "f2"), ("c", noon, "f2 later")])
    places = {"new": ("f1", 2), "f1": ("f1", 9), "f2": ("f2", 3), "f2 later": ("f2", 4)}
    place = spark.createDataFrame([(k, *v) for k, v in places.items()], "primary_type string, file_name string, line_no long")
    merged = current.merge_delivered(stored, new.join(place, "primary_type"))
    assert sorted((r.id, r.primary_type, r.file_name) for r in merged.collect()) == [
        ("a", "stored", None), ("b", "new", "f1"), ("c", "f2 later", "f2")]
    again = current.merge_delivered(merged, new.join(place, "primary_type"))
    assert sorted(again.drop("file_name").collect()) == sorted(merged.drop("file_name").collect())


def test_refresh_saves_pair_counts_of_its_result(spark, sf01, scratch):
    table = current.refresh_current_incidents(spark, sf01, sink=ParquetSink(scratch))
    assert table.columns == [*CRIME_TABLE_COLUMNS, "file_name"]
    n, ids, files = table.agg(F.count("*"), F.count_distinct("id"), F.count("file_name")).first()
    saved = spark.read.parquet(f"{scratch}/location_description_primary_type")
    assert n == ids == saved.agg(F.sum("location_description_primary_type_count")).first()[0] and 0 < files < n


def test_csv_files_quote_only_what_needs_it(spark, scratch):
    values = ["plain", " outer blanks ", "a,b", 'say "hi"', '"', "two\r\nlines", "#note", "back\\slash", "tab\t", "", None, "'", "é, "]
    rows = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "k string, v string")
    write_csv_files(rows.repartition(3), f"{scratch}/csv", {"k": "Key", "v": "Value"})
    read = spark.read.option("lineSep", "\n").text(f"{scratch}/csv")
    assert read.where("value = 'Key,Value'").count() == len(set(read.inputFiles()))
    lines = sorted((r.value for r in read.where("value != 'Key,Value'").collect()), key=lambda x: int(x.partition(",")[0]))
    assert lines == ["0,plain", "1, outer blanks ", '2,"a,b"', '3,"say ""hi"""', '4,""""', "5,two  lines", "6,#note", "7,back\\slash",
                     "8,tab\t", "9,", "10,", "11,'", '12,"é, "']
    assert all(len(split_at_free_commas(line)) == 2 for line in lines)


def test_association_of_equal_and_unrelated_columns(spark):
    rows = [(a, a, b, "one") for a in ("x", None, "") for b in ("p", "q") for _ in range(5)]
    pairs = pair_association(count_pairs(spark.createDataFrame(rows, "a string, b string, c string, d string"), ["a", "b", "c", "d"]))
    found = {(r.column_a, r.column_b): r for r in pairs.collect()}
    assert (found["a", "b"].n_a, found["a", "b"].n_b) == (3, 3)
    assert found["a", "b"].cramers_v == pytest.approx(1) and found["a", "b"].chi_square == pytest.approx(60)
    assert found["a", "c"].cramers_v == pytest.approx(0) and found["a", "d"].cramers_v is None


def test_counts_at_month_ends(spark):
    rows = [("1", "01/31/2015 11:59:59 PM", "open"), ("1", "04/01/2015 12:00:00 AM", "closed"), ("1", "04/01/2015 12:00:00 AM", "closed"),
            ("2", "02/10/2015 01:00:00 AM", None), ("2", "02/10/2015 01:00:00 PM", "open"), ("ID", "Updated On", "status"), (None, "02/10/2015 01:00:00 PM", "x")]
    df = spark.createDataFrame(rows, "id string, updated string, status string")
    got = counts_as_of_month_end(df, "id", "updated", ["status"], skip_key="ID").collect()
    assert sorted((str(r.as_of), r.status, r.n) for r in got) == [
        ("2015-01-31", "open", 1), ("2015-02-28", "open", 2), ("2015-03-31", "open", 2), ("2015-04-30", "closed", 1), ("2015-04-30", "open", 1)]
