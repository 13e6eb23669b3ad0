"""Typed records, value patterns and suggestions against direct models of their rules."""

import math
import random
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from freqtab.functions.text import ascii_trim
from freqtab.names import CRIME_COLUMNS
from freqtab.operators import patterns
from freqtab.operators.curation import typed_records, unreadable_cells
from freqtab.operators.levels import best_cut, level_runs
from freqtab.operators.patterns import dependent_columns, frequent_combinations, near_values
from freqtab.plans import insight, yearly
from freqtab.plans.streams import ARREST_RATES_SQL
from freqtab.streaming.jobs import read_running_shares, running_shares
from tests.oracle import assert_same_rows

WS = "".join(chr(i) for i in range(0x21))


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def incidents(spark, odd):
    return [r.asDict() for r in insight.current_incidents(spark, odd).collect()]


def read_cell(kind, text):
    if kind == "category":
        return unicodedata.normalize("NFC", text.upper())
    if kind == "time":
        ok = re.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d [AP]M", text)
        return datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p") if ok else None
    if kind == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    if kind in ("int", "bigint"):
        ok = re.fullmatch("-?[0-9]+", text) and abs(int(text)) < 1 << (31 if kind == "int" else 63)
        return int(text) if ok else None
    if kind == "double":
        return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
    return text


def test_curated_cells_match_a_plain_reading(spark, odd, incidents, scratch):
    got = {r.id: r for r in insight.curate_incidents(spark, odd, scratch).collect()}
    assert len(got) == len(incidents)
    unreadable = set()
    for row in incidents:
        failed = []
        for (column, kind), name in zip(insight.INCIDENT_KINDS.items(), got[row["id"]].__fields__):
            text = row[column] if kind == "key" else (row[column] or "").strip(WS) or None
            want = text if text is None or kind == "key" else read_cell(kind, text)
            assert got[row["id"]][name] == want
            if text is not None and want is None:
                failed.append(column)
                unreadable.add((row["id"], column, row[column]))
        assert got[row["id"]].unreadable == failed
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/unreadable").collect()} == unreadable


def test_unreadable_cells_are_named(spark):
    # Made up for the test: numbers with other signs, too large ones, times without a half of the day.
    cells = {"beat": "12a", "district": " 004\t", "ward": "99999999999", "x_coordinate": "-7", "latitude": "4.", "longitude": "-87.5", "arrest": "TRUE",
             "domestic": "yes", "primary_type": " ñandú ", "incident_date": "01/02/2015 03:04:05 pm", "updated_on": "01/02/2015 12:04:05 AM", "id": " 5"}
    row = insight.curated(spark.createDataFrame([tuple(cells.get(c) for c, _ in CRIME_COLUMNS)], ", ".join(f"{c} string" for c, _ in CRIME_COLUMNS))).first()
    assert (row.id, row.district, row.x_coordinate, row.longitude, row.arrest, row.primary_type) == (" 5", 4, -7, -87.5, True, "ÑANDÚ")
    assert row.updated_at == datetime(2015, 1, 2, 0, 4, 5)
    assert row.unreadable == ["incident_date", "domestic", "beat", "ward", "latitude"]


def test_unreadable_cells_are_reported_without_moving_rows(spark):
    # Made up for the test: a repeated id, a missing one, a cell with blanks around, a row without faults.
    rows = [("1", " x1\t", "maybe"), ("1", "7", "no"), (None, "x2", "true"), ("2", "8", "TRUE"), ("3", "", None)]
    typed = typed_records(spark.createDataFrame(rows, "id string, n string, flag string"), {"id": "key", "n": "int", "flag": "boolean"}, "texts")
    cells = unreadable_cells(typed, "texts", "id")
    assert cells.columns == ["id", "column_name", "text"]
    assert sorted(tuple(r) for r in cells.collect()) == [("1", "flag", "maybe"), ("1", "flag", "no"), ("1", "n", " x1\t")]
    assert "Exchange" not in cells._jdf.queryExecution().executedPlan().toString()


def test_only_the_columns_asked_for_are_read(spark, odd, incidents):
    some = insight.current_incidents(spark, odd, ["id", "updated_on", "ward"])
    assert sorted(map(tuple, some.collect()), key=str) == sorted(((r["id"], r["updated_on"], r["ward"]) for r in incidents), key=str)
    assert "location" not in some._jdf.queryExecution().executedPlan().toString()


def test_frequent_combinations_match_a_count_of_all(spark, odd, incidents):
    header = dict(CRIME_COLUMNS)
    names = sorted(insight.CATEGORIES)
    column = {header[c]: c for c in header}
    want = {}
    for width in range(1, len(names) + 1):
        for chosen in combinations(names, width):
            counts = Counter(tuple(row[column[name]] for name in chosen) for row in incidents)
            want |= {(chosen, key): n for key, n in counts.items() if 100 * n >= len(incidents)}
    got = insight.frequent_value_combinations(spark, odd).collect()
    assert {(tuple(r.columns), tuple(r.key)): r.n for r in got} == want and len(got) == len(want)
    assert all(r.share == r.n / len(incidents) for r in got)


def test_combinations_move_only_the_columns_they_count(spark, odd, monkeypatch):
    given = []
    monkeypatch.setattr(insight, "frequent_combinations", lambda df, columns: given.append(df) or df)
    insight.frequent_value_combinations(spark, odd)
    assert set(given[0].columns) == {"ID", "Updated On", *insight.CATEGORIES}
    plan = given[0]._jdf.queryExecution().executedPlan().toString()
    assert "ward" in plan and "latitude" not in plan and "description#" not in plan.replace("location_description#", "")


def test_no_rows_have_no_patterns(spark):
    empty = spark.createDataFrame([], "a string, b string")
    assert frequent_combinations(empty, ["a", "b"]).count() == 0
    assert dependent_columns(empty, ["a", "b"]).count() == 0


def plain_dependencies(rows, names, group_share, exception_share):
    found = {}
    for width in range(1, len(names)):
        for chosen in combinations(names, width):
            for dependent in set(names) - set(chosen):
                if any(d == dependent and set(s) <= set(chosen) for s, d in found):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[c] for c in chosen)][row[dependent]] += 1
                known = sum(n for g in groups.values() for v, n in g.items() if v is not None)
                wrong = known - sum(max([n for v, n in g.items() if v is not None], default=0) for g in groups.values())
                if known and len(groups) <= len(rows) * group_share and wrong <= exception_share * known:
                    found[chosen, dependent] = (known, wrong)
    return found


def test_dependencies_match_a_search_of_all_sets(spark):
    # Made up for the test: codes with a class, a few contradictions, a column that two others fix together, nulls.
    rows = []
    for k in range(400):
        a, b = k % 5, k // 5 % 4
        rows.append({"code": f"c{a}", "class": None if k % 50 == 3 else f"k{a // 2}" if k % 399 else "wrong", "zone": b, "both": (a * b) % 7, "free": k % 3, "none": None})
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "code string, class string, zone int, both int, free int, none string")
    got = {(tuple(r.determinant), r.dependent): (r.n_incidents, r.n_exceptions) for r in dependent_columns(df, list(rows[0])).collect()}
    want = plain_dependencies(rows, sorted(rows[0]), 0.1, 0.01)
    assert got == want and (("both", "zone"), "code") not in got and (("code", "zone"), "both") in got


def test_few_sets_are_counted_and_few_groups_at_once(spark, monkeypatch):
    # Made up for the test: five free columns, some null, one that two of them fix but for a few rows, one constant; each row comes twice.
    draw = random.Random(7)
    rows = []
    for k in range(1500):
        row = {c: draw.choice([None, *range(n)]) for c, n in zip("abcde", (2, 3, 2, 4, 3))}
        rows += [row | {"fixed": f"{row['a']}{row['b']}" if k % 300 else "wrong", "same": "x"}] * 2
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "a int, b int, c int, d int, e int, fixed string, same string")
    passes, exceptions = [], patterns._exceptions

    def watched(folded, tasks, *more):
        passes.append(tasks)
        return exceptions(folded, tasks, *more)

    monkeypatch.setattr(patterns, "_exceptions", watched)
    got = {(tuple(r.determinant), r.dependent): (r.n_incidents, r.n_exceptions) for r in dependent_columns(df, list(rows[0])).collect()}
    names = sorted(rows[0])
    assert got == plain_dependencies(rows, names, 0.1, 0.01) and (("a", "b"), "fixed") in got
    # A wide set that fails settles the sets within it: all of them would be over a hundred.
    assert sum(map(len, passes)) < 80
    n_folded = len({tuple(r.values()) for r in rows})
    for tasks in passes:
        groups = [len({tuple(r[names[i]] for i in (*s, k)) for r in rows}) for s, k in tasks]
        assert len(tasks) == 1 or sum(groups) <= n_folded


def plain_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_values_match_all_pairs(spark):
    # Made up for the test: short, long, repeated and accented values, and some that differ in digits.
    values = ["", "A", "AB", "BA", "ABC", "ABCD", "XABCD", "XYABCD", "ABCDX", "BCD", "OVER $250", "OVER $350", "OVER  $250", "ÉTÉ", "ETE", "ÉTÉS", "AAAAAA", "AAAA",
              "AAAAAAAA", "STREET", "STREETS", "STRET", "TSREET", "SIDEWALK", "SIDEWALL", "L" * 3000, "L" * 2998 + "XY", "😀B"]
    counts = spark.createDataFrame([("c", v, k + 1) for k, v in enumerate(values)] + [("d", "STREET", 5)], "column_name string, value string, n long")
    got = {(r.value, r.near): (r.edits, r.n, r.n_near) for r in near_values(counts).collect()}
    want = {}
    for i, a in enumerate(values):
        for j, b in enumerate(values):
            if i != j and re.sub("[^0-9]", "", a) == re.sub("[^0-9]", "", b) and abs(len(a) - len(b)) <= 2:
                edits = (2 if len(a) == len(b) else 4) if len(a) > 2000 and len(b) > 2000 else plain_edits(a, b)
                if edits <= 2:
                    want[a, b] = (edits, i + 1, j + 1)
    assert got == want


def test_corrections_point_to_the_more_frequent_value(spark, scratch):
    # Made up for the test: one misspelt type, in other case and with blanks.
    kinds = ["THEFT"] * 5 + [" theift"] * 2 + ["THEFTS"] * 2 + ["ARSON"]
    rows = [tuple({"id": str(k), "primary_type": kind, "updated_on": "01/02/2015 12:04:05 AM"}.get(c) for c, _ in CRIME_COLUMNS) for k, kind in enumerate(kinds)]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c, _ in CRIME_COLUMNS)).write.parquet(f"{scratch}/crime_records.parquet")
    assert {tuple(r) for r in insight.suggest_category_corrections(spark, scratch).collect()} == {
        ("primary_type", "THEIFT", "THEFT", 1, 2, 5), ("primary_type", "THEFTS", "THEFT", 1, 2, 5)}


def test_cheapest_cut_matches_a_search_of_all_cuts():
    # Made up for the test: a jump, a month without events, and a steady series.
    for counts in ([3, 4, 2, 30, 28, 31, 2], [0, 0, 9, 9, 0, 0, 0], [5] * 7, [0] * 5, [1]):
        days = [31, 28, 31, 30, 31, 30, 31][:len(counts)]

        def cost(begins):
            total = 0
            for a, b in zip(begins, [*begins[1:], len(counts)]):
                s, d = sum(counts[a:b]), sum(days[a:b])
                total += 3 * math.log(len(counts)) - (2 * s * math.log(s / d) if s else 0)
            return round(total, 6), len(begins), begins

        cuts = [[0, *more] for size in range(len(counts)) for more in combinations(range(1, len(counts)), size)]
        assert best_cut(counts, days) == min(map(cost, cuts))[2]


def test_level_runs_cover_all_months(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    rows = yearly.level_shifts_by_type(spark, base, scratch).orderBy("primary_type", "run").collect()
    yearly_n = Counter()
    for r in yearly.year_over_year_by_type(spark, base).collect():
        yearly_n[r.primary_type] += r.n
    found = defaultdict(list)
    for r in rows:
        found[r.primary_type].append(r)
    assert {t: sum(r.n for r in runs) for t, runs in found.items()} == yearly_n
    for runs in found.values():
        assert runs[0].first_month == min(r.first_month for r in rows) and runs[-1].last_month == max(r.last_month for r in rows)
        assert runs[0].change is None and [r.run for r in runs] == list(range(1, len(runs) + 1))
        for before, after in zip(runs, runs[1:]):
            assert (after.first_month - before.last_month).days in range(28, 32)
            assert after.change is None if before.n == 0 else after.change == pytest.approx(after.per_day / before.per_day - 1)
    assert yearly.read_refused_files(spark, scratch).columns == ["file_name", "refusal"]
    assert level_runs(spark.createDataFrame([], "kind string, month date, n long"), "kind").count() == 0


def test_rates_follow_corrections_in_any_order_and_batching(spark, odd, scratch):
    rows = spark.read.parquet(f"{odd}/crime_records.parquet")
    schema = rows.schema
    for k, part in enumerate(rows.randomSplit([1.0, 1.0, 1.0], seed=4)):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        # Each run starts from the state that the one before has left.
        running_shares(stream, "id", "updated_on", F.upper(ascii_trim("primary_type")), F.lower("arrest") == "true", "ID", f"{scratch}/state")
    got = read_running_shares(spark, f"{scratch}/state")
    assert_same_rows(got, odd, ARREST_RATES_SQL)


def test_versions_without_a_time_never_count(spark, scratch):
    rows = [("1", "05/01/2015 08:00:00 AM", "THEFT", "true"), ("1", "not a time", "ARSON", "false"), ("2", "", "ARSON", "true"), (None, "05/01/2015 08:00:00 AM", "THEFT", "true")]
    schema = "id string, updated_on string, kind string, arrest string"
    for _ in range(2):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        running_shares(spark.readStream.schema(schema).parquet(f"{scratch}/in"), "id", "updated_on", F.col("kind"), F.col("arrest") == "true", "ID", f"{scratch}/state")
    assert [tuple(r) for r in read_running_shares(spark, f"{scratch}/state").collect()] == [("THEFT", 1, 1, 1.0)]
