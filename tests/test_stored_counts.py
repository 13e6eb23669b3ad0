"""Chosen frequency tables against a search of all column sets, and stored answers against fresh counts."""

from itertools import combinations
from random import Random

import pytest

from freqtab.names import HEADER_TO_COLUMN
from freqtab.operators import stored_counts
from freqtab.operators.stored_counts import choose_stored_counts
from freqtab.plans.stored import read_answer, store_breakdowns_for_requests
from tests.oracle import duck_rows


def search_all_sets(rows, names, requests, n_tables):
    """The same choice, with every set of columns counted and tried."""
    sets = [s for k in range(1, len(names) + 1) for s in combinations(names, k)]
    sizes = {s: len({tuple(r[names.index(c)] for c in s) for r in rows}) for s in sets}
    cost, chosen = dict.fromkeys(requests, len(rows)), []
    while len(chosen) < n_tables:
        def total(s):
            return sum(n * (min(cost[r], sizes[s]) if set(r) <= set(s) else cost[r]) for r, n in requests.items())
        best = min(sets, key=lambda s: (total(s), len(s), s))
        if total(best) == sum(n * cost[r] for r, n in requests.items()):
            break
        chosen.append((best, sizes[best], total(best)))
        cost = {r: min(c, sizes[best]) if set(r) <= set(best) else c for r, c in cost.items()}
    return chosen


@pytest.mark.parametrize("seed", range(3))
def test_choice_matches_a_search_of_all_sets(spark, monkeypatch, seed):
    monkeypatch.setattr(stored_counts, "SKETCHES_PER_PASS", 7)
    random = Random(seed)
    names = ["B", "a", "c", "d e", "f"]
    # "f" follows from "a", so that some sets tie; NULL is a value like any other.
    rows = [(a, b, c, random.choice([None, "", "x"]), a and a[0]) for a, b, c in (
        (random.choice([None, "p1", "p2", "q1"]), str(random.randrange(40)), str(random.randrange(6))) for _ in range(300))]
    requests = {tuple(sorted(random.sample(names, random.randint(1, 3)))): random.randint(1, 5) for _ in range(8)}
    df = spark.createDataFrame(rows, "a string, B string, c string, `d e` string, f string").select(*[f"`{n}`" for n in names])
    plain = [tuple(r) for r in df.collect()]
    assert [tuple(t) for t in choose_stored_counts(df, requests)] == search_all_sets(plain, names, requests, 5)


def test_sets_within_a_stored_table_are_learnt_from_it(spark, monkeypatch):
    monkeypatch.setattr(stored_counts, "HASHES_PER_SKETCH", 100)
    random = Random(5)
    rows = [(str(random.randrange(3)), str(random.randrange(4)), str(random.randrange(5)), str(i)) for i in range(600)]
    requests = {("a",): 2, ("a", "b"): 3, ("b", "c"): 3, ("c",): 1, ("a", "c"): 1, ("d",): 1}
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    stored, reads = [], []

    def store(counts):
        stored.append(counts.localCheckpoint())
        return stored[-1]

    def watched(learn):
        def learn_and_note(source, sets, *args):
            known = [t for t in stored for s in sets if set(s) <= set(t.columns)]
            reads.extend((source.count(), t.count()) for t in known)
            return learn(source, sets, *args)
        return learn_and_note

    for name in ("sketched_sizes", "exact_sizes"):
        monkeypatch.setattr(stored_counts, name, watched(getattr(stored_counts, name)))
    chosen = choose_stored_counts(df, requests, store=store)
    assert [tuple(t) for t in chosen] == search_all_sets(rows, df.columns, requests, 5)
    assert [t.count() for t in stored] == [t.n_rows for t in chosen]
    assert reads and all(n_read <= n_stored for n_read, n_stored in reads)


def test_sketches_bound_the_sizes(spark, monkeypatch):
    monkeypatch.setattr(stored_counts, "HASHES_PER_SKETCH", 2000)
    df = spark.range(20000).selectExpr("cast(id % 7 as string) a", "cast(id % 3000 as string) b", "cast(id as string) c")
    bounds = stored_counts.sketched_sizes(df, [("a",), ("b",), ("a", "b"), ("c",)], 20000)
    assert all(low <= size <= high for (low, high), size in zip(bounds, [7, 3000, 20000, 20000]))
    assert all(low > 15000 and high < 25000 for low, high in bounds[2:])


def test_nothing_is_stored_where_nothing_is_saved(spark):
    unique = spark.createDataFrame([("1",), ("2",)], "a string")
    assert choose_stored_counts(unique, {("a",): 3}) == []
    assert choose_stored_counts(unique.limit(0), {("a",): 3}) == []
    assert choose_stored_counts(unique, {}) == []


def test_stored_answers_equal_counts_of_all_records(spark, data_root, scratch):
    odd = f"{data_root}/odd"
    chosen = sorted(store_breakdowns_for_requests(spark, odd, scratch).collect())
    for table in chosen:
        keys = ", ".join(HEADER_TO_COLUMN[c] for c in table.columns)
        want = duck_rows(odd, f"SELECT {keys}, count(*) FROM crime_records GROUP BY ALL")
        assert {tuple(r) for r in spark.read.parquet(f"{scratch}/table_{table.rank}").collect()} == set(want)
        assert table.n_rows == len(want)
    answers = {}
    for r in spark.read.parquet(f"{scratch}/answers").collect():
        answers.setdefault(tuple(r.columns), {})[tuple(r.key)] = r.n
    logged = duck_rows(odd, "SELECT request_id, cat FROM breakdown_requests")
    known = {i: tuple(sorted(set(cat))) for i, cat in logged if cat and all(c in HEADER_TO_COLUMN for c in cat)}
    assert set(answers) == set(known.values())
    for columns, counts in answers.items():
        keys = ", ".join(HEADER_TO_COLUMN[c] for c in columns)
        assert counts == {tuple(r[:-1]): r[-1] for r in duck_rows(odd, f"SELECT {keys}, count(*) FROM crime_records GROUP BY ALL")}
    one = next(iter(known))
    assert {tuple(r.key): r.n for r in read_answer(spark, scratch, one).collect()} == answers[known[one]]
