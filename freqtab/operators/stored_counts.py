"""Which few frequency tables to store so that known requests are answered from as few rows as possible.

A request for a set of columns can be answered from any frequency table that has them all, at the cost of reading
that table. Tables are chosen one after another, each time the one that saves most.

Only unions of requested sets can win: dropping every other column gives a table that answers the same requests
with no more rows. Their sizes are learnt in a few passes. Each pass sketches the distinct combinations of many sets
at once, narrow sets first, because a set that is already too large rules out all that contain it. The sets that
remain close to the best are counted exactly, so sketches decide nothing but what to count.

Each table is stored as soon as it is chosen. What lies within its columns is then learnt from it, not from all rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import reduce
from math import sqrt
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqtab.names import check_columns, quote
from freqtab.operators.counts import count_by, count_many
from freqtab.workspace import materialize

SKETCHES_PER_PASS = 100
# Columns of all sets in a pass. Spark turns them into one method, and Java runs very long methods many times slower.
COLUMNS_PER_PASS = 300
COUNTS_PER_PASS = 10
# A sketch holds the hashes in a range that is expected to take in at most this many.
HASHES_PER_SKETCH = 1 << 16
# A size lies outside its sketch's bounds with a probability of about exp(-20), or 2 in a thousand million.
CERTAINTY = 20


class StoredCounts(NamedTuple):
    columns: tuple[str, ...]
    n_rows: int
    total_cost: int


def sketched_sizes(df: DataFrame, sets: list[tuple[str, ...]], n_rows: int) -> list[tuple[int, int]]:
    """Bounds on the number of distinct value combinations of each set of columns, from one scan of ``n_rows`` rows.

    Every row is hashed for every set. The distinct hashes in a fixed share of the hash range are counted: all of
    them in a small table, and no more of them in a larger one.
    """
    names = sorted({c for columns in sets for c in columns})
    # The hashes are seeded by column, so equal values in two columns of a set don't cancel out.
    hashes = df.select(*[F.xxhash64(F.lit(i), quote(c)).alias(f"h{i}") for i, c in enumerate(names)])

    # Written as text, since building many long expressions one call at a time takes longer than a small scan.
    combined = [" ^ ".join(f"h{names.index(c)}" for c in columns) for columns in sets]
    found = hashes.selectExpr(f"posexplode(array({', '.join(combined)})) AS (at, hash)")
    share = min(HASHES_PER_SKETCH / max(n_rows, 1), 1.0)
    if share < 1:
        # Hashed once more, since combinations that share values have related hashes.
        found = found.where(F.xxhash64("hash") < int(share * 2.0 ** 64) - 2 ** 63)
    counted = dict(found.groupBy("at").agg(F.count_distinct("hash")).collect())
    return [_size_bounds(counted.get(i, 0), share) for i in range(len(sets))]


def _size_bounds(found: int, share: float) -> tuple[int, int]:
    """Between which numbers the distinct values lie if ``found`` of them fell into a ``share`` of the hash range."""
    if share == 1:
        return found, found + 1  # two values may have the same hash
    # Bernstein's inequality for the upper tail and Chernoff's for the lower, solved for the expected number.
    half = CERTAINTY / 2
    low = sqrt(max(found - CERTAINTY * 2 / 3, 0) + half) - sqrt(half)
    high = sqrt(found + half) + sqrt(half)
    return int(low ** 2 / share), int(high ** 2 / share) + 1


def exact_sizes(df: DataFrame, sets: list[tuple[str, ...]]) -> list[int]:
    """Number of distinct value combinations of each set of columns, NULL being a value."""
    sizes = {tuple(r.columns): r.n for r in count_many(df, sets).groupBy("columns").agg(F.count("*").alias("n")).collect()}
    return [sizes[s] for s in sets]


class _Sizes:
    """Bounds on the size of each candidate table. A set's table has at least as many rows as that of any part of it."""

    def __init__(self, sets: np.ndarray, n_rows: int):
        self.sets = sets
        self.low = np.ones(len(sets), np.int64)
        self.high = np.full(len(sets), n_rows, np.int64)
        self.sketched = np.zeros(len(sets), bool)

    def learn(self, at: int, low: int, high: int) -> None:
        wider = self.sets & self.sets[at] == self.sets[at]
        narrower = self.sets & self.sets[at] == self.sets
        self.low[wider] = np.maximum(self.low[wider], low)
        self.high[narrower] = np.minimum(self.high[narrower], high)
        self.sketched[at] = True

    def look_closer(self, within: int) -> None:
        """Sketch the sets within a stored table again where they are not known well: fewer rows give closer bounds."""
        self.sketched[(self.sets & within == self.sets) & (self.high - self.low > 1)] = False


def choose_stored_counts(df: DataFrame, requests: Mapping[tuple[str, ...], int], n_tables: int = 5,
                         store: Callable[[DataFrame], DataFrame] = materialize) -> list[StoredCounts]:
    """The ``n_tables`` frequency tables of ``df`` that make ``requests`` cheapest, best first.

    ``requests`` gives each requested set of columns and how often it is asked for. A request costs the rows of the
    smallest table with all its columns, ``df`` itself included. Each table is the one that lowers the summed cost
    most, given those before; ties go to fewer columns, then to the first list of names. Fewer tables are returned
    if no other lowers the cost.

    ``store`` is called with each chosen frequency table in turn. It writes the table and returns it as written.

    The candidates are held in this process. They follow from the requested sets, never from the rows, and are at
    most 2 to the number of requested columns.
    """
    names = sorted({c for columns in requests for c in columns})
    check_columns(df.columns, names)
    asked = np.array([sum(1 << names.index(c) for c in set(columns)) for columns in requests], np.int64)
    times = list(requests.values())
    candidates = reduce(lambda found, one: np.unique(np.concatenate([found, found | one])), asked, np.zeros(1, np.int64))[1:]
    width = np.bitwise_count(candidates)
    n_rows = df.count()
    cost = np.full(len(asked), n_rows, np.int64)
    sizes = _Sizes(candidates, n_rows)
    count_col = "n"
    while count_col in {c.lower() for c in names}:
        count_col += "_"
    # Everything that sets can be counted from: columns, number of rows, the rows, and their count column if any.
    sources = [(int(np.bitwise_or.reduce(asked, initial=0)), n_rows, df, None)]

    def columns_of(at: int) -> tuple[str, ...]:
        return tuple(c for i, c in enumerate(names) if candidates[at] >> i & 1)

    def smallest_source(at: int) -> int:
        return min((i for i, (has, *_) in enumerate(sources) if has & candidates[at] == candidates[at]), key=lambda i: sources[i][1])

    def by_source(picked: np.ndarray) -> list[tuple[list[int], list[tuple[str, ...]], DataFrame, int]]:
        groups = defaultdict(list)
        for at in picked:
            groups[smallest_source(at)].append(at)
        return [(ats, [columns_of(at) for at in ats], sources[i][2], sources[i][1]) for i, ats in groups.items()]

    def saved(rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(candidates), np.int64)
        for one, n, now in zip(asked, times, cost):
            total += np.where(candidates & one == one, n * np.maximum(now - rows, 0), 0)
        return total

    chosen = []
    while len(candidates) and len(chosen) < n_tables:
        at_most, at_least = saved(sizes.low), saved(sizes.high)
        rivals = np.flatnonzero(at_most >= max(at_least.max(), 1))
        unsure = rivals[sizes.low[rivals] < sizes.high[rivals]]
        unseen = unsure[~sizes.sketched[unsure]]
        # A set without rivals needs no count of its own: storing its table gives the size.
        settled = not len(unsure) or len(rivals) == 1 and at_least[rivals[0]] > 0
        if not len(rivals):
            break
        if settled:
            best = min(rivals, key=lambda i: (-at_most[i], width[i], columns_of(i)))
            _, _, rows, weight_col = sources[smallest_source(best)]
            table = store(count_by(rows, *columns_of(best), count_col=count_col, weight_col=weight_col))
            size = table.count()
            sizes.learn(best, size, size)
            sizes.look_closer(candidates[best])
            sources.append((int(candidates[best]), size, table, count_col))
            cost = np.where(candidates[best] & asked == asked, np.minimum(cost, size), cost)
            chosen.append(StoredCounts(columns_of(best), size, int(np.dot(times, cost))))
        elif len(unseen):
            picked = unseen[np.lexsort((-at_most[unseen], width[unseen]))][:SKETCHES_PER_PASS]
            picked = picked[np.cumsum(width[picked], dtype=int) <= max(COLUMNS_PER_PASS, width[picked[0]])]
            for ats, sets, rows, n in by_source(picked):
                for at, (low, high) in zip(ats, sketched_sizes(rows, sets, n)):
                    sizes.learn(at, low, high)
        else:
            picked = unsure[np.argsort(-at_most[unsure], kind="stable")][:COUNTS_PER_PASS]
            for ats, sets, rows, _ in by_source(picked):
                for at, size in zip(ats, exact_sizes(rows, sets)):
                    sizes.learn(at, size, size)
    return chosen
