"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import glob
import math
import os

import duckdb


def duck_rows(base_dir, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.10g}") if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is not None, repr(x)) for x in row)


def assert_same_rows(spark_df, base_dir, sql, ordered=False):
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in duck_rows(base_dir, sql)]
    if ordered:
        assert got == want
    else:
        assert sorted(got, key=_key) == sorted(want, key=_key)
    return got


def split_at_free_commas(line):
    """Cut at each comma with an even number of quotes behind it."""
    pieces, start = [], 0
    for at, char in enumerate(line):
        if char == "," and line[at:].count('"') % 2 == 0:
            pieces.append(line[start:at])
            start = at + 1
    return pieces + [line[start:]]
