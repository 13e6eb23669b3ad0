"""Frequency tables: exact row counts by one or more columns.

A frequency table is its key columns followed by one count column (``n`` by
default). Operators downstream find the count by position, so a key column
may itself be called ``n`` when ``count_by`` is given another count name.

Counting is a partial (map-side) hash aggregate, one shuffle on the keys and
a final aggregate: a key that holds a large share of the rows is collapsed
to one row per task before the shuffle, so key skew does not reach it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freqtab.names import canonical, canonical_breakdowns, check_columns, output_names, quote
from freqtab.workspace import materialize

def _key_columns(df: DataFrame, cols: Sequence[str]) -> list[Column]:
    if not cols:
        raise ValueError("count_by needs at least one column")
    check_columns(df.columns, cols)
    names = canonical(cols)
    return [F.col(quote(c)).alias(a) for c, a in zip(names, output_names(names))]


def count_by(df: DataFrame, *cols: str, count_col: str = "n", weight_col: str | None = None) -> DataFrame:
    """Exact number of rows per occurring value combination of ``cols``.

    Names are matched case-sensitively and put in code-point order, so the
    argument order never changes the result. A name given twice yields a
    second key column ``<name>_2``. NULL is a group of its own. The result is
    unordered; pass it to :func:`order_by_count` for report order.

    With ``weight_col``, a row stands for that many, as in a frequency table of more columns.
    """
    keys = _key_columns(df, cols)
    n = F.count(F.lit(1)) if weight_col is None else F.sum(quote(weight_col))
    return df.groupBy(*keys).agg(n.alias(count_col))


def _split(counts: DataFrame) -> tuple[list[str], str]:
    *keys, n = counts.columns
    return keys, n


def count_order(counts: DataFrame) -> list[Column]:
    """Report order: count descending, ties by the keys ascending, NULL first."""
    keys, n = _split(counts)
    return [F.col(quote(n)).desc()] + [F.col(quote(k)).asc_nulls_first() for k in keys]


def order_by_count(counts: DataFrame) -> DataFrame:
    """Sort a frequency table into report order, keeping every group.

    A range-partitioned distributed sort; adding ``.limit(k)`` turns it into
    a per-task top-k followed by a final merge.
    """
    return counts.orderBy(*count_order(counts))


def top_k(counts: DataFrame, k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` most frequent groups in report order, ranked from 1.

    The limit is the feature here: only ``k`` rows leave the per-task top-k,
    so the ranking window sees at most ``k`` rows.
    """
    order = count_order(counts)
    head = counts.orderBy(*order).limit(k)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[quote(c) for c in counts.columns])


def top_k_per_group(counts: DataFrame, group_cols: Sequence[str], k: int, rank_col: str = "rank") -> DataFrame:
    """For each value of ``group_cols``, the ``k`` most frequent remaining keys.

    ``row_number() <= k`` over a window is planned with a group limit that
    keeps only ``k`` rows per group inside each task before the shuffle.
    """
    keys, n = _split(counts)
    rest = [c for c in keys if c not in group_cols]
    w = Window.partitionBy(*[quote(g) for g in group_cols]).orderBy(
        F.col(quote(n)).desc(), *[F.col(quote(c)).asc_nulls_first() for c in rest])
    ranked = counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    return ranked.select(*[quote(g) for g in group_cols], rank_col, *[quote(c) for c in rest], quote(n))


def _expanded(rows: DataFrame, entries: Column, width: int, n: Column, count_col: str) -> DataFrame:
    """Rows turned into ``entries`` (breakdown number and flat keys), with ``n`` summed per entry."""
    keys = ["_b", *[f"_k{j}" for j in range(width)]]
    return rows.select(n.alias("_n"), F.inline(entries)).groupBy(*keys).agg(F.sum("_n").alias(count_col))


def count_many(df: DataFrame, breakdowns: Sequence[Sequence[str]], count_col: str = "n",
               weight_col: str | None = None) -> DataFrame:
    """Frequency tables of many breakdowns from a single scan.

    Each breakdown is canonicalised (names in code-point order) and repeats
    are computed once. Only breakdowns whose columns no other one contains are
    counted from the rows: each row is expanded into one row per such
    breakdown (its number and its values), counted by one partial-then-final
    aggregation. The contained ones are summed from those counts. The result
    is ``(columns, key, n)``: ``key`` holds the values as text in the order of
    ``columns``; a NULL value stays a NULL element, and an absent column never
    looks like a NULL one, because the breakdown is part of the group.

    With ``weight_col``, a row stands for that many: the breakdowns of a
    frequency table that was stored earlier come from its own counts.
    """
    canon = canonical_breakdowns(breakdowns)
    if not canon:
        raise ValueError("count_many needs at least one breakdown")
    for b in canon:
        check_columns(df.columns, b)
    width = max(len(b) for b in canon)
    sets = sorted({canonical(set(b)) for b in canon})
    widest = [s for s in sets if not any(set(s) < set(other) for other in sets)]

    # grouping on an int and flat strings hashes far less than on arrays
    def entry(number: int, values: Sequence[Column]) -> Column:
        padded = [*values, *[F.lit(None)] * (width - len(values))]
        return F.struct(F.lit(number).alias("_b"), *[v.cast("string").alias(f"_k{j}") for j, v in enumerate(padded)])

    entries = F.array(*[entry(i, [F.col(quote(c)) for c in s]) for i, s in enumerate(widest)])
    weight = F.lit(1).cast("long") if weight_col is None else F.col(quote(weight_col))
    counted = _expanded(df, entries, width, weight, count_col)
    if sorted(canon) == widest:
        canon = widest
    else:
        sources = [next(i for i, s in enumerate(widest) if set(b) <= set(s)) for b in canon]
        derived = F.lit(None)
        for i, s in enumerate(widest):
            own = [entry(k, [F.col(f"_k{s.index(c)}") for c in b]) for k, b in enumerate(canon) if sources[k] == i]
            derived = F.when(F.col("_b") == i, F.array(*own)).otherwise(derived)
        counted = _expanded(counted, derived, width, F.col(quote(count_col)), count_col)
    names = F.array(*[F.array(*[F.lit(c) for c in b]) for b in canon])
    columns = F.element_at(names, F.col("_b") + 1)
    key = F.slice(F.array(*[F.col(f"_k{j}") for j in range(width)]), 1, F.size(columns))
    return counted.select(columns.alias("columns"), key.alias("key"), quote(count_col))


def stack_columns(df: DataFrame, columns: Sequence[str] | None = None,
                  name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Long form of a table: one ``(column name, value as text)`` row per cell."""
    columns = list(columns or df.columns)
    check_columns(df.columns, columns)
    entries = [F.struct(F.lit(c).alias(name_col), F.col(quote(c)).cast("string").alias(value_col)) for c in columns]
    return df.select(F.inline(F.array(*entries)))


def count_every_column(df: DataFrame, columns: Sequence[str] | None = None, count_col: str = "n") -> DataFrame:
    """One-way frequency table of every column, as ``(column_name, value, n)``.

    One scan; each row expands into one row per column and a single
    aggregation counts them all.
    """
    return stack_columns(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(count_col))


def column_position(columns: Sequence[str], name_col: str = "column_name") -> Column:
    """Position of ``name_col`` among ``columns`` (1-based), for table-order sorting."""
    return F.array_position(F.array(*[F.lit(c) for c in columns]), F.col(name_col))


def describe_table(df: DataFrame) -> DataFrame:
    """Dimensions and header of a table, as the describe answer gives them.

    One row: ``n_columns``, ``n_rows`` (all rows), ``header`` (names joined
    by ``", "``) and ``summary`` (``Data set dimensions: C columns x R rows``).
    Only a global count runs on the data.
    """
    n_columns = len(df.columns)
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(
        F.lit(n_columns).cast("bigint").alias("n_columns"),
        F.col("n_rows"),
        F.lit(", ".join(df.columns)).alias("header"),
        F.format_string("Data set dimensions: %d columns x %d rows", F.lit(n_columns), F.col("n_rows")).alias("summary"),
    )


def number_rows(df: DataFrame, order: Sequence[Column], index_col: str = "line_no", start: int = 1) -> DataFrame:
    """Number rows consecutively in the given (total) order without a global window.

    The rows are range-partitioned and sorted, tagged with their partition and
    position, and written once to the checkpoint folder so both passes below
    see identical partitions. Partition sizes (one row per partition) give
    each partition's offset; no partition's rows ever meet in one task.
    """
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    tagged = materialize(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # offsets has one row per partition of the sort, a bound set by the shuffle partition count
    joined = tagged.join(F.broadcast(offsets), "_part")
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return joined.withColumn(index_col, F.col("_offset") + local + F.lit(start)).drop("_part", "_pos", "_offset")


def count_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Two-way frequency table of every pair of ``columns``: ``(column_a, column_b, value_a, value_b, n)``.

    One scan; each row expands into one row per pair and a single aggregation
    counts them all. ``column_a`` precedes ``column_b`` by code point.
    """
    check_columns(df.columns, columns)
    names = canonical(columns)
    entries = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                        F.col(quote(a)).alias("value_a"), F.col(quote(b)).alias("value_b"))
               for i, a in enumerate(names) for b in names[i + 1:]]
    return (df.select(F.inline(F.array(*entries)))
            .groupBy("column_a", "column_b", "value_a", "value_b").agg(F.count(F.lit(1)).alias("n")))


def pair_association(pairs: DataFrame) -> DataFrame:
    """Chi-square and Cramer's V of each pair of columns in a :func:`count_pairs` table.

    ``n_a`` and ``n_b`` count the distinct values, NULL as one. Combinations
    that never occur add their expected count to chi-square; that sum is the
    row count less the expected counts of those that do occur, so no absent
    combination is ever made. ``cramers_v`` is NULL for a column of one value.
    """
    pair = ["column_a", "column_b"]

    def total(*keys: str) -> Column:
        return F.sum("n").over(Window.partitionBy(*pair, *keys))

    expected = total("value_a") * total("value_b") / total()
    cells = pairs.select(*pair, F.struct("value_a").alias("a"), F.struct("value_b").alias("b"), "n", expected.alias("e"))
    sums = cells.groupBy(*pair).agg(
        F.count_distinct("a").alias("n_a"), F.count_distinct("b").alias("n_b"), F.sum("n").alias("rows"),
        (F.sum((F.col("n") - F.col("e")) ** 2 / F.col("e")) + F.greatest(F.sum("n") - F.sum("e"), F.lit(0.0))).alias("chi_square"))
    smaller = F.least("n_a", "n_b")
    strength = F.sqrt(F.col("chi_square") / (F.col("rows") * (smaller - 1)))
    return sums.select(*pair, "n_a", "n_b", "chi_square", F.when(smaller > 1, F.least(strength, F.lit(1.0))).alias("cramers_v"))
