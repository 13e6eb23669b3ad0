"""Patterns across columns and values: frequent combinations, dependent columns, values that look misspelt."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqtab.names import canonical, check_columns, quote
from freqtab.workspace import materialize, scratch_path

SETS_PER_PASS = 100
# Sketches of 2 ** 14 registers err by 0.8 % (one standard deviation); sizes are taken to lie within six of those.
LOG_REGISTERS = 14
MARGIN = 0.05


def frequent_combinations(df: DataFrame, columns: Sequence[str], percent: float = 1.0) -> DataFrame:
    """Every combination of values, of any number of ``columns``, that at least ``percent`` of all rows share.

    ``(columns, key, n, share)``; ``columns`` is in code-point order and
    ``key`` has the values in that order. NULL is a value.

    Rows are folded into distinct combinations first. Then widths are counted
    one after the other: a row takes part in a wider combination only if it
    belongs to the frequent narrower one that it extends. A set of columns has
    at most ``100 / percent`` frequent combinations, whatever the number of
    rows, so those of one width are small enough to broadcast.
    """
    check_columns(df.columns, columns)
    names = sorted(set(columns))
    folded = materialize(df.groupBy(F.array(*[F.col(quote(c)) for c in names]).alias("cells")).agg(F.count(F.lit(1)).alias("n")))
    total = folded.agg(F.sum("n")).first()[0] or 0
    members = folded.select("cells", "n", F.array().cast("array<int>").alias("places"))
    found = None
    for width in range(1, len(names) + 1):
        # Places ascend, so that each combination is reached in one way only.
        after = F.coalesce(F.try_element_at("places", F.lit(-1)) + 1, F.lit(0))
        wider = (members.where(after < len(names))
                 .select("cells", "n", "places", F.explode(F.sequence(after, F.lit(len(names) - 1))).alias("next"))
                 .select("cells", "n", F.array_append("places", F.col("next")).alias("places")))
        wider = wider.withColumn("key", F.transform("places", lambda k: F.get("cells", k)))
        frequent = materialize(wider.groupBy("places", "key").agg(F.sum("n").alias("n")).where(F.col("n") * 100 >= total * percent))
        found = frequent if found is None else found.unionByName(frequent)
        if width == len(names) or frequent.isEmpty():
            break
        members = wider.join(F.broadcast(frequent.select("places", "key")), ["places", "key"], "left_semi").select("cells", "n", "places")
    listed = F.transform("places", lambda k: F.get(F.lit(names), k))
    return found.select(listed.alias("columns"), "key", "n", (F.col("n") / F.lit(total)).alias("share"))


def _spread(folded: DataFrame, tasks: Sequence[tuple[tuple[int, ...], int]]) -> DataFrame:
    """Every row once per task, a set of places and one more place: ``(task, combined, value, n)``.

    ``task`` is the number of the task, see :func:`_code`. ``combined`` stands for the values of the set: each value is a
    64-bit hash of its own column, so XOR keeps them apart.
    """
    places = range(len(folded.columns) - 1)
    combined = " ^ ".join(f"coalesce(v{k}, {k}L) * (shiftright(task, {k + 6}) & 1L)" for k in places)
    value = " ".join(f"WHEN {k} THEN v{k}" for k in places)
    codes = ", ".join(f"{_code(t)}L" for t in tasks)
    return folded.selectExpr("*", f"explode(array({codes})) AS task").selectExpr("task", f"{combined} AS combined", f"CASE task & 63L {value} END AS value", "n")


def _code(task: tuple[tuple[int, ...], int]) -> int:
    places, other = task
    return sum(1 << k + 6 for k in places) + other


def _group_counts(folded: DataFrame, sets: Sequence[tuple[int, ...]]) -> list[int]:
    """Number of distinct value combinations of each set of places."""
    groups = _spread(folded, [(s, 0) for s in sets]).select("task", "combined").distinct()
    counts = {r.task: r.n for r in groups.groupBy("task").agg(F.count("*").alias("n")).collect()}
    return [counts[_code((s, 0))] for s in sets]


def _exceptions(folded: DataFrame, tasks: Sequence[tuple[tuple[int, ...], int]]) -> list[int]:
    """For each set of places and dependent place, how many rows lack the most frequent known value of their group."""
    values = _spread(folded, tasks).where("value IS NOT NULL").groupBy("task", "combined", "value").agg(F.sum("n").alias("n"))
    groups = values.groupBy("task", "combined").agg((F.sum("n") - F.max("n")).alias("exceptions"))
    found = {r.task: r.exceptions for r in groups.groupBy("task").agg(F.sum("exceptions").alias("exceptions")).collect()}
    return [found.get(_code(t), 0) for t in tasks]


def _parts(items: Sequence) -> list[Sequence]:
    return [items[i:i + SETS_PER_PASS] for i in range(0, len(items), SETS_PER_PASS)]


def _passes(items: Sequence, groups: Sequence[float], most: int) -> list[list]:
    """The items in turn, so many at a time that they have at most ``most`` groups together, or one that has more."""
    passes, held = [], 0.0
    for item, n in zip(items, groups):
        if not passes or held + n > most or len(passes[-1]) == SETS_PER_PASS:
            passes.append([])
            held = 0.0
        passes[-1].append(item)
        held += n
    return passes


def _sketched_sizes(df: DataFrame, sets: list[tuple[str, ...]]) -> list[int]:
    """Estimated number of distinct value combinations of each set of columns, from one scan."""
    names = sorted({c for columns in sets for c in columns})
    # The hashes are seeded by column, so equal values in two columns of a set don't cancel out.
    hashes = df.select(*[F.xxhash64(F.lit(i), quote(c)).alias(f"h{i}") for i, c in enumerate(names)])

    # Written as text, since building many long expressions one call at a time takes longer than a small scan.
    combined = [" ^ ".join(f"h{names.index(c)}" for c in columns) for columns in sets]
    return list(hashes.selectExpr(*[f"hll_sketch_estimate(hll_sketch_agg({x}, {LOG_REGISTERS})) AS s{i}" for i, x in enumerate(combined)]).first())


def _edge(tasks: Iterable[tuple[tuple[int, ...], int]], widest: bool) -> list[tuple[tuple[int, ...], int]]:
    """The tasks whose set lies within no other one of the same dependent place or, unless ``widest``, has no other one within it."""
    sets: dict[int, list[frozenset[int]]] = {}
    for s, k in tasks:
        sets.setdefault(k, []).append(frozenset(s))
    return [(tuple(sorted(s)), k) for k, of in sets.items() for s in of if not any(s < o if widest else o < s for o in of)]


def dependent_columns(df: DataFrame, columns: Sequence[str], group_share: float = 0.1, exception_share: float = 0.01) -> DataFrame:
    """Which columns determine others: ``(determinant, dependent, n_incidents, n_exceptions)``.

    A set of columns determines another column if its values fall into at most
    ``group_share`` of the number of rows, and at most ``exception_share`` of
    the rows where the other column is known lack the most frequent value of
    their group. Only the smallest such sets are returned. NULL is a value of
    a determinant and unknown in a dependent column.

    A column added to a set splits its groups, which never adds exceptions. So
    a set that doesn't determine a column settles all sets within it, and one
    that does settles all sets around it. The open sets are therefore tried
    from both ends in turn, the narrowest and the widest, and most are never
    counted. Sketches of the number of groups, which move no rows, find the
    sets with few enough groups and rule out many more: every further value
    within a group is at least one exception. The rest is counted a few sets at
    a time, with no more groups between them than the folded table has rows.
    Values are compared by 64-bit hashes. One row per set and column reaches
    the driver.
    """
    check_columns(df.columns, columns)
    names = canonical(columns)
    spark = df.sparkSession
    values = [F.when(F.col(quote(c)).isNotNull(), F.xxhash64(F.lit(k), F.col(quote(c)).cast("string"))).alias(f"v{k}") for k, c in enumerate(names)]
    every = range(len(names))
    # Every row takes part in many counts, so the rows are spread however few they are.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = scratch_path(spark, "value-combinations")
    df.select(*values).groupBy(*[f"v{k}" for k in every]).agg(F.count(F.lit(1)).alias("n")).repartition(partitions).write.parquet(stored)
    folded = spark.read.parquet(stored)
    n_folded, total, *known = (x or 0 for x in folded.agg(F.count("*"), F.sum("n"), *[F.sum(F.when(F.col(f"v{k}").isNotNull(), F.col("n"))) for k in every]).first())
    sizes: dict[tuple[int, ...], tuple[float, float]] = {}

    def sketch(sets: Iterable[tuple[int, ...]]) -> None:
        for some in _parts(sorted(set(sets) - sizes.keys())):
            found = _sketched_sizes(folded, [tuple(f"v{k}" for k in s) for s in some])
            sizes.update({s: (n * (1 - MARGIN) - 1, n * (1 + MARGIN) + 1) for s, n in zip(some, found)})

    def surely_differs(s: tuple[int, ...], k: int) -> bool:
        most_groups = sizes[s][1]
        unknown = min(most_groups, total - known[k])
        return sizes[tuple(sorted((*s, k)))][0] - unknown - most_groups > exception_share * known[k]

    # Exceptions of each set and place that it determines.
    determined: dict[tuple[tuple[int, ...], int], int] = {}

    def narrow_down(tasks: Iterable[tuple[tuple[int, ...], int]], widest: bool) -> list[tuple[tuple[int, ...], int]]:
        """Settle the tasks at one end, and return those that are still open."""
        edge = _edge(tasks, widest)
        sketch(tuple(sorted((*s, k))) for s, k in edge)
        unsure = [(s, k) for s, k in edge if not surely_differs(s, k)]
        for some in _passes(unsure, [sizes[tuple(sorted((*s, k)))][1] for s, k in unsure], n_folded):
            determined.update({(s, k): n for (s, k), n in zip(some, _exceptions(folded, some)) if n <= exception_share * known[k]})
        failed = [t for t in edge if t not in determined]
        return [(s, k) for s, k in tasks if undetermined(s, k) and not any(j == k and set(s) <= set(f) for f, j in failed)]

    def undetermined(s: tuple[int, ...], k: int) -> bool:
        return k not in s and known[k] > 0 and not any(j == k and set(d) <= set(s) for d, j in determined)

    open_, small = [], {()} if total else set()
    for width in range(1, len(names)):
        # What a single column determines is known by now; a set with nothing left to determine is given up with all wider ones.
        wider = [s for s in combinations(every, width) if all(part in small for part in combinations(s, width - 1)) and any(undetermined(s, k) for k in every)]
        sketch(wider)
        unsure = [s for s in wider if sizes[s][0] <= total * group_share < sizes[s][1]]
        for some in _passes(unsure, [sizes[s][1] for s in unsure], n_folded):
            sizes.update({s: (n, n) for s, n in zip(some, _group_counts(folded, some))})
        small = {s for s in wider if sizes[s][1] <= total * group_share}
        if not small:
            break
        tasks = [(s, k) for s in sorted(small) for k in every if undetermined(s, k)]
        open_ += narrow_down(tasks, widest=False) if width == 1 else tasks
    widest = True
    while open_:
        open_ = narrow_down(open_, widest)
        widest = not widest
    found = [([names[i] for i in s], names[k], known[k], determined[s, k]) for s, k in _edge(determined, widest=False)]
    return spark.createDataFrame(found, "determinant array<string>, dependent string, n_incidents bigint, n_exceptions bigint")


def _third(text: Column, length: Column, k: int) -> tuple[Column, Column]:
    """Begin (from 1) and length of the k-th of three parts of a text of ``length``, the last ones the longer."""
    short = F.floor(length / 3).cast("int")
    longer = length % 3
    sizes = [short + F.when(longer >= 3 - j, 1).otherwise(0) for j in range(3)]
    begin = F.lit(1)
    for size in sizes[:k]:
        begin = begin + size
    return begin, sizes[k]


def near_values(counts: DataFrame, max_edits: int = 2) -> DataFrame:
    """``(column_name, value, near, edits, n, n_near)`` for all pairs of a column's values within two edits.

    ``counts`` has ``(column_name, value, n)``, one row per value, none NULL.
    An edit inserts, deletes or replaces a character. Values whose digits
    differ are never near.

    Two edits can touch at most two of three parts of a text, so the third
    stands unchanged in any value near it, moved by two places at most. Values
    are joined on such a part with their digits and length; only pairs that
    share one are compared.
    """
    if max_edits != 2:
        raise ValueError("texts are cut into three parts, which fits two edits")
    length = F.length("value")
    rows = counts.select("column_name", "value", "n", F.regexp_replace("value", "[^0-9]", "").alias("digits"), length.alias("length"))
    parts = [F.struct(F.lit(k).alias("part"), F.col("length").alias("of"), F.substr("value", *_third(F.col("value"), F.col("length"), k)).alias("text")) for k in range(3)]
    cut = rows.select("column_name", "digits", "value", "n", F.inline(F.array(*parts)))
    windows = []
    # Of two values the shorter is cut, so a value looks for its own length and those up to two less.
    for less in range(3):
        of = F.col("length") - less
        for k in range(3):
            begin, size = _third(F.col("value"), of, k)
            for shift in range(-2, 3):
                at = begin + shift
                inside = (of >= 0) & (at >= 1) & (at + size - 1 <= F.col("length"))
                windows.append(F.when(inside, F.struct(F.lit(k).alias("part"), of.alias("of"), F.substr("value", at, size).alias("text"))))
    looked = rows.select("column_name", "digits", F.col("value").alias("other"), F.col("n").alias("n_other"),
                         F.inline(F.array_distinct(F.array_compact(F.array(*windows)))))
    edits = F.levenshtein("value", "other", max_edits)
    pairs = (cut.join(looked, ["column_name", "digits", "part", "of", "text"]).where("value != other")
             .select("column_name", "value", "other", "n", "n_other").distinct()
             .withColumn("edits", edits).where("edits >= 0"))
    back = pairs.select("column_name", F.col("other").alias("value"), F.col("value").alias("other"), F.col("n_other").alias("n"), F.col("n").alias("n_other"), "edits")
    return pairs.unionByName(back).distinct().select("column_name", "value", F.col("other").alias("near"), "edits", "n", F.col("n_other").alias("n_near"))
