"""Mixing sources to target weights along a time-varying curriculum.

Every source has a weight schedule over the training run, from time 0 to 1:
``weight * (1 + slope * (2 * time - 1))``. Its integral is the source's demand
for words up to a time. A source's documents stand in a fixed random order,
and each is due when the cumulative demand reaches it: that time is its
training position. A source whose target exceeds its size is passed through
again, up to ``max_passes`` times.

Cumulative sizes are taken in two steps, over hash buckets of each source and
then inside each bucket, so that a source of any size is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freqtab.operators.counts import number_rows
from freqtab.workspace import materialize

BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters outside ``\\x20\\x09-\\x0D``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, source_col: str = "source", weights: tuple[float, ...] = (5, 2, 1),
                   slopes: tuple[float, ...] = (0, -0.5, 0.5)) -> DataFrame:
    """``(source, weight, slope)`` for each source of ``docs``, dealt in code point order, null last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    ranked = number_rows(sources, [F.asc_nulls_last("source")], "rank", start=0)

    def dealt(values: tuple[float, ...]) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.col("rank") % len(values) + 1).cast("int"))

    return materialize(ranked.select("source", dealt(weights).alias("weight"), dealt(slopes).alias("slope")))


def source_targets(sizes: DataFrame, share: float = 1.5, max_passes: int = 2) -> DataFrame:
    """Adds ``target``, the words each source gives, to ``(source, source_size, weight, ...)``.

    The targets add up to ``share`` of all sizes, in proportion to the weights. None exceeds ``max_passes`` times the
    source's size; what is left over is shared again by weight among the others until none is above.
    """
    limit = F.col("source_size") * float(max_passes)
    budget = (sizes.agg(F.sum("source_size")).first()[0] or 0) * share
    rate = 0.0
    while True:
        # Sources at their limit under the present rate keep it; the others share the rest.
        full = limit <= F.col("weight") * rate
        held, weight = sizes.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (budget - (held or 0)) / weight if weight else rate
        if raised <= rate:
            break
        rate = raised
    return sizes.withColumn("target", F.least(limit, F.col("weight") * rate))


def mix_sources(docs: DataFrame, size_col: str, weights: DataFrame, source_col: str = "source", share: float = 1.5,
                max_passes: int = 2) -> DataFrame:
    """``(doc, size, source_size, target, taken, positions)`` for every row of ``docs``.

    ``doc`` is the row itself. ``positions`` lists the training times, 0 to 1, at which the document is read: none if
    the mix leaves it out, two if it is read twice; ``taken`` is its size times their number. Each source's taken
    words differ from its target by half a document at most. ``size_col`` holds each document's size in words, not
    null; ``weights`` has ``(source, weight, slope)`` for every source, null included, with weights above 0 and slopes
    from -1 to 1. Empty documents are never taken. The same rows give the same mix on every run.
    """
    order = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"), F.col(size_col).alias("size"), order.alias("order"))
    rows = rows.withColumn("bucket", F.shiftright("order", 64 - BUCKET_BITS))
    buckets = materialize(rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")))
    totals = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    targets = source_targets(materialize(
        totals.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")), share, max_passes)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (buckets.withColumn("ahead", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
             .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .select(F.col("source").alias("of"), F.col("bucket").alias("at"), "ahead", "source_size", "target", "slope"))
    inside = Window.partitionBy("source", "bucket").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.join(ahead, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
              .withColumn("middle", F.col("ahead") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2))

    def time_of(passed: int) -> Column:
        """When the source's demand reaches the document in this pass: the inverse of its integrated schedule."""
        demand = (F.col("middle") + F.col("source_size") * passed) / F.col("target")
        lag = 1 - F.col("slope")
        return F.when((F.col("size") > 0) & (F.col("middle") + F.col("source_size") * passed < F.col("target")),
                      2 * demand / (lag + F.sqrt(lag * lag + 4 * F.col("slope") * demand)))

    placed = placed.withColumn("positions", F.array_compact(F.array(*[time_of(k) for k in range(max_passes)])))
    return placed.select("doc", "size", "source_size", "target",
                         (F.col("size") * F.size("positions")).alias("taken"), "positions")


def in_training_order(mixed: DataFrame, docs: DataFrame | None = None, key: str | None = None) -> DataFrame:
    """The documents of ``mix_sources``, each as often as it is taken, range-sorted by training position.

    Equal positions go by a hash of the row. Where only keys and sizes were mixed, ``docs`` has the whole rows, each
    found by its ``key``, so that long texts are moved for the sort alone; equal positions then go by key.
    """
    taken = mixed.select("doc", F.explode("positions").alias("__position"))
    if docs is None:
        return taken.orderBy("__position", F.xxhash64("doc")).select("doc.*")
    keys = taken.select(F.col("doc")[key].alias(key), "__position")
    return docs.join(keys, key).orderBy("__position", key).select(*docs.columns)
