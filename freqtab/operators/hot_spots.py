"""Where on the map each kind of row is most concentrated, compared with all rows.

The map is cut into tiles of ``TILE`` cells a side. A square belongs to the tile of its lower corner, and each cell
goes to every tile that has a square over it. So a task holds the counts of one tile's cells, however many rows
there are and however far the map reaches.
"""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from freqtab.names import check_columns, quote
from freqtab.workspace import materialize

TILE = 64

SQUARE = (StructType().add("side", IntegerType()).add("x", IntegerType()).add("y", IntegerType())
          .add("n_type", LongType()).add("n_all", LongType()).add("expected", DoubleType()).add("score", DoubleType()))


def concentration(inside: int, expected: float, total: int) -> float:
    """Log-likelihood ratio of ``inside`` of ``total`` rows being in a square where ``expected`` would be."""
    outside = total - inside
    return inside * log(inside / expected) + (outside * log(outside / (total - expected)) if outside else 0.0)


def _square_counts(at: np.ndarray, n: np.ndarray, max_side: int) -> np.ndarray:
    """Rows in each square of a tile, by side, x and y of its lower corner."""
    span = TILE + max_side - 1
    cells = np.zeros(span * span, np.int64)
    cells[at] = n
    sums = np.pad(cells.reshape(span, span).cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    low, highs = slice(0, TILE), [slice(s, s + TILE) for s in range(1, max_side + 1)]
    return np.stack([sums[h, h] - sums[low, h] - sums[h, low] + sums[low, low] for h in highs])


def best_square(own: np.ndarray, every: np.ndarray, total: int, n_rows: int) -> dict | None:
    """The square with the highest :func:`concentration`; ties go to the shortest side, then the lowest x and y."""
    expected = total * every.astype(float) / n_rows
    dense = np.flatnonzero(own > expected)
    if not len(dense):
        return None
    c, e = own.flat[dense].astype(float), expected.flat[dense]
    outside = total - c
    scores = c * np.log(c / e) + outside * np.log(np.where(outside > 0, outside, 1) / np.where(outside > 0, total - e, 1))
    # Vectorised logarithms may differ in the last digit between equal squares, so the top ones are scored again.
    top = np.flatnonzero(scores >= scores.max() * (1 - 1e-9))
    pairs, which = np.unique(np.stack([c[top], e[top]]), axis=1, return_inverse=True)
    again = np.array([concentration(int(a), float(b), total) for a, b in pairs.T])[which.ravel()]
    first = dense[top[again.argmax()]]
    side, x, y = np.unravel_index(first, own.shape)
    return {"side": int(side) + 1, "x": int(x), "y": int(y), "n_type": int(own.flat[first]), "n_all": int(every.flat[first]),
            "expected": float(expected.flat[first]), "score": float(again.max())}


def _searched(max_side: int):
    def counts(cells: pa.ListScalar) -> np.ndarray:
        return _square_counts(*[cells.values.field(name).to_numpy() for name in ("at", "n")], max_side)

    @F.arrow_udf(SQUARE)
    def searched(own: pa.Array, every: pa.Array, totals: pa.Array, n_rows: pa.Array) -> pa.Array:
        found = [best_square(counts(o), counts(e), t.as_py(), n.as_py()) for o, e, t, n in zip(own, every, totals, n_rows)]
        fields = [("side", pa.int32()), ("x", pa.int32()), ("y", pa.int32()), ("n_type", pa.int64()), ("n_all", pa.int64()),
                  ("expected", pa.float64()), ("score", pa.float64())]
        return pa.array(found, pa.struct(fields))

    return searched


def _floor_div(value: Column, by: int) -> Column:
    """A whole number divided by ``by``, rounded down below zero too."""
    return F.call_function("div", value, F.lit(by)) - (value % by < 0).cast("int")


def densest_squares(df: DataFrame, kind_col: str, x_col: str, y_col: str, cell: int = 1000, max_side: int = 20) -> DataFrame:
    """For every kind of row, the square of the map where it is most concentrated.

    Squares have edges at multiples of ``cell`` and 1 to ``max_side`` cells a side. Of those that hold more rows of
    the kind than its share of all rows would give (``expected``), the one with the highest :func:`concentration`
    is returned; ties go to the shortest side, then the lowest ``x_min`` and ``y_min``. Rows without a kind or a
    whole-number place take no part, and a kind that is nowhere denser than the rest has no row.

    Rows are counted per kind and cell before anything else, so a common kind or a crowded cell weighs no more
    than a rare one.
    """
    check_columns(df.columns, [kind_col, x_col, y_col])
    kind, x, y = (F.col(quote(c)) for c in (kind_col, x_col, y_col))
    placed = df.where(kind.isNotNull() & x.isNotNull() & y.isNotNull())
    cells = materialize(placed.groupBy(kind.alias("kind"), _floor_div(x, cell).alias("x"), _floor_div(y, cell).alias("y"))
                        .agg(F.count("*").alias("n")))

    def tiles(axis: str) -> Column:
        place = F.col(axis)
        return F.explode(F.sequence(_floor_div(place - (max_side - 1), TILE), _floor_div(place, TILE)))

    dealt = cells.withColumn("tile_x", tiles("x")).withColumn("tile_y", tiles("y"))
    at = (F.col("x") - F.col("tile_x") * TILE) * (TILE + max_side - 1) + F.col("y") - F.col("tile_y") * TILE
    dealt = dealt.select("kind", "tile_x", "tile_y", at.alias("at"), "n")
    tile, counted = ["tile_x", "tile_y"], F.collect_list(F.struct("at", "n"))
    own = dealt.groupBy("kind", *tile).agg(counted.alias("own"))
    every = dealt.groupBy(*tile, "at").agg(F.sum("n").alias("n")).groupBy(*tile).agg(counted.alias("every"))
    totals = cells.groupBy("kind").agg(F.sum("n").alias("total"))
    n_rows = cells.agg(F.sum("n")).scalar()
    found = own.join(every, tile).join(totals, "kind").select(
        "kind", *tile, _searched(max_side)("own", "every", "total", n_rows).alias("square")).where("square IS NOT NULL")
    lower = [F.col(f"tile_{a}") * TILE + F.col(f"square.{a}") for a in ("x", "y")]
    best = found.groupBy("kind").agg(F.min_by(
        F.struct(*[place.alias(a) for place, a in zip(lower, "xy")], "square"),
        F.struct(-F.col("square.score"), F.col("square.side"), *lower)).alias("best"))
    return best.select(
        F.col("kind").alias(kind_col), *[F.try_multiply(F.col(f"best.{a}"), F.lit(cell)).alias(f"{a}_min") for a in "xy"],
        (F.col("best.square.side").cast("long") * cell).alias("side"),
        *[f"best.square.{c}" for c in ("n_type", "n_all", "expected", "score")])
