"""Hard negatives: rows of another label that score just below an anchor's positives.

A score is the inner product of whole-number vectors. Each task holds one
shard of the rows as a cover tree. For that, every vector gets one more
component that brings all of them to the same length, so that a high inner
product with an anchor means a short distance to it. A node covers its rows
within a radius, at most half of its parent's; its centre's distance and that
radius bound the scores of all its rows. A search goes down level by level,
leaves out nodes that lie wholly outside of its window of scores, visits the
leaves with the highest bound first, and ends when no other leaf can do better.
Inside a leaf all scores are computed exactly.

Rows that a few centres cannot cover at half the radius, such as vectors in
random directions, stay together in one leaf. The searches are cut into blocks
and each block meets each shard in a task of its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freqtab.workspace import materialize

SHARD_ROWS, BLOCK_SEARCHES = 8192, 16384
ROWS_PER_CENTRE = 32
SCORES_AT_ONCE = 1 << 21
_ANY = 1 << 62


@dataclass
class Level:
    """The nodes of one level: centre, covering radius, the place of the parent in the level above, and rows."""

    centre: list[np.ndarray] = field(default_factory=list)
    radius: list[float] = field(default_factory=list)
    parent: list[int] = field(default_factory=list)
    rows: list[np.ndarray] = field(default_factory=list)
    is_leaf: list[bool] = field(default_factory=list)


class CoverTree:
    """Cover tree over the rows of a matrix of whole numbers, given as floats."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        squares = (vectors * vectors).sum(axis=1)
        self.length = float(np.sqrt(squares.max()))
        self.points = np.column_stack((vectors, np.sqrt(np.maximum(self.length ** 2 - squares, 0))))
        self.levels = [Level()]
        rows = np.arange(len(vectors))
        self._add(self.levels[0], -1, rows, self._distances(rows, 0), 0)
        while not all(self.levels[-1].is_leaf):
            above, below = self.levels[-1], Level()
            for k, rows in enumerate(above.rows):
                parts = self._cover(rows, above.radius[k] / 2)
                above.is_leaf[k] = not parts
                for centre, part, distances in parts:
                    self._add(below, k, part, distances, centre)
            if below.rows:
                self.levels.append(below)

    def _add(self, level: Level, parent: int, rows: np.ndarray, distances: np.ndarray, centre: int) -> None:
        level.centre.append(self.points[centre])
        level.radius.append(float(distances.max()))
        level.parent.append(parent)
        level.rows.append(rows)
        level.is_leaf.append(False)

    def _distances(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(np.maximum(2 * self.length ** 2 - 2 * self.points[rows] @ self.points[centre], 0))

    def _cover(self, rows: np.ndarray, radius: float) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Centres over ``radius`` apart that cover all rows within it, each with its rows; none if it takes too many."""
        if radius == 0 or len(rows) < 2 * ROWS_PER_CENTRE:
            return []
        nearest, owner, centres = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64), []
        while nearest.max() > radius:
            if len(centres) == len(rows) // ROWS_PER_CENTRE:
                return []
            centres.append(int(rows[np.argmax(nearest)]))
            distances = self._distances(rows, centres[-1])
            owner[distances < nearest] = len(centres) - 1
            nearest = np.minimum(nearest, distances)
        return [(centre, rows[owner == k], nearest[owner == k]) for k, centre in enumerate(centres)]

    def leaf_bounds(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Rows of every leaf, and per query the most that a leaf's rows can score; -inf where none lies in the window."""
        lengths = np.sqrt((queries * queries).sum(axis=1, keepdims=True))
        # Queries are scaled to the rows' common length, which scales their scores.
        scale = np.where(lengths > 0, lengths / max(self.length, 1e-300), 0)
        slack = 1e-9 * lengths * self.length + 1e-9
        leaves, bounds, open_ = [], [], np.ones((len(queries), 1), bool)
        for level in self.levels:
            centres = np.array(level.centre)
            scores = np.divide(queries @ centres[:, :-1].T, scale, out=np.zeros((len(queries), len(centres))), where=scale > 0)
            distance = np.sqrt(np.maximum(2 * self.length ** 2 - 2 * scores, 0))
            most = scale * (self.length ** 2 - np.maximum(distance - level.radius, 0) ** 2 / 2) + slack
            least = scale * (self.length ** 2 - (distance + level.radius) ** 2 / 2) - slack
            parent = np.maximum(level.parent, 0)
            open_ = open_[:, parent] & (most >= low[:, None]) & (least <= high[:, None])
            for k in np.flatnonzero(level.is_leaf):
                leaves.append(np.sort(level.rows[k]))
                bounds.append(np.where(open_[:, k], most[:, k], -np.inf))
        return leaves, np.stack(bounds, axis=1)

    def search(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, allowed) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best rows of each query and their scores, best first, equal scores by row; -inf where there are fewer.

        Scores lie from ``low`` to ``high``; ``allowed(queries, rows)`` gives the pairs that count.
        """
        leaves, bounds = self.leaf_bounds(queries, low, high)
        order = np.argsort(-bounds, axis=1, kind="stable")
        best, rows = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)
        at, step = 0, 1
        while at < len(leaves):
            upper = np.take_along_axis(bounds, order[:, at:at + 1], axis=1)[:, 0]
            active = np.flatnonzero((upper > -np.inf) & (upper >= best[:, -1]))
            if not len(active):
                break
            visited = order[active, at:at + step]
            for leaf in np.unique(visited):
                among = active[(visited == leaf).any(axis=1) & (bounds[active, leaf] > -np.inf)]
                width = max(1, SCORES_AT_ONCE // len(leaves[leaf]))
                for some in (among[j:j + width] for j in range(0, len(among), width)):
                    self._visit(leaves[leaf], some, queries, low, high, allowed, best, rows)
            at, step = at + step, 2 * step
        return rows, best

    def _visit(self, leaf, some, queries, low, high, allowed, best, rows) -> None:
        """Score every row of a leaf for some queries, and keep the best."""
        scores = exact_scores(queries[some], self.vectors[leaf])
        counts = (scores >= low[some, None]) & (scores <= high[some, None]) & allowed(some, leaf)
        scores = np.where(counts, scores, -np.inf)
        k, each = best.shape[1], np.arange(len(some))
        found_rows, found = [rows[some]], [best[some]]
        for _ in range(min(k, len(leaf))):
            top = np.argmax(scores, axis=1)
            found_rows.append(leaf[top][:, None])
            found.append(scores[each, top][:, None])
            scores[each, top] = -np.inf
        found_rows, found = np.concatenate(found_rows, axis=1), np.concatenate(found, axis=1)
        order = np.lexsort((found_rows, -found))[:, :k]
        rows[some], best[some] = np.take_along_axis(found_rows, order, axis=1), np.take_along_axis(found, order, axis=1)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows; an OverflowError where floats could round them."""
    longest = np.sqrt((a * a).sum(axis=1).max(initial=0) * (b * b).sum(axis=1).max(initial=0))
    if longest >= 1 << 53:
        raise OverflowError("scores beyond 2**53 can't be told apart")
    return a @ b.T


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for k, vector in enumerate(vectors):
        out[k, :len(vector)] = vector
    return out


def best_in_windows(searches: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``(search, id, score, rank)``: for each of ``searches`` the ``k`` rows that score highest within its window.

    ``searches`` has ``(search, own_id, label, vector, low, high)``, ``rows`` has ``(id, label, vector)`` and no id
    twice. Rows of the same label count, or those of another; a search never finds the row of its own id. Equal scores
    are ordered by id.
    """
    n_rows, n_searches = rows.count(), searches.count()
    shards, blocks = -(-n_rows // SHARD_ROWS), -(-n_searches // BLOCK_SEARCHES)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(n, 1) - 1).cast("long")))

    def meet(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = {"search": [], "id": [], "score": []}
        if len(asked) and len(held):
            held = held.sort_values("id")
            width = max(held["vector"].map(len).max(), asked["vector"].map(len).max(), 1)
            tree, queries = CoverTree(_matrix(held["vector"], width)), _matrix(asked["vector"], width)
            label, own = asked["label"].to_numpy(), asked["own_id"].to_numpy()
            row_label, row_id = held["label"].to_numpy(), held["id"].to_numpy()

            def allowed(some: np.ndarray, leaf: np.ndarray) -> np.ndarray:
                alike = label[some][:, None] == row_label[leaf]
                return alike & (own[some][:, None] != row_id[leaf]) if same_label else ~alike

            place, score = tree.search(queries, asked["low"].to_numpy(), asked["high"].to_numpy(), k, allowed)
            hit = score > -np.inf
            found = {"search": np.repeat(asked["search"].to_numpy(), hit.sum(axis=1)), "id": row_id[place[hit]], "score": score[hit].astype(np.int64)}
        return pd.DataFrame(found).astype("int64")

    asked = searches.withColumn("block", F.pmod(F.xxhash64("search"), F.lit(max(blocks, 1)))).withColumn("shard", every(shards))
    # Named anew, since the searches may come from the same table.
    held = rows.select(*[F.col(c).alias(c) for c in ("id", "label", "vector")]).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(max(shards, 1)))).withColumn("block", every(blocks))
    found = (asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block"))
             .applyInPandas(meet, "search long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def whole_vector(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _floor_share(score: Column, percent: int, up: int = 0) -> Column:
    """``percent`` of a score, rounded down, in whole numbers; ``up`` 99 rounds up."""
    hundredths = score * percent + up
    return ((hundredths - F.pmod(hundredths, F.lit(100))) / 100).cast("long")


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are the ``n_positives`` rows of its label that score highest with it. For each, the result
    has the ``n_negatives`` highest rows of other labels that score from ``least_percent`` to ``most_percent`` of the
    positive's score; equal scores go by id. Rows take no part whose id, label or vector is null or whose vector has a
    component that is null or not finite. Ids are distinct. Missing components of shorter vectors count as 0.
    """
    rows = materialize(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                                      whole_vector(F.col(vector_col)).alias("vector"), is_anchor.alias("is_anchor")).dropna(subset=["id", "label", "vector"]))
    anchors = rows.where("is_anchor").select(F.col("id").alias("own_id"), "label", "vector")
    rows = rows.drop("is_anchor")
    first = anchors.select(F.col("own_id").alias("search"), "*", F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high"))
    positives = best_in_windows(first, rows, n_positives, same_label=True).select(
        F.col("search").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = materialize(positives).withColumn("search", F.monotonically_increasing_id())
    second = pairs.join(anchors, F.col("anchor_id") == F.col("own_id")).select(
        "search", "own_id", "label", "vector", _floor_share(F.col("positive_score"), least_percent, 99).alias("low"),
        _floor_share(F.col("positive_score"), most_percent).alias("high"))
    negatives = best_in_windows(second.where("low <= high"), rows, n_negatives, same_label=False)
    return pairs.join(negatives, "search").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
