"""Hard negatives against all scores, and what the cover tree leaves out."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from freqtab.llm import hard_negatives


def clustered(rng, n, width=12, clusters=30):
    centres = rng.normal(size=(clusters, width)) * 90
    return np.floor(centres[rng.integers(0, clusters, n)] + rng.normal(size=(n, width)) * 3)


@pytest.mark.parametrize("vectors", [clustered(np.random.default_rng(1), 3000), np.floor(np.random.default_rng(2).normal(size=(700, 8)) * 50),
                                     np.ones((300, 4)), np.zeros((70, 2))])
def test_searches_match_all_scores(vectors):
    tree = hard_negatives.CoverTree(vectors)
    queries = np.concatenate((vectors[:40], np.zeros((1, vectors.shape[1])), -vectors[:3]))
    scores = queries @ vectors.T
    high = np.quantile(scores, 0.97, axis=1).round()
    low = np.quantile(scores, 0.5, axis=1).round()
    odd = lambda some, leaf: np.broadcast_to(leaf % 2 == 1, (len(some), len(leaf)))
    rows, best = tree.search(queries, low, high, 4, odd)
    for k in range(len(queries)):
        fit = [j for j in np.lexsort((np.arange(len(vectors)), -scores[k])) if j % 2 and low[k] <= scores[k, j] <= high[k]][:4]
        assert rows[k][best[k] > -np.inf].tolist() == fit and best[k][:len(fit)].tolist() == scores[k, fit].tolist()


def test_nodes_outside_the_window_are_skipped():
    vectors = clustered(np.random.default_rng(4), 5000)
    tree = hard_negatives.CoverTree(vectors)
    assert len(tree.levels) > 1
    for above, below in zip(tree.levels, tree.levels[1:]):
        assert all(below.radius[k] <= above.radius[p] / 2 for k, p in enumerate(below.parent))
    least = np.sort(vectors[:50] @ vectors.T)[:, -20]
    leaves, bounds = tree.leaf_bounds(vectors[:50], least, np.full(50, np.inf))
    assert sorted(np.concatenate(leaves).tolist()) == list(range(5000))
    assert (bounds > -np.inf).mean() < 0.2


def test_mining_matches_all_scores_over_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_SEARCHES", 10)
    rng = np.random.default_rng(5)
    values = np.floor(clustered(rng, 400, clusters=5)) / 256
    # Made up for the test: repeated vectors, null labels and vectors, components that are no numbers, a clashing column.
    rows = [(int(k), [float(x) for x in values[k // 2 * 2]], int(k % 3), "clash") for k in range(400)]
    rows += [(500, None, 1, ""), (501, [1.0, None], 1, ""), (502, [float("nan")] * 12, 1, ""), (503, [float("inf")] * 12, 1, ""), (504, [0.5] * 12, None, "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score string")
    got = sorted(map(tuple, hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0).collect()))
    whole = np.floor(np.array([r[1] for r in rows[:400]]) * 256).astype(int)
    want = []
    for anchor in range(0, 400, 20):
        scores = whole @ whole[anchor]
        order = np.lexsort((np.arange(400), -scores)).tolist()
        for positive in [j for j in order if j % 3 == anchor % 3 and j != anchor][:5]:
            near = [j for j in order if j % 3 != anchor % 3 and 50 * scores[positive] <= 100 * scores[j] <= 95 * scores[positive]]
            want += [(anchor, positive, k + 1, j, int(scores[positive]), int(scores[j])) for k, j in enumerate(near[:3])]
    assert got == sorted(want) and got
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_scores_that_floats_would_round_are_refused():
    with pytest.raises(OverflowError):
        hard_negatives.exact_scores(np.full((1, 2), 2.0 ** 30), np.full((1, 2), 2.0 ** 30))
