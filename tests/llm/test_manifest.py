"""The Merkle manifest against trees built one node at a time."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from freqtab.llm import manifest


def plain_tree(nodes):
    """Root, and per leaf the runs of three that it passes through with its place in each."""
    places, runs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            first = place - place % 3
            runs[leaf].append((place - first, nodes[first:first + 3]))
        places = [place // 3 for place in places]
        nodes = [sha256("".join(nodes[k:k + 3]).encode()).hexdigest() for k in range(0, len(nodes), 3)]
    return nodes[0], runs


@pytest.mark.parametrize("height", [1, 2, 6])
def test_proofs_match_a_plain_tree(spark, height):
    # Made up for the test: a null source, a lone row, repeated and null ids, and a column named like a result.
    rows = [(k, "big", f"text {k}") for k in range(50)] + [(7, "big", "text 7"), (None, "big", ""), (1, None, None), (2, None, "é"), (3, "ß", "x")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, source string, text string, root string")
    digest = manifest.record_digest(F.col("doc_id"), F.col("text"))
    received = manifest.record_digest(F.col("doc_id"), F.when(F.col("doc_id") == 8, "other").otherwise(F.col("text")))
    got = manifest.merkle_proofs(docs.repartition(3), digest, received, height=height).collect()

    def leaf(row):
        return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])).encode()).hexdigest()

    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r))):
        by_source.setdefault(row[1], []).append(leaf(row))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_tree(by_source[name]) for name in names}
    root, upper = plain_tree([trees[name][0] for name in names])
    want = []
    for name, above in zip(names, upper):
        for digest_, runs in zip(by_source[name], trees[name][1]):
            before = ["".join(run[:at]) for at, run in runs + above]
            after = ["".join(run[at + 1:]) for at, run in runs + above]
            want.append((name or "", digest_, trees[name][0], root, before, after))
    assert sorted((r.source or "", r.leaf, r.subroot, r.root, r.before, r.after) for r in got) == sorted(want)
    for r in got:
        assert r.folded_root == manifest.fold(r.received, r.before, r.after)
        assert (r.folded_root == root) == (r.id != 8)


def test_manifest_of_no_rows_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest.proof_summary(manifest.merkle_proofs(docs, manifest.record_digest(F.col("text")))).count() == 0
