"""A Merkle manifest: one root digest for a dataset, and a proof for every row.

Each source's rows, in id order, are the leaves of a tree in which every three
neighbouring nodes are hashed into one; the sources' roots form a tree of their
own, whose root stands for the dataset. A row's proof lists, level by level,
the digests that stand beside its own on the way up, so that anyone who holds
the root can check one row without the others.

A tree is cut into superblocks of 3 ** ``height`` neighbouring nodes. Going up, each
superblock is reduced to one node, and these again, until one is left. Going
down, the nodes of each superblock are grouped together with the proof of
their superblock's own node, and one task then reduces the superblock, joins
both parts of each proof, and folds the digests to be checked up to the root.
No group is larger than a superblock, however many rows a source has.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqtab.operators.counts import number_rows
from freqtab.workspace import materialize

FANOUT = 3


def record_digest(*values: Column) -> Column:
    """SHA-256, in hexadecimal, of the values in turn: ``-`` for null, else the size in bytes, ``:`` and the value as text."""
    texts = [value.cast("string") for value in values]
    framed = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*framed).cast("binary"), 256)


def digest_of(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def fold(digest: str, before: list[str], after: list[str]) -> str:
    """The root that ``digest`` leads to, given what stands before and after it at each level."""
    for left, right in zip(before, after):
        digest = digest_of(left, digest, right)
    return digest


def reduce_block(digests: list[str], size: int, height: int) -> list[list[str]]:
    """The levels over a superblock: ``height`` of them, or up to the only root of a tree whose ``size`` nodes are all here."""
    levels = [digests]
    while len(levels[-1]) > 1 if size <= FANOUT ** height else len(levels) <= height:
        below = levels[-1]
        levels.append([digest_of(*below[k:k + FANOUT]) for k in range(0, len(below), FANOUT)])
    return levels


_NODES = "tree long, place long, size long, digest string"


def _block_roots(nodes: DataFrame, height: int) -> DataFrame:
    """The node above each superblock."""

    def root(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        digests = block.sort_values("place")["digest"].tolist()
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [-(-size // FANOUT ** height)],
                             "digest": reduce_block(digests, size, height)[-1]})

    block = F.floor(F.col("place") / FANOUT ** height).alias("block")
    return nodes.select("tree", "place", "size", "digest").groupBy("tree", block).applyInPandas(root, _NODES)


def _with_proofs(nodes: DataFrame, outer: DataFrame, keep: dict[str, str], height: int) -> DataFrame:
    """``nodes`` with the whole proof of each, and the root that its digest ``found`` leads to.

    ``outer`` has the proof of the node above each superblock; ``keep`` gives the columns to keep and their types.
    """

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), above.iloc[0]
        levels = reduce_block(block["digest"].tolist(), block["size"].iloc[0], height)
        outer_before, outer_after = list(above["before"]), list(above["after"])
        before, after = [], []
        for at in range(len(block)):
            left, right = [], []
            for level in levels[:-1]:
                first = at - at % FANOUT
                left.append("".join(level[first:at]))
                right.append("".join(level[at + 1:first + FANOUT]))
                at //= FANOUT
            before.append(left + outer_before)
            after.append(right + outer_after)
        return block[list(keep)].assign(
            subroot=above["subroot"], root=above["root"], before=before, after=after,
            folded_root=[fold(*x) for x in zip(block["found"], before, after)])

    columns = ", ".join(f"{name} {kind}" for name, kind in keep.items())
    return (nodes.withColumn("block", F.floor(F.col("place") / FANOUT ** height)).groupBy("tree", "block")
            .cogroup(outer.select("tree", F.col("place").alias("block"), "subroot", "root", "before", "after").groupBy("tree", "block"))
            .applyInPandas(finish, f"{columns}, subroot string, root string, before array<string>, after array<string>, folded_root string"))


def _climb(nodes: DataFrame, longest: int, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The tables of nodes on the way up, lowest first, and the one root of each tree."""
    levels = []
    while True:
        levels.append(nodes)
        nodes = materialize(_block_roots(nodes, height))
        if longest <= FANOUT ** height:
            return levels, nodes
        longest = -(-longest // FANOUT ** height)


def merkle_proofs(docs: DataFrame, digest: Column, received: Column | None = None, id_col: str = "doc_id",
                  source_col: str = "source", height: int = 6) -> DataFrame:
    """``(id, source, leaf, received, subroot, root, before, after, folded_root)`` for every row of ``docs``.

    ``digest`` is that of the row as it was published, and ``received`` that of the row as it is to be checked (the
    same one by default). ``before`` and ``after`` are the proof: the digests to put before and after the row's own at
    each level, through the root of its source (``subroot``) to that of the dataset. ``folded_root`` is where
    ``received`` leads; the row is sound if it equals ``root``. Sources are ordered by code point, null first; rows by
    id, null first, and equal ids by digest. Repeated rows are leaves of their own. Without rows there is no root, and
    the result is empty. No task's group has more than 3 ** ``height`` rows.
    """
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), digest.alias("digest"),
                                   (digest if received is None else received).alias("found")))
    numbered = number_rows(rows, [F.asc_nulls_first("source"), F.asc_nulls_first("id"), F.col("digest"), F.col("found")], "number", start=0)
    sources = numbered.groupBy("source").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    trees = materialize(number_rows(sources, [F.asc_nulls_first("source")], "tree", start=0).withColumnRenamed("source", "of"))
    longest, n_trees = trees.agg(F.max("size"), F.count("*")).first()
    leaves = (numbered.join(trees, F.col("source").eqNullSafe(F.col("of")))
              .select("id", "source", "tree", (F.col("number") - F.col("first")).alias("place"), "size", "digest", "found"))
    levels, subroots = _climb(materialize(leaves), longest or 0, height)
    upper, top = _climb(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                        F.lit(n_trees).cast("long").alias("size"), "digest"), n_trees, height)
    nothing = F.array().cast("array<string>")
    outer = top.select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), nothing.alias("before"), nothing.alias("after"))
    place = {"tree": "long", "place": "long"}
    for nodes in reversed(upper):
        outer = _with_proofs(nodes.withColumn("found", F.col("digest")), outer, place | {"digest": "string"}, height)
    # A source's proof among the sources goes on from the root of its own tree.
    outer = outer.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "before", "after")
    for nodes in reversed(levels[1:]):
        outer = _with_proofs(nodes.withColumn("found", F.col("digest")), outer, place, height)
    types = dict(rows.dtypes)
    proofs = _with_proofs(levels[0], outer, {"id": types["id"], "source": types["source"], "digest": "string", "found": "string"}, height)
    return proofs.withColumnsRenamed({"digest": "leaf", "found": "received"})


def proof_summary(proofs: DataFrame) -> DataFrame:
    """Each row's roots, whether it is sound, and its proof as one digest of all that it lists, level by level."""
    beside = F.array_join(F.flatten(F.zip_with("before", "after", lambda left, right: F.array(left, right))), "")
    return proofs.select("id", "leaf", "subroot", "root", F.sha2(beside.cast("binary"), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
