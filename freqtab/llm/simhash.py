"""Near-duplicate texts by SimHash fingerprints and bit-sliced comparison.

A fingerprint bit is 1 if it is set in over half of the text's shingle
hashes. Two texts are linked if their fingerprints differ in few bits, and
linked texts form groups.

Finding the links: the fingerprint is cut into ``radius + 2`` blocks. Two
fingerprints within the radius agree in at least two blocks, so every pair of
blocks serves as a bucket key and no link is missed. Equal fingerprints are
folded before that. Inside a bucket, fingerprints are stored as bit planes:
one machine word holds the same bit of 64 fingerprints, so that 64 distances
are counted at once with bitwise carry-save counters, and a word is abandoned
when all of its distances exceed the radius. A bucket of any size is cut into
blocks, and every pair of blocks is compared in a task of its own. Each task
returns only as many links as hold its groups together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqtab.llm.components import connected_components
from freqtab.workspace import materialize

BLOCK_ROWS = 4096
SHINGLES_AT_ONCE = 1 << 16
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def text_fingerprint(text: bytes | None, width: int = 3) -> int:
    """SimHash of lower-cased (A-Z) word shingles; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashed = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    ones, n = np.zeros(64, np.int64), 0
    while len(hashes := np.fromiter(islice(hashed, SHINGLES_AT_ONCE), np.uint64)):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # Sums of up to 255 bits fit a byte.
        ones += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, width: int = 3) -> Column:
    """The fingerprint of each text as a 64-bit integer (two's complement)."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = [text_fingerprint(x.as_py(), width) for x in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return fingerprints(text.cast("binary"))


def lowest_labels(size: int, a: np.ndarray, b: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """Smallest index that each of ``size`` items reaches over the links a-b, continuing from ``label``."""
    label = np.arange(size) if label is None else label
    while True:
        low = np.minimum(label[a], label[b])
        moved = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(moved, end, low)
        moved = moved[moved]
        if np.array_equal(moved, label):
            return label
        label = moved


def near_groups(values: np.ndarray, group: np.ndarray, radius: int, step: int = 1 << 17) -> np.ndarray:
    """Label of each fingerprint: the first index of those it reaches, within its group, over steps of at most
    ``radius`` differing bits. ``group`` is sorted."""
    n = len(values)
    begins = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if n else np.zeros(0, int)
    sizes = np.diff(np.append(begins, n))
    position = np.arange(n) - np.repeat(begins, sizes)
    lane = (position % 64).astype(np.uint64)
    starts = np.flatnonzero(lane == 0)
    word_of = np.cumsum(lane == 0) - 1
    # Bit planes: planes[b][w] holds bit b of the 64 fingerprints of word w.
    planes = [np.bitwise_or.reduceat(((values >> np.uint64(b)) & np.uint64(1)) << lane, starts) for b in range(64)] if n else []
    filled = np.bitwise_or.reduceat(np.uint64(1) << lane, starts) if n else np.zeros(0, np.uint64)
    last_word = np.repeat(word_of[begins + sizes - 1], sizes) if n else word_of
    words = np.where(sizes.repeat(sizes) > 1, last_word - word_of + 1, 0)
    label = np.arange(n)
    width = max(1, int(radius).bit_length())
    begin, ends = 0, np.cumsum(words)
    while begin < n:
        stop = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + step, "right")))
        count = words[begin:stop]
        query = np.repeat(np.arange(begin, stop), count)
        word = word_of[query] + np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
        # Lanes up to the query's own are compared when those fingerprints are the query.
        own = np.where(word == word_of[query], (np.uint64(2) << lane[query]) - np.uint64(1), np.uint64(0))
        far = ~filled[word] | own
        # Counters start so that the first difference beyond the radius carries out of them.
        counter = [np.full(len(query), _ALL if (2 ** width - 1 - radius) >> k & 1 else 0, np.uint64) for k in range(width)]
        for b in range(64):
            carry = planes[b][word] ^ (np.uint64(0) - ((values[query] >> np.uint64(b)) & np.uint64(1)))
            for k in range(width):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            far |= carry
            if b % 8 == 7:
                open_ = far != _ALL
                query, word, far = query[open_], word[open_], far[open_]
                counter = [c[open_] for c in counter]
        found = [(query[hit], starts[word[hit]] + k) for k in range(64)
                 if (hit := (~far >> np.uint64(k)) & np.uint64(1) == 1).any()] if len(query) else []
        if found:
            label = lowest_labels(n, np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found]), label)
        begin = stop
    return label


def _links_of_buckets(radius: int):
    """Turns rows (bucket, fingerprint, node), sorted by bucket, into links that join each bucket's groups."""

    def links(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.zeros(0, np.int64)] * 3

        def compare(columns: list[np.ndarray]) -> pa.RecordBatch:
            bucket, value, node = columns
            label = near_groups(value.view(np.uint64), bucket, radius)
            moved = label != np.arange(len(label))
            return pa.record_batch({"a": node[moved], "b": node[label[moved]]})

        for batch in rows:
            held = [np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns)]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if whole >= BLOCK_ROWS:
                yield compare([h[:whole] for h in held])
                held = [h[whole:] for h in held]
        yield compare(held)

    return links


def near_links(prints: DataFrame, value_col: str, node_col: str, radius: int = 2, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(a, b)`` between nodes that connect all fingerprints within ``radius`` bits (below 63) of each other.

    ``prints`` has one row per distinct fingerprint, none null.
    """
    blocks = radius + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col(value_col).bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])
    rows = materialize(prints.select(F.explode(keys).alias("key"), F.col(value_col).alias("value"), F.col(node_col).alias("node")))
    large = materialize(rows.groupBy("key").count().where(F.col("count") > block_rows)
                        .select("key", F.ceil(F.col("count") / block_rows).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("value", "key"), F.col("parts")).cast("int")
    cut = (rows.join(large, "key", "left")
           .withColumn("own", F.coalesce(own, F.lit(0)))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
           .select(F.when(F.col("parts").isNull(), F.col("key"))
                   .otherwise(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("bucket"),
                   "value", "node"))
    return (cut.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_links_of_buckets(radius), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", width: int = 3,
                          radius: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest id that the text reaches over
    fingerprints differing in at most ``radius`` bits, its own included. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Rows with a null id keep their fingerprint and get the
    component of its other texts, or null if there are none. Repeated rows stay repeated.
    """
    prints = materialize(docs.select(F.col(id_col).cast("long").alias("id"), fingerprint_column(F.col(text_col), width).alias("value")))
    distinct = materialize(prints.groupBy("value").agg(F.min("id").alias("first")))
    groups = connected_components(near_links(distinct.where("first IS NOT NULL"), "value", "first", radius), "a", "b")
    classes = materialize(distinct.join(groups, F.col("first") == F.col("node"), "left")
                          .select("value", F.coalesce("component", "first").alias("component_id")))
    return prints.join(classes, "value").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")
