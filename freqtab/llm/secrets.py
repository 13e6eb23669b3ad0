"""Secrets in texts, told from copied examples by how many owners share them.

Fixed patterns give the base finds: assignments to names such as ``password``,
access keys that start with AKIA, and long runs of hexadecimal digits. Beyond
those, any long run that mixes letters and digits is a candidate. Candidates
are hashed, and the hashes are counted over the whole corpus by distinct
repositories and owners: documentation examples are copied into many
repositories or by many owners, while a live credential stays with its own. A
candidate is reported if it looks random and few repositories and owners have
it. Copies of a whole text count once, since they tell nothing about who uses
the credentials in it.

Only hashes of candidates leave the text's task, never the candidates.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freqtab.workspace import materialize

KINDS = ("assign", "access", "hex", "owned")

_ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(rb"[0-9a-f]{32,}")
_CANDIDATE = re.compile(rb"[A-Za-z0-9+/_-]{20,}")


def _bits_per_character(data: bytes) -> float:
    return -sum(n / len(data) * math.log2(n / len(data)) for n in Counter(data).values())


def looks_live(data: bytes, least_bits: float = 3.5) -> bool:
    """Letters and digits mixed, and characters about as varied as in a random key."""
    return (any(48 <= b <= 57 for b in data) and any(b > 64 for b in data) and not data.isdigit()
            and _bits_per_character(data) >= least_bits)


def find_secrets(text: bytes | None) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, hash)`` in order; positions in characters, end exclusive. Candidates are of kind "owned"."""
    text = text or b""
    spans = []
    if b"=" in text or b":" in text:
        spans += [("assign", m.start(), m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [("access", m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in spans)
    at = reach = 0
    for m in _CANDIDATE.finditer(text):
        # The base finds that begin before the candidate ends; one of them overlaps it if any reaches into it.
        while at < len(taken) and taken[at][0] < m.end():
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= m.start() and looks_live(m[0]):
            spans.append(("owned", m.start(), m.end(), m[0]))
    if spans and not text.isascii():
        # Bytes that continue a character don't count.
        before = np.concatenate(([0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80, dtype=np.int32)))
        spans = [(kind, int(before[start]), int(before[end]), secret) for kind, start, end, secret in spans]
    return sorted(((kind, start, end, xxhash.xxh64_intdigest(secret) - (1 << 63)) for kind, start, end, secret in spans),
                  key=lambda s: (s[1], KINDS.index(s[0])))


_SPANS = "array<struct<kind:string,start:long,end:long,hash:long>>"
_SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("hash", pa.int64())]))


def _span_column(text):
    @F.arrow_udf(_SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end", "hash"), s)) for s in find_secrets(t.as_py())] for t in texts], _SPANS_TYPE)

    return spans(text.cast("binary"))


def _spread(each: DataFrame) -> DataFrame:
    """``(hash, n_repos, n_owners)`` of every secret, the copies of a text counted as one.

    A copied text belongs to that of its owners who has the most texts with the secret, the first by name among equals.
    """
    texts = materialize(each.groupBy(F.col("span.hash").alias("hash"), "text_hash", "owner").agg(F.min(F.struct("repo")).alias("repo")))
    # Stored before the join, so that adaptive execution can split an owner with very many texts.
    owned = materialize(texts.groupBy("hash", "owner").agg(F.count("*").alias("n_texts")))
    own = (texts.alias("t").join(owned.alias("o"), (F.col("t.hash") == F.col("o.hash")) & F.col("t.owner").eqNullSafe(F.col("o.owner")))
           .groupBy("t.hash", "t.text_hash").agg(F.min(F.struct(-F.col("n_texts"), "t.owner", "t.repo")).alias("first")))
    # Folded by owner and repository first, so that a secret that everybody copies is counted in many tasks.
    return (own.groupBy("hash", "first.owner", "first.repo").agg(F.lit(1).alias("one"))
            .groupBy("hash", "owner").agg(F.count("*").alias("repos"))
            .groupBy("hash").agg(F.sum("repos").alias("n_repos"), F.count("*").alias("n_owners")))


def secret_spans(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", repo_col: str = "doc_id",
                 owner_col: str = "source", max_owners: int = 1, max_repos: int = 10) -> DataFrame:
    """``(id, spans)`` for every row of ``docs``; a span has kind, start, end, hash, repositories and owners.

    Base finds are always reported, with the number of distinct repositories and owners that have the same secret;
    candidates of kind "owned" only if at most ``max_owners`` and ``max_repos`` have them. Copies of a text count as
    one text of one owner. A null text has no spans; a null repository or owner counts as one of its own.
    """
    found = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(repo_col).cast("string").alias("repo"), F.col(owner_col).cast("string").alias("owner"),
        F.xxhash64(F.col(text_col).cast("binary")).alias("text_hash"),
        _span_column(F.col(text_col)).alias("spans"))).withColumn("row", F.monotonically_increasing_id())
    each = found.where(F.size("spans") > 0).select("row", "repo", "owner", "text_hash", F.explode("spans").alias("span"))
    # Stored before the join, so that adaptive execution can split a secret that very many documents hold.
    spread = materialize(_spread(each))
    kept = (each.join(spread, F.col("span.hash") == F.col("hash"))
            .where((F.col("span.kind") != "owned") | ((F.col("n_owners") <= max_owners) & (F.col("n_repos") <= max_repos))))
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("span.kind"))
    by_row = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        F.col("span.start").alias("start"), order.alias("order"), F.col("span.end").alias("end"), F.col("span.kind").alias("kind"),
        "hash", "n_repos", "n_owners"))).alias("kept"))
    return found.join(by_row, "row", "left").select(F.col("id").alias(id_col), F.coalesce("kept", F.array()).alias("spans"))
