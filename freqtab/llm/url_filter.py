"""URL filter: explicit rules, and a character language-model ratio for the rest.

A rule names a host and a path prefix. It fits a URL on that host or any of
its subdomains whose path starts with the prefix; the longest rule that fits
decides.

URLs without a rule are judged by two variable-order Markov models over
characters, one of accepted and one of rejected URLs. A model predicts a
character from its longest known context and mixes in shorter contexts by how
varied their successors are (Witten-Bell smoothing). The filter compares the
two log-likelihoods per character with a threshold calibrated on URLs that
neither model has seen. Training URLs are those that rules decide; the parts
by which rules tell them apart (the last two host labels and the first path
segment) are left out of what the models read.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 5


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits, or null."""
    fitted = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{prefix}")
        fitted = F.when(fits, F.lit(rule)).otherwise(fitted)
    return fitted


def judged_text(host: Column, path: Column) -> Column:
    """What the models read of a URL."""
    return F.concat(F.regexp_replace(host, r"(^|\.)[^.]*(\.[^.]*)?$", ""), F.lit("/"), F.regexp_replace(path, r"^/[^/]*/?", ""))


class MarkovModel:
    """Character probabilities from contexts of up to ``order`` characters."""

    def __init__(self, texts: list[str], order: int = ORDER):
        self.order = order
        self.next: dict[str, Counter] = defaultdict(Counter)
        for text in texts:
            padded = "\x02" * order + text + "\x03"
            for k in range(order, len(padded)):
                for n in range(order + 1):
                    self.next[padded[k - n:k]][padded[k]] += 1
        self.total = {context: sum(seen.values()) for context, seen in self.next.items()}

    def chance(self, context: str, char: str) -> float:
        """Witten-Bell: each context reserves room for new successors, which shorter contexts fill."""
        p = 1 / 65536
        for n in range(len(context) + 1):
            seen = self.next.get(context[len(context) - n:])
            if seen is None:
                break
            total = self.total[context[len(context) - n:]]
            p = (seen.get(char, 0) + len(seen) * p) / (total + len(seen))
        return p


class UrlJudge:
    """Tells rejected from accepted URLs by the ratio of two Markov models."""

    def __init__(self, accepted: list[tuple[str, str]], rejected: list[tuple[str, str]], false_rejections: float = 0.02):
        """Learns from pairs of a host and the text to be read.

        A fifth of the hosts is kept from the models, or of the texts where hosts are too few for that;
        ``false_rejections`` of their accepted texts lie beyond the threshold. Without accepted texts on both sides and
        rejected ones to learn from nothing is rejected."""
        for by in (0, 1):
            parts = [[pair[1] for pair in pairs if (crc32(pair[by].encode()) % 5 == 0) == unseen]
                     for unseen in (False, True) for pairs in (accepted, rejected)]
            if all(parts[:3]):
                break
        self.accepted, self.rejected = MarkovModel(parts[0]), MarkovModel(parts[1])
        self.threshold = math.inf
        if all(parts[:3]):
            ratios = np.sort([self.ratio(t) for t in parts[2]])
            self.threshold = max(0.0, float(ratios[min(len(ratios) - 1, int(len(ratios) * (1 - false_rejections)))]))

    def ratio(self, text: str, step=None) -> float:
        """Log-likelihood as a rejected URL less that as an accepted one, per character."""
        step, order = step or self._step, ORDER
        padded = "\x02" * order + text + "\x03"
        return sum(step(padded[k - order:k], padded[k]) for k in range(order, len(padded))) / (len(text) + 1)

    def _step(self, context: str, char: str) -> float:
        return math.log(self.rejected.chance(context, char) / self.accepted.chance(context, char))


def fit_url_judge(urls: DataFrame, text_col: str, host_col: str, verdict_col: str, max_urls: int = 20000) -> UrlJudge:
    """Learn from URLs that rules allow or block, at most ``max_urls`` distinct ones of each, the same on every run."""
    kinds = []
    for verdict in ("allow", "block"):
        drawn = (urls.where(F.col(verdict_col) == verdict).select(F.col(host_col).alias("host"), F.col(text_col).alias("text")).distinct()
                 .orderBy(F.xxhash64("text", "host"), "text", "host").limit(max_urls).toArrow())
        kinds.append(list(zip(drawn["host"].to_pylist(), drawn["text"].to_pylist())))
    return UrlJudge(*kinds)


def url_ratio(urls: DataFrame, judge: UrlJudge, text: Column) -> Column:
    """The models' ratio for each URL, as a column for ``urls``."""
    shared = urls.sparkSession.sparkContext.broadcast(judge)

    @F.arrow_udf("double")
    def ratio(texts: pa.Array) -> pa.Array:
        step = lru_cache(maxsize=1 << 18)(shared.value._step)
        return pa.array([shared.value.ratio(t or "", step) for t in texts.to_pylist()], pa.float64())

    return ratio(text)


def judge_urls(urls: DataFrame, rules: dict[str, str], url_col: str = "url", id_col: str = "page_id") -> DataFrame:
    """``(id, host, path, rule, verdict, ratio)`` for every row of ``urls``.

    ``rules`` maps ``host/path`` to "allow" or "block". ``rule`` is the one that decided, or null where the models did.
    A null URL and one without ``://`` have an empty host and path and are judged like any other.
    """
    split = urls.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    split = split.withColumns({"rule": longest_rule(F.col("host"), F.col("path"), rules), "text": judged_text(F.col("host"), F.col("path"))})
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, verdict).otherwise(ruled)
    split = split.withColumn("ruled", ruled)
    judge = fit_url_judge(split, "text", "host", "ruled")
    scored = split.withColumn("ratio", url_ratio(split, judge, F.col("text")))
    modelled = F.when(F.col("ratio") > judge.threshold, "block").otherwise("allow")
    return scored.select(id_col, "host", "path", "rule", F.coalesce("ruled", modelled).alias("verdict"), "ratio")
