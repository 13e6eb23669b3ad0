"""Quality rules that vote, with accuracies learned from their agreement.

Each rule looks at one property of a text and votes good, votes bad or
abstains. No rule decides alone and no labels are needed: expectation
maximisation estimates how often each rule's votes are right, and the posterior probability of "good" given all votes replaces
filtering by "all rules must pass".

Everything is built from Spark's own expressions. The estimation works on the
table of distinct vote patterns, at most 3 to the power of the number of
rules, and one row of sums per step reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqtab.workspace import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
_WORD = r"[^\x20\x09-\x0D]++"


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(doc, stats)`` for every row: the row itself and counts over its whole text, all 0 for null.

    ``stats`` has n_words; word_chars, the characters in words; n_symbols, characters of ``#*$%&|<>``; n_upper,
    A-Z; n_distinct_words; n_lines, lines with a word, and n_dup_lines, those equal to an earlier one;
    n_repeat_words, words in a window of three that occurs twice or more.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), text.alias("text"), F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    # A window is its hash with its position in the low bits: sorting brings equal windows together.
    windows = F.when(F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumns({"lines": lines, "bits": F.length(F.bin(F.size("words").cast("long"))), "windows": windows})
    rows = rows.withColumn("keys", F.sort_array(F.transform("windows", lambda k: k.cast("long").bitwiseOR(
        F.call_function("shiftleft", F.xxhash64(*[F.get("words", k + d) for d in range(3)]), F.col("bits"))))))
    position = lambda key: key.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1).cast("int")
    hashed = lambda key: F.call_function("shiftright", key, F.col("bits"))

    def equal(a: Column, b: Column) -> Column:
        same = hashed(a) == hashed(b)
        for d in range(3):
            same = same & (F.get("words", position(a) + d) == F.get("words", position(b) + d))
        return same

    repeated = F.filter("keys", lambda key, k: equal(key, F.get("keys", k - 1)) | equal(key, F.get("keys", k + 1)))
    rows = rows.withColumn("repeated", F.sort_array(F.transform(repeated, position)))
    covered = F.aggregate(
        "repeated", F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda state, at: F.struct((at + 3).alias("end"), (state["total"] + at + 3 - F.greatest(state["end"], at)).alias("total")),
        lambda state: state["total"])
    stats = {
        "n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")), "n_upper": F.regexp_count("text", F.lit("[A-Z]")),
        "n_distinct_words": F.size(F.array_distinct("words")), "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")), "n_repeat_words": covered}
    return rows.select("doc", F.struct(*[c.cast("long").alias(name) for name, c in stats.items()]).alias("stats"))


def quality_votes(stats: str = "stats") -> dict[str, Column]:
    """The rules, by name, over the statistics of a text. Each knows one defect and abstains on texts without it;
    ``plain`` speaks for texts that are far from every defect."""
    s = {name: F.col(f"{stats}.{name}") for name in (
        "n_words", "word_chars", "n_symbols", "n_upper", "n_distinct_words", "n_lines", "n_dup_lines", "n_repeat_words")}
    defects = {
        "too_short": s["n_words"] < 5,
        "odd_word_length": (s["word_chars"] < 2 * s["n_words"]) | (s["word_chars"] > 15 * s["n_words"]),
        "symbols": s["n_symbols"] * 10 > s["n_words"],
        "capitals": s["n_upper"] * 4 > s["word_chars"],
        "repeated_lines": s["n_dup_lines"] * 2 > s["n_lines"],
        "repeated_words": s["n_repeat_words"] * 3 > s["n_words"],
        "few_words": s["n_distinct_words"] * 5 < s["n_words"],
    }
    votes = {name: F.when(defect, BAD).otherwise(ABSTAIN) for name, defect in defects.items()}
    plain = ((s["n_words"] >= 50) & (s["n_symbols"] * 50 <= s["n_words"]) & (s["n_upper"] * 10 <= s["word_chars"])
             & (s["n_repeat_words"] * 20 <= s["n_words"]))
    return votes | {"plain": F.when(plain, GOOD).otherwise(ABSTAIN)}


def fit_votes(votes: DataFrame, rules: list[str], steps: int = 8, least_accuracy: float = 0.7) -> Column:
    """Posterior probability of "good" given the vote columns ``rules``, as a column for any table that has them.

    A rule's accuracy is the share of its good (or bad) votes that fall on good (or bad) texts, and is taken to be
    ``least_accuracy`` at least. Its vote moves the posterior by how far that accuracy departs from the share of good
    texts. The first guess takes any bad vote as right. Without votes or rows a text gets the share of good texts.
    """
    patterns = materialize(votes.groupBy(*rules).count())
    good = F.when(F.least(*rules) == BAD, 0.1).otherwise(0.9)
    cells = [(rule, vote) for rule in rules for vote in (BAD, GOOD)]
    for _ in range(steps):
        weighed = patterns.withColumn("good", good * F.col("count"))
        sums = weighed.agg(
            F.sum("count"), F.sum("good"),
            *[F.sum(F.when(F.col(rule) == vote, F.col("count"))) for rule, vote in cells],
            *[F.sum(F.when(F.col(rule) == vote, F.col("good"))) for rule, vote in cells]).first()
        sums = [x or 0 for x in sums]
        share = (sums[1] + 1) / (sums[0] + 2)
        prior = math.log(share / (1 - share))
        logit = F.lit(prior)
        for (rule, vote), cast, on_good in zip(cells, sums[2:], sums[2 + len(cells):]):
            right = (on_good + 1) / (cast + 2)
            right = min(right, 1 - least_accuracy, share) if vote == BAD else max(right, least_accuracy, share)
            logit = logit + F.when(F.col(rule) == vote, math.log(right / (1 - right)) - prior).otherwise(0.0)
        good = 1 / (1 + F.exp(-logit))
    return good
