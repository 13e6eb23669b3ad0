"""Quality classifier: supervised subword embeddings.

A text is the average of learned vectors of its hashed features: words,
neighbouring word pairs and the character 3- and 4-grams of its words. A
softmax layer on that average gives the class. A pair of equal words has one
vector of its own, so that repetition is learned whatever the word is.

Vectors and output layer are trained by stochastic gradient descent on a
bounded sample of labelled texts. For scoring, the output layer is folded
into the vectors, which leaves one number per bucket; whole texts are then
scored in a single pass of array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqtab.llm.hashed_text import BATCH_BYTES, HashedBatch, batches, hash_batch, span_sums, word_sections
from freqtab.llm.labelled import labelled_texts

BITS = 17
_SIZE = 1 << BITS
_PAIRS, _GRAMS3, _GRAMS4 = _SIZE, 2 * _SIZE, 3 * _SIZE
_EQUAL_PAIR = _PAIRS
SECTION_WORDS = 40_000


@dataclass
class QualityModel:
    """One weight per feature bucket; the logit of label 1 is their mean over a text, plus the bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability of label 1 for each text; a text without words has the bias alone."""
        sums = [self._long_sums(batch[0]) if len(batch[0]) > BATCH_BYTES else self._sums(hash_batch(batch)) for batch in batches(texts)]
        if not sums:
            return np.zeros(0)
        total, count = (np.concatenate(column) for column in zip(*sums))
        logit = total / np.maximum(count, 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def _long_sums(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The sums of one long text, taken from sections of it."""
        total, count = np.zeros(1), np.zeros(1)
        for k, section in enumerate(word_sections(text, SECTION_WORDS, 1)):
            # Each section begins with the last word of the one before, for the pair that spans both.
            again = section[:section.find(b" ")] if k and b" " in section else section if k else b""
            for part, sign in ((section, 1), (again, -1)):
                if part:
                    sums = self._sums(hash_batch([part]))
                    total, count = total + sign * sums[0], count + sign * sums[1]
        return total, count

    def _sums(self, batch: HashedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Sum of each text's feature weights, and their number."""
        total = np.zeros(len(batch.text_start))
        count = np.zeros(len(batch.text_start))
        for ids, valid, start, end in _features(batch):
            total += span_sums(np.where(valid, self.weights[ids], 0), start, end)
            count += span_sums(valid, start, end)
        return total, count


def _features(batch: HashedBatch):
    """Bucket ids and validity of each kind of feature, with every text's span in them."""
    words = batch.word_hash
    yield ((words & np.uint64(_SIZE - 1)).astype(np.int64), np.ones(len(words), bool),
           batch.first_word, batch.last_word)
    mixed = (words[:-1] * np.uint64(0x94D049BB133111EB) + words[1:]) >> np.uint64(64 - BITS)
    pairs = np.where(words[:-1] == words[1:], _EQUAL_PAIR, _PAIRS + np.maximum(mixed.astype(np.int64), 1))
    yield pairs, np.ones(len(pairs), bool), batch.first_word, np.maximum(batch.last_word - 1, batch.first_word)
    for n, base in ((3, _GRAMS3), (4, _GRAMS4)):
        ids, valid = batch.grams(n, BITS)
        # A text's n-grams start at the space before it and end with the space after it.
        yield ids.astype(np.int64) + base, valid, batch.text_start - 1, np.maximum(batch.text_end - n + 2, batch.text_start - 1)


def _bag(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and the share of its features that falls in each."""
    parts = [ids[max(start[0], 0):end[0]][valid[max(start[0], 0):end[0]]]
             for ids, valid, start, end in _features(hash_batch([text]))]
    ids, counts = np.unique(np.concatenate(parts), return_counts=True)
    return ids, (counts / max(counts.sum(), 1)).astype(np.float32)


def train_quality(texts: list[bytes], labels: np.ndarray, dim: int = 8, epochs: int = 5, rate: float = 20.0,
                  seed: int = 1) -> QualityModel:
    """Fit vectors and softmax layer by stochastic gradient descent, one text at a time.

    Without texts of both classes the model gives every text the share of label 1 (0.5 without texts).
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    prior = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(4 * _SIZE), prior)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (4 * _SIZE, dim)).astype(np.float32)
    output = rng.uniform(-1 / dim, 1 / dim, (2, dim)).astype(np.float32)
    bias = np.array([0, prior], np.float32)
    bags = [_bag(text) for text in texts]
    for epoch in range(epochs):
        for k, i in enumerate(rng.permutation(len(bags))):
            step = rate * (1 - (epoch + k / len(bags)) / epochs)
            ids, share_of = bags[i]
            hidden = share_of @ vectors[ids]
            logits = output @ hidden + bias
            chance = np.exp(logits - logits.max())
            chance /= chance.sum()
            chance[labels[i]] -= 1
            vectors[ids] -= step * share_of[:, None] * (chance @ output)
            output -= 0.02 * step * chance[:, None] * hidden
            bias -= 0.002 * step * chance
    difference = output[1] - output[0]
    return QualityModel((vectors @ difference).astype(np.float64), float(bias[1] - bias[0]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality", text_col: str = "text",
                      id_col: str = "doc_id", max_texts: int = 3000) -> QualityModel:
    """Train on at most ``max_texts`` labelled texts, the bound on what reaches the driver."""
    return train_quality(*labelled_texts(docs, labels, label_col, text_col, id_col, max_texts))


def quality_score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """Probability that a whole text is of label 1, as a column for ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.to_pylist()))

    return score(F.col(text_col).cast("binary"))
