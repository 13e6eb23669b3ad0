"""Hashed word and character features of whole texts, computed with numpy.

A batch of texts is laid out as one byte string with a space around every
text, so that all features of the batch come from a handful of array
operations. Words are runs of bytes outside ``\\x20\\x09-\\x0D``; character
n-grams are the 3 and 4 byte pieces of `` word `` that hold no inner space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_POWERS = {"length": 0}

BATCH_BYTES = 1 << 18


def batches(texts: list[bytes | None], limit: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """The texts in order (null as empty), cut into lists of about ``limit`` bytes; a longer text stands alone."""
    batch, size = [], 0
    for text in texts:
        text = text or b""
        if batch and size + len(text) > limit:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def word_sections(text: bytes, words: int, overlap: int) -> Iterator[bytes]:
    """A long text as sections of so many words, joined by single spaces, each beginning with the last ``overlap`` words
    of the one before."""
    all_words = text.split()
    begin = 0
    while True:
        yield b" ".join(all_words[begin:begin + words])
        begin += words - overlap
        if begin + overlap >= len(all_words):
            break


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of an odd factor and of its inverse, modulo 2**64."""
    if _POWERS["length"] < n:
        length = max(n, BATCH_BYTES + BATCH_BYTES // 4)
        for name, base in (("up", _FACTOR), ("down", _INVERSE)):
            steps = np.full(length, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
        _POWERS["length"] = length
    return _POWERS["up"][:n], _POWERS["down"][:n]


@dataclass
class HashedBatch:
    """One batch of texts: its bytes, its words and where each text's share begins and ends."""

    data: np.ndarray
    space: np.ndarray
    text_start: np.ndarray
    text_end: np.ndarray
    word_start: np.ndarray
    word_end: np.ndarray
    word_hash: np.ndarray
    first_word: np.ndarray
    last_word: np.ndarray

    def grams(self, n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Bucket of the n-gram that starts at each byte, and whether it counts (n is 3 or 4)."""
        size = len(self.data) - n + 1
        key = self.data[:size].astype(np.uint32)
        valid = np.ones(size, bool)
        for k in range(1, n):
            key |= self.data[k:k + size].astype(np.uint32) << np.uint32(8 * k)
            if k < n - 1:
                valid &= ~self.space[k:k + size]
        return (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits), valid


def hash_batch(texts: list[bytes]) -> HashedBatch:
    joined = b" " + b" ".join(texts) + b"  "
    data = np.frombuffer(joined.translate(_SPACES), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    text_end = np.cumsum(lengths + 1)
    text_start = text_end - lengths
    space = data == 32
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    word_start, word_end = edges[0::2], edges[1::2]
    up, down = _powers(len(data))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * up, dtype=np.uint64)))
    word_hash = (total[word_end] - total[word_start]) * down[word_start]
    word_hash ^= word_hash >> np.uint64(29)
    word_hash *= np.uint64(0xBF58476D1CE4E5B9)
    word_hash ^= word_hash >> np.uint64(32)
    return HashedBatch(data, space, text_start, text_end, word_start, word_end, word_hash,
                       np.searchsorted(word_start, text_start), np.searchsorted(word_start, text_end))


def span_sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:end]`` for each pair; an empty span gives 0."""
    total = np.concatenate((np.zeros(1), np.cumsum(values, dtype=np.float64)))
    return total[np.minimum(end, len(values))] - total[np.minimum(start, len(values))]
