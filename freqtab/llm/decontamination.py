"""Benchmark decontamination: Wu-Manber search for test passages in whole texts.

Texts and benchmark items are compared as words: runs of ASCII letters and
digits and of any non-ASCII characters, A-Z lower-cased. Each run of
``window`` neighbouring words of an item is a search string; an item of fewer
words is one string.

The search looks at two neighbouring words at a time, at the end of where a
string could stand. A shift table says how far the next possible end is: most
word pairs occur in no string, and the search then skips ahead by nearly the
string's length. Where a string may end, the strings that end in this pair are
taken from a bucket and compared word by word.
Strings of each length have tables of their own, so that short strings don't
shorten the skips of long ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freqtab.workspace import materialize

SECTION_BYTES = 64 << 20

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
_TO_WORDS = bytes(b if b in _KEPT or b > 127 else 32 for b in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TO_WORDS).split()


class WuManber:
    """Shift table and suffix buckets for search strings of one length, in words.

    A string is the place in ``words`` at which it begins. Both tables are addressed by a hash of two word numbers;
    strings that share an address only make the search look at them, never miss one.
    """

    def __init__(self, words: np.ndarray, begins: np.ndarray, length: int):
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        self.bits = max(10, int(2 * len(begins)).bit_length())
        shift = np.full(1 << self.bits, self.skip, np.uint8)
        for end in range(self.block - 1, length):
            np.minimum.at(shift, self._address(words[begins + end - self.block + 1], words[begins + end]), length - 1 - end)
        last = self._address(words[begins + length - self.block], words[begins + length - 1])
        order = np.argsort(last, kind="stable")
        self.shift = shift.tobytes()
        self.strings = begins[order].astype(np.int32)
        self.bucket = np.searchsorted(last[order], np.arange((1 << self.bits) + 1)).astype(np.int32)

    def _address(self, first, second):
        """Where two neighbouring words (numbers or arrays of them) stand in the tables; the same word twice for blocks of one."""
        return (first * 40503 + second * 69069) % (1 << self.bits)

    def find(self, words: list[bytes], number: dict[bytes, int], held: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """First word of each occurrence, and the places in ``held`` of all equal strings."""
        length, skip, shift, get = self.length, self.skip, self.shift, number.get
        back, mask = self.block - 1, (1 << self.bits) - 1
        at, stop = length - 1, len(words)
        while at < stop:
            second = get(words[at], -1)
            if second < 0:
                # No string holds this word, so none can reach over it.
                at += length
                continue
            first = get(words[at - back], -1)
            if first < 0:
                at += skip
                continue
            address = (first * 40503 + second * 69069) & mask
            step = shift[address]
            if step:
                at += step
                continue
            candidates = self.strings[self.bucket[address]:self.bucket[address + 1]]
            seen = [get(word, -1) for word in words[at + 1 - length:at + 1]]
            # Compared word by word, each time with the strings that are left.
            for k, word in enumerate(seen):
                candidates = candidates[held[candidates + k] == word]
                if not len(candidates):
                    break
            else:
                yield at + 1 - length, candidates
            at += 1


class PassageFinder:
    """Finds the passages of a set of items in texts.

    The items are held as one array of word numbers, which takes about as much memory as their text.
    """

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int = 10):
        self.number: dict[bytes, int] = {}
        self.items: list[str] = []
        parts, sizes = [], []
        for item, text in items:
            words = words_of(text)
            if words:
                self.items.append(item)
                sizes.append(len(words))
                parts.append(np.fromiter((self.number.setdefault(word, len(self.number)) for word in words), np.int32, len(words)))
        self.words = np.concatenate([np.zeros(0, np.int32), *parts])
        sizes = np.array(sizes, np.int64)
        self.first = np.cumsum(sizes) - sizes
        lengths = np.minimum(sizes, window)
        self.searches = []
        for length in np.unique(lengths).tolist():
            some = lengths == length
            count = sizes[some] - length + 1
            begins = np.repeat(self.first[some] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            self.searches.append(WuManber(self.words.astype(np.int64), begins, length))

    def find(self, text: bytes | None, spans: list[tuple[int, int]] = (), found: Iterable[str] = ()) -> dict:
        """Word spans that lie in an occurrence (merged, in order) and the items found, with those already known."""
        words, found = words_of(text), set(found)
        hits, strings = list(spans), []
        for search in self.searches:
            for begin, places in search.find(words, self.number, self.words):
                hits.append((begin, begin + search.length))
                strings.append(places)
        if strings:
            owners = np.searchsorted(self.first, np.unique(np.concatenate(strings)), "right") - 1
            found |= {self.items[k] for k in np.unique(owners).tolist()}
        merged: list[list[int]] = []
        for begin, end in sorted(hits):
            if merged and begin <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([begin, end])
        return {"n_words": len(words), "n_hit": sum(end - begin for begin, end in merged),
                "begins": [x[0] for x in merged], "ends": [x[1] for x in merged], "items": sorted(found)}


_FOUND = "struct<n_words:long,n_hit:long,begins:array<int>,ends:array<int>,items:array<string>>"
_FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("begins", pa.list_(pa.int32())),
                         ("ends", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])


def _search_column(finder: Broadcast, text: Column, found: Column) -> Column:
    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array, known: pa.Array) -> pa.Array:
        out = []
        for text, before in zip(texts, known):
            before = before.as_py()
            spans = list(zip(before["begins"], before["ends"])) if before else []
            out.append(finder.value.find(text.as_py(), spans, before["items"] if before else ()))
        return pa.array(out, _FOUND_TYPE)

    return search(text.cast("binary"), found)


def find_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_text_col: str = "text",
                  item_id_col: str = "item_id", window: int = 10, section_bytes: int = SECTION_BYTES) -> DataFrame:
    """``(doc, found)`` for every row of ``docs``: the row itself, and what it holds of the items.

    ``found`` has the number of words, the number inside occurrences, the begins and ends (exclusive) of those word
    spans, and the item ids as strings, sorted. A null text has no words; items without words or id find nothing; an
    item id on several rows counts once. Items are sent to the executors in sections of about ``section_bytes``; when
    they are more than one section holds, the texts are searched once per section and the finds are merged.
    """
    spark = docs.sparkSession
    usable = items.where(F.col(item_id_col).isNotNull() & F.col(item_text_col).isNotNull()).select(
        F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sections = size // section_bytes + 1
    result = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(_FOUND).alias("found"))
    for k in range(sections):
        part = usable.where(F.pmod(F.xxhash64("text"), F.lit(sections)) == k).toArrow()
        finder = PassageFinder(zip(part["item"].to_pylist(), part["text"].to_pylist()), window)
        search = _search_column(spark.sparkContext.broadcast(finder), F.col("doc")[text_col], F.col("found"))
        result = result.select("doc", search.alias("found"))
        if sections > 1:
            result = materialize(result)
    return result
