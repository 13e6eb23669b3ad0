"""Language-model scores from Brown classes.

Every word belongs to a class. The model gives a text the probability of its
sequence of classes, each given the class before it, times the probability of
each word within its class.

Classes come from exchange clustering: units are moved one at a time to the
class where the training corpus becomes most likely, until no move pays. A
unit is one of the most frequent words, or all other words that share their
last letters. Every other word of the training texts then gets the class that
makes its own neighbours most likely, from the classes counted before and
after it; only words that no training text has keep the class of their ending.

Texts are read once and stored in chunks, each with a vocabulary of its own,
so that all later passes handle each word once per chunk instead of once per
occurrence. The vocabularies are dealt out by hash: first to learn each word's
count and class, then to look both up. Texts then become rows of classes, one
byte a word, from which the steps between classes and all scores are taken.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count as numbers
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from freqtab.workspace import materialize, scratch_path

END = b""
CHUNK_WORDS, CHUNK_TOKENS = 200_000, 1 << 21
BUCKET_WORDS = 60_000


def tokens_of(text: bytes | None) -> list[bytes]:
    """Words with A-Z lower-cased, then the end of the text, which no word can equal."""
    words = (text or b"").lower().split()
    words.append(END)
    return words


@dataclass
class Chunk:
    """Some texts as places in the list of their distinct words; ``spoken`` are the tokens of training texts."""

    number: int
    words: list[bytes]
    lengths: np.ndarray
    training: np.ndarray
    tokens: np.ndarray

    @property
    def spoken(self) -> np.ndarray:
        return self.tokens[np.repeat(self.training, self.lengths)]


def _pack(words: list[bytes]) -> bytes:
    """Words hold no spaces, so they can be joined by them."""
    return pa.compress(b" ".join(words), codec="zstd", asbytes=True)


def _packed(column: pa.Array, sizes: pa.Array) -> list[list[bytes]]:
    return [pa.decompress(data, size, codec="zstd", asbytes=True).split(b" ") for data, size in zip(column.to_pylist(), sizes.to_pylist())]


def _write_chunks(docs: DataFrame) -> DataFrame:
    """Store all rows ``(doc, text, training)`` in chunks."""
    fields = [StructField("chunk", LongType()), StructField("docs", ArrayType(docs.schema["doc"].dataType)),
              StructField("training", ArrayType(BooleanType())), StructField("lengths", ArrayType(IntegerType())),
              StructField("tokens", BinaryType()), StructField("words", BinaryType()), StructField("words_size", LongType()),
              StructField("n_words", LongType())]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered = numbers(TaskContext.get().partitionId() << 33)
        place: defaultdict[bytes, int] = defaultdict()
        place.default_factory = place.__len__
        held, rows = [], []

        def chunk() -> pa.RecordBatch:
            kept = pa.Table.from_batches(rows)
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            words, tokens = list(place), np.concatenate(held)
            return pa.record_batch({
                "chunk": [next(numbered)], "docs": one(kept["doc"].combine_chunks()), "training": one(kept["training"].combine_chunks()),
                "lengths": one(pa.array(np.fromiter(map(len, held), np.int32))), "tokens": [pa.compress(tokens.tobytes(), codec="zstd", asbytes=True)],
                "words": [_pack(words)], "words_size": [sum(map(len, words)) + len(words) - 1], "n_words": [len(words)]})

        n_held = 0
        for batch in batches:
            first = 0
            for k, text in enumerate(batch["text"]):
                tokens = tokens_of(text.as_py())
                held.append(np.fromiter(map(place.__getitem__, tokens), np.int32, len(tokens)))
                n_held += len(tokens)
                if len(place) > CHUNK_WORDS or n_held > CHUNK_TOKENS:
                    rows.append(batch.slice(first, k + 1 - first))
                    yield chunk()
                    place.clear()
                    held, rows, n_held, first = [], [], 0, k + 1
            rows.append(batch.slice(first))
        if held:
            yield chunk()

    path = scratch_path(docs.sparkSession, "chunks")
    docs.mapInArrow(encode, StructType(fields)).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _chunks(batches: Iterator[pa.RecordBatch | pa.Table]) -> Iterator[Chunk]:
    for batch in batches:
        for k, words in enumerate(_packed(batch["words"], batch["words_size"])):
            lengths = batch["lengths"][k].values.to_numpy()
            tokens = pa.decompress(batch["tokens"][k].as_py(), 4 * int(lengths.sum()), codec="zstd", asbytes=True)
            training = batch["training"][k].values.to_numpy(zero_copy_only=False)
            yield Chunk(batch["chunk"][k].as_py(), words, lengths, training, np.frombuffer(tokens, np.int32))


_CHUNK_COLUMNS = ["chunk", "training", "lengths", "tokens", "words", "words_size"]


def _frequent_words(chunks: DataFrame, n: int) -> list[bytes]:
    """The ``n`` most frequent words of the training texts, counted where they are among the first of a chunk."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            seen = np.bincount(chunk.spoken, minlength=len(chunk.words))
            top = np.argsort(-seen, kind="stable")[:4 * n]
            top = top[seen[top] > 0]
            yield pa.record_batch({"word": pa.array([chunk.words[k] for k in top.tolist()], pa.binary()), "n": pa.array(seen[top], pa.int64())})

    counted = chunks.select(*_CHUNK_COLUMNS).mapInArrow(first, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.orderBy(F.desc("n"), "word").limit(n).toArrow()["word"].to_pylist()


@dataclass
class Units:
    """What is clustered: frequent words, each by itself, and all other words by their ending."""

    place: dict[bytes, int]
    n_endings: int

    def of(self, words: list[bytes]) -> np.ndarray:
        own, n, endings = self.place.get, len(self.place), self.n_endings
        units = np.fromiter(map(own, words, [-1] * len(words)), np.int64, len(words))
        for k in np.flatnonzero(units < 0).tolist():
            units[k] = n + crc32(words[k][-3:]) % endings
        return units


def _unit_pairs(chunks: DataFrame, units: Units) -> np.ndarray:
    """How often each unit follows each other one in the training texts; a text's first word follows an end."""
    size = len(units.place) + units.n_endings

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size * size, np.int64)
        for chunk in _chunks(batches):
            unit = units.of(chunk.words)[chunk.spoken]
            seen += np.bincount(np.roll(unit, 1) * size + unit, minlength=size * size)
        yield _table_rows(seen.reshape(size, size))

    return _summed(chunks.select(*_CHUNK_COLUMNS), count, size)


def _table_rows(seen: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(seen.any(axis=1))
    return pa.record_batch({"row": pa.array(used, pa.int64()), "counts": pa.array([seen[k].tobytes() for k in used], pa.binary())})


def _summed(df: DataFrame, count: Callable, size: int) -> np.ndarray:
    """The sum of the square tables that the tasks of ``count`` give, row by row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, counts in zip(batch["row"].to_pylist(), batch["counts"].to_pylist()):
                total[row] = total.get(row, 0) + np.frombuffer(counts, np.int64)
        yield pa.record_batch({"row": pa.array(list(total), pa.int64()), "counts": pa.array([x.tobytes() for x in total.values()], pa.binary())})

    schema = "row long, counts binary"
    rows = df.mapInArrow(count, schema).repartition("row").mapInArrow(add, schema).toArrow()
    table = np.zeros((size, size))
    for row, counts in zip(rows["row"].to_pylist(), rows["counts"].to_pylist()):
        table[row] = np.frombuffer(counts, np.int64)
    return table


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, n_classes: int, sweeps: int | None = None) -> np.ndarray:
    """Class of each unit: units move, one at a time, to the class that makes the counted pairs most likely.

    Ends when no unit moves, or after ``sweeps`` if given.
    """
    size = len(pairs)
    label = np.empty(size, np.int64)
    label[np.argsort(-pairs.sum(axis=1), kind="stable")] = np.arange(size) % n_classes
    member = np.eye(n_classes)[label]
    after, before = pairs @ member, pairs.T @ member
    table = member.T @ after
    # Gains below what rounding can fake don't count, or units could move in circles.
    least = max(1e-6, 1e-12 * float(_xlogx(pairs.sum())))
    for _ in numbers() if sweeps is None else range(sweeps):
        moved = 0
        for unit in np.flatnonzero(pairs.sum(axis=1) + pairs.sum(axis=0)):
            old, twice = label[unit], pairs[unit, unit]
            out, into = after[unit].copy(), before[unit].copy()
            out[old] -= twice
            into[old] -= twice
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= twice
            # The unit's neighbours count in their own classes' sums wherever it goes.
            rows, columns = table.sum(axis=1) + into, table.sum(axis=0) + out
            base = _xlogx(table)
            gain = (_xlogx(table + out) - base).sum(axis=1) + (_xlogx(table + into[:, None]) - base).sum(axis=0)
            own = np.diagonal(table)
            gain += _xlogx(own + out + into + twice) - _xlogx(own + out) - _xlogx(own + into) + _xlogx(own)
            gain -= _xlogx(rows + out.sum() + twice) - _xlogx(rows) + _xlogx(columns + into.sum() + twice) - _xlogx(columns)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + least else old
            table[new] += out
            table[:, new] += into
            table[new, new] += twice
            if new != old:
                moved += 1
                label[unit] = new
                for side, counts in ((after, pairs[:, unit]), (before, pairs[unit])):
                    side[:, old] -= counts
                    side[:, new] += counts
        if not moved:
            break
    return label


def _log_steps(steps: np.ndarray) -> np.ndarray:
    """Log10 of each class's share after each other one, smoothed by 10 counts of the class's own share."""
    sizes = steps.sum(axis=0)
    share = (sizes + 1) / (sizes.sum() + len(steps))
    return np.log10((steps + 10 * share) / (steps.sum(axis=1, keepdims=True) + 10))


def _dealt(words: list[bytes], n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts words by bucket, and where each bucket begins and ends in it."""
    bucket = np.fromiter(map(crc32, words), np.uint64, len(words)) * np.uint64(n_buckets) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(n_buckets + 1))


def _slices(words: list[bytes], order: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, list[bytes], int, int]]:
    ordered = [words[k] for k in order.tolist()]
    for bucket in np.flatnonzero(np.diff(ends)).tolist():
        yield bucket, ordered[ends[bucket]:ends[bucket + 1]], int(ends[bucket]), int(ends[bucket + 1])


def _learn_words(chunks: DataFrame, units: Units, unit_class: np.ndarray, steps: np.ndarray, n_buckets: int) -> DataFrame:
    """Per bucket all of its words, how often the training texts have each, and its class."""
    n_classes, sizes = len(steps), steps.sum(axis=0)
    cost = np.concatenate((_log_steps(steps), _log_steps(steps).T))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each chunk's words by bucket, with the classes before and after every occurrence but those of clustered words."""
        for chunk in _chunks(batches):
            order, ends = _dealt(chunk.words, n_buckets)
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            unit, spoken = units.of(chunk.words), chunk.spoken
            near = unit_class[unit][spoken]
            at = np.flatnonzero(unit[spoken] >= len(units.place))
            sides = np.column_stack((np.roll(near, 1)[at], np.roll(near, -1)[at] + n_classes)).astype(np.uint8)
            owner = rank[spoken[at]]
            sides = sides[np.argsort(owner, kind="stable")]
            seen = np.bincount(rank[spoken], minlength=len(order)).astype(np.int64)
            begins = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(order)))))
            rows = [(bucket, _pack(words), sum(map(len, words)) + len(words) - 1, seen[a:b].tobytes(), sides[begins[a]:begins[b]].tobytes())
                    for bucket, words, a, b in _slices(chunk.words, order, ends)]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int32(), pa.binary(), pa.int64(), pa.binary(), pa.binary()))],
                                  ["bucket", "words", "words_size", "n", "sides"])

    def learn(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place: defaultdict[bytes, int] = defaultdict()
        place.default_factory = place.__len__
        total, near = np.zeros(1024, np.int64), np.zeros((1024, 2 * n_classes), np.int64)
        for batch in batches:
            for words, n, sides in zip(_packed(batch["words"], batch["words_size"]), batch["n"].to_pylist(), batch["sides"].to_pylist()):
                at, n = np.fromiter(map(place.__getitem__, words), np.int64, len(words)), np.frombuffer(n, np.int64)
                if len(place) > len(total):
                    more = max(len(place), 2 * len(total)) - len(total)
                    total, near = np.pad(total, (0, more)), np.pad(near, ((0, more), (0, 0)))
                total[at] += n
                clustered = np.fromiter((word in units.place for word in words), bool, len(words))
                owner = np.repeat(at, np.where(clustered, 0, n))
                np.add.at(near, (owner[:, None], np.frombuffer(sides, np.uint8).reshape(-1, 2)), 1)
        words = list(place)
        total, near = total[:len(words)], near[:len(words)]
        # Rounded, so that equally likely classes are told apart by their number only.
        likeliest = np.argmax(np.round(near @ cost - total[:, None] * np.log10(sizes + total[:, None]), 6), axis=1)
        unit = units.of(words)
        classes = np.where((unit < len(units.place)) | (total == 0), unit_class[unit], likeliest).astype(np.uint8)
        yield pa.record_batch({"bucket": pa.array([key[0].as_py()], pa.int32()), "words": [_pack(words)],
                               "words_size": [sum(map(len, words)) + len(words) - 1], "n": [total.tobytes()], "classes": [classes.tobytes()]})

    dealt = chunks.select(*_CHUNK_COLUMNS).mapInArrow(deal, "bucket int, words binary, words_size long, n binary, sides binary")
    return materialize(dealt.groupBy("bucket").applyInArrow(learn, "bucket int, words binary, words_size long, n binary, classes binary"))


def _classify(chunks: DataFrame, known: DataFrame, n_buckets: int) -> DataFrame:
    """Every text as a row of classes, one byte a token, with its number of known tokens and the sum of their log counts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, words in zip(batch["chunk"].to_pylist(), _packed(batch["words"], batch["words_size"])):
                rows = [(bucket, number, _pack(some), sum(map(len, some)) + len(some) - 1) for bucket, some, _, _ in _slices(words, *_dealt(words, n_buckets))]
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.int64()))],
                                      ["bucket", "chunk", "words", "words_size"])

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        words = _packed(held["words"], held["words_size"])[0]
        place = dict(zip(words, range(len(words))))
        n, classes = np.frombuffer(held["n"][0].as_py(), np.int64), np.frombuffer(held["classes"][0].as_py(), np.uint8)
        found = [np.fromiter(map(place.__getitem__, some), np.int64, len(some)) for some in _packed(asked["words"], asked["words_size"])]
        return pa.table({"bucket": asked["bucket"], "chunk": asked["chunk"], "n": pa.array([n[at].tobytes() for at in found], pa.binary()),
                         "classes": pa.array([classes[at].tobytes() for at in found], pa.binary())})

    def read(stored: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = next(_chunks([stored]))
        answers = answers.sort_by("bucket")
        order, _ = _dealt(chunk.words, n_buckets)
        n, classes = np.empty(len(order), np.int64), np.empty(len(order), np.uint8)
        n[order] = np.frombuffer(b"".join(answers["n"].to_pylist()), np.int64)
        classes[order] = np.frombuffer(b"".join(answers["classes"].to_pylist()), np.uint8)
        begins = np.cumsum(chunk.lengths) - chunk.lengths
        classes = classes[chunk.tokens].tobytes()
        return pa.table({
            "doc": stored["docs"].combine_chunks().flatten(), "training": chunk.training, "n_tokens": chunk.lengths.astype(np.int64),
            "n_known": np.add.reduceat((n > 0)[chunk.tokens].astype(np.int64), begins),
            "log_counts": np.add.reduceat(np.log10(n + 0.1)[chunk.tokens], begins),
            "classes": pa.array([classes[a:a + size] for a, size in zip(begins.tolist(), chunk.lengths.tolist())], pa.binary())})

    asked = chunks.select("chunk", "words", "words_size").mapInArrow(ask, "bucket int, chunk long, words binary, words_size long")
    answers = asked.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(answer, "bucket int, chunk long, n binary, classes binary")
    fields = [StructField("doc", chunks.schema["docs"].dataType.elementType), StructField("training", BooleanType()), StructField("n_tokens", LongType()),
              StructField("n_known", LongType()), StructField("log_counts", DoubleType()), StructField("classes", BinaryType())]
    return materialize(chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(read, StructType(fields)))


def _class_steps(texts: DataFrame, n_classes: int) -> np.ndarray:
    """How often each class follows each other one in the training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(n_classes * n_classes, np.int64)
        for batch in batches:
            # Every text ends with an end, so the one before stands for its own.
            classes = np.frombuffer(b"".join(batch["classes"].to_pylist()), np.uint8).astype(np.int64)
            seen += np.bincount(np.roll(classes, 1) * n_classes + classes, minlength=len(seen))
        yield _table_rows(seen.reshape(n_classes, n_classes))

    return _summed(texts.where("training").select("classes"), count, n_classes)


def _class_words(known: DataFrame, n_classes: int) -> np.ndarray:
    """Number of distinct training words in each class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, classes in zip(batch["n"].to_pylist(), batch["classes"].to_pylist()):
                seen = np.bincount(np.frombuffer(classes, np.uint8)[np.frombuffer(n, np.int64) > 0], minlength=n_classes)
                yield pa.record_batch({"class": np.arange(n_classes), "n": seen})

    summed = known.select("n", "classes").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    words = np.zeros(n_classes)
    words[summed["class"].to_numpy()] = summed["n"].to_numpy()
    return words


def class_model_scores(docs: DataFrame, training: Column, keep: list[str], text_col: str = "text", n_classes: int = 48,
                       n_frequent: int = 1000, n_endings: int = 300) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` with ``(n_tokens, n_known, train_tokens, base_score, score)``.

    The model learns from all rows where ``training`` holds. ``score`` is its log10 probability of the whole text and
    its end, ``base_score`` that of single words with 0.1 added to each count; ``n_known`` tokens occur in the training
    texts. A null text counts as an empty one, and repeated rows count each.

    The ``n_frequent`` first words and ``n_endings`` groups of endings are clustered into ``n_classes`` (at most 128);
    all other words join their classes. A class follows another with its observed share, smoothed by 10 counts of the
    class's own share; a word's share of its class has 0.1 added to each count, as if each class had one unseen word.
    """
    chunks = _write_chunks(docs.select(F.struct(*keep).alias("doc"), F.col(text_col).cast("binary").alias("text"),
                                       F.coalesce(training, F.lit(False)).alias("training")))
    units = Units({word: k for k, word in enumerate(_frequent_words(chunks, n_frequent))}, n_endings)
    pairs = _unit_pairs(chunks, units)
    unit_class = exchange_classes(pairs, n_classes)
    member = np.eye(n_classes)[unit_class]
    n_buckets = (chunks.agg(F.sum("n_words")).first()[0] or 0) // BUCKET_WORDS + 1
    known = _learn_words(chunks, units, unit_class, member.T @ pairs @ member, n_buckets)
    texts = _classify(chunks, known, n_buckets)
    steps, n_words = _class_steps(texts, n_classes), _class_words(known, n_classes)
    # What a step into a class costs, and its share among the class's words but for the word's own count.
    log_step = _log_steps(steps) - np.log10(steps.sum(axis=0) + 0.1 * (n_words + 1))

    @F.arrow_udf("double")
    def stepped(rows: pa.Array) -> pa.Array:
        each = [np.frombuffer(row, np.uint8) for row in rows.to_pylist()]
        return pa.array([float(log_step[np.roll(classes, 1), classes].sum()) for classes in each], pa.float64())

    n_tokens = int(steps.sum())
    norm = float(np.log10(n_tokens + 0.1 * (n_words.sum() + 1)))
    return texts.select("doc.*", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"),
                        (F.col("log_counts") - F.col("n_tokens") * norm).alias("base_score"),
                        (F.col("log_counts") + stepped("classes")).alias("score"))
