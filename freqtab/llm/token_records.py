"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A folder of token records holds ``data/``, with record files, and ``index/``,
a Parquet table with one row per record. A record is laid out as::

    length      unsigned 64 bits, the payload's size in bytes
    checksum    unsigned 32 bits, masked, of the length's 8 bytes
    payload     token ids, each in 2 bytes (vocabularies up to 65,536 ids) or 4
    checksum    unsigned 32 bits, masked, of the payload

all little-endian. A masked checksum is the CRC-32 rotated right by 15 bits
plus 0xA282EAD8, so that a checksum stored inside checked data stays sound.

Records are in ascending id order, or in the order asked for: over the files in
name order, and inside each file. The index names only files of tasks that succeeded; what a lost or
repeated task has written is never read.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

INDEX_SCHEMA = "id long, file string, offset long, n_bytes long, id_bytes int, n_tokens long"
CACHED_WORDS = 1_000_000
#: Marks that a tokenizer cuts from the letters before them (no apostrophe, nothing that special tokens hold).
_MARKS = b".,;:!?*#$%&()"


class CorruptRecord(ValueError):
    """A record whose length or payload doesn't agree with its checksum."""


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path for a local path or a URI of any store that pyarrow can open."""
    path = re.sub(r"^file:/*", "/", path)
    return fs.FileSystem.from_uri(path if "://" in path else f"file://{os.path.abspath(path)}")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    size, check = struct.unpack_from("<QI", record)
    payload = record[12:-4]
    if (masked_crc(record[:8]) != check or len(payload) != size
            or masked_crc(payload) != struct.unpack("<I", record[-4:])[0]):
        raise CorruptRecord(f"a record of {len(record)} bytes doesn't agree with its checksums")
    return payload


class WordIds(dict):
    """Token ids of whole texts, from a byte-level BPE tokenizer that never joins text across white space.

    A text's ids are those of its words in turn. Each distinct word is encoded when it is first met and remembered as
    little-endian ids; the memory is emptied when it is full, which changes no result. A word of letters alone is one
    unit to the tokenizer and goes straight to its merge table; any other word goes through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merges = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.packed = [np.array([k], self.dtype).tobytes() for k in range(self.tokenizer.get_vocab_size())]
        # Byte-level vocabularies write each byte as one printable character.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letters = dict(zip(printable + others, printable + [256 + k for k in range(len(others))]))

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_MARKS)
        if stem != word and self._normalized(stem.decode("utf-8", "replace")).isalpha():
            ids = self[stem] + self[word[len(stem):]]
        elif not word.isalpha():
            ids = self._other(word.decode("utf-8", "replace"))
        elif word.islower():
            ids = self._merged(word.decode())
        else:
            ids = self[word.lower()]
        self[word] = ids
        return ids

    def _merged(self, units: str) -> bytes:
        return b"".join([self.packed[token.id] for token in self.merges.tokenize(units)])

    def _normalized(self, text: str) -> str:
        """The text as the tokenizer reads it; a letter can become a letter and a mark."""
        as_is = text == text.lower() and unicodedata.is_normalized("NFC", text)
        return text if as_is else self.tokenizer.normalizer.normalize_str(text)

    def _other(self, text: str) -> bytes:
        if text.isalpha():
            plain = self._normalized(text)
            if plain.isalpha():
                return self._merged(plain.encode().decode("latin-1").translate(self.letters))
        return b"".join([self.packed[k] for k in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def encode(self, text: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


def _writer(folder: str, tokenizer_json: str, end_id: int | None):
    """Turns rows (id, text) in id order into a record file per task and its index rows."""

    def write(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordIds(tokenizer_json)
        end = b"" if end_id is None else np.array([end_id], encoder.dtype).tobytes()
        store, path = open_folder(folder)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.records"
        offset, out = 0, None
        try:
            for batch in rows:
                for piece in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                    payloads = [encoder.encode(text or b"") + end for text in piece["text"].to_pylist()]
                    records = [frame(payload) for payload in payloads]
                    out = out or store.open_output_stream(f"{path}/data/{name}")
                    out.write(b"".join(records))
                    sizes = np.fromiter(map(len, records), np.int64, len(records))
                    begins = offset + np.cumsum(sizes) - sizes
                    offset += int(sizes.sum())
                    count = np.fromiter(map(len, payloads), np.int64, len(payloads)) // encoder.dtype.itemsize
                    yield pa.record_batch({
                        "id": piece["id"], "file": pa.array([name] * len(records)), "offset": begins, "n_bytes": sizes,
                        "id_bytes": pa.array([encoder.dtype.itemsize] * len(records), pa.int32()), "n_tokens": count})
        finally:
            if out:
                out.close()

    return write


def stored_order() -> list[Column]:
    """The order of rows in a table that Spark wrote as files, for a DataFrame that reads it."""
    name = F.col("_metadata.file_name")
    return [F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long"), name, F.col("_metadata.row_index")]


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = None,
                        text_col: str = "text", id_col: str = "doc_id", order: list[Column] | None = None) -> None:
    """Encode every whole text and write it to a new ``folder`` as one record, ``end_id`` appended.

    Rows are in the given order, or else by ascending id (a null id first, ties by text); a null text counts as empty and repeated rows
    each get a record. Without rows the folder holds an empty index. The tokenizer must not join text across white
    space. Its file is read on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    store, path = open_folder(folder)
    store.create_dir(f"{path}/data", recursive=True)
    place = {f"place{k}": key for k, key in enumerate(order or [F.col(id_col).cast("long")])}
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"), *[key.alias(k) for k, key in place.items()])
     .repartitionByRange(*place).sortWithinPartitions(*place, "text").select("id", "text")
     .mapInArrow(_writer(folder, tokenizer_json, end_id), INDEX_SCHEMA)
     .write.parquet(f"{folder}/index"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: id, file, offset and size in bytes, bytes per token id, number of ids."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _reader(folder: str):
    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, source = None, None
        for batch in rows:
            for piece in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                tokens = []
                for file, offset, size, width in zip(*(piece[c].to_pylist() for c in ("file", "offset", "n_bytes", "id_bytes"))):
                    if file != name:
                        name, source = file, store.open_input_file(f"{path}/data/{file}")
                    source.seek(offset)
                    tokens.append(np.frombuffer(unframe(source.read(size)), f"<u{width}").astype("<u4").tobytes())
                yield pa.record_batch({"id": piece["id"], "file": piece["file"], "offset": piece["offset"],
                                       "tokens": pa.array(tokens, pa.binary())})

    return read


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """Records ``(id, file, offset, tokens)`` that ``index`` lists, all or any part of it, in its order.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers. A record that doesn't agree with its
    checksums raises ``CorruptRecord``.
    """
    return index.select("id", "file", "offset", "n_bytes", "id_bytes").mapInArrow(
        _reader(folder), "id long, file string, offset long, tokens binary")


def token_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each record read back: ``(id, start, n_tokens, ids_crc32)``; ``start`` counts the ids of all records before it."""
    index = read_index(spark, folder)
    in_file = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    tokens = (read_token_records(index, folder)
              .select("id", "file", "offset", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                      F.crc32("tokens").alias("ids_crc32")))
    # One row per file: their running total is small however many records there are.
    totals = index.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
    return (tokens.withColumn("in_file", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
            .join(files, "file")
            .select("id", (F.col("file_start") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32"))
