"""SentencePiece encoding that keeps the place of every piece in the original text, and decoding.

A text is first normalised by the model's compiled character map, which
records where each byte of the result comes from. The normalised text is cut
into stretches that no piece can span, before each run of spaces and around
line ends. Distinct stretches are encoded once and remembered, and the
lengths of their pieces, followed back through the normalisation, give every
piece's span of bytes in the text as it was.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from freqtab.llm.character_map import SPACE_MARK, CharacterMap
from freqtab.llm.hashed_text import batches

REMEMBERED = 400_000
SECTION_BYTES = 1 << 20
DECODED_ROWS = 256
#: Fields of a model file: pieces, trainer and normaliser settings; kinds of piece.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_NORMAL, _USER_DEFINED, _UNUSED, _BYTE = 1, 4, 5, 6


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = number() if key & 7 == 2 else 8 if key & 7 == 1 else 4
            yield key >> 3, data[at:at + size]
            at += size


class PieceEncoder:
    """Encodes whole texts with a BPE model that falls back to bytes and never joins text across a space."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        fields = list(message_fields(model))
        pieces = [dict(message_fields(value)) for name, value in fields if name == _PIECES]
        trainer, rules = (dict(message_fields(b"".join(value for name, value in fields if name == wanted))) for wanted in (_TRAINER, _NORMALIZER))
        kinds = {piece.get(3, _NORMAL) for piece in pieces}
        texts = [piece[1].replace(SPACE_MARK, b" ") for piece in pieces]
        if _BYTE not in kinds or kinds & {_USER_DEFINED, _UNUSED} or trainer.get(24) or any(b" " in text.lstrip(b" ") for text in texts):
            raise ValueError("only models are supported that fall back to bytes, begin words with a space, and have no own symbols")
        self.map = CharacterMap(rules.get(2, b""))
        self.add_prefix, self.trim_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        # The text is normalised here: a later field of a message overrides an earlier one.
        as_is = b"\x12\x00\x18\x00\x20\x00"
        self.model = SentencePieceProcessor(model_proto=model + bytes((_NORMALIZER << 3 | 2, len(as_is))) + as_is)
        self.length = np.array([1 if piece.get(3) == _BYTE else len(text) for piece, text in zip(pieces, texts)], np.int32)
        stops = b" " if any(b"\n" in text for text in texts) else b" \\n"
        self.stretches = re.compile(b" +[^%b]*|[^%b]+|\n+" % (stops, stops))
        self._forget()

    def _forget(self) -> None:
        self.place: defaultdict[bytes, int] = defaultdict()
        self.place.default_factory = self.place.__len__
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _normalized(self, text: bytes) -> tuple[bytes, np.ndarray | None]:
        """The normalised text and its sources; these are None where only a space was put before the text."""
        if not self.map.units and self.add_prefix and not self.trim_spaces and SPACE_MARK not in text:
            try:
                text.isascii() or text.decode()
                return (b" " + text if text else text), None
            except UnicodeDecodeError:
                pass
        return self.map.normalize(text, self.add_prefix, self.trim_spaces)

    def _places(self, text: bytes) -> list[np.ndarray]:
        """Number of each stretch's distinct form, for one section of the text after the other."""
        found, at = [], 0
        while at < len(text):
            cut = re.compile(b"[^ ](?= )").search(text, at + SECTION_BYTES) if at + SECTION_BYTES < len(text) else None
            stop = cut.end() if cut else len(text)
            found.append(np.fromiter(map(self.place.__getitem__, self.stretches.findall(text, at, stop)), np.int64))
            at = stop
        return found

    def _learn(self) -> None:
        """Encode the stretches met since the last time."""
        new = list(self.place)[len(self.ends) - 1:]
        if new:
            ids = self.model.encode(new, num_threads=1)
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(ids), np.int32, counts.sum())))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(counts)))

    def encode(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text's pieces, and offsets: piece k covers the bytes ``offsets[k]`` to ``offsets[k + 1]``.

        Where a character falls back to several pieces, the last of them covers it whole.
        """
        if len(self.place) > REMEMBERED:
            self._forget()
        normal = [self._normalized(text) for text in texts]
        places = [self._places(text) for text, _ in normal]
        self._learn()
        for (text, source), found in zip(normal, places):
            place = np.concatenate([np.zeros(0, np.int64), *found])
            counts = self.ends[place + 1] - self.ends[place]
            stops = np.cumsum(counts)
            ids = self.ids[np.arange(counts.sum()) + np.repeat(self.ends[place] - (stops - counts), counts)]
            offsets = np.concatenate(([0], np.cumsum(self.length[ids], dtype=np.int64)))
            if not text.isascii():
                data = np.frombuffer(text + b"\0", np.uint8)
                while (inside := data[offsets] & 0xC0 == 0x80).any():
                    offsets -= inside
            yield ids, (np.maximum(offsets - 1, 0) if source is None else source[offsets]).astype(np.int32)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *arrays]).astype(np.int32, copy=False))


def _read_model(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model_file: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with ``(ids, offsets)``: the piece ids of its whole text, and the bytes they cover.

    Piece k stands for the bytes ``offsets[k]`` to ``offsets[k + 1]`` (exclusive) of the UTF-8 text. Null and empty
    texts have no ids and the one offset 0; repeated rows stay repeated. The ids are those that the sentencepiece
    library gives, without ids for the beginning and the end. The model file is read on the driver.
    """
    model = _read_model(model_file)
    rows = docs.select(*keep, F.col(text_col).cast("binary").alias("__text"))
    lists = [StructField(name, ArrayType(IntegerType())) for name in ("ids", "offsets")]

    def encoded(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in source:
            done = 0
            # Given back in small batches, as ids take several times the text's memory.
            for texts in batches(batch["__text"].to_pylist(), SECTION_BYTES):
                ids, offsets = zip(*encoder.encode(texts))
                part = batch.slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], _lists(ids), _lists(offsets)], [*keep, "ids", "offsets"])

    return rows.mapInArrow(encoded, StructType([*rows.schema.fields[:-1], *lists]))


def decode_pieces(pieces: DataFrame, model_file: str, keep: list[str], ids_col: str = "ids") -> DataFrame:
    """The columns ``keep`` of every row with ``decoded``, the text that its piece ids stand for; null and no ids give an empty text."""
    model = _read_model(model_file)
    rows = pieces.select(*keep, F.col(ids_col).alias("__ids"))

    def decoded(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        decoder = SentencePieceProcessor(model_proto=model)
        for batch in source:
            for part in (batch.slice(k, DECODED_ROWS) for k in range(0, batch.num_rows, DECODED_ROWS)):
                texts = [decoder.decode(x.values.to_numpy().tolist()) if x.is_valid and len(x) else "" for x in part["__ids"]]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*keep, "decoded"])

    return rows.mapInArrow(decoded, StructType([*rows.schema.fields[:-1], StructField("decoded", StringType())]))
