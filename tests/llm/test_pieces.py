"""Piece ids and byte spans against the sentencepiece library."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from freqtab.llm import queries, sentence_pieces

# Made up for the tests: spaces of several kinds, marks, letters that normalisation joins or splits, and special tokens.
CHARACTERS = [" ", " ", "\n", "\t", "▁", "a", "the", "é", "é", "한", "\U0001f9ff", "0", ",", "ﬁ", "½", " ", "　",
              "\0", "ｶﾞ", "<s>", "​"]
TRIMMING, NOT_TRIMMING = b"\x1a\x02\x20\x01", b"\x1a\x02\x20\x00"


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_NAME), "rb") as file:
        return file.read()


@pytest.mark.parametrize("rule, spaces", [(None, b""), (None, TRIMMING), ("nmt_nfkc", b""), ("nmt_nfkc", NOT_TRIMMING), ("nfkc_cf", TRIMMING)])
def test_pieces_and_spans_match_the_library(model, rule, spaces):
    rules = SentencePieceNormalizer(rule_name=rule).serialized_model_proto() if rule else b""
    model = model + rules + spaces
    library, encoder = SentencePieceProcessor(model_proto=model), sentence_pieces.PieceEncoder(model)
    draw = random.Random(3)
    texts = ["".join(draw.choices(CHARACTERS, k=draw.randint(0, 14))).encode() for _ in range(4000)]
    for text, (ids, offsets) in zip(texts, encoder.encode(texts)):
        want = library.encode_as_offset_mapping(text)
        assert ids.tolist() == want["ids"]
        assert list(zip(offsets.tolist(), offsets.tolist()[1:])) == [tuple(x) for x in want["offsets"]]


def test_long_texts_are_cut_without_a_trace(model, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "SECTION_BYTES", 7)
    monkeypatch.setattr(sentence_pieces, "REMEMBERED", 3)
    encoder, library = sentence_pieces.PieceEncoder(model), SentencePieceProcessor(model_proto=model)
    text = "word,  two   words\n\nand xxxxxxxxxxxxxxxxxxxxxxxx " * 20
    for _ in range(2):
        assert next(encoder.encode([text.encode()]))[0].tolist() == library.encode(text)


def test_invalid_bytes_are_encoded_like_the_library_does(model):
    text = b"ab \xff\xc3 c"
    assert next(sentence_pieces.PieceEncoder(model).encode([text]))[0].tolist() == SentencePieceProcessor(model_proto=model).encode(text)


def test_round_trip_of_odd_rows(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_NAME)
    texts = [None, "", " ", " two  spaces ", "café \U0001f9ff", "x" * 5000, "same", "same"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, ids int")
    pieces = sentence_pieces.encode_pieces(docs, file, ["doc_id", "text"])
    for r in sentence_pieces.decode_pieces(pieces, file, ["text", "offsets"]).collect():
        assert r.decoded == (r.text or "")
        assert r.offsets[0] == 0 and r.offsets[-1] == len((r.text or "").encode())
    assert sentence_pieces.encode_pieces(docs.limit(0), file, ["doc_id"]).count() == 0


def test_unsupported_models_are_refused(model):
    own_symbol = b"\x0a\x07\x0a\x03<x>\x18\x04"
    with pytest.raises(ValueError):
        sentence_pieces.PieceEncoder(model + own_symbol)
