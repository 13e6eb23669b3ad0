"""Jobs over a folder of training-data tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freqtab.llm import (
    class_model, decontamination, mixing, quality_classifier, secrets, sentence_pieces, simhash, token_records, toxicity,
    url_filter, weak_supervision,
)
from freqtab.sources.tables import load_table
from freqtab.workspace import materialize, scratch_path

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECE_MODEL_NAME = "piece_bpe_32k.model"


def id_remainder(divisor: int, id_col: str = "doc_id") -> Column:
    """Fold of a document: the CRC-32 of its id, as text, modulo ``divisor``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The share that every document has in a mix of all sources: 150 % of all words, weights 5, 2, 1 in turn."""
    docs = materialize(load_table(spark, sf_dir, "documents")
                       .select("doc_id", "source", mixing.word_count(F.col("text")).alias("n_words")))
    mixed = mixing.mix_sources(docs, "n_words", mixing.cyclic_weights(docs))
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken", "positions")


def score_document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out of the training."""
    docs, labels = load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")
    held_out = id_remainder(3) == 1
    model = quality_classifier.fit_quality_model(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of the training."""
    docs, labels = load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")
    held_out = id_remainder(5) == 0
    model = toxicity.fit_toxicity_model(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, 2 differing bits at most."""
    return simhash.near_duplicate_groups(load_table(spark, sf_dir, "documents"), width=3, radius=2)


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document lies in 10-word passages of benchmark items, and of which items."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, load_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"))


def write_token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, written as binary records and read back: where each starts, its length and checksum."""
    folder = scratch_path(spark, "token-records")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    token_records.write_token_records(load_table(spark, sf_dir, "documents"), folder, tokenizer, END_OF_DOCUMENT)
    return token_records.token_spans(spark, folder).withColumnRenamed("id", "doc_id")


def vote_on_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether the rules' votes, weighed by their learned accuracy, keep it."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    counted = weak_supervision.text_statistics(docs).select("doc.doc_id", "stats")
    votes = weak_supervision.quality_votes()
    voted = materialize(counted.withColumns(votes))
    posterior = weak_supervision.fit_votes(voted, list(votes))
    failed = (F.col("stats.n_words") < 50) | (100 * F.col("stats.n_repeat_words") > 50 * F.col("stats.n_words"))
    return voted.select(
        "doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines", "stats.n_repeat_words",
        failed.alias("base_failed"), (~failed & (posterior >= 0.5)).alias("kept"), posterior.alias("good_probability"))


def find_document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: base finds by kind, and candidates that a single source has."""
    found = secrets.secret_spans(load_table(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda span: span["kind"] != "owned")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        count("owned"))


def judge_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by rule or by the models learned from ruled addresses."""
    return url_filter.judge_urls(load_table(spark, sf_dir, "pages"), URL_RULES)


def score_with_class_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of every document under a class-based language model; a tenth of the ids is held out of it."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text", (id_remainder(10) == 0).alias("held_out"))
    return class_model.class_model_scores(docs, ~F.col("held_out"), ["doc_id", "held_out"])


def encode_document_pieces(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document and the text they decode to, as digests, and how many bytes the pieces cover."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_NAME)
    pieces = sentence_pieces.encode_pieces(load_table(spark, sf_dir, "documents"), model, ["doc_id"])
    digests = pieces.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.element_at("offsets", -1).alias("n_bytes"), "ids")
    decoded = sentence_pieces.decode_pieces(digests, model, ["doc_id", "n_tokens", "ids_sha256", "n_bytes"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "n_bytes")
