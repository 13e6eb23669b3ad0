"""Turns raw documents into a training corpus of token records, stage by stage.

Each stage takes the documents that the stage before it kept, as a table that
has been written and read again, and returns those it keeps itself. The last
stage writes the token records and returns their index.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqtab.llm import decontamination, mixing, quality_classifier, simhash, token_records
from freqtab.llm.queries import END_OF_DOCUMENT, TOKENIZER_NAME
from freqtab.sources.tables import load_table
from freqtab.workspace import materialize, scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_classifier.fit_quality_model(docs, load_table(spark, sf_dir, "labels"))
    return docs.where(quality_classifier.quality_score(docs, model) >= 0.5)


def numbered_rows(docs: DataFrame) -> DataFrame:
    """Rows of a stored table with a number of their own, since ids may repeat or be null; the same on every reading."""
    return docs.withColumn("__row", F.monotonically_increasing_id())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first stored document of each group of near duplicates."""
    rows = numbered_rows(docs)
    groups = simhash.near_duplicate_groups(rows, id_col="__row", width=3, radius=2)
    # Stored first, so that the join with the texts is planned from the real number of copies.
    path = scratch_path(spark, "copies")
    groups.where(F.col("__row") != F.col("component_id")).select("__row").write.parquet(path)
    return rows.join(spark.read.parquet(path), "__row", "left_anti").drop("__row")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    found = decontamination.find_passages(docs, load_table(spark, sf_dir, "benchmark"))
    return found.where("found.n_hit = 0").select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of words, documents in training order and repeated where the mix repeats them."""
    rows = numbered_rows(docs)
    sized = materialize(rows.select("__row", "source", mixing.word_count(F.col("text")).alias("n_words")))
    mixed = mixing.mix_sources(sized, "n_words", mixing.cyclic_weights(sized))
    return mixing.in_training_order(mixed, rows, "__row").drop("__row")


def write_records(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token records in the order in which ``docs`` is stored, which is that of training.

    Returns their index, with the folder that holds them.
    """
    folder = scratch_path(spark, "corpus")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    token_records.write_token_records(docs, folder, tokenizer, END_OF_DOCUMENT, order=token_records.stored_order())
    index = token_records.read_index(spark, folder)
    return index.withColumnRenamed("id", "doc_id").withColumn("folder", F.lit(folder))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_weights),
    ("token records", write_records),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents, each stage's result written as Parquet and read again."""
    docs = load_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage-{k}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
