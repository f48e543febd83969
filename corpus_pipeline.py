"""Prepare a text corpus for training: filter, remove near duplicates and benchmark leaks, tokenize.

Each stage is a function ``(spark, docs, sf_dir)`` that returns a DataFrame.
``run`` writes every stage's result as Parquet below the session's shared
folder and reads it again for the next one, so a lost executor costs one stage
at most. All stages but the last keep the columns of ``documents``.

Null and empty texts: the language stage removes them, since they have no
language. Rows that share an id are versions of one document, of which the one
with the first text in order stays. Rows without an id are documents too, told apart by their texts.
Columns of any name pass through unchanged, also those named like a stage's own
results. An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenpulse.llm import decontaminate, language_id, ngram_join, piece_tokens, toxicity
from tokenpulse.session import work_dir
from tokenpulse.sources.tables import read_table

MOST_TOXICITY = 0.5
LEAST_LANGUAGE_SCORE = 0.5
PIECE_MODEL = "piece_bpe_32k.model"


def _rows(docs: DataFrame) -> DataFrame:
    """Id and text, with the whole row set aside so that no other column meets those of an operator.

    Rows without an id get one from their text.
    """
    return docs.select(F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 1)).alias("doc_id"), "text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity limit; the labelled ones among them train the model."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxicity.train_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score_toxicity(_rows(docs), model).where(F.col("toxicity") < MOST_TOXICITY).select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the corpus's languages."""
    found = language_id.identify_languages(_rows(docs), language_id.train_languages(docs))
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, of the document with the smallest id, of each group of near duplicates."""
    rows = _rows(docs)
    groups = ngram_join.jaccard_groups(rows, size=5, percent=80)
    kept = groups.where("doc_id = component_id").select("doc_id")
    return rows.join(kept, "doc_id", "left_semi").groupBy("doc_id") \
        .agg(F.min_by("row", F.coalesce("text", F.lit(""))).alias("row")).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = _rows(docs)
    leaks = decontaminate.find_leaks(rows, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return rows.join(leaks, "doc_id", "left_anti").select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the documents that remain."""
    return piece_tokens.piece_round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        folder = work_dir(spark, f"corpus-{number}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
