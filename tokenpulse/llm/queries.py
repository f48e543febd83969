"""One function per corpus query: ``(spark, base)`` to its result over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenpulse.llm import decontaminate, language_id, licenses, main_text, ngram_join, phrases, piece_tokens, quality, sampling, token_ids, toxicity, url_rules, vector_codes
from tokenpulse.session import work_dir
from tokenpulse.sources.tables import read_table

# The crawl's host rules: host, path prefix, verdict.
CRAWL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def similar_text_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return ngram_join.jaccard_groups(read_table(spark, base, "documents"), size=4, percent=85)


def judge_page_urls(spark: SparkSession, base: str) -> DataFrame:
    """Every page's host, path and the crawl rule that allows or blocks it."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, base, "pages"), rules)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontaminate.find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """The licences that each document's notices name."""
    return licenses.find_licenses(read_table(spark, base, "documents"))


def identify_document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = read_table(spark, base, "documents").withColumn("held_out", sampling.id_fold("doc_id", 4) == 2)
    model = language_id.train_languages(docs.where("NOT held_out"))
    return language_id.identify_languages(docs.select("doc_id", "text", "held_out"), model) \
        .select("doc_id", "held_out", "lang_pred", "score")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded with the 32k piece model."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_tokens.piece_round_trip(read_table(spark, base, "documents"), model)


def score_document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Each document's toxicity, learned from four fifths of the labelled documents."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", (sampling.id_fold("doc_id", 5) == 0).alias("held_out"))
    labels = read_table(spark, base, "labels").select("doc_id", "toxic")
    model = toxicity.train_toxicity(docs.where("NOT held_out").join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model) \
        .select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def judge_document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Each document's text measures, and whether it is good enough to keep."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = quality.train_quality(docs.join(read_table(spark, base, "labels").select("doc_id", "quality"), "doc_id"))
    return quality.judge_quality(docs, model)


def page_main_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article of every page, without the site's furniture."""
    return main_text.extract_main_text(read_table(spark, base, "pages"))


def document_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from the written token files."""
    folder = work_dir(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_ids.write_token_ids(read_table(spark, base, "documents"), tokenizer, folder)
    return token_ids.read_token_index(spark, folder)


def language_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of two to four words that hold together best in each language."""
    return phrases.mine_phrases(read_table(spark, base, "documents"))


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Four-byte codes of the embeddings, with their errors."""
    return vector_codes.compress_vectors(read_table(spark, base, "embeddings"))
