"""Applies the corpus operators to the shared tables, one function of (spark, folder) each.

Vocabulary files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenlens.llm import byte_bpe, cover_tree_search, language, lexical_search, line_dedup, ngram_join, packing
from kitchenlens.llm import permutation_index, quality_rules, token_counts, toxicity


def vocabulary_file(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int, which: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by a checksum of its id; never for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == which, F.lit(False))


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The id and text of every document."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(documents(spark, sf_dir), vocabulary_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(documents(spark, sf_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many byte-level BPE tokens each document has, with digests of the ids and of the text decoded from them."""
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(documents(spark, sf_dir), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return permutation_index.nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    docs, labels = documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet")
    machine = toxicity.train(docs, labels.where(~fold(3, 1)))
    return toxicity.score_toxicity(docs, machine).select("doc_id", fold(3, 1).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return ngram_join.similar_documents(documents(spark, sf_dir))


def largest_vector_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty largest inner products of every twentieth vector."""
    return cover_tree_search.largest_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and word-level BPE tokens of every document."""
    return token_counts.count_tokens(documents(spark, sf_dir), vocabulary_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    network = language.train(docs.where(~fold(4, 2)))
    return language.identify_language(docs.select("doc_id", "text"), network).select(
        "doc_id", fold(4, 2).alias("held_out"), "lang_pred", "score")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by their words."""
    return lexical_search.rank_documents(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the quality rules count in every document, and whether they keep it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return quality_rules.judge_quality(docs).select("doc_id", "quality.*")
