"""Prepares the table of documents for training: filters, de-duplicates and packs it.

Each stage is a function of (spark, docs, folder of tables). ``run`` applies them in turn and
writes what each one returns, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenlens.llm import language, line_dedup, ngram_join, packing, toxicity
from kitchenlens.llm.queries import vocabulary_file
from kitchenlens.session import new_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that are toxic by what the labels teach."""
    machine = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, machine).where("predicted = 0").select(docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that have no language; those that don't name theirs get the predicted one.

    Texts without letters go. A low score alone is no reason to drop a text: clean texts that quote
    another language, hold keys or numbers, or are very short have one too. If no document names its
    language there is no network to ask, and the letters alone decide.
    """
    network = language.train(docs)
    if network is None:
        return docs.where(F.col("text").rlike(language.LETTER))
    known = language.identify_language(docs, network).where(F.col("lang_pred") != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with long lines that many of them share kept in one."""
    kept = line_dedup.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast("bigint"))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return ngram_join.keep_one_of_each(docs, width=5, percent=80)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, packed into sequences of 1,024."""
    return packing.pack_documents(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; returns the packed pieces."""
    path, docs = new_output_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
