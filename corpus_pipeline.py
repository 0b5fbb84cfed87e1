"""Raw documents to training tokens: a pipeline of five-word-shingle deduplication, mixing and encoding.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; its output is
stored as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, language, minhash, mixing
from tillroll.plans.workspace import job_folder
from tillroll.sources.tables import read_table


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with ``lang`` set to the language of their text; texts without a letter go.

    Where no labelled document teaches a language, ``lang`` stays as it is.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.filter(language.has_letter(F.col("text")))
    # Marked as non-deterministic, or the filter would be moved below and each text be read twice.
    identify = language.identifier(model).asNondeterministic()
    return docs.withColumn("lang", identify(F.coalesce("text", F.lit("")))["language"]).filter("lang IS NOT NULL")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies: five-word shingles at least 80 % alike.

    Rows that repeat both doc_id and text stay once; rows without a doc_id all stay.
    """
    named = docs.filter("doc_id IS NOT NULL")
    kept = minhash.near_duplicates(named).filter("kept").select("doc_id").distinct()
    unique = named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return unique.select(*docs.columns).union(docs.filter("doc_id IS NULL"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order in which the source mixture takes them: some repeated, some left out."""
    return mixing.mix_documents(docs)


def encoded_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of every document, which decode to exactly its text."""
    return bpe.encode_documents(docs, bpe.vocabulary(spark)).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language", identified_language),
    ("near copies", without_near_copies),
    ("mixing", mixed_sources),
    ("tokens", encoded_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the last one's stored result."""
    docs, folder = read_table(spark, sf_dir, "documents"), job_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
