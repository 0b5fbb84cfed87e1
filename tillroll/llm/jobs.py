"""Runnable jobs over landed documents, pages and vectors: functions of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import bpe, html_text, language, licences, minhash, mixing, nearest, perplexity, sharding, vectors
from tillroll.sources.tables import read_table


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and fingerprints of every document's ids and of the text decoded from them."""
    return bpe.token_digests(read_table(spark, root, "documents"), bpe.vocabulary(spark))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mixture of its sources by weight takes."""
    return mixing.mix_report(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of eight uniformly shuffled shards."""
    return sharding.shard_report(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % alike."""
    return minhash.near_duplicates(read_table(spark, root, "documents"), minhash.Similarity(width=3, percent=85))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label with cosines of at least 0.98."""
    return vectors.near_vectors(read_table(spark, root, "embeddings"))


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.licence_report(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    rows = read_table(spark, root, "embeddings")
    return nearest.top_matches(rows, rows.filter("vec_id % 50 = 0"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    return language.language_report(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_pages(read_table(spark, root, "pages"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics of every document and whether its language's rules keep it."""
    return perplexity.quality_report(read_table(spark, root, "documents"))
