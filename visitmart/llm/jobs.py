"""Each corpus operator as a job on the tables of one folder.

Jobs take ``(spark, folder)``, read whole tables from ``folder`` and return one
row per document, page or vector. Files that a job writes go to a new path
under ``spark.checkpoint.dir``. Tokenizer files are looked up in the folder
named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from visitmart.llm import (
    bpe,
    contamination,
    fill_in_middle,
    html_text,
    languages,
    lines,
    manifest,
    ngram_join,
    quality_rules,
    token_counts,
    token_files,
    vector_links,
    warc,
)
from visitmart.session import scratch_path
from visitmart.sources.tables import table_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
DOCUMENT_END = 2
"""Id that ends each document in token files."""


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; see :func:`bpe.round_trip_digests`."""
    return bpe.round_trip_digests(read(spark, folder, "documents"), tokenizer(BYTE_BPE))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that repeat across documents; see :func:`lines.line_digests`."""
    return lines.line_digests(spark, read(spark, folder, "documents"), scratch_path(spark, "line-dedup"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of all documents; see :func:`token_counts.count_tokens`."""
    cache = scratch_path(spark, "token-counts")
    return token_counts.count_tokens(spark, read(spark, folder, "documents"), tokenizer(BYTE_BPE), cache)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all pages; see :func:`html_text.extract_text`."""
    return html_text.extract_text(read(spark, folder, "pages"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC and read them back; see :func:`warc.archive_pages`."""
    return warc.archive_pages(spark, read(spark, folder, "pages"), scratch_path(spark, "warc"))


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read them back; see
    :func:`token_files.token_file_digests`."""
    docs = read(spark, folder, "documents")
    target = scratch_path(spark, "token-files")
    return token_files.token_file_digests(spark, docs, tokenizer(WORD_BPE), target, DOCUMENT_END)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items in all documents; see :func:`contamination.find_items`."""
    return contamination.find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link near-identical embeddings; see :func:`vector_links.link_vectors`."""
    return vector_links.link_vectors(spark, read(spark, folder, "embeddings"), scratch_path(spark, "vectors"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents; see :func:`languages.predict_languages`."""
    return languages.predict_languages(read(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with similar word 4-grams; see :func:`ngram_join.join_components`."""
    return ngram_join.join_components(spark, read(spark, folder, "documents"), scratch_path(spark, "near-copies"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by their quality rules; see :func:`quality_rules.judge_texts`."""
    return quality_rules.judge_texts(read(spark, folder, "documents"))


def middle_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Transform all documents for fill-in-the-middle training and restore them;
    see :func:`fill_in_middle.round_trip_digests`."""
    return fill_in_middle.round_trip_digests(read(spark, folder, "documents"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Build the manifest of all documents and check each against it, some of
    them changed; see :func:`manifest.verify_documents`."""
    return manifest.verify_documents(read(spark, folder, "documents"), scratch_path(spark, "manifest"))
