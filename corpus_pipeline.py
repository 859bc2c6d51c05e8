"""A filtering pipeline over a table of documents.

Each stage takes the documents that the stage before it kept, applies one
corpus operator to all of them, and returns the documents it keeps. Between
stages the documents are stored as Parquet, so a stage never depends on the
plans of earlier ones and a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.llm import bpe, contamination, jobs, languages, lines, ngram_join
from visitmart.session import scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a recognised language that holds at least half of
    their letters. Texts without letters, texts that no language dominates,
    and texts in other languages than those of the table are rejected."""
    model = languages.train(docs)
    found = docs.withColumn("_found", languages.detect("text", model))
    kept = found.where((F.col("_found.lang") != languages.UNKNOWN) & (F.col("_found.score") >= 0.5))
    return kept.select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of documents that an earlier document already has.
    Documents stay, with the rest of their text and its length."""
    kept = lines.drop_repeated_lines(spark, docs, scratch_path(spark, "pipeline-lines"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose word
    5-grams are similar to a Jaccard index of 0.8 or more."""
    target = scratch_path(spark, "pipeline-near-copies")
    found = ngram_join.join_components(spark, docs, target, words=5, percent=80)
    copies = found.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    leaks = contamination.find_items(docs, jobs.read(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, packed as unsigned 32-bit
    little-endian integers, with their number."""
    encoded = bpe.encode_documents(docs, jobs.tokenizer(jobs.BYTE_BPE))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language identification", identify_languages),
    ("line dedup", remove_repeated_lines),
    ("near-copy removal", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = jobs.read(spark, sf_dir, "documents")
    target = scratch_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
