"""Token counts of documents, with a cache of counts by content digest.

Counting tokens is slow and corpora repeat themselves, within one crawl and
from one crawl to the next. The cache is a Parquet table keyed by a digest of
the text and a digest of the tokenizer. A run encodes only texts that the
cache does not hold, one copy of each, and appends their counts.
"""

from __future__ import annotations

import hashlib
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.llm.words import library_encoder

CACHE_SCHEMA = "text_digest binary, tokenizer string, n_tokens bigint"


def tokenizer_digest(path: str) -> str:
    """Digest of a tokenizer file and the version of the library that reads it."""
    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    with open(path, "rb") as f:
        content = hashlib.sha256(f.read())
    content.update(f"{library} {version(library)}".encode())
    return content.hexdigest()


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Number of tokens of each text, as the tokenizer's own library gives them."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(library_encoder(tokenizer_file).counts(texts), pa.int64())

    return count(text)


def count_tokens(
    spark: SparkSession, docs: DataFrame, tokenizer_file: str, cache: str, max_tokens: int = 1024
) -> DataFrame:
    """Count the tokens of every document through the cache at path ``cache``.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``max_tokens``), one row per input row. A NULL text counts as
    an empty one. Other columns of ``docs`` are not read. The cache table is
    made if it does not exist. A stopped run leaves only right counts in it,
    and the next run encodes what is missing.

    Copies of a text are combined before the shuffle, so a text that makes up
    much of the corpus is encoded once and burdens no single task.
    """
    tokenizer = tokenizer_digest(tokenizer_file)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_digest", F.unhex(F.sha2("text", 256))
    )
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def cached() -> DataFrame:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == tokenizer)
        return stored.groupBy("text_digest").agg(F.min("n_tokens").alias("n_tokens"))

    distinct = texts.groupBy("text_digest").agg(F.first("text").alias("text"))
    misses = distinct.join(cached(), "text_digest", "left_anti")
    misses.select(
        "text_digest", F.lit(tokenizer).alias("tokenizer"), token_count("text", tokenizer_file).alias("n_tokens")
    ).write.mode("append").parquet(cache)
    sizes = texts.select("doc_id", "text_digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(cached(), "text_digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit")
    )
