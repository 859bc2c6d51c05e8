"""Removal of lines that repeat across documents.

Documents are taken in batches of ascending ``doc_id``. The keys of all lines
seen so far are kept in sorted runs on shared storage. Each batch is joined
with the runs: keys that no run holds are added as a new run, under the
smallest document that has them, and all others mark lines to drop. When a
level has gathered ``fan_in`` runs, they are merged into one run of the next
level, so that the number of runs grows with the logarithm of the batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARGIN = b" \t\n\x0b\x0c\r"
RUN_SCHEMA = "line binary, first_doc long"


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id``, ``at`` (line number from 0) and ``line`` (128-bit digest of
    the key) of every line whose key has ``min_chars`` code points or more.

    The key is the line without ASCII white space at its ends, A-Z lower-cased.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        for batch in batches:
            doc_ids, at, lines = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for i, line in enumerate(text.as_py().encode("utf-8", "replace").split(b"\n")):
                    key = line.strip(MARGIN)
                    if len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8")) >= min_chars):
                        doc_ids.append(doc_id)
                        at.append(i)
                        lines.append(digest(key.lower()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(at, pa.int32()), pa.array(lines, pa.binary())],
                names=["doc_id", "at", "line"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    return rows.mapInArrow(split, "doc_id long, at int, line binary")


class SortedRuns:
    """Levelled sorted runs of line keys under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, fan_in: int):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return reduce(DataFrame.union, [self.spark.read.schema(RUN_SCHEMA).parquet(p) for p in paths])

    def all(self) -> DataFrame:
        return self._read([p for level in self.levels for p in level])

    def add(self, keys: DataFrame, level: int = 0) -> None:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        keys.sortWithinPartitions("line").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fan_in:
            merged, self.levels[level] = self._read(self.levels[level]), []
            self.add(merged.repartitionByRange("line"), level + 1)


def doc_ranges(docs: DataFrame, batches: int) -> list[Column]:
    """Conditions that split ``docs`` into about equal batches in ``doc_id`` order."""
    shares = [i / batches for i in range(1, batches)]
    cuts = sorted(set(docs.select(F.col("doc_id").cast("double").alias("id")).approxQuantile("id", shares, 0.01)))
    doc_id = F.col("doc_id")
    return [
        reduce(
            Column.__and__,
            [doc_id > low] * (low is not None) + [doc_id <= high] * (high is not None),
            F.lit(True),
        )
        for low, high in zip([None, *cuts], [*cuts, None])
    ]


def repeated_lines(
    spark: SparkSession, docs: DataFrame, folder: str, min_chars: int = 10, batches: int = 4, fan_in: int = 3
) -> DataFrame:
    """Numbers of the lines to drop from each document (``doc_id``, ``drop``).

    A line is dropped if a document with a smaller ``doc_id`` has a line with
    the same key. Documents that lose nothing have no row. ``folder`` is an
    unused path on shared storage.
    """
    runs = SortedRuns(spark, f"{folder}/runs", fan_in)
    for i, batch in enumerate(doc_ranges(docs, batches)):
        line_keys(docs.where(batch), min_chars).write.parquet(f"{folder}/lines-{i}")
        lines = spark.read.parquet(f"{folder}/lines-{i}")
        own = lines.groupBy("line").agg(F.min("doc_id").alias("own_doc"), F.max("doc_id").alias("last_doc"))
        own.join(runs.all(), "line", "left").write.parquet(f"{folder}/keys-{i}")
        keys = spark.read.parquet(f"{folder}/keys-{i}")
        runs.add(keys.where("first_doc is null").select("line", F.col("own_doc").alias("first_doc")))
        repeated = keys.where("first_doc is not null or own_doc < last_doc").select(
            "line", F.coalesce("first_doc", "own_doc").alias("keeper")
        )
        lines.join(repeated, "line").where("doc_id > keeper").select("doc_id", "at").write.mode("append").parquet(
            f"{folder}/dropped"
        )
    dropped = spark.read.schema("doc_id long, at int").parquet(f"{folder}/dropped")
    return dropped.groupBy("doc_id").agg(F.collect_list("at").alias("drop"))


@F.arrow_udf(T.StringType())
def without_lines(texts: pa.Array, drop: pa.Array) -> pa.Array:
    """Each text without the lines whose numbers are listed."""
    kept = []
    for text, numbers in zip(texts.to_pylist(), drop.to_pylist()):
        if numbers:
            gone = set(numbers)
            text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
        kept.append(text)
    return pa.array(kept, pa.string())


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str, **options: int) -> DataFrame:
    """Every row of ``docs`` with its ``text`` cleared of repeated lines.

    Takes the options of :func:`repeated_lines`. All columns stay as they are,
    but for ``text`` and the added ``n_lines`` (before) and ``n_dropped``,
    which replace columns of those names. NULL texts become empty ones, with
    one line. Rows without ``doc_id`` keep all their lines.
    """
    found = repeated_lines(spark, docs, folder, **options).select(F.col("doc_id").alias("_id"), F.col("drop").alias("_drop"))
    text = F.coalesce("text", F.lit(""))
    return (
        docs.join(found, F.col("doc_id") == F.col("_id"), "left")
        .withColumns(
            {
                "text": F.when(F.col("_drop").isNull(), text).otherwise(without_lines(text, "_drop")),
                "n_lines": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
                "n_dropped": F.coalesce(F.size("_drop"), F.lit(0)).cast("long"),
            }
        )
        .drop("_id", "_drop")
    )


def line_digests(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_sha256`` of every document."""
    kept = drop_repeated_lines(spark, docs.select("doc_id", "text"), folder)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
