"""Search for benchmark items inside documents.

An item is found in a document that contains at least ``threshold`` of its
shingles (runs of ``words`` words, without case and punctuation). An item with
fewer words is one run of its own length. Where a script puts no spaces between
words, each character counts as a word. Items are
partitioned by size. Each has a MinHash sketch of its smallest shingle hashes,
as long as its partition needs: a document without any hash of the sketch lacks
too many shingles to contain the item, so the sketch misses nothing. Documents
that hold a sketch hash are verified with all shingles of the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.llm.words import shingle_hashes, sorted_sets, text_slices, word_hashes
from visitmart.session import scratch_path

BLOCK_SHINGLES = 2_000_000
"""Shingles of items that are held in memory and matched in one pass over the documents."""


UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
"""Characters of scripts without spaces between words."""


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of each text's words, without case and punctuation, and their hashes."""
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+", " ")
    if pc.any(pc.match_substring_regex(plain, UNSPACED)).as_py():
        plain = pc.replace_substring_regex(plain, UNSPACED, r" \1 ")
    return word_hashes(plain)


def shingle_sets(offsets: np.ndarray, hashed: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, as (hashes, offsets)."""
    hashes, owner = shingle_hashes(hashed, offsets, words)
    return sorted_sets(hashes, owner, len(offsets) - 1)


def sketch_length(n: int, threshold: float) -> int:
    """Hashes to keep of an item with ``n`` shingles: one more than the largest
    item of its size partition (up to the next power of two) may lack."""
    largest = (1 << n.bit_length()) - 1
    return min(n, largest - int(np.ceil(threshold * largest - 1e-9)) + 1)


class ItemIndex:
    """Shingle sets of some items, and their sketches as a sorted lookup table."""

    def __init__(self, items: list[tuple[str, np.ndarray]], threshold: float):
        self.items, self.threshold = items, threshold
        mix = np.uint64(0x9E3779B97F4A7C15)
        sketches = [s[np.argsort(s * mix)[: sketch_length(len(s), threshold)]] for _, s in items]
        hashes = np.concatenate([np.zeros(0, dtype=np.uint64), *sketches])
        owner = np.repeat(np.arange(len(items)), [len(s) for s in sketches])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner = hashes[order], owner[order]

    def matches(self, values: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, str, float]]:
        """(text, item, containment) for all items found in texts with these shingles."""
        first = np.searchsorted(self.hashes, values, side="left")
        hits = np.flatnonzero(self.hashes[np.minimum(first, len(self.hashes) - 1)] == values)
        texts = np.searchsorted(offsets, hits, side="right") - 1
        ends = np.searchsorted(self.hashes, values[hits], side="right")
        pairs = {(t, i) for t, a, b in zip(texts.tolist(), first[hits].tolist(), ends.tolist()) for i in self.owner[a:b].tolist()}
        for text, item in sorted(pairs):
            key, shingles = self.items[item]
            own = values[offsets[text] : offsets[text + 1]]
            found = own[np.minimum(np.searchsorted(own, shingles), len(own) - 1)] == shingles
            if found.sum() >= self.threshold * len(shingles) - 1e-9:
                yield text, key, float(found.mean())


def find_items(docs: DataFrame, items: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``doc_id``, ``item_id`` and ``containment`` (share of the item's
    shingles found). NULL and empty texts match nothing. An item of a single
    word says nothing about a longer text, and is found only in documents of
    just this word. Equal items are looked up once, and each has its own row in
    the result. Items are taken in blocks of bounded size, each compared with all
    documents in one pass without a shuffle. Other columns are not read.
    """

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(1)):
                offsets, hashed = plain_words(part)
                counts = np.diff(offsets)
                runs = np.where(counts > 1, np.minimum(counts, words), words)
                sets = [b""] * len(part)
                for run in np.unique(runs).tolist():
                    values, ends = shingle_sets(offsets, hashed, run)
                    for i in np.flatnonzero(runs == run).tolist():
                        sets[i] = values[ends[i] : ends[i + 1]].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(runs, pa.int32()), pa.array(sets, pa.binary())],
                    names=["item_id", "run", "shingles"],
                )
                at += len(part)

    spark, stored = docs.sparkSession, scratch_path(docs.sparkSession, "benchmark-items")
    sets = items.select(F.col("item_id").cast("long"), "text").mapInArrow(shingle, "item_id long, run int, shingles binary")
    sets = sets.where(F.octet_length("shingles") > 0).withColumn("key", F.sha2("shingles", 256))
    sets.write.parquet(stored)
    sets = spark.read.schema(sets.schema).parquet(stored)
    distinct = sets.groupBy("key").agg(F.first("run").alias("run"), F.first("shingles").alias("shingles"))
    total = distinct.agg(F.sum(F.octet_length("shingles"))).first()[0] or 0
    blocks = 1 + total // (8 * BLOCK_SHINGLES)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = spark.createDataFrame([], "doc_id long, key string, containment double")
    for block in range(blocks if total else 0):
        held: dict[int, list[tuple[str, np.ndarray]]] = {}
        for key, run, shingles in distinct.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).collect():
            held.setdefault(run, []).append((key, np.frombuffer(shingles, dtype=np.uint64)))
        if not held:
            continue
        shared = spark.sparkContext.broadcast(held)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            indexes = {run: ItemIndex(items, threshold) for run, items in shared.value.items()}
            for batch in batches:
                doc_ids, at, out = batch.column(0).to_pylist(), 0, []
                for part in text_slices(batch.column(1)):
                    offsets, hashed = plain_words(part)
                    for run, index in indexes.items():
                        out += [(doc_ids[at + t], k, c) for t, k, c in index.matches(*shingle_sets(offsets, hashed, run))]
                    at += len(part)
                columns = list(zip(*out)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.float64())],
                    names=["doc_id", "key", "containment"],
                )

        found = found.union(rows.mapInArrow(search, "doc_id long, key string, containment double"))
    return found.join(sets.select("key", "item_id"), "key").select("doc_id", "item_id", "containment")
