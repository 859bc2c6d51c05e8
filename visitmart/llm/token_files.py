"""Token ids of a corpus in compact binary files.

Documents are written in ascending ``doc_id`` order, one file per Spark
partition. A file is a sequence of blocks. Each block ranks its distinct ids
by frequency and stores ranks instead of ids, each in as few whole bytes as it
needs. The byte counts, two bits each, are kept apart from the data bytes, so
numpy decodes a block with table lookups and no loop over its ids.

Block layout (little-endian): the header ``HEADER``, document ids (int64),
ids per document (uint32), ids by rank (uint32), control bytes, data bytes.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitmart.llm.words import library_encoder

HEADER = struct.Struct("<4sIQQQ")
"""Magic bytes, then the numbers of documents, ids, ranks and data bytes."""
MAGIC = b"TOK1"
BLOCK_IDS = 2_000_000

LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1
"""Byte counts of the four values that a control byte describes."""


def encode_block(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One block holding ``ids``, of which each document has ``counts``."""
    frequency = np.bincount(ids) if len(ids) else np.zeros(0, dtype=np.int64)
    used = np.flatnonzero(frequency)
    by_rank = used[np.argsort(-frequency[used], kind="stable")]
    rank_of = np.zeros(len(frequency), dtype=np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = rank_of[ids].astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    quads = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    quads[: len(ids)] = extra
    quads = quads.reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return b"".join(
        (
            HEADER.pack(MAGIC, len(doc_ids), len(ids), len(by_rank), len(data)),
            doc_ids.astype("<i8").tobytes(),
            counts.astype("<u4").tobytes(),
            by_rank.astype("<u4").tobytes(),
            control.tobytes(),
            data.tobytes(),
        )
    )


def decode_blocks(source) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, ids per document, ids) of each block of an open file."""
    while head := source.read(HEADER.size):
        magic, n_docs, n_ids, n_ranks, n_bytes = HEADER.unpack(head)
        if magic != MAGIC:
            raise ValueError("not a token file, or a damaged one")
        doc_ids = np.frombuffer(source.read(8 * n_docs), dtype="<i8")
        counts = np.frombuffer(source.read(4 * n_docs), dtype="<u4")
        by_rank = np.frombuffer(source.read(4 * n_ranks), dtype="<u4")
        lengths = LENGTHS[np.frombuffer(source.read(-(-n_ids // 4)), dtype=np.uint8)].reshape(-1)[:n_ids]
        data = np.frombuffer(source.read(n_bytes), dtype=np.uint8)
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        ranks = data[starts].astype(np.uint32)
        for place in range(1, 4):
            longer = np.flatnonzero(lengths > place)
            ranks[longer] |= data[starts[longer] + place].astype(np.uint32) << np.uint32(8 * place)
        yield doc_ids, counts, by_rank[ranks]


def write_token_files(
    spark: SparkSession, docs: DataFrame, tokenizer_file: str, folder: str, end_id: int | None = None
) -> DataFrame:
    """Encode every document and write its ids, ended by ``end_id`` if given.

    ``folder`` must be reachable from every executor. Returns the list of
    files, stored in ``folder`` as a table too: ``part``, ``file``, ``n_docs``
    and ``n_ids``. A task that is run again writes a new file; only files in
    the list count. A NULL text is an empty one. Rows without ``doc_id`` come
    first, under id -1. Other columns are not read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/files", recursive=True)
        file = f"part-{part:06d}-{uuid.uuid4().hex}.tok"
        n_docs = n_ids = 0
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def flush(out) -> None:
            if held:
                out.write(encode_block(*(np.concatenate(x) for x in zip(*held))))
                held.clear()

        with store.open_output_stream(f"{root}/files/{file}") as out:
            for batch in batches:
                doc_ids, at = batch.column(0).to_numpy(), 0
                for ids, offsets in library_encoder(tokenizer_file).encode(batch.column(1)):
                    counts = np.diff(offsets)
                    if end_id is not None:
                        ids = np.insert(ids, offsets[1:], end_id)
                        counts = counts + 1
                    held.append((doc_ids[at : at + len(counts)], counts, ids))
                    at += len(counts)
                    n_docs, n_ids = n_docs + len(counts), n_ids + len(ids)
                    if sum(len(x[2]) for x in held) >= BLOCK_IDS:
                        flush(out)
            flush(out)
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [file], "n_docs": [n_docs], "n_ids": [n_ids]})

    ordered = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "part long, file string, n_docs long, n_ids long"
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/list")
    return spark.read.schema(schema).parquet(f"{folder}/list")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files of ``folder`` back: ``doc_id``, ``start`` (number of ids
    of all documents before it) and ``token_ids`` (packed as unsigned 32-bit
    little-endian integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                with store.open_input_stream(f"{root}/files/{row['file']}") as source:
                    for doc_ids, counts, ids in decode_blocks(source):
                        ends = np.cumsum(counts, dtype=np.int64)
                        packed, cuts = ids.astype("<u4").tobytes(), [0, *(4 * ends).tolist()]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(doc_ids),
                                pa.array(start + ends - counts),
                                pa.array([packed[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                            ],
                            names=["doc_id", "start", "token_ids"],
                        )
                        start += len(ids)

    files = spark.read.parquet(f"{folder}/list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, token_ids binary")


def token_file_digests(
    spark: SparkSession, docs: DataFrame, tokenizer_file: str, folder: str, end_id: int
) -> DataFrame:
    """Write the corpus as token files, read them back, and return for each
    document ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    write_token_files(spark, docs, tokenizer_file, folder, end_id)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
