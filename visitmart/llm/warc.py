"""WARC archives of web pages, written and read in chunks.

A payload longer than ``chunk_chars`` becomes several records, as the format's
segmentation allows: the first carries the page's headers, the others are
continuations. No step after the input row holds a whole large record, neither
when writing nor when reading, and payload digests are carried along from
chunk to chunk. Spark writes and reads the files as text whose lines end in
``\\n``, so they live wherever Spark's other tables do, and a task that is run
again leaves no partial archive behind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNK_SCHEMA = (
    "page_id long, record_type string, refers_to long, chunk int, last boolean, payload string,"
    " payload_bytes long, payload_digest string"
)


def with_record_types(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id``, ``url`` and ``html`` with the payload's size and digest and
    with ``refers_to``: the smallest ``page_id`` that has the same payload of
    ``min_bytes`` or more, if that is another page."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {
            "payload_bytes": F.octet_length("html").cast("long"),
            "payload_digest": F.sha2(F.col("html").cast("binary"), 256),
        }
    )
    shared = (
        rows.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    joined = rows.join(shared, "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("original") != F.col("page_id"), F.col("original")))


def records(row: dict, date: str, chunk_chars: int) -> Iterator[str]:
    """The WARC records of one page, each without its final line feed."""
    name = f"urn:page:{row['page_id']}"
    revisit = row["refers_to"] is not None
    payload = "" if revisit else row["html"]
    cuts = range(0, max(1, len(payload)), chunk_chars)
    for number, start in enumerate(cuts, 1):
        chunk = payload[start : start + chunk_chars]
        block = (HTTP_HEAD if number == 1 else "") + chunk
        head = ["WARC/1.1", f"WARC-Type: {'continuation' if number > 1 else 'revisit' if revisit else 'response'}"]
        head += [f"WARC-Record-ID: <{name}{f':{number}' if number > 1 else ''}>", f"WARC-Date: {date}"]
        if row["url"]:
            head.append(f"WARC-Target-URI: {quote(row['url'], safe=":/?#[]@!$&'()*+,;=%~")}")
        if number == 1:
            head.append(f"WARC-Payload-Digest: sha256:{row['payload_digest']}")
            head.append(f"X-Payload-Length: {row['payload_bytes']}")
        if revisit:
            head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
            head.append(f"WARC-Refers-To: <urn:page:{row['refers_to']}>")
        if len(cuts) > 1:
            head.append(f"WARC-Segment-Number: {number}")
        if number > 1:
            head.append(f"WARC-Segment-Origin-ID: <{name}>")
            if number == len(cuts):
                head.append(f"WARC-Segment-Total-Length: {row['payload_bytes'] + len(HTTP_HEAD)}")
        head.append("Content-Type: application/http; msgtype=response")
        head.append(f"Content-Length: {len(block.encode('utf-8'))}")
        yield "\r\n".join(head) + "\r\n\r\n" + block + "\r\n\r"


def write_archives(
    pages: DataFrame, folder: str, min_bytes: int = 100, chunk_chars: int = 1 << 20, date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write one WARC record, or one series of segments, per page to ``folder``.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the
    smallest ``page_id`` is a response and the others revisit it. A NULL
    ``html`` is an empty payload; a NULL ``url`` is left out.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                for record in records(row, date, chunk_chars):
                    yield pa.RecordBatch.from_pydict({"value": pa.array([record], pa.string())})

    rows = with_record_types(pages, min_bytes).select(
        "page_id", "url", "html", "payload_bytes", "payload_digest", "refers_to"
    )
    rows.mapInArrow(write, "value string").write.option("lineSep", "\n").option("compression", "gzip").text(folder)


def _page(reference: str | None) -> int | None:
    number = (reference or "").strip("<>").removeprefix("urn:page:").split(":")[0]
    return int(number) if number.lstrip("-").isdigit() else None


def parse_records(lines: Iterator[str]) -> Iterator[dict]:
    """Chunks from the lines of archive files, with the digest of each
    payload's bytes so far."""
    digest, size, first = hashlib.sha256(), 0, {}
    for line in lines:
        if line != "WARC/1.1\r":
            continue
        head = {}
        for line in lines:
            if line == "\r":
                break
            name, _, value = line.partition(":")
            head[name.lower()] = value.strip()
        left, block = int(head["content-length"]), []
        while left > 0:
            data = (next(lines) + "\n").encode("utf-8")
            block.append(data[:left])
            left -= len(data)
        payload = b"".join(block)
        if head["warc-type"] != "continuation":
            payload = payload.partition(b"\r\n\r\n")[2]
            digest, size, first = hashlib.sha256(), 0, head
        digest.update(payload)
        size += len(payload)
        revisit = first["warc-type"] == "revisit"
        declared = first["warc-payload-digest"].removeprefix("sha256:")
        last = revisit or size == int(first["x-payload-length"])
        if last and not revisit and digest.hexdigest() != declared:
            raise ValueError(f"damaged record {first['warc-record-id']}")
        yield {
            "page_id": _page(first["warc-record-id"]),
            "record_type": first["warc-type"],
            "refers_to": _page(first.get("warc-refers-to")),
            "chunk": int(head.get("warc-segment-number", 1)),
            "last": last,
            "payload": payload.decode("utf-8"),
            "payload_bytes": int(first["x-payload-length"]) if revisit else size,
            "payload_digest": declared if revisit else digest.hexdigest(),
        }


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """All chunks of the archives in ``folder``.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and with
    the chunk, so those of the ``last`` chunk describe the whole payload. A
    revisit has an empty chunk with the size and digest of what it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in CHUNK_SCHEMA.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.string(), pa.int64(), pa.string()]
        schema = pa.schema(list(zip(names, types)))
        held, size = [], 0
        for chunk in parse_records(line for batch in batches for line in batch.column(0).to_pylist()):
            held.append(chunk)
            size += len(chunk["payload"])
            if size > 4 << 20 or len(held) == 10_000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.option("lineSep", "\n").text(folder).mapInArrow(read, CHUNK_SCHEMA)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` as WARC archives, read them back and return for each page
    ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``."""
    write_archives(pages, folder)
    return (
        read_chunks(spark, folder)
        .where("last")
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    )
