"""Fill-in-the-middle transformation of documents, and its inverse.

A document is cut twice and its middle is moved to the end, behind sentinels, so
that a model learns to write a passage from what stands around it. The parts are
exchanged inside one buffer: reversing each of two neighbouring blocks and then
both together swaps them. The same rotation with the lengths exchanged undoes it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
STEP = 1 << 16
"""Bytes exchanged at a time when a block is reversed."""

RESULT = "n long, form string, prefix_chars long, middle_chars long, output binary"


def reverse(buffer: np.ndarray, start: int, end: int) -> None:
    """Reverse ``buffer[start:end]`` in place."""
    while end - start > 1:
        step = min(STEP, (end - start) // 2)
        head = buffer[start : start + step][::-1].copy()
        buffer[start : start + step] = buffer[end - step : end][::-1]
        buffer[end - step : end] = head
        start, end = start + step, end - step


def rotate(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbouring blocks ``[start, middle)`` and ``[middle, end)`` in place."""
    buffer = np.frombuffer(data, dtype=np.uint8)
    reverse(buffer, start, middle)
    reverse(buffer, middle, end)
    reverse(buffer, start, end)


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit of a UTF-8 text ends, after a leading 0. A unit is a word
    with the ASCII white space before it, or white space that ends the text."""
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.append((data != 32) & ((data < 9) | (data > 13)), False)
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    last = ends[-1:] if len(ends) else np.zeros(1, dtype=np.int64)
    return np.concatenate([[0], ends, [len(text)] if last[0] < len(text) else []]).astype(np.int64)


def code_points(text: bytes | bytearray) -> int:
    return int(np.count_nonzero((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80))


def transform_text(
    text: bytes, doc_id: int | None, seed: int, percent: int, spm_percent: int
) -> tuple[int, str, int | None, int | None, bytes]:
    """Number of units, form, characters of prefix and middle, and output of one text."""
    ends = unit_ends(text)
    n = len(ends) - 1
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, form, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or form % 100 >= percent or PREFIX in text or SUFFIX in text or MIDDLE in text:
        return n, "plain", None, None, text
    first, second = sorted((int(ends[a % (n + 1)]), int(ends[b % (n + 1)])))
    data = bytearray(text)
    data[second:second] = SUFFIX
    data[first:first] = MIDDLE
    data[0:0] = PREFIX
    suffix = second + len(PREFIX + MIDDLE)
    spm = order % 100 < spm_percent
    rotate(data, 0 if spm else first + len(PREFIX), suffix, len(data))
    counts = code_points(text[:first]), code_points(text[first:second])
    return n, "spm" if spm else "psm", *counts, bytes(data)


def restore_text(output: bytes, form: str) -> bytes:
    """The text that :func:`transform_text` turned into ``output``."""
    if form == "plain":
        return output
    data = bytearray(output)
    if form == "spm":
        start, moved = 0, data.index(PREFIX)
    else:
        start, moved = data.index(SUFFIX), data.index(MIDDLE)
    rotate(data, start, moved, len(data))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = data.index(mark)
        del data[at : at + len(mark)]
    return bytes(data)


def transformer(seed: int, percent: int, spm_percent: int) -> Callable[[Column | str, Column | str], Column]:
    """Column function from (text, doc_id) to a struct of the fields of ``RESULT``."""

    @F.arrow_udf(RESULT)
    def transform(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        ids = doc_ids.to_pylist()
        rows = [transform_text(t.as_py() or b"", i, seed, percent, spm_percent) for t, i in zip(texts, ids)]
        kinds = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.binary()}
        columns = zip(*rows) if rows else [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    return transform


@F.arrow_udf(T.BinaryType())
def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The original texts, in UTF-8, from outputs and their forms."""
    return pa.array([restore_text(o.as_py(), f) for o, f in zip(outputs, forms.to_pylist())], pa.binary())


def fill_in_middle(
    docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n`` (units of the text), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output`` (UTF-8).

    ``percent`` of the texts are cut, at places that depend on ``seed`` and
    ``doc_id`` alone, so a task that runs again gives the same output. Of these,
    ``spm_percent`` have the form ``spm`` (suffix, prefix, middle), the others
    ``psm``. The rest stay ``plain``, as do texts that are empty or NULL or that
    contain a sentinel. Rows that repeat a ``doc_id`` are cut by the same draws.
    Other columns are not read. There is no shuffle.
    """
    made = transformer(seed, percent, spm_percent)(F.col("text").cast("binary"), F.col("doc_id").cast("long"))
    return docs.select("doc_id", made.alias("made")).select("doc_id", "made.*")


def round_trip_digests(docs: DataFrame) -> DataFrame:
    """Transform every document and restore it from the output, with digests of both."""
    return fill_in_middle(docs).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
