"""Work on the words of many texts at once.

Text columns repeat a moderate number of distinct words over and over. The
helpers here split a whole Arrow array of texts, find its distinct words, let
the caller do its slow work once per distinct word, and spread the results
back over all positions with numpy.
"""

from __future__ import annotations

import ctypes
import json
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
"""Text handled at a time inside a task, which bounds its working memory."""
LONG_WORD = 64
"""Bytes from which on a word is hashed by itself."""
BATCH_WORDS = 20_000
"""Words encoded at a time, for the same reason."""


MALLOC_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)
"""Function of the C library that hands free memory back, where there is one."""


def release_memory() -> None:
    """Hand free memory back to the system. Python workers live on between
    tasks, and what they keep is missing elsewhere on their executor."""
    pa.default_memory_pool().release_unused()
    if MALLOC_TRIM:
        MALLOC_TRIM(0)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of about ``max_bytes`` each (a longer
    text is a slice of its own). NULL becomes an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def gather(codes: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Concatenation of ``values[starts[c]:starts[c + 1]]`` for every c in ``codes``."""
    lengths = np.diff(starts)[codes]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts[codes] - (ends - lengths), lengths) + np.arange(total)]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``offsets``; empty ranges give 0."""
    running = np.concatenate([[0], np.cumsum(values)])
    return running[offsets[1:]] - running[offsets[:-1]]


def ascii_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Words of lower-cased (A-Z only) texts, cut at ASCII white space.

    Returns the offsets of each text's words and the dictionary-encoded words.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    offsets = np.asarray(parts.offsets).astype(np.int64)
    flat = parts.flatten()
    filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    if not filled.all():
        offsets = np.concatenate([[0], np.cumsum(filled)])[offsets]
        flat = flat.filter(pa.array(filled))
    return offsets, pc.dictionary_encode(flat)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of lower-cased (A-Z only) texts, cut at ASCII white space.

    Returns the offsets of each text's words and their hashes, which are never
    0. Words are read from the text bytes eight at a time, all words at once.
    """
    texts = texts.cast(pa.large_string())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset :][: len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    used = np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    padded = np.concatenate([used, np.zeros(8, dtype=np.uint8)])
    padded[(padded >= 65) & (padded <= 90)] += 32
    used = padded[:-8]

    inside = (used != 32) & ((used < 9) | (used > 13))
    cut = np.ones(len(used) + 1, dtype=bool)
    cut[1:-1] = ~(inside[1:] & inside[:-1])
    cut[bounds] = True
    starts = np.flatnonzero(inside & cut[:-1])
    lengths = np.flatnonzero(inside & cut[1:]) + 1 - starts

    eight = np.ndarray(len(used) + 1, dtype="<u8", buffer=padded, strides=(1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
    hashes = lengths.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for step in range(0, LONG_WORD, 8):
        left = np.flatnonzero(lengths > step)
        if not len(left):
            break
        chunk = eight[starts[left] + step] & masks[np.minimum(lengths[left] - step, 8)]
        mixed = (hashes[left] ^ chunk) * np.uint64(0x9E3779B97F4A7C15)
        hashes[left] = mixed ^ (mixed >> np.uint64(32))
    for i in np.flatnonzero(lengths > LONG_WORD).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(used[starts[i] : starts[i] + lengths[i]])
    return np.searchsorted(starts, bounds), hashes | np.uint64(1)


def shingle_hashes(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text.

    A text with fewer words, but at least one, has its whole sequence as its
    only shingle. Returns (hash of each shingle, index of its text).
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), runs)
    first = np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(len(owner))
    limit = offsets[1:][owner]
    mixed = np.zeros(len(owner), dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    for step in range(size):
        word = np.where(first + step < limit, padded[first + step], np.uint64(0))
        mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed, owner


def sorted_sets(values: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each of ``n`` owners in ascending order, as (values,
    offsets). ``owner`` is ascending."""
    values, offsets = values.copy(), np.searchsorted(owner, np.arange(n + 1))
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.concatenate([[0], np.cumsum(new)])[offsets]


class WordwiseEncoder:
    """Token ids of whole texts, encoding each distinct word only once.

    ``encode_words`` maps a list of strings to their token ids, packed as
    (ids, number of ids of each string). Texts are cut at single spaces:

    * ``spaces="dropped"``: the tokenizer ignores white space, so words are
      encoded as they are, and a full stop or comma after a letter is a word
      of its own;
    * ``spaces="kept"``: a word takes the space before it, as in byte-level
      tokenizers. A text with other runs of white space around a space is
      encoded in one piece, since such runs are split by other rules;
    * ``None``: every text is encoded in one piece.

    Words met lately are remembered, which changes the time and not the result.
    When ``limit`` of them have gathered, only those that were met again since
    the last time are sure to stay, so frequent words are not encoded twice.
    ``slice_bytes`` of text are handled at a time, which bounds the memory.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        spaces: str | None,
        limit: int = 150_000,
        slice_bytes: int = SLICE_BYTES,
    ):
        self.encode_words = encode_words
        self.spaces = spaces
        self.limit = limit
        self.slice_bytes = slice_bytes
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _encoded(self, strings: list[str]) -> list[bytes]:
        found: list[bytes] = []
        for start in range(0, len(strings), BATCH_WORDS):
            ids, counts = self.encode_words(strings[start : start + BATCH_WORDS])
            packed = np.ascontiguousarray(ids, dtype="<u4").tobytes()
            ends = (np.cumsum(counts) * 4).tolist()
            found += [packed[a:b] for a, b in zip([0, *ends], ends)]
        return found

    def _table(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """(code of each piece, offsets of each text's pieces, ids by code)"""
        if self.spaces is None:
            whole = self._encoded(texts.to_pylist())
            return np.arange(len(texts)), np.arange(len(texts) + 1), whole
        if self.spaces == "dropped":
            texts = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), "([A-Za-z])([.,])", r"\1 \2")
        parts = pc.split_pattern(texts, " ")
        offsets = np.asarray(parts.offsets).astype(np.int64)
        flat = parts.flatten()
        coded = pc.dictionary_encode(flat)
        codes = coded.indices.to_numpy().copy()
        words = coded.dictionary.to_pylist()
        extra: list[str] = []
        if self.spaces == "kept":
            ragged = np.array([not w or w[0].isspace() or w[-1].isspace() for w in words])
            whole = np.logical_or.reduceat(ragged[codes], offsets[:-1])
            first = flat.take(pa.array(offsets[:-1])).to_pylist()
            extra = [t if w else f for t, w, f in zip(texts.to_pylist(), whole, first)]
            words = [" " + w for w in words]
            codes[np.repeat(whole, np.diff(offsets))] = len(words) + len(extra)
            codes[offsets[:-1]] = len(words) + np.arange(len(extra))
        if len(self.known) > self.limit:
            self.known, self.earlier = {}, self.known
        known, earlier = self.known, self.earlier
        missing = [w for w in words if w not in known]
        known.update((w, earlier[w]) for w in missing if w in earlier)
        new = [w for w in missing if w not in earlier]
        if new:
            known.update(zip(new, self._encoded(new)))
        return codes, offsets, [*map(known.__getitem__, words), *(self._encoded(extra) if extra else []), b""]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        found = [np.zeros(0, dtype=np.int64)]
        for part in text_slices(texts, self.slice_bytes):
            codes, offsets, packed = self._table(part)
            found.append(sums(np.fromiter(map(len, packed), np.int64, len(packed))[codes] // 4, offsets))
        release_memory()
        return np.concatenate(found)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(token ids, offsets of each text's ids), slice by slice."""
        for part in text_slices(texts, self.slice_bytes):
            codes, offsets, packed = self._table(part)
            lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
            starts = np.concatenate([[0], np.cumsum(lengths)])
            ids = gather(codes, np.frombuffer(b"".join(packed), dtype="<u4"), starts)
            yield ids, np.concatenate([[0], np.cumsum(sums(lengths[codes], offsets))])
        release_memory()


_ENCODERS: dict[str, WordwiseEncoder] = {}


def library_encoder(path: str) -> WordwiseEncoder:
    """Encoder for a ``tokenizers`` JSON or a ``sentencepiece`` model file.

    No special tokens are added; special strings inside a text are treated as
    the library does by default. Encoders are kept for the life of a worker.
    """
    if path not in _ENCODERS:
        _ENCODERS[path] = _sentencepiece(path) if path.endswith(".model") else _tokenizers(path)
    return _ENCODERS[path]


LETTERS_DIGITS_OTHERS = r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
"""End of a split pattern that keeps letters, digits and other characters apart
and leaves white space out."""


def space_rule(config: dict) -> str | None:
    """How a ``tokenizers`` file treats single spaces; see WordwiseEncoder."""
    pre = config.get("pre_tokenizer") or {}
    first = (pre.get("pretokenizers") or [{}])[0]
    plain = not any(set(" .,\n") & {*t["content"]} or t["lstrip"] or t["rstrip"] for t in config.get("added_tokens", []))
    pattern = (first.get("pattern") or {}).get("Regex", "")
    if plain and first.get("behavior") == "Removed" and first.get("invert") and pattern.endswith(LETTERS_DIGITS_OTHERS):
        return "dropped"
    if plain and pre.get("type") == "ByteLevel" and pre.get("use_regex") and not pre.get("add_prefix_space"):
        return "kept" if not config.get("normalizer") else None
    return None


def _tokenizers(path: str) -> WordwiseEncoder:
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    with open(path, encoding="utf-8") as f:
        spaces = space_rule(json.load(f))
    return WordwiseEncoder(encode_texts, spaces)


def _sentencepiece(path: str) -> WordwiseEncoder:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode_texts(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = model.encode(strings, num_threads=1)
        return np.array([i for x in ids for i in x], dtype=np.uint32), np.array([len(x) for x in ids], dtype=np.int64)

    return WordwiseEncoder(encode_texts, None)
