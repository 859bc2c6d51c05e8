"""Byte-pair encoding and decoding of whole texts.

A piece of text is encoded by dynamic programming over its prefixes. Every
prefix has exactly one encoding, so it is enough to store the last token of
each: an automaton reports the tokens that end at a position, and the longest
one that is compatible with the last token of the remaining prefix is right.
Following these back-pointers from the end gives the ids that repeated merging
would give, in time linear in the length of the piece.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitmart.llm.words import WordwiseEncoder, release_memory, space_rule, sums

PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
"""Split pattern of byte-level tokenizers: merges never cross its matches."""

PAIR_SLOTS = 1 << 20
"""Token pairs whose compatibility is remembered (a power of two)."""
LONG_PIECE = 256
"""Bytes up to which pieces are encoded side by side; longer ones go one by one."""


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a vocabulary file:
    itself if printable, else the next free code point from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def read_vocabulary(path: str) -> tuple[dict, dict[int, bytes]]:
    """A byte-level vocabulary file, and the bytes of each of its tokens."""
    with open(path, encoding="utf-8") as f:
        config = json.load(f)
    if (config.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or config.get("normalizer"):
        raise ValueError(f"{path} is not a byte-level tokenizer without normalisation")
    special = {t["content"]: t["id"] for t in config.get("added_tokens", [])}
    to_byte = {c: b for b, c in byte_alphabet().items()}
    ordinary = {i: bytes(map(to_byte.__getitem__, t)) for t, i in config["model"]["vocab"].items() if t not in special}
    return config, ordinary | {i: t.encode() for t, i in special.items()}


class PrefixEncoder:
    """Exact BPE encoder for a byte-level vocabulary file.

    The automaton is a table: a state is a prefix of some token, and
    ``step[row[state], byte]`` is the longest suffix read so far that is a
    state too. Tokens that begin no longer one share the row of their longest
    suffix. Tokens are known by their states. ``match`` gives the longest token
    that ends in a state, and ``shorter`` the next one after a token.
    """

    def __init__(self, path: str):
        config, token_bytes = read_vocabulary(path)
        self.special = {t["content"]: t["id"] for t in config.get("added_tokens", [])}
        vocab = {t: i for t, i in config["model"]["vocab"].items() if t not in self.special}
        tokens = {token_bytes[i]: i for i in vocab.values()}
        self._build_automaton(tokens)
        self._build_merges([m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]], vocab)
        self.pairs = np.full(PAIR_SLOTS, -1, dtype=np.int64)
        self.fits = np.zeros(PAIR_SLOTS, dtype=bool)
        self.pieces = regex.compile(PIECES)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.spaces = space_rule(config)

    def _build_automaton(self, tokens: dict[bytes, int]) -> None:
        prefixes = sorted({t[:n] for t in tokens for n in range(len(t) + 1)}, key=len)
        state = {p: i for i, p in enumerate(prefixes)}
        self.depth = np.array([len(p) for p in prefixes])
        self.token = np.array([tokens.get(p, -1) for p in prefixes])
        parent = np.array([0, *(state[p[:-1]] for p in prefixes[1:])])
        byte = np.array([0, *(p[-1] for p in prefixes[1:])])
        inner = np.zeros(len(prefixes), dtype=bool)
        inner[parent] = True
        self.row = np.cumsum(inner) - 1
        self.step = np.zeros((self.row[-1] + 1, 256), dtype=np.int32)
        self.match, suffix = np.arange(len(prefixes)), np.zeros(len(prefixes), dtype=np.int64)
        levels = np.searchsorted(self.depth, np.arange(self.depth[-1] + 2))
        for start, end in zip(levels[1:], levels[2:]):
            child = np.arange(start, end)
            edges = self.row[parent[child]], byte[child]
            suffix[child] = self.step[edges]
            self.step[edges] = child
            own = child[inner[child]]
            self.step[self.row[own]] = self.step[self.row[suffix[own]]]
            self.row[child] = np.where(inner[child], self.row[child], self.row[suffix[child]])
            self.match[child] = np.where(self.token[child] >= 0, child, self.match[suffix[child]])
        self.shorter = self.match[suffix]

    def _build_merges(self, merges: list[list[str]], vocab: dict[str, int]) -> None:
        """Merges by the states of their parts, and the parts and rank of each token."""
        state_of = np.zeros(max(vocab.values()) + 1, dtype=np.int64)
        state_of[self.token[self.token >= 0]] = np.flatnonzero(self.token >= 0)
        left, right, whole = (state_of[[vocab[t] for t in side]] for side in (*zip(*merges), [a + b for a, b in merges]))
        self.made = np.full(len(self.token), -1)
        self.made[whole] = np.arange(len(merges))
        if (np.maximum(self.made[left], self.made[right]) >= np.arange(len(merges))).any():
            raise ValueError("a merge comes before those that make its parts")
        self.left, self.right = np.zeros((2, len(self.token)), dtype=np.int64)
        self.left[whole], self.right[whole] = left, right
        keys = left << 32 | right
        self.merge_rank = np.argsort(keys)
        self.merge_keys = keys[self.merge_rank]

    def _compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the bytes of tokens ``a`` and ``b`` yields just these two.

        It does unless two tokens that face each other at the boundary would
        merge before they are absorbed on their own sides. The walk undoes the
        merges of both sides, the latest first. Equal ranks go to the leftmost pair.
        """
        fit = np.ones(len(a), dtype=bool)
        at, never = np.arange(len(a)), len(self.merge_keys)
        a_until = b_until = np.full(len(a), never)
        while len(at):
            keys = a << 32 | b
            place = np.minimum(np.searchsorted(self.merge_keys, keys), never - 1)
            rank = np.where(self.merge_keys[place] == keys, self.merge_rank[place], never)
            clash = (rank < a_until) & (rank <= b_until) & (rank < never)
            fit[at[clash]] = False
            a_made, b_made = self.made[a], self.made[b]
            undo_a = a_made > b_made
            a_until, b_until = np.where(undo_a, a_made, a_until), np.where(undo_a, b_until, b_made)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            more = ~clash & (np.maximum(a_made, b_made) >= 0)
            at, a, b, a_until, b_until = (x[more] for x in (at, a, b, a_until, b_until))
        return fit

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """As ``_compatible``, through a table of pairs met before."""
        keys = a << 32 | b
        slots = (keys * 0x9E3779B97F4A7C1 >> 20) & (PAIR_SLOTS - 1)
        fit = self.fits[slots]
        new = np.flatnonzero(self.pairs[slots] != keys)
        if len(new):
            _, first = np.unique(slots[new], return_index=True)
            fit[new] = self._compatible(a[new], b[new])
            stored = new[first]
            self.pairs[slots[stored]], self.fits[slots[stored]] = keys[stored], fit[stored]
        return fit

    def _last_tokens(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The last token of every prefix of every piece, for all pieces side by side."""
        last = np.zeros(len(data), dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        starts, longer = starts[order], len(lengths) - np.cumsum(np.bincount(lengths))
        state = np.zeros(len(starts), dtype=np.int64)
        for done, n in enumerate(longer[:-1].tolist()):
            at = starts[:n] + done
            state = self.step[self.row[state[:n]], data[at]]
            token = self.match[state]
            while len(at):
                size = self.depth[token]
                inner = np.flatnonzero(size <= done)
                fit = np.ones(len(at), dtype=bool)
                fit[inner] = self.compatible(last[at[inner] - size[inner]], token[inner])
                last[at[fit]] = token[fit]
                at, token = at[~fit], self.shorter[token[~fit]]
        return last

    def _last_tokens_of_long(self, piece: bytes) -> list[int]:
        """The same for one piece, byte by byte."""
        last: list[int] = []
        known: dict[tuple[int, int], bool] = {}
        state = 0
        for done, byte in enumerate(piece):
            state = self.step[self.row[state], byte]
            token = int(self.match[state])
            while (size := int(self.depth[token])) <= done:
                pair = (last[done - size], token)
                if pair not in known:
                    known[pair] = bool(self.compatible(np.array(pair[:1]), np.array(pair[1:]))[0])
                if known[pair]:
                    break
                token = int(self.shorter[token])
            last.append(token)
        return last

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each of them has."""
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(lengths) - lengths
        short = lengths <= LONG_PIECE
        last = self._last_tokens(data, starts[short], lengths[short])
        for i in np.flatnonzero(~short).tolist():
            last[starts[i] : starts[i] + lengths[i]] = self._last_tokens_of_long(pieces[i])
        ends = np.zeros(len(data), dtype=bool)
        at, first = starts + lengths - 1, starts
        while len(at):
            ends[at] = True
            at = at - self.depth[last[at]]
            at, first = at[at >= first], first[at >= first]
        return self.token[last[ends]], sums(ends, np.append(starts, len(data)))

    def encode_words(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all strings in a row, and how many each of them has."""
        pieces: list[str] = []
        special: dict[int, int] = {}
        ends = [0]
        for text in strings:
            if self.specials and self.specials.search(text):
                for part in self.specials.split(text):
                    if part in self.special:
                        special[len(pieces)] = self.special[part]
                        pieces.append("\0")
                    else:
                        pieces += self.pieces.findall(part)
            else:
                pieces += self.pieces.findall(text)
            ends.append(len(pieces))
        ids, counts = self.encode_pieces([p.encode("utf-8", "replace") for p in pieces])
        ids[(np.cumsum(counts) - counts)[list(special)]] = list(special.values())
        return ids.astype(np.uint32), sums(counts, np.array(ends))


@lru_cache
def _encoder(path: str) -> WordwiseEncoder:
    model = PrefixEncoder(path)
    release_memory()  # of the vocabulary file, and what earlier work of this worker left
    # The automaton takes much of a worker's memory, so less text is handled at a time.
    return WordwiseEncoder(model.encode_words, model.spaces, slice_bytes=2 << 20)


@lru_cache
def _token_bytes(path: str) -> dict[int, bytes]:
    return read_vocabulary(path)[1]


def _packed_ids(path: str, texts: pa.Array) -> Iterator[pa.Array]:
    """Packed ids of all texts, a slice of them at a time."""
    for ids, offsets in _encoder(path).encode(texts):
        buffers = [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4", copy=False))]
        yield pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def encoder(path: str) -> Callable[[Column | str], Column]:
    """Column function from text to token ids, packed as unsigned 32-bit
    little-endian integers. NULL and empty texts have no ids."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.binary()), *_packed_ids(path, texts)])

    return encode


def stepwise_encoder(path: str) -> Callable[[Column | str], Column]:
    """As ``encoder``, but ids leave the task's worker as soon as a part of the
    texts is encoded. It takes less memory, and a worker of its own if another
    Python function is applied to the ids in the same step."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from _packed_ids(path, texts)

    return encode


def decoder(path: str) -> Callable[[Column | str], Column]:
    """Column function from packed token ids back to text. Bytes that are no
    UTF-8 become U+FFFD."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        token = _token_bytes(path).__getitem__
        ids = (np.frombuffer(p.as_py() or b"", dtype="<u4").tolist() for p in packed)
        return pa.array([b"".join(map(token, i)).decode("utf-8", "replace") for i in ids], pa.string())

    return decode


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document."""
    return docs.select("doc_id", stepwise_encoder(tokenizer_file)("text").alias("token_ids"))


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``text`` of every encoded document."""
    return encoded.select("doc_id", decoder(tokenizer_file)("token_ids").alias("text"))


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every document, and return digests of both results.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    packed ids) and ``decoded_sha256`` (of the decoded text in UTF-8). A NULL
    or empty text has no tokens and decodes to the empty text. Other columns
    of ``docs`` are not read. There is no shuffle.
    """
    encoded = docs.select("doc_id", encoder(tokenizer_file)("text").alias("token_ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decoder(tokenizer_file)("token_ids").cast("binary"), 256).alias("decoded_sha256"),
    )
