"""Language identification for texts that may switch language.

Every word gets a score per language from its letter trigrams. The word's
script narrows the candidates: only languages that use the script in the
training texts compete. A best path over the words of a text, in which each
switch of language costs ``switch_cost``, then labels spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitmart.llm.words import ascii_words, release_memory, text_slices

UNKNOWN = "und"
BUCKETS = 1 << 15
"""Trigrams are hashed to this many features, which bounds the model's size."""

SCRIPT_RANGES = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Indic": [(0x900, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x2FFFF)],
}
"""First and last code points of scripts; other letters share script 0."""

_LETTERS: list[np.ndarray] = []


def letter_scripts() -> np.ndarray:
    """By code point below 0x30000: 0 for no letter, else 1 + number of its script."""
    if not _LETTERS:
        scripts = np.fromiter((chr(c).isalpha() for c in range(0x30000)), np.uint8, 0x30000)
        for number, ranges in enumerate(SCRIPT_RANGES.values(), 2):
            for first, last in ranges:
                scripts[first : last + 1] *= number
        _LETTERS.append(scripts)
    return _LETTERS[0]


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(trigram bucket and word of every letter, script and letters of every word)"""
    points = np.frombuffer("".join(f"\n{w}" for w in words).lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    points = np.concatenate([points, np.zeros(1, dtype=np.uint32)]).astype(np.uint64)
    scripts = letter_scripts()[np.minimum(points, 0x2FFFF).astype(np.int64)]
    letters = np.where(scripts > 0, points, np.uint64(0))
    at = np.flatnonzero(letters)
    mixed = (letters[at - 1] * np.uint64(0x9E3779B1) + letters[at]) * np.uint64(0x85EBCA77) + letters[at + 1]
    buckets = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64)
    owner = (np.cumsum(points == ord("\n")) - 1)[at]
    word_script = np.zeros(len(words), dtype=np.int64)
    word_script[owner] = scripts[at]
    return buckets, owner, word_script, np.bincount(owner, minlength=len(words))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, trigram scores (bucket x language), scripts used (script x
    language), and the mean trigram score of each language's own texts."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray
    typical: np.ndarray
    switch_cost: float = 25.0

    def word_scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word x language) log-likelihoods, the letters of each word, and
        whether a known language uses its script.

        A language that does not use the word's script gets a score far below
        the others. A word in a script of no known language favours none.
        """
        buckets, owner, script, letters = word_features(words)
        scores = np.stack(
            [np.bincount(owner, self.scores[buckets, k], minlength=len(words)) for k in range(len(self.languages))], 1
        ).astype(np.float64)
        used = self.scripts[script]
        scores -= np.where(used, 0.0, 10.0 * letters[:, None])
        known = used.any(axis=1)
        scores[~known] = 0.0
        return scores, letters, known

    @staticmethod
    def evidence(lacking: float, letters: float) -> float:
        """How well a text fits its languages, by how much its words' scores
        lack of typical ones: 1 for ordinary texts, 0.5 at the most that names,
        quotes and subject explain, and 0 for much more.

        Texts of related languages lack 1 to 1.5 a letter. A dozen unusual
        words or a licence line lack about 150 in all, so texts of a few words
        get the benefit of the doubt.
        """
        return min(1.0, max(0.0, 2.5 - 2.0 * lacking / (0.8 * letters + 150.0)))

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """Language of every word on the path with the best total score."""
        totals = scores.sum(axis=0)
        best = int(totals.argmax())
        gains = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores - scores[:, [best]], axis=0)])
        if (gains - np.minimum.accumulate(gains, axis=0)).max() <= self.switch_cost:
            return np.full(len(scores), best)  # no stretch of words gains enough to pay for a switch
        came_from = np.zeros(scores.shape, dtype=np.int32)
        stay = np.arange(scores.shape[1])
        reached = scores[0]
        for i in range(1, len(scores)):
            top = int(reached.argmax())
            switched = reached[top] - self.switch_cost > reached
            came_from[i] = np.where(switched, top, stay)
            reached = np.maximum(reached, reached[top] - self.switch_cost) + scores[i]
        path = np.zeros(len(scores), dtype=np.int64)
        path[-1] = reached.argmax()
        for i in range(len(scores) - 1, 0, -1):
            path[i - 1] = came_from[i, path[i]]
        return path

    def label(self, texts: pa.Array) -> Iterator[dict]:
        """Language, score and spans of each text."""
        for part in text_slices(texts, max(1 << 20, (8 << 20) // max(4, len(self.languages)))):
            offsets, words = ascii_words(part)
            distinct, letters, known = self.word_scores(words.dictionary.to_pylist())
            codes = words.indices.to_numpy()
            matched = letters * known
            codes_with_digits = pc.match_substring_regex(words.dictionary, "[0-9]").to_numpy(zero_copy_only=False)
            judged = np.where(codes_with_digits, 0, matched)
            lacking = np.where(judged[:, None] > 0, self.typical * letters[:, None] - distinct, 0.0)
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                spelled = codes[a:b][letters[codes[a:b]] > 0]
                if not len(spelled):
                    yield {"lang": UNKNOWN, "score": 0.0, "spans": []}
                    continue
                path = self.best_path(distinct[spelled])
                share = np.bincount(path, matched[spelled], minlength=len(self.languages))
                evidence = self.evidence(lacking[spelled, path].sum(), judged[spelled].sum())
                starts = np.flatnonzero(np.diff(path, prepend=-1))
                sizes = np.diff(np.append(starts, len(path)))
                yield {
                    "lang": self.languages[int(share.argmax())],
                    "score": float(share.max() / letters[spelled].sum()) * evidence,
                    "spans": [{"lang": self.languages[path[s]], "words": int(n)} for s, n in zip(starts, sizes)],
                }


def train(labelled: DataFrame, docs_per_language: int = 4000) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``labelled``.

    The model is fitted on about ``docs_per_language`` different texts of each
    language, chosen by their hash. Copies of a text count once, and rows
    without text or language are left out.
    """
    rows = labelled.select("text", "lang", F.xxhash64("text").alias("digest")).where("text is not null and lang is not null")
    texts = rows.groupBy("lang").agg(F.approx_count_distinct("digest", 0.02).alias("n"))
    sizes = {r["lang"]: r["n"] for r in texts.collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros((len(SCRIPT_RANGES) + 2, 0), dtype=bool), np.zeros(0))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / sizes[k]))])
    chosen = rows.where(F.pmod("digest", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    chosen = chosen.groupBy("lang", "digest").agg(F.first("text").alias("text")).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.zeros((len(languages), BUCKETS), dtype=np.int64)
        scripts = np.zeros((len(languages), len(SCRIPT_RANGES) + 2), dtype=np.int64)
        for batch in batches:
            codes = np.array([languages.index(x) for x in batch.column(1).to_pylist()], dtype=np.int64)
            at = 0
            for part in text_slices(batch.column(0)):
                offsets, words = ascii_words(part)
                buckets, owner, script, letters = word_features(words.dictionary.to_pylist())
                lang_of_word = np.repeat(codes[at : at + len(part)], np.diff(offsets))
                at += len(part)
                for k in np.unique(lang_of_word):
                    uses = np.bincount(words.indices.to_numpy()[lang_of_word == k], minlength=len(letters))
                    grams[k] += np.bincount(buckets, uses[owner], minlength=BUCKETS).astype(np.int64)
                    scripts[k] += np.bincount(script, uses * letters, minlength=scripts.shape[1]).astype(np.int64)
        both = np.concatenate([grams, scripts], axis=1)
        lang, feature = np.nonzero(both)
        yield pa.RecordBatch.from_pydict({"lang": lang, "feature": feature, "n": both[lang, feature]})

    counted = chosen.mapInArrow(count, "lang long, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    counts = np.zeros((len(languages), BUCKETS + len(SCRIPT_RANGES) + 2))
    counts[table["lang"].to_numpy(), table["feature"].to_numpy()] = table["n"].to_numpy()
    seen, scripts = counts[:, :BUCKETS], counts[:, BUCKETS:]
    grams = seen + 0.5
    scores = np.log(grams / grams.sum(axis=1, keepdims=True)).T
    # Each trigram is scored as if it had not been counted itself, as in a new text.
    others = np.log(np.maximum(seen - 0.5, 0.5) / grams.sum(axis=1, keepdims=True))
    typical = (seen * others).sum(axis=1) / np.maximum(seen.sum(axis=1), 1)
    used = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1) > 0.01
    return LanguageModel(languages, np.ascontiguousarray(scores, dtype=np.float32), used.T, typical)


RESULT = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField(
            "spans",
            T.ArrayType(T.StructType([T.StructField("lang", T.StringType()), T.StructField("words", T.LongType())])),
        ),
    ]
)


def detect(text: Column | str, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` and ``spans`` for a text column.

    ``lang`` is the learned language with the most letters and ``score`` its
    share of them, lowered where the text fits the learned languages much worse
    than their own texts do. Letters in scripts of no learned language belong
    to none. A NULL text, or one without letters, is ``und`` with score 0.
    Spans list languages in text order with their numbers of words.
    """

    @F.arrow_udf(RESULT)
    def label(texts: pa.Array) -> pa.Array:
        span = pa.struct([("lang", pa.string()), ("words", pa.int64())])
        found = list(model.label(texts)) if model.languages else [{"lang": UNKNOWN, "score": 0.0, "spans": []}] * len(texts)
        release_memory()
        return pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))]))

    return label(text)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of them, by checksum of the id."""
    text = F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(0)).cast("string")
    return F.crc32(text.cast("binary")) % 3 == 1


def predict_languages(docs: DataFrame) -> DataFrame:
    """Train on the documents that are not held out, and label all documents.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``. Only the
    text of a document enters its prediction.
    """
    model = train(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), detect("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
