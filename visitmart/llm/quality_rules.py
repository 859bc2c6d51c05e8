"""Quality rules for texts, as one Spark projection.

A table of thresholds says between which bounds each measure of a text must
lie. It is compiled into column expressions, so texts are judged inside the
scan: there is no user function and no shuffle, and a rule is changed by
changing its row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30

STOP_WORDS = {
    "en": "the of and to in a is that for it as was with be by on are this",
    "fr": "de la le et les des en un une du que qui est dans pour par sur au",
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein",
    "es": "de la que el en y a los se del las un por con una su para es",
    "it": "di e il la che in a per un è del non sono le si con i da",
    "pt": "de a o que e do da em um para é com não uma os no se na",
    "nl": "de van het een en in is dat op te zijn voor met die niet aan er",
}
"""The most frequent words of each language."""

THRESHOLDS = (
    ("word_length", 3, 12),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.1, None),
    ("repeated_line_share", None, 0.3),
)
"""(measure, lowest, highest) of texts that are kept; None is no bound."""


def _stop_words(stop_words: Mapping[str, str]) -> list[str]:
    words = {w for line in stop_words.values() for w in line.split()}
    return sorted(words | {w.capitalize() for w in words})


def _repeated_positions(runs: Column) -> Column:
    """Positions of the runs that occur more than once, in ascending order.
    ``runs`` is sorted by hash, so equal ones are neighbours."""

    def position(run: Column, i: Column) -> Column:
        before, after = F.get(runs, i - 1)["hash"], F.get(runs, i + 1)["hash"]
        return F.when(run["hash"].eqNullSafe(before) | run["hash"].eqNullSafe(after), run["at"])

    return F.sort_array(F.filter(F.transform(runs, position), lambda at: at.isNotNull()))


def measure_texts(docs: DataFrame, stop_words: Mapping[str, str] = STOP_WORDS, window: int = WINDOW) -> DataFrame:
    """Counts over the whole text of every row of ``docs``, beside its ``doc_id``.

    Words are runs of characters other than ASCII white space. ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_stop_words``,
    ``n_lines`` (with a word), ``n_dup_lines`` (those equal to an earlier one),
    and ``n_repeat_words``: words inside runs of ``window`` words that the text
    holds twice or more. ``latin`` tells whether most letters take one byte.
    A NULL text counts as an empty one.
    """
    text, listed = F.col("text"), _stop_words(stop_words)
    trimmed = F.btrim(text, F.lit(BLANKS))
    cut = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{BLANKS}]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
        (F.octet_length(text) * 10 <= F.length(text) * 13).alias("latin"),
    )
    counted = cut.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size(F.filter("words", lambda w: w.isin(listed))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "latin",
        F.transform("words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )

    def run(start: Column) -> Column:
        return F.xxhash64(*(F.get("_hashes", start + k) for k in range(window)))

    starts = F.sequence(F.lit(0), F.col("n_words").cast("int") - window)
    runs = counted.withColumn(
        "_runs", F.when(F.col("n_words") >= window, F.transform(starts, run)).otherwise(F.array().cast("array<bigint>"))
    ).drop("_hashes")
    placed = F.sort_array(F.transform("_runs", lambda run, i: F.struct(run.alias("hash"), i.alias("at"))))
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    runs = runs.withColumn("_runs", F.when(repeats, placed))
    runs = runs.withColumn("_at", F.when(F.col("_runs").isNotNull(), _repeated_positions(F.col("_runs")))).drop("_runs")
    reach = F.transform("_at", lambda at, i: F.least(F.lit(window), F.coalesce(F.get("_at", i + 1) - at, F.lit(window))))
    covered = F.aggregate(reach, F.lit(0).cast("long"), lambda total, words: total + words)
    return runs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_at")


def threshold_test(thresholds: Sequence[tuple[str, float | None, float | None]]) -> Column:
    """Whether the measures of a row lie between their bounds. A measure that
    is not defined for a text passes."""
    bounds = [(F.col(name) >= low) for name, low, _ in thresholds if low is not None]
    bounds += [(F.col(name) <= high) for name, _, high in thresholds if high is not None]
    return reduce(Column.__and__, [F.coalesce(b, F.lit(True)) for b in bounds], F.lit(True))


def judge_texts(
    docs: DataFrame,
    thresholds: Sequence[tuple[str, float | None, float | None]] = THRESHOLDS,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its counts (see
    :func:`measure_texts`), its ratios, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words, and those with over 30 %
    of their words in repeated runs. ``kept`` texts pass this and all
    ``thresholds``. The share of stop words is not defined (NULL) for texts in
    scripts that none of the listed languages uses. NULL texts count as empty
    and are not kept. Other columns of ``docs`` are not read.
    """
    words, lines = F.nullif("n_words", F.lit(0)), F.nullif("n_lines", F.lit(0))
    measured = measure_texts(docs, stop_words).withColumns(
        {
            "word_length": F.col("word_chars") / words,
            "symbols_per_word": F.col("n_symbols") / words,
            "stop_word_share": F.when(F.col("latin"), F.col("n_stop_words") / words),
            "repeated_line_share": F.col("n_dup_lines") / lines,
            "base_failed": (F.col("n_words") < MIN_WORDS)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT),
        }
    )
    return measured.withColumn("kept", ~F.col("base_failed") & threshold_test(thresholds)).drop("latin")
