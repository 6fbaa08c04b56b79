"""Evaluate document quality against threshold rules compiled into built-in column expressions.

Metrics and rules are evaluated row by row, with no shuffle, join or UDF.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.stop_words import STOP_WORDS

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on the metric `measure`, or on its ratio to the metric `per`.

    A ratio with a zero denominator is undefined and never violates the rule.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float = 0
    at_most: float = float("inf")

    def is_broken(self, metrics: Column) -> Column:
        value = F.try_divide(
            metrics[self.measure], metrics[self.per] if self.per else F.lit(1)
        )
        return ~value.between(self.at_least, self.at_most)


# These apply to any language with space-delimited words.
BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", at_least=50),
    Threshold("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("odd_word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    Threshold("many_symbols", "n_symbols", per="n_words", at_most=0.2),
    Threshold("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Threshold("short_lines", "n_words", per="n_lines", at_least=3),
)


def with_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add or replace a `quality` struct with the metrics and rule results for the full `text`.

    Words are separated by ASCII whitespace. The fields are:

    - `n_words`, `word_chars` (code points in words) and `n_stop_words` (case-insensitive);
    - `n_symbols`: characters among `#*$%&|<>`;
    - `n_lines`: non-blank lines, and `n_dup_lines`: those that duplicate an earlier line;
    - `n_repeat_words`: words covered by trigrams that occur more than once in the text;
    - `broken_rules`: names of violated `thresholds`, in order, and `kept`: true if there are none.

    Rows are evaluated independently, including duplicates. Null text is treated as empty, so all
    its metrics are 0. Bounds are inclusive, and there is no maximum text length. Other columns are
    preserved regardless of their names, and empty input returns no rows.
    """
    metrics = F.col("measures")
    rule_results = [F.when(rule.is_broken(metrics), rule.name) for rule in thresholds]
    violations = F.array_compact(F.array(*rule_results).cast("array<string>"))
    passed = (F.size(violations) == 0).alias("kept")
    quality = F.struct("measures.*", violations.alias("broken_rules"), passed)
    # Predicate pushdown through a projection inlines its expressions, which would split and sort
    # each text dozens of times. The explode blocks this: filters on generator output stay above it.
    scored = _compute_metrics(docs, stop_words).select(
        "row", F.explode(F.array(quality)).alias("quality")
    )
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in docs.drop("quality").columns
    ]
    return scored.select(*passthrough_cols, "quality")


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every threshold, with all columns unchanged."""
    nested = docs.select("text", F.struct("*").alias("document"))
    return (
        with_quality(nested, thresholds, stop_words)
        .filter("quality.kept")
        .select("document.*")
    )


def _compute_metrics(docs: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return each input `row` with its `measures`. Reused arrays are projected as columns first."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    words = F.col("words")
    lines = F.col("lines")
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(*stop_words))
        ),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    metric_cols = [value.cast("long").alias(name) for name, value in metrics.items()]
    return (
        docs.select(F.struct("*").alias("row"))
        .withColumn("words", F.regexp_extract_all(text, F.lit(_WORD), 0))
        .withColumn(
            "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
        )
        .withColumn("windows", _sorted_windows(words))
        .select("row", F.struct(*metric_cols).alias("measures"))
    )


def _sorted_windows(words: Column) -> Column:
    """Return all word n-grams with their `start` positions, sorted so duplicates are adjacent."""
    count = F.size(words) - (_WINDOW_WORDS - 1)
    shifted = [
        F.slice(words, 1 + n, count).alias(f"word_{n}") for n in range(_WINDOW_WORDS)
    ]
    starts = F.sequence(F.lit(1), count).alias("start")
    return F.when(count > 0, F.sort_array(F.arrays_zip(*shifted, starts)))


def _count_repeated_words(ngrams: Column) -> Column:
    """Count the words covered by duplicate n-grams, given the output of `_sorted_windows`."""

    def match_pair(left: Column, right: Column) -> Column:
        is_equal = F.lit(True)
        for n in reversed(range(_WINDOW_WORDS)):
            is_equal &= left[f"word_{n}"] == right[f"word_{n}"]
        positions = [
            ngram["start"] + n for ngram in (left, right) for n in range(_WINDOW_WORDS)
        ]
        return F.when(is_equal, F.array(*positions))

    repeats = F.array_compact(
        F.zip_with(ngrams, F.slice(ngrams, 2, F.size(ngrams)), match_pair)
    )
    return F.coalesce(F.array_size(F.array_distinct(F.flatten(repeats))), F.lit(0))
