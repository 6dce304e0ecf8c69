"""Quality rules with adaptive thresholds for each language and source.

Text metrics are computed once. Quantile sketches of the metrics give each (language, source) its own outlier fences,
which are joined back to evaluate each document. Fences lie well outside the quartiles rather than at a fixed percentile,
so a clean source loses no documents, and a metric is an outlier only if it crosses a fence by more than sampling error.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.llm import sketches
from knotwork.llm.texts import document_key, make_text_udf, to_utf8_bytes
from knotwork.plans.skew import join_aggregates_salted
from knotwork.plans.workspace import materialize

WINDOW_WORDS = 3
SYMBOLS = b"#*$%&|<>"
UPPERCASE_BYTES = string.ascii_uppercase.encode()
# Whitespace and UTF-8 continuation bytes.
NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_repeats",
    "n_lines",
    "n_capitals",
)


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts. If the counted items occur in clusters, `events` names the cluster count column."""

    name: str
    count: str
    per: str
    events: str | None = None
    may_be_too_low: bool = False


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", may_be_too_low=True),
    QualitySignal("symbols", "n_symbols", "n_words"),
    QualitySignal("capitals", "n_capitals", "word_chars"),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines"),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", events="n_repeats"),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for two global base rules and for fences at `reach` times the spread beyond a group's quartiles.

    Each group's sketch is smoothed towards its language's sketch, and that towards the corpus's, with a prior weight of
    `borrowed` documents. A metric must lie `standard_errors` beyond a fence, so a few events cannot cause a rejection.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    reach: float = 3.0
    borrowed: float = 100
    standard_errors: float = 2.0
    signals: tuple[QualitySignal, ...] = QUALITY_SIGNALS


def measure_text(text: bytes) -> tuple[int, ...]:
    """Compute the `COUNT_COLUMNS` values for a text, splitting words on ASCII whitespace."""
    word_ids = _dictionary_encode_words(text.strip())
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(word_ids),
        len(text.translate(None, NON_WORD_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        *_count_repeated_windows(word_ids),
        len(lines),
        len(text) - len(text.translate(None, UPPERCASE_BYTES)),
    )


def _dictionary_encode_words(text: bytes) -> np.ndarray:
    """Dictionary-encode words as integer ids in Arrow. Python objects would take thirty times the memory."""
    words = pc.ascii_split_whitespace(
        pa.array([text] if text else [], pa.binary()).view(pa.string())
    ).flatten()
    return words.dictionary_encode().indices.to_numpy()


def _count_repeated_windows(word_ids: np.ndarray) -> tuple[int, int]:
    """Count the words covered by repeated n-grams and the contiguous runs they form.

    N-grams are extended one word at a time, and those that become unique are pruned at each step.
    """
    starts = np.arange(len(word_ids) - WINDOW_WORDS + 1, dtype=np.int32)
    ngram_ids = word_ids[: len(starts)]
    for offset in range(1, WINDOW_WORDS):
        keys = ngram_ids * np.int64(len(word_ids)) + word_ids[starts + offset]
        starts = starts[np.argsort(keys)]
        keys.sort()
        is_boundary = np.diff(keys, prepend=-1, append=-1) != 0
        is_duplicate = ~(is_boundary[:-1] & is_boundary[1:])
        starts = starts[is_duplicate]
        ngram_ids = np.cumsum(is_boundary[:-1], dtype=np.int32)[is_duplicate]
    gaps = np.diff(np.sort(starts), prepend=-2 * WINDOW_WORDS)
    return int(np.minimum(gaps, WINDOW_WORDS).sum()), int((gaps > WINDOW_WORDS).sum())


def measure(documents: DataFrame) -> DataFrame:
    """Return `(key, lang, source)` and the `COUNT_COLUMNS` for each document."""
    counts_udf = make_text_udf(
        lambda texts: [measure_text(text) for text in to_utf8_bytes(texts)],
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )
    metrics = documents.select(
        document_key().alias("key"),
        "lang",
        "source",
        counts_udf("text").alias("counts"),
    )
    return metrics.select("key", "lang", "source", "counts.*")


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build one sketch per `(lang, source, signal)`. Sketches from several crawls can be unioned for `fit_fences`.

    Each ratio is weighted by the square root of its denominator, which reflects its precision. Otherwise the many
    short texts, in which rare events do not show up, would determine the fences for long texts.
    """
    stack_args = ", ".join(
        f"'{signal.name}', {signal.count}, {signal.per}" for signal in rules.signals
    )
    signals = metrics.selectExpr(
        "lang",
        "source",
        f"stack({len(rules.signals)}, {stack_args}) AS (signal, part, whole)",
    )
    ratios = signals.withColumn("value", F.try_divide("part", "whole"))
    return sketches.build_sketches(
        ratios, ["lang", "source", "signal"], "value", weight="ceil(sqrt(whole))"
    )


def fit_fences(
    signal_sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit a `fences` map from each signal to its `low` and `high` fence, per `group` of language and source.

    The quartiles of a zero-inflated signal say nothing about its tail. The spread is therefore the interquartile range
    plus the lower quartile of the non-zero values weighted by P(zero) * P(non-zero).
    """
    # Wrap the join keys in structs to make the joins null-safe.
    signal_sketches = materialize(signal_sketches).withColumns(
        {"group": F.struct("lang", "source"), "language": F.struct("lang")}
    )
    smoothed = sketches.merge(signal_sketches, ["signal"])
    for keys in (["language", "signal"], ["language", "group", "signal"]):
        smoothed = sketches.blend_sketches(
            signal_sketches, keys, materialize(smoothed), rules.borrowed
        )
    q1, q3, nonzero_q1 = map(
        sketches.quantile, ("0.25", "0.75", "zeros + 0.25 * (1 - zeros)")
    )
    margin = (
        f"{rules.reach}D * ({q3} - {q1} + max(zeros) * (1 - max(zeros)) * {nonzero_q1})"
    )
    fence = F.expr(f"struct({q1} - {margin} AS low, {q3} + {margin} AS high) AS fence")
    signal_fences = (
        sketches.compute_cdf(smoothed, ["group", "signal"])
        .groupBy("group", "signal")
        .agg(fence)
    )
    return signal_fences.groupBy("group").agg(
        F.expr("map_from_entries(collect_list(struct(signal, fence))) AS fences")
    )


def evaluate_quality(
    metrics: DataFrame, fences: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the columns `base_failed`, `outliers` (names of the outlying signals) and `kept`.

    Documents in a group without fences are checked against the base rules only.
    """

    def flag_outlier(signal: QualitySignal) -> Column:
        value = F.try_divide(signal.count, signal.per)
        fence = F.col("fences")[signal.name]
        error_margin = rules.standard_errors * F.zeroifnull(
            F.try_divide(value, F.sqrt(signal.events or signal.count))
        )
        is_low = (value + error_margin < fence["low"]) & signal.may_be_too_low
        return F.when((value - error_margin > fence["high"]) | is_low, signal.name)

    base_failed_sql = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeated_percent} * n_words"
    return (
        join_aggregates_salted(
            metrics.withColumn("group", F.struct("lang", "source")),
            fences,
            "group",
            "key",
        )
        .withColumn("base_failed", F.expr(base_failed_sql))
        .withColumn(
            "outliers", F.array_compact(F.array(*map(flag_outlier, rules.signals)))
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(outliers) = 0"))
        .drop("group", "fences")
    )


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit fences on all `(doc_id, text, lang, source)` rows and evaluate each; see `evaluate_quality` for the columns.

    Every row gets a result, and duplicate rows count once per occurrence. A null or empty text has no words
    and fails the base rules. A null language or source forms its own group. A value exactly on a fence passes.
    Texts are not truncated, other columns are ignored, and empty input gives an empty result.
    """
    metrics = materialize(measure(documents))
    results = evaluate_quality(
        metrics, fit_fences(sketch_signals(metrics, rules), rules), rules
    )
    return results.select("key.doc_id", "*")


def filter_by_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, with all their columns."""
    rejected = materialize(
        apply_quality_rules(documents, rules).where("NOT kept").select("key").distinct()
    )
    return documents.join(rejected, document_key() == rejected["key"], "left_anti")
