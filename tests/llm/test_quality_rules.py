import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from knotwork.llm import sketches
from knotwork.llm.quality_rules import (
    COUNT_COLUMNS,
    QUALITY_SIGNALS,
    QualityRules,
    apply_quality_rules,
    filter_by_rules,
    fit_fences,
    measure_text,
    sketch_signals,
)
from knotwork.plans.frames import create_local_dataframe
from tests.llm.corpus import make_documents, edge_case_rows, prose
from tests.support import assert_same_rows, collect_rows


def reference_quality_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0d]", line)
    ]
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    repeated_positions = {
        start + offset
        for starts in trigram_starts.values()
        if len(starts) > 1
        for start in starts
        for offset in range(3)
    }
    n_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        n_duplicate_lines,
        len(repeated_positions),
    )


def test_quality_counts_match_reference():
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(
            rng.choices(["a", "é#", " ", " ", "\n", "\r", "\x85"], k=rng.randrange(40))
        )
        assert measure_text(text.encode())[:5] == reference_quality_counts(text)


def test_merged_sketch_quantiles_are_within_error_bound(spark):
    values = [0.0] * 300 + np.random.default_rng(1).lognormal(0, 3, 1700).tolist()
    df = create_local_dataframe(
        spark,
        [(1, n % 7, v) for n, v in enumerate([*values, None])],
        "one int, part int, v double",
    )
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    [(_, count, *estimates)] = collect_rows(
        sketches.estimate_quantiles(
            sketches.build_sketches(df, ["one", "part"], "v"), ["one"], quantiles
        )
    )
    assert count == len(values)
    assert estimates == pytest.approx(
        np.quantile(values, list(quantiles.values()), method="inverted_cdf"), rel=0.0101
    )


def test_outlier_thresholds_are_per_source_with_language_fallback(spark):
    def make_markup_text(seed) -> str:
        return prose(seed, 80).replace(" ", "# ", 30)

    rows = [(n, prose(n, 80), "en", "news") for n in range(100)]
    rows += [(n, make_markup_text(n), "en", None) for n in range(100, 120)]
    rows += [
        (200, make_markup_text(200), "en", "news"),
        (201, make_markup_text(201), "en", "tiny"),
        (202, prose(0, 80), None, None),
    ]
    results = apply_quality_rules(
        make_documents(spark, rows), QualityRules(borrowed=20)
    )
    assert_same_rows(
        results.where("NOT kept").select("doc_id", "outliers"),
        [(200, ["symbols"]), (201, ["symbols"])],
    )


def test_edge_case_rows_are_filtered_individually(spark):
    documents = make_documents(spark, [*edge_case_rows(), (905, "too short")])
    filtered = filter_by_rules(documents)
    assert filtered.columns == documents.columns
    assert_same_rows(
        filtered.select("doc_id", "text"),
        [row for row in edge_case_rows()[5:11] if row[1]],
    )


def test_empty_input_produces_no_results(spark):
    assert apply_quality_rules(make_documents(spark, [])).count() == 0


def test_fences_adapt_to_source_tails_and_vary_smoothly_with_source_size(spark):
    def make_source_rows(name: str, size: int, n_symbols: int) -> list[tuple]:
        return [
            ("en", name, 100, 500, n_symbols * (n < 20), 0, 0, 0, 1, 0)
            for n in range(size)
        ]

    rows = [
        *make_source_rows("plain", 300, 0),
        *make_source_rows("wiki", 100, 10),
        *make_source_rows("code", 99, 80),
        *make_source_rows("more code", 100, 80),
    ]
    metrics = create_local_dataframe(
        spark,
        rows,
        ", ".join(
            ["lang string, source string", *(f"{n} bigint" for n in COUNT_COLUMNS)]
        ),
    )
    fences = fit_fences(sketch_signals(metrics))
    upper_fences = dict(
        collect_rows(fences.selectExpr("group.source", "fences['symbols'].high"))
    )
    assert upper_fences["plain"] < upper_fences["wiki"] / 2 < upper_fences["code"] / 4
    assert upper_fences["code"] == pytest.approx(upper_fences["more code"], rel=0.02)


def test_filtering_matches_exact_quantiles_within_sketch_error(spark, medium):
    results = apply_quality_rules(
        spark.read.parquet(f"{medium.folder}/documents.parquet")
    ).toPandas()
    must_drop = results.base_failed.copy()
    may_drop = results.base_failed.copy()
    for signal in QUALITY_SIGNALS:
        values = (results[signal.count] / results[signal.per]).fillna(0)
        weights = np.ceil(results[signal.per] ** 0.5)
        sampling_error = (
            2 * values / results[signal.events or signal.count] ** 0.5
        ).fillna(0)
        for lang, source in set(zip(results.lang, results.source, strict=True)):
            smoothed_weights = weights / weights.sum()
            in_group = (results.lang == lang) & (results.source == source)
            for group_weights in (weights * (results.lang == lang), weights * in_group):
                smoothed_weights = (
                    group_weights / group_weights.sum() * (group_weights > 0).sum()
                    + 100 * smoothed_weights
                ) / ((group_weights > 0).sum() + 100)
            zero_fraction = smoothed_weights[values == 0].sum()
            quantiles = [0.25, 0.75, 0.25 + 0.75 * zero_fraction]
            q1, q3, nonzero_q1 = np.quantile(
                values, quantiles, weights=smoothed_weights, method="inverted_cdf"
            )
            margin = 3 * (q3 - q1 + zero_fraction * (1 - zero_fraction) * nonzero_q1)
            sketch_error = 0.0101 * (7 * q3 + nonzero_q1)
            lower_excess = (
                (q1 - margin - values - sampling_error)
                if signal.may_be_too_low
                else pd.Series(-1, values.index)
            )
            excess = np.maximum(values - sampling_error - q3 - margin, lower_excess)
            must_drop |= in_group & (excess > sketch_error)
            may_drop |= in_group & (excess > -sketch_error) & (values > 0)
    assert (
        not (results.kept & must_drop).any()
        and (results.kept | may_drop).all()
        and (must_drop == may_drop).mean() > 0.9
    )


def test_peak_memory_is_a_small_multiple_of_text_size():
    text = prose(1, 100_000).encode() * 4
    tracemalloc.start()
    assert measure_text(text)[4] > 399_000
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 8 * len(text)
