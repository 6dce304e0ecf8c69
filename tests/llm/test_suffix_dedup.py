"""Test blockwise suffix sorting against Python's sort, and substring deduplication against a brute-force reference."""

import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from knotwork.llm.difference_cover import (
    COVER,
    PERIOD,
    BlockwiseSuffixSorter,
    find_first_occurrences,
)
from knotwork.llm.minimizers import find_minimizer_runs
from knotwork.llm.suffix_dedup import RepeatSearchConfig, find_repeats, remove_repeats
from tests.llm.corpus import make_documents, edge_case_rows, prose
from tests.support import assert_same_rows, collect_rows, settings


def fibonacci_word(length: int) -> bytes:
    previous, word = b"a", b"ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


EDGE_CASE_TEXTS = {
    "empty": b"",
    "one byte": b"x",
    "one letter": b"a" * 700,
    "zero bytes": b"\0" * 200 + b"a\0\0" * 50 + b"\0" * 93,
    "a period like the cover's": bytes(range(PERIOD)) * 20,
    "fibonacci": fibonacci_word(1500),
    "copies": prose(1, 40).encode() * 5 + b"\xff" * 70,
    "two letters": bytes(random.Random(3).choices(b"ab", k=2000)),
}


@pytest.mark.parametrize("bucket_suffixes", [1, 37, 10_000])
@pytest.mark.parametrize("name", EDGE_CASE_TEXTS)
def test_buckets_respect_size_limit_and_form_suffix_array(name, bucket_suffixes):
    text = EDGE_CASE_TEXTS[name]
    buckets = list(
        BlockwiseSuffixSorter(np.frombuffer(text, np.uint8), bucket_suffixes).buckets(
            np.arange(len(text))
        )
    )
    assert all(len(bucket) <= bucket_suffixes for bucket in buckets)
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_finds_duplicate_substrings_across_bucket_boundaries():
    text = EDGE_CASE_TEXTS["fibonacci"]
    starts = random.Random(1).sample(range(len(text) - 50), 900)
    substrings = [text[start : start + 50] for start in starts]
    actual = find_first_occurrences(
        np.frombuffer(text, np.uint8), np.array(starts), 50, bucket_suffixes=7
    )
    assert actual.tolist() == [substrings.index(substring) for substring in substrings]


def test_equal_substrings_share_minimizer_and_stay_within_documents():
    texts = [
        prose(1, 9000).encode(),
        b"",
        b"short",
        prose(1, 9000).encode()[13:],
        b"y" * 50,
        b"z" * 49,
    ]
    text = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    minimizers = {}
    for start, count, minimizer in zip(
        *find_minimizer_runs(np.frombuffer(text, np.uint8), offsets, 50), strict=True
    ):
        minimizers |= dict.fromkeys(range(start, start + count), minimizer)
    assert list(minimizers) == [
        pos for begin, end in pairwise(offsets) for pos in range(begin, end - 49)
    ]
    assert len(
        {(text[pos : pos + 50], minimizer) for pos, minimizer in minimizers.items()}
    ) == len({text[pos : pos + 50] for pos in minimizers})


def reference_dedup(rows, min_bytes=50):
    """Yield `(doc_id, n_bytes, spans, kept)`, removing substrings that also occur in a document with a smaller ID."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for pos in range(len(text) - min_bytes + 1):
            min_doc_ids.setdefault(text[pos : pos + min_bytes], doc_id)
    for doc_id, text in texts:
        spans = []
        for pos in range(len(text) - min_bytes + 1) if doc_id is not None else ():
            if min_doc_ids[text[pos : pos + min_bytes]] < doc_id:
                spans.append(
                    (
                        spans.pop()[0] if spans and pos <= spans[-1][1] else pos,
                        pos + min_bytes,
                    )
                )
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        yield doc_id, len(text), spans, b"".join(
            text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
        )


def overlapping_document_rows() -> list[tuple]:
    """Build rows with exact and near duplicates, shared passages, and matches at and just below the minimum length."""
    rng = random.Random(5)
    passage = prose("passage", 60)
    phrase = "a phrase that is just short of the limit here"
    rows = [
        (
            n,
            f"{prose(n, 30)} {passage if n % 3 else phrase} {prose(-n, rng.randint(0, 30))}",
        )
        for n in range(300)
    ]
    rows += [
        (400 + n, rows[7][1].replace(rng.choice(rows[7][1].split()), "other", n % 2))
        for n in range(100)
    ]
    unique = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=400))
    rows += [
        (600, unique),
        (601, f"1{unique[:49]}2{unique[100:150]}3"),
        (599, unique[300:350] * 3),
    ]
    rows += [
        (602, unique[200:230]),
        (603, unique[230:260]),
        (604, unique[:50] + unique[100:150] + "é" * 80),
    ]
    rows += [
        (605, "è" + "é" * 70 + "ê"),
        (606, "a" * 70_000),
        (607, "b" + "a" * 90_000 + "echo " * 40),
    ]
    return rows + edge_case_rows()


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(20, part_bytes=30_000, bucket_suffixes=3000),
    ],
)
def test_find_repeats_matches_brute_force_reference(spark, search):
    rows = overlapping_document_rows()
    with settings(spark, execution_arrow_maxRecordsPerBatch="3"):
        actual = find_repeats(make_documents(spark, rows), search)
        actual = actual.selectExpr(
            "doc_id",
            "n_bytes",
            "transform(spans, span -> array(span.start, span.end))",
            "kept",
        )
        assert_same_rows(actual, reference_dedup(rows, search.min_bytes))


def test_skewed_minimizers_and_oversized_shards_do_not_affect_results(spark):
    shared = prose("shared", 12)
    rows = [(n, f"{n * 7919 % 97} {shared} {n}") for n in range(12)]
    with settings(spark, execution_arrow_maxRecordsPerBatch="1"):
        actual = find_repeats(
            make_documents(spark, rows), RepeatSearchConfig(part_bytes=100)
        ).select("doc_id", "kept")
        assert_same_rows(actual, [(row[0], row[3]) for row in reference_dedup(rows)])


def test_remove_repeats_preserves_other_columns_nulls_and_utf8_boundaries(spark):
    rows = [
        (1, "ѩ" + "x" * 60 + "è", "en"),
        (2, "<é" + "x" * 60 + "ê>", None, "web"),
        (3, None),
    ]
    documents = make_documents(spark, rows)
    cleaned = remove_repeats(
        documents.selectExpr("*", "1 AS carried", "2 AS kept", "3 AS receiver")
    )
    assert cleaned.columns == [*documents.columns, "carried", "kept", "receiver"]
    assert_same_rows(
        cleaned.select("doc_id", "text", "lang", "source", "spans", "kept"),
        [
            (1, "ѩ" + "x" * 60 + "è", "en", None, "extra", 2),
            (2, "<>", None, "web", "extra", 2),
        ]
        + [(3, None, None, None, "extra", 2)],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_repeats(make_documents(spark, []))) == []
