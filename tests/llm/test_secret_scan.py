"""Secret detection and redaction tests. All credentials in this file are fake."""

import hashlib
import random
import re
from functools import cache
from itertools import groupby, pairwise
from math import log2

import pyarrow as pa
import pytest
from knotwork.llm import guesses
from knotwork.llm.guesses import (
    CHARACTER_BITS,
    SEGMENT_BITS,
    GuessEstimator,
    total_bits,
)
from knotwork.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.llm.corpus import make_documents, edge_case_rows
from tests.support import assert_same_rows

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HEX_SECRET = "0123456789abcdef" * 2
KEYBOARD_GRAPHS = [
    guesses._build_key_adjacency(rows) for rows in guesses.KEYBOARD_LAYOUTS
]


def plain_spans(text: str, whole: bool = False) -> list[tuple]:
    patterns = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    matches = (
        (kind, match, group, min_length)
        for kind, regex, group, min_length in patterns
        for match in re.finditer(regex, text)
    )
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, match, group, min_length in matches
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("dragon24.12.1987", ["word", "date"]),
        ("k9Zk9Zk9Zk9Z", ["repeat"]),
        ("qwertyhgfd", ["keyboard"]),
        ("x7#Qmonkey", ["brute_force", "word"]),
    ],
)
def test_each_kind_of_segment_is_recognised(value, kinds):
    assert [segment.kind for segment in GuessEstimator().cheapest(value)] == kinds


def prices(segment: str):
    """Yield the cost in bits for each pattern the segment matches, computed directly from its definition."""
    yield sum(map(CHARACTER_BITS.get, segment))
    n_uppercase = sum(map(str.isupper, segment))
    for word in {
        segment.lower(),
        segment.lower().translate(guesses.LEET_TABLE),
    }.intersection(guesses.COMMON_WORDS):
        case_bits = (
            min(n_uppercase, 1)
            if segment.isupper() or segment.istitle()
            else n_uppercase
        )
        yield log2(guesses.COMMON_WORDS.index(word) + 1) + case_bits + sum(
            map(str.__ne__, word, segment.lower())
        )
    yield from (
        log2(n_guesses)
        for pattern, n_guesses in guesses.DATE_PATTERN_GUESSES.items()
        if re.fullmatch(pattern, segment)
    )
    if (period := (2 * segment).index(segment, 1)) < len(segment):
        yield least_bits(segment[:period]) - SEGMENT_BITS + log2(len(segment) / period)
    keys = segment.lower().translate(guesses.UNSHIFT_TABLE)
    for graph in KEYBOARD_GRAPHS:
        if len(keys) >= 3 and all(
            directions := [graph.get(pair) for pair in pairwise(keys)]
        ):
            yield log2(len(graph) / 6) + sum(
                log2(6 * len(list(run))) for _, run in groupby(directions)
            ) + (keys != segment)


@cache
def least_bits(value: str) -> float:
    split_points = range(1, len(value) + 1)
    return min(
        (
            SEGMENT_BITS + min(prices(value[:i])) + least_bits(value[i:])
            for i in split_points
        ),
        default=0,
    )


def test_segmentation_has_minimum_cost():
    estimator = GuessEstimator()
    rng = random.Random(1)
    parts = [
        "pass",
        "word",
        "me",
        "1999",
        "0101",
        "asdf",
        "zz",
        "Q",
        "7",
        "#",
        "efgh",
        "rty",
        "GHJ",
        "meme",
        "aaa",
    ]
    values = ["passwordefghijklmnop", "secretyuiop", "abababpassab"]
    values += ["".join(rng.choices(parts, k=5)) for _ in range(200)]
    for value in values + [
        "".join(rng.choices("asw1", [6, 3, 1, 1], k=18)) for _ in range(200)
    ]:
        segments = estimator.cheapest(value)
        assert (
            "".join(value[segment.start : segment.end] for segment in segments) == value
        )
        assert total_bits(segments) == pytest.approx(least_bits(value))
        assert estimator.cheapest(value, below=40) == (
            segments if total_bits(segments) < 40 else None
        )


@pytest.mark.parametrize("width", [32, 33, 700])
def test_doubling_a_string_adds_one_bit_regardless_of_length(width):
    unit = random.Random(width).randbytes(width).hex()[:width]
    assert total_bits(GuessEstimator().cheapest(2 * unit)) == pytest.approx(
        total_bits(GuessEstimator().cheapest(unit)) + 1
    )


def test_fixed_patterns_match_reference_regexes():
    rng = random.Random(2)
    parts = [
        "ToKen",
        "toKen",
        "api_key",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "A1B2C3",
        "short",
        HEX_SECRET[:16],
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(1500)]
    results = SecretScanner().spans_of_all(pa.array(texts))
    assert [
        [span[:3] for span in spans if span.kind != "password"] for spans in results
    ] == list(map(plain_spans, texts))


@pytest.mark.parametrize(
    ("text", "secrets"),
    [
        ("db_pwd = 'x7#Qm 9!vLp'", ["x7#Qm 9!vLp"]),
        ("see https://ann:g8Tz!w2Kq@example.com/", ["g8Tz!w2Kq"]),
        ("my password is Zq8vN2pLx4 today", ["Zq8vN2pLx4"]),
        ("run --password Jw7$kQ9zr2 now", ["Jw7$kQ9zr2"]),
        ("Authorization: Bearer mF9zB5fz41JqM", ["mF9zB5fz41JqM"]),
        (
            "pwd=changeme, pwd: xxxxxxxxxxxxxxxx, pwd=qwerty123456, pwd=${DB_PASSWORD_X7}",
            [],
        ),
        ("the password is unforgettable, and x7#Qm9!vLp stands alone", []),
        (
            "pwd: elephant, credentials: available on request, pwd: passwordefghijklmnop",
            [],
        ),
        (
            "pwd = os.getcwd(), pwd = self.options.vaultKey, pwd = lookup_xq['db'], pwd=$PGXQZ_PW",
            [],
        ),
        pytest.param(f"pwd={'xy' * 20_000}", [], id="a long repeat"),
        pytest.param(
            f"pwd={'ab' * 20_000}",
            ["ab" * 20_000],
            id="a long repeat that a fixed pattern matches",
        ),
    ],
)
def test_flags_high_entropy_values_in_credential_context(text, secrets):
    [spans] = SecretScanner().spans_of_all(pa.array([text]))
    assert [text[span.start : span.end] for span in spans] == secrets


def test_edge_case_rows_are_fully_scanned_and_redacted(spark):
    filler = "é😀 " * 100_000
    long_secret = random.Random(3).randbytes(20_000).hex()
    documents = make_documents(
        spark,
        [*edge_case_rows(), (1, f'{filler}token = "{HEX_SECRET}" and {long_secret}.')],
    )
    spans = find_secrets(documents).selectExpr("doc_id", "spans.kind", "spans.start")
    starts = [len(filler) + offset for offset in (9, 9, 47)]
    assert_same_rows(
        spans,
        [
            *((doc_id, [], []) for doc_id, _ in edge_case_rows()),
            (1, ["assign", "hex", "hex"], starts),
        ],
    )
    redacted = redact_secrets(documents, marker="X")
    assert redacted.columns == documents.columns
    assert_same_rows(
        redacted.select("doc_id", "text"),
        [*edge_case_rows(), (1, f'{filler}token = "X" and X.')],
    )
    assert find_secrets(make_documents(spark, [])).count() == 0
