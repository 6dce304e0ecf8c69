"""Detect and redact credentials in text.

Matches of three fixed patterns are always reported. Any other value in a credential context is reported as a `password`
if it is hard to guess, which separates real secrets from the words, placeholders and examples common in documentation.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.guesses import COMMON_WORDS, GuessEstimator, total_bits
from knotwork.llm.texts import make_text_udf
from knotwork.llm.tokens import load_ranked_words

# Maps each kind to a regex that captures the secret and the minimum length of that capture.
FIXED_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
CREDENTIAL_KEY_PATTERN = r"(?i:pass(?:word|wd|phrase|code)|[_.]pass|pwd|secret|token|credentials?|(?:api|access|auth)[_ -]?key)"
VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))"""
# Contexts in which credentials appear: assignments, sentences, command-line options, HTTP headers and URLs.
CONTEXT_PATTERNS = (
    rf"""{CREDENTIAL_KEY_PATTERN}(?i:[_-]?key)?["']?[ \t]*(?:=>|:=|[:=])[ \t]*{VALUE_PATTERN}""",
    r"""(?i:pass(?:word|phrase|code) is):? +(?:"([^"\n]+)"|([A-Za-z]*[0-9@#$%&*][^\s"',;]*))""",
    rf"--{CREDENTIAL_KEY_PATTERN} +{VALUE_PATTERN}",
    r"""(?i:authorization["']?: *["']?(?:bearer|basic)) +([^\s"',;]+)""",
    r"://[^\s/:@]+:([^\s/@]+)@",
)
# Values that only refer to a secret: template placeholders, variables, calls, lookups and dotted names.
PLACEHOLDER_PATTERN = re.compile(
    r"""(?:\$[{(]|\{\{|[<\[]).* | \$[A-Z_]+ | [a-z_]+(?:\.[A-Za-z_]+)+\)?
    | (?:[A-Za-z_]+\.)*[a-z_]{2}[A-Za-z_]*[(\[][\w.()\[\]]*""",
    re.ASCII | re.VERBOSE,
)
# Guessing is infeasible at this strength, so the exact cost of stronger values is not computed.
UNGUESSABLE_BITS = 256
SECRET_KINDS = (*FIXED_PATTERNS, "password")
SPANS_TYPE = """array<struct<
    kind: string, start: bigint, end: bigint, guess_bits: double, patterns: array<string>, match_start: bigint>>"""
REDACTION_MARKER = "[REDACTED]"


class SecretSpan(NamedTuple):
    """A secret at code point offsets `[start, end)`, with its guess cost and the kinds of its segments.

    Only values in a credential context are scored. A cost of `UNGUESSABLE_BITS` or more is reported as infinity.
    `match_start` is the start of the full match of a fixed pattern, which for an assignment is the key name.
    """

    kind: str
    start: int
    end: int
    guess_bits: float | None = None
    patterns: list[str] | None = None
    match_start: int | None = None


class SecretScanner:
    """Reports a value in a credential context if it takes at least `2 ** min_guess_bits` guesses given `words`.

    The default dictionary is common passwords and placeholders, followed by tokenizer words from `load_ranked_words`.
    """

    def __init__(
        self, min_guess_bits: float = 36.0, words: Sequence[str] | None = None
    ):
        self._min_guess_bits = min_guess_bits
        self._guesser = GuessEstimator(
            [*COMMON_WORDS, *load_ranked_words()] if words is None else words
        )

    def spans(self, text: str) -> list[SecretSpan]:
        """Return all secret spans, sorted by start and then `SECRET_KINDS` order. Spans of different kinds may overlap."""
        score_cache = {}

        def build_scored_span(kind: str, match: re.Match) -> SecretSpan:
            value = match[match.lastindex]
            if value not in score_cache:
                segments = self._guesser.cheapest(
                    value, below=max(UNGUESSABLE_BITS, self._min_guess_bits)
                )
                score_cache[value] = total_bits(segments), sorted(
                    {segment.kind for segment in segments or ()}
                )
            return SecretSpan(kind, *match.span(match.lastindex), *score_cache[value])

        secrets = [
            (
                build_scored_span(kind, match)
                if kind == "assign"
                else SecretSpan(kind, *match.span(1))
            )._replace(match_start=match.start())
            for kind, (pattern, min_length) in FIXED_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        seen_bounds = {(secret.start, secret.end) for secret in secrets}
        for match in (
            match
            for pattern in CONTEXT_PATTERNS
            for match in re.finditer(pattern, text, re.ASCII)
        ):
            bounds = match.span(match.lastindex)
            if bounds not in seen_bounds and not PLACEHOLDER_PATTERN.fullmatch(
                text, *bounds
            ):
                seen_bounds.add(bounds)
                if (
                    candidate := build_scored_span("password", match)
                ).guess_bits >= self._min_guess_bits:
                    secrets.append(candidate)
        return sorted(
            secrets,
            key=lambda secret: (
                secret.start,
                SECRET_KINDS.index(secret.kind),
                secret.end,
            ),
        )

    def spans_of_all(self, texts: pa.Array) -> list[list[SecretSpan]]:
        """Return the spans of each text, prefiltering with one combined regex so that few texts need a full scan."""
        combined_pattern = "|".join(
            [*(pattern for pattern, _ in FIXED_PATTERNS.values()), *CONTEXT_PATTERNS]
        )
        match_mask = pc.match_substring_regex(texts, combined_pattern).to_pylist()
        return [
            self.spans(texts[row].as_py()) if has_match else []
            for row, has_match in enumerate(match_mask)
        ]


def find_secrets(
    documents: DataFrame, scanner: SecretScanner | None = None
) -> DataFrame:
    """Return `(doc_id, spans)` for each `(doc_id, text)` row without a shuffle; see `SecretSpan` for the fields.

    Texts and values are scanned in full. A null or empty text has no spans. Duplicate rows and null ids pass
    through, other columns are ignored, and empty input gives an empty result.
    """
    spans_udf = make_text_udf((scanner or SecretScanner()).spans_of_all, SPANS_TYPE)
    return documents.select("doc_id", spans_udf("text").alias("spans"))


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner | None = None,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, in `text` with one `marker`.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    scanner = scanner or SecretScanner()

    def redact_batch(texts: pa.Array) -> list[str | None]:
        indexed_spans = enumerate(scanner.spans_of_all(texts))
        return [
            _redact_spans(texts[row].as_py(), spans, marker) if spans else None
            for row, spans in indexed_spans
        ]

    return documents.withColumn(
        "text", F.coalesce(make_text_udf(redact_batch, "string")("text"), "text")
    )


def _redact_spans(text: str, spans: Sequence[SecretSpan], marker: str) -> str:
    clean_parts = [text[: spans[0].start]]
    cursor = spans[0].end
    for span in spans:
        if span.start > cursor:
            clean_parts.append(text[cursor : span.start])
        cursor = max(cursor, span.end)
    return marker.join([*clean_parts, text[cursor:]])
