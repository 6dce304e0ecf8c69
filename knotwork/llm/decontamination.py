"""Detect benchmark contamination in training documents using suffix arrays built over the training text.

Each task splits its documents into shards, builds a word-level suffix array per shard, and searches it for every
suffix of the benchmark. This yields full-length exact matches and their positions, with no risk of hash collisions
and without shuffling any text. Suffixes that start with the same window of words are searched once, in sorted
order, and matches for a passage shared by several items are computed once.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.llm.suffix_array import SuffixArray
from knotwork.llm.texts import (
    SLICE_BYTES,
    batch_by_size,
    unflatten_bytes,
    document_key,
    flatten_bytes,
    make_text_udf,
)
from knotwork.plans.workspace import materialize

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to zero.
CASE_FOLD_TABLE = bytes(
    code if code > 127 or chr(code) in string.ascii_letters + string.digits else 0
    for code in range(256)
)
CASE_FOLD_TABLE = CASE_FOLD_TABLE.lower()
NOT_FOUND = -1
ITEM_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and memory limits for contamination detection.

    A match must span at least `window_words` words, or all of a shorter item. A document is contaminated if matches
    cover at least `min_percent` percent of its words. The two byte limits bound memory usage and do not affect
    results: a benchmark larger than `block_bytes` is searched in multiple passes.
    """

    window_words: int = 13
    min_percent: float = 5
    shard_bytes: int = SLICE_BYTES
    block_bytes: int = 16 * 2**20


class WindowHits(NamedTuple):
    """Benchmark windows found in a shard, ordered by start position, with their suffix array ranges."""

    starts: np.ndarray
    lengths: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts into a flat array of case-folded words and return it with the offsets that delimit each text."""
    data, text_offsets = flatten_bytes(texts)
    folded = np.frombuffer(data.tobytes().translate(CASE_FOLD_TABLE) + b"\0", np.uint8)
    in_word = folded != 0
    is_word_start = in_word & ~np.roll(in_word, 1)
    is_word_start[text_offsets] = in_word[text_offsets]
    word_bytes = folded[in_word]
    words = unflatten_bytes(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words.dictionary_encode(), np.searchsorted(
        np.flatnonzero(is_word_start), text_offsets
    )


def _concat_with_separators(
    tokens: np.ndarray, offsets: np.ndarray, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a unique separator after each text so matches cannot cross texts. Return the new tokens and offsets."""
    text_indices = np.arange(len(offsets))
    return (
        np.insert(tokens, offsets[1:], vocabulary_size + text_indices[:-1]),
        offsets + text_indices,
    )


class BenchmarkBlock:
    """A block of `(item_id, text)` benchmark items, stored as one token sequence with its sorted distinct windows."""

    def __init__(self, items: Sequence[tuple], window_words: int):
        id_to_index = {}
        self._item_numbers = np.array(
            [id_to_index.setdefault(item_id, len(id_to_index)) for item_id, _ in items],
            np.int64,
        )
        self._item_ids = list(id_to_index)
        words, offsets = split_words(
            pa.array([text for _, text in items], pa.large_string())
        )
        self._vocabulary = words.dictionary
        word_counts = np.diff(offsets)
        self._tokens, self._item_starts = _concat_with_separators(
            words.indices.to_numpy(), offsets, len(words.dictionary)
        )

        remaining_words = np.repeat(
            self._item_starts[1:] - 1, word_counts + 1
        ) - np.arange(len(self._tokens))
        lengths = np.repeat(np.clip(word_counts, 1, window_words), word_counts + 1)
        order = SuffixArray(self._tokens).order
        starts = order[(lengths <= remaining_words)[order]]
        is_new_window = np.zeros(len(starts), bool)
        for depth in range(window_words):
            is_new_window |= (
                np.diff(
                    self._tokens.take(starts + depth, mode="clip"), prepend=NOT_FOUND
                )
                != 0
            )
        self._starts = starts[is_new_window].astype(np.int32)
        self._lengths = lengths[self._starts].astype(np.min_scalar_type(window_words))
        self._window_at = np.full(len(self._tokens), NOT_FOUND, np.int32)
        self._window_at[starts] = np.cumsum(is_new_window) - 1

    def search(self, texts: pa.Array, locate: bool = True) -> list[tuple]:
        """Return `(n_words, spans, matches)` for each text in a shard. `matches` is empty unless `locate` is set."""
        words, offsets = split_words(texts)
        token_ids, query = self._numbered_alike(words.dictionary)
        tokens, text_starts = _concat_with_separators(
            token_ids.take(words.indices), offsets, len(token_ids)
        )
        index = SuffixArray(tokens)
        lows, highs = index.ranges(query, self._starts, self._lengths)
        is_found = lows < highs

        match_lengths = np.zeros(len(tokens), np.int64)
        for length in np.unique(self._lengths[is_found]):
            length_mask = is_found & (self._lengths == length)
            start_counts, end_counts = (
                np.bincount(bounds[length_mask], minlength=len(tokens) + 1)
                for bounds in (lows, highs)
            )
            match_lengths[
                index.order[np.cumsum(start_counts - end_counts)[:-1] > 0]
            ] = length
        spans = [[]] * len(texts)
        matches = [[]] * len(texts)
        for row in np.flatnonzero(np.maximum.reduceat(match_lengths, text_starts[:-1])):
            spans[row] = _compute_covered_spans(
                match_lengths[text_starts[row] : text_starts[row + 1]]
            )
        if locate and is_found.any():
            starts = np.flatnonzero(np.append(is_found, False).take(self._window_at))
            hits = WindowHits(
                starts,
                *(
                    column[self._window_at[starts]]
                    for column in (self._lengths, lows, highs)
                ),
            )
            matches = self._longest_per_item(
                _find_longest_passage_matches(index, query, hits, text_starts),
                text_starts,
            )
        return list(zip(np.diff(offsets).tolist(), spans, matches, strict=True))

    def _numbered_alike(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return shard token IDs that preserve the benchmark's window order, and the benchmark encoded with them."""
        shard_indices = (
            pc.index_in(self._vocabulary, vocabulary).fill_null(NOT_FOUND).to_numpy()
        )
        ranks = np.full(len(vocabulary), len(shard_indices))
        ranks[shard_indices[shard_indices != NOT_FOUND]] = np.flatnonzero(
            shard_indices != NOT_FOUND
        )
        token_ids = np.argsort(np.argsort(ranks)).astype(np.int32)
        benchmark_to_shard = np.append(token_ids, np.int32(NOT_FOUND)).take(
            np.append(shard_indices, NOT_FOUND)
        )
        return token_ids, benchmark_to_shard.take(self._tokens, mode="clip")

    def _longest_per_item(
        self, passage_matches: np.ndarray, text_starts: np.ndarray
    ) -> list[list[tuple]]:
        """Return each text's longest match per item as `(item_id, length, doc_start, item_start)`."""
        rows, lengths, positions, starts = passage_matches.T
        item_indices = np.searchsorted(self._item_starts, starts, side="right") - 1
        pair_keys = rows * len(self._item_ids) + self._item_numbers[item_indices]
        order = np.lexsort((-lengths, pair_keys))
        best = order[np.diff(pair_keys[order], prepend=-1) != 0]
        columns = (
            lengths,
            positions - text_starts[rows],
            starts - self._item_starts[item_indices],
        )
        item_ids = map(
            self._item_ids.__getitem__, self._item_numbers[item_indices[best]].tolist()
        )
        matches = list(
            zip(item_ids, *(column[best].tolist() for column in columns), strict=True)
        )
        return [
            matches[start:end]
            for start, end in pairwise(
                np.searchsorted(rows[best], np.arange(len(text_starts)))
            )
        ]


def _find_longest_passage_matches(
    index: SuffixArray, query: np.ndarray, hits: WindowHits, text_starts: np.ndarray
) -> np.ndarray:
    """Return each text's longest match per *passage* (a run of consecutive hits) as `(text, length, position, start)`.

    A match never extends beyond its passage, so results are reused for identical passages.
    """

    @cache
    def find_match_starts(
        low: int, high: int, prev_token: int
    ) -> list[tuple[int, int]]:
        """Return `(text, position)` for each occurrence of a window that does not extend an earlier match."""
        positions = np.sort(index.order[low:high])
        positions = positions[index.tokens[positions - 1] != prev_token]
        rows = np.searchsorted(text_starts, positions, side="right") - 1
        return list(zip(rows.tolist(), positions.tolist(), strict=True))

    def match_passage(first_hit: int, end_hit: int) -> np.ndarray:
        longest = {}
        for hit in first_hit + np.flatnonzero(is_match_start[first_hit:end_hit]):
            start = hits.starts[hit]
            for row, position in find_match_starts(
                hits.lows[hit], hits.highs[hit], query[start - 1]
            ):
                if length := index.longer_match(
                    position, query[start:], longest[row][1] if row in longest else 0
                ):
                    longest[row] = row, length, position, start - hits.starts[first_hit]
        return np.array(list(longest.values()))

    is_match_start = ~index.always_follow(query[hits.starts - 1], hits.lows, hits.highs)
    passage_cache, matches = {}, []
    for first_hit, end_hit in pairwise(
        [*np.flatnonzero(np.diff(hits.starts, prepend=-2) != 1), len(hits.starts)]
    ):
        passage = query[
            hits.starts[first_hit] : hits.starts[end_hit - 1]
            + hits.lengths[end_hit - 1]
        ].tobytes()
        if passage not in passage_cache:
            passage_cache[passage] = match_passage(first_hit, end_hit)
        matches.append(passage_cache[passage] + [0, 0, 0, hits.starts[first_hit]])
    return np.concatenate(matches)


def _compute_covered_spans(match_lengths: np.ndarray) -> list[tuple[int, int]]:
    """Merge matches into maximal spans, given the length of the matching window that starts at each word."""
    positions = np.arange(len(match_lengths))
    is_covered = np.maximum.accumulate(positions + match_lengths) > positions
    boundaries = np.flatnonzero(
        np.diff(is_covered, prepend=False, append=False)
    ).tolist()
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: ContaminationConfig
) -> Iterator[BenchmarkBlock]:
    """Yield at least one block, holding only the current block and one benchmark partition in memory."""
    items = (
        benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator()
    )
    batches = batch_by_size(
        items,
        lambda item: len(item.text.encode()) + ITEM_OVERHEAD_BYTES,
        config.block_bytes,
    )
    yield BenchmarkBlock(next(batches, []), config.window_words)
    yield from (BenchmarkBlock(batch, config.window_words) for batch in batches)


def _search_documents(
    documents: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    config: ContaminationConfig,
    locate: bool = True,
) -> DataFrame:
    """Return `(carried, n_words, n_hit, contaminated, spans, matches)` for each document."""
    match_fields = f"item_id: {dict(benchmark.dtypes)['item_id']}, length: bigint, doc_start: bigint, item_start: bigint"
    result_schema = f"n_words bigint, spans array<struct<start: bigint, end: bigint>>, matches array<struct<{match_fields}>>"
    findings = None
    for block in _iter_benchmark_blocks(benchmark, config):
        search_udf = make_text_udf(
            partial(block.search, locate=locate), result_schema, config.shard_bytes
        )
        block_findings = documents.select(
            passthrough_col.alias("carried"),
            document_key().alias("key"),
            search_udf("text").alias("found"),
        )
        block_findings = block_findings.select("carried", "key", "found.*")
        findings = (
            block_findings
            if findings is None
            else _merge_previous_findings(block_findings, findings)
        )
    covered_words_expr = """aggregate(
        sort_array(spans),
        struct(0L AS words, 0L AS reach),
        (done, span) -> struct(
            done.words + greatest(span.end - greatest(span.start, done.reach), 0) AS words,
            greatest(done.reach, span.end) AS reach
        )
    ).words"""
    contaminated_expr = (
        f"n_hit > 0 AND 100 * n_hit >= {config.min_percent} * n_words AS contaminated"
    )
    coverage_df = findings.withColumn("n_hit", F.expr(covered_words_expr))
    return coverage_df.selectExpr(
        "carried", "n_words", "n_hit", contaminated_expr, "spans", "matches"
    )


def _merge_previous_findings(
    findings: DataFrame, previous_findings: DataFrame
) -> DataFrame:
    previous_hits = previous_findings.where("size(spans) > 0").selectExpr(
        "key", "struct(spans, matches) AS earlier"
    )
    merged_cols = {
        name: F.expr(f"concat({name}, coalesce(earlier.{name}, array()))")
        for name in ("spans", "matches")
    }
    return (
        findings.join(materialize(previous_hits.dropDuplicates(["key"])), "key", "left")
        .withColumns(merged_cols)
        .drop("earlier")
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `(doc_id, n_words, n_hit, contaminated, spans, matches)` for each `(doc_id, text)` row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Positions are zero-based
    word offsets. Together, `spans` cover the `n_hit` words that are part of a match with an `(item_id, text)` row.
    `matches` holds the longest match per item as `(item_id, length, doc_start, item_start)`, the earliest on ties.

    Texts are searched in full, and null or empty texts have no words. Duplicate documents and null IDs are preserved.
    Items with the same ID, including null, are treated as one item with multiple texts. Other columns are ignored.
    An empty benchmark flags no documents, and empty input produces an empty result.
    """
    return _search_documents(
        documents, F.col("doc_id"), benchmark, config
    ).withColumnRenamed("carried", "doc_id")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, keeping all columns. Skips attributing matches to items."""
    findings = _search_documents(
        documents, F.struct("*"), benchmark, config, locate=False
    )
    return findings.where("NOT contaminated").select("carried.*")


def summarize_leaked_items(findings: DataFrame) -> DataFrame:
    """Aggregate `find_contamination` output into each matched item's document count and longest match overall."""
    matches = findings.select("doc_id", F.inline("matches"))
    longest_match = F.min(
        F.struct(
            (-F.col("length")).alias("order"),
            "doc_id",
            "length",
            "doc_start",
            "item_start",
        )
    )
    item_stats = matches.groupBy("item_id").agg(
        F.count_distinct("doc_id").alias("n_documents"), longest_match.alias("longest")
    )
    return item_stats.select("item_id", "n_documents", "longest.*").drop("order")
