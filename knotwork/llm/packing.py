"""Pack documents into fixed-capacity sequences using the minimum bin slack heuristic.

Packing depends only on lengths, so it is planned on a length histogram, which has at most `capacity` rows
regardless of corpus size. Pieces are then numbered by length, and each ordinal maps to a position in the plan.
Any two pieces can share a sequence, and the result is independent of partitioning.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.llm.texts import slice_texts_by_bytes
from knotwork.llm.tokens import TOKEN_ID_DTYPE, TokenEncoder, ids_to_bytes
from knotwork.plans.ordinals import with_ordinal
from knotwork.plans.workspace import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def split_into_pieces(
    documents: DataFrame,
    encoder: TokenEncoder,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each `(doc_id, text)` row, append `end_id` and return `(doc_id, piece, start, length, ids)` rows.

    Only documents that exceed `capacity` are split: the first piece holds the remainder and the others are full.
    A null or empty text yields one piece containing only `end_id`. Duplicate rows and null ids are processed
    normally, and other columns are ignored.
    """
    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, piece int, start bigint, length bigint, ids binary"
    return documents.select("doc_id", "text").mapInArrow(
        partial(_tokenize_into_pieces, encoder, capacity, end_id), schema
    )


def _tokenize_into_pieces(
    encoder: TokenEncoder, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize and yield one slice at a time to limit memory use, as token ids are larger than their text."""
    end_bytes = ids_to_bytes([end_id])
    id_size = TOKEN_ID_DTYPE.itemsize
    for documents in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_bytes(batch["text"])
    ):
        pieces = []
        for row, ids in enumerate(
            ids + end_bytes for ids in encoder.encode(documents["text"].fill_null(""))
        ):
            bounds = pairwise([0, *reversed(range(len(ids) // id_size, 0, -capacity))])
            pieces += [
                (row, i, start, end - start, ids[start * id_size : end * id_size])
                for i, (start, end) in enumerate(bounds)
            ]
        row_indices, piece_indices, *other_columns = map(
            pa.array, zip(*pieces, strict=True)
        )
        columns = [
            documents["doc_id"].take(row_indices),
            piece_indices.cast(pa.int32()),
            *other_columns,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "piece", "start", "length", "ids"]
        )


def find_best_fit_subset(length_counts: Mapping[int, int], max_sum: int) -> list[int]:
    """Return the lengths from `{length: count}` with the largest sum that does not exceed `max_sum`.

    Solves subset sum with a bitset in which bit s is set if some subset sums to s. Lengths are tried in descending
    order and the search stops at an exact fit, which saves short pieces for the gaps that only they can fill.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    history = []
    for length in sorted(
        (length for length in length_counts if length <= max_sum), reverse=True
    ):
        for _ in range(length_counts[length]):
            next_reachable = (reachable | reachable << length) & mask
            if next_reachable == reachable:
                break
            history.append((length, reachable))
            reachable = next_reachable
        if reachable >> max_sum:
            break
    subset, remaining = [], reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> remaining & 1:
            subset.append(length)
            remaining -= length
    return subset


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns that cover `{length: count}`, each with the number of sequences that use it.

    A pattern is the longest remaining piece plus the subset that best fills the rest (Fleszar and Hindi, 2002).
    It remains the best choice until one of its lengths runs out, so it is computed once for all those sequences.
    The number of patterns therefore depends on `capacity`, not on the counts.
    """
    remaining = dict(histogram)
    while remaining:
        longest = max(remaining)
        pattern = Counter(
            [
                longest,
                *find_best_fit_subset(
                    remaining | {longest: remaining[longest] - 1}, capacity - longest
                ),
            ]
        )
        n_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        yield pattern, n_sequences
        for length, count in pattern.items():
            remaining[length] -= count * n_sequences
            if not remaining[length]:
                del remaining[length]


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each `(doc_id, piece, length, ...)` row a zero-based `sequence_id` and a gapless `offset` within it.

    Existing columns with these two names are replaced and all others are preserved. Pieces of equal length are
    assigned in `(doc_id, piece)` order, duplicate rows are placed separately, and empty input gives an empty result.
    Raises ValueError if a length is null or outside the range 1 to `capacity`.
    """
    pieces = pieces.drop("sequence_id", "offset")
    indexed = materialize(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_id")
        )
    )
    lengths = indexed.select("row.length", "row.doc_id", "row.piece", "row_id")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    numbered = with_ordinal(lengths, lengths.columns, "ordinal")
    placements = numbered.select(
        "row_id", _build_placement_column(histogram, capacity, "ordinal").alias("place")
    )
    # Use a shuffle hash join built on the narrow side to avoid sorting the token data.
    return indexed.join(placements.hint("shuffle_hash"), "row_id").select(
        "row.*", "place.*"
    )


def _build_placement_column(
    histogram: Mapping[int, int], capacity: int, ordinal_col: str
) -> Column:
    """Build a column that maps a piece's ordinal in length order to its `(sequence_id, offset)`."""
    runs, first_sequence = [], 0
    for pattern, n_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            runs.append((length, first_sequence, offset, count, count * n_sequences))
            offset += length * count
        first_sequence += n_sequences
    lengths, first_sequences, offsets, counts, run_sizes = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    run_starts = np.cumsum(run_sizes) - run_sizes

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def lookup_placement(ordinals: pa.Array) -> pa.Array:
        run = np.searchsorted(run_starts, ordinals, side="right") - 1
        sequence, position = np.divmod(
            ordinals.to_numpy() - run_starts[run], counts[run]
        )
        columns = [
            first_sequences[run] + sequence,
            offsets[run] + position * lengths[run],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return lookup_placement(ordinal_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces by offset into `(sequence_id, n_tokens, doc_ids, lengths, ids)` training rows."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )
