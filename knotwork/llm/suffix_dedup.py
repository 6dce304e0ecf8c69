"""Corpus-wide exact substring deduplication: remove every passage that also occurs in an earlier document.

A corpus-wide suffix array does not fit on one machine. Equal substrings have the same minimizer (anchor), so suffixes
are assigned to *shards* by minimizer and sorted independently. Documents are shuffled once, into evenly sized
*partitions*.

1. Each partition reports its minimizers. A suffix with a globally unique minimizer has no duplicate and is skipped.
2. Each partition sorts its remaining suffixes to resolve local duplicates, leaving one occurrence of each substring.
3. Each shard sorts the suffixes it receives and marks the substrings that also occur in an earlier document.
4. Each partition removes its marked substrings.

Hashes are only used for routing; duplicates are detected by comparing bytes. Stages exchange *messages*: rows that
hold all records from one sender to one receiver as packed arrays.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from knotwork.llm.difference_cover import SUFFIXES_PER_BUCKET, find_first_occurrences
from knotwork.llm.minimizers import MinimizerRuns, find_minimizer_runs, hash_substrings
from knotwork.llm.texts import batch_by_size, unflatten_bytes, flatten_bytes

MESSAGE_SCHEMA = "receiver int, sender int, records binary, passages binary"
CUT_SCHEMA = (
    "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
)
# A minimizer's low bits and its count within a partition. In replies, `count` instead flags a hot (skewed) minimizer.
MINIMIZER_DTYPE = np.dtype([("bits", "<u4"), ("count", "u1")])
# A passage covers `count` consecutive substrings of a document from `start`, an offset into its partition's text.
PASSAGE_DTYPE = np.dtype([("doc_id", "<i8"), ("count", "u1"), ("start", "<i4")])
# Marked substrings are duplicates if `source` is `UNCONDITIONAL_SOURCE`, or if the equal substrings at `source` are.
MARK_DTYPE = np.dtype([("start", "<i4"), ("count", "<i4"), ("source", "<i4")])
UNCONDITIONAL_SOURCE = -1
MAX_COUNT = 255
# Passages overlap, so fully duplicated text expands to about five times its size.
SHARDS_PER_PART = 4
PARTS_PER_TASK = 2
MIN_MATCH_BYTES = 16


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Search settings. `min_bytes` is the minimum match length; the rest bound task memory and never affect results."""

    min_bytes: int = 50
    part_bytes: int = 8 * 2**20
    bucket_suffixes: int = SUFFIXES_PER_BUCKET

    def __post_init__(self):
        if (
            self.min_bytes < MIN_MATCH_BYTES
            or min(self.part_bytes, self.bucket_suffixes) < 1
        ):
            raise ValueError(
                f"Repeats have at least {MIN_MATCH_BYTES} bytes, and parts and buckets are not empty."
            )


def find_repeats(
    documents: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Find duplicate spans, returning `(doc_id, n_bytes, spans, kept)` for every `(doc_id, text)` row.

    A byte of the UTF-8 text is a duplicate if it lies in a substring of `min_bytes` that also occurs in a document with
    a smaller id. `spans` holds the maximal `[start, end)` runs of such bytes, and `kept` holds the remaining bytes.

    Matching uses the full, unmodified input texts, and null texts are treated as empty. Duplicates within one text or
    between rows with the same id are retained, and each such row gets its own result. Rows with a null id are excluded
    from matching. Other columns are ignored, and empty input produces an empty result.
    """
    result_df = _with_repeats(
        documents, F.col("doc_id"), config, whole_characters=False
    )
    return result_df.withColumnRenamed("carried", "doc_id")


def remove_repeats(
    documents: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, preserving all rows and columns.

    A character is removed if any of its bytes is a duplicate. Null texts stay null, and fully duplicated texts become
    empty.
    """
    passthrough = F.expr("struct(* EXCEPT (text), octet_length(text) AS text)")
    result_df = _with_repeats(documents, passthrough, config, whole_characters=True)
    row = F.col("carried").withField(
        "text", F.expr("if(carried.text IS NULL, NULL, string(kept))")
    )
    return result_df.select(*(row[name].alias(name) for name in documents.columns))


def _with_repeats(
    documents: DataFrame,
    passthrough: Column,
    config: RepeatSearchConfig,
    whole_characters: bool,
) -> DataFrame:
    df = documents.select(
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("binary"),
        passthrough.alias("carried"),
    )
    passthrough_type = df.schema.toNullable()["carried"].dataType
    df = df.withColumn("carried", F.col("carried").cast(passthrough_type))
    total_bytes = df.selectExpr(
        f"zeroifnull(sum(octet_length(text))) + {config.min_bytes} * count(*)"
    ).first()[0]
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(total_bytes // (PARTS_PER_TASK * config.part_bytes) + 1, num_cores)
    stages = _DedupStages(
        config, num_tasks * PARTS_PER_TASK * SHARDS_PER_PART, whole_characters
    )

    def group_by_receiver(messages: DataFrame) -> GroupedData:
        return messages.repartitionById(num_tasks, "receiver").groupBy("receiver")

    def apply_cogrouped(
        messages: DataFrame, stage: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = partitions.cogroup(group_by_receiver(messages))
        return cogrouped.applyInArrow(
            lambda key, docs, received: stage(
                key[0].as_py(), _CorpusPart(docs), received
            ),
            schema,
        )

    def sort_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return stages.sort_shard(key[0].as_py(), batches)

    partitions = group_by_receiver(
        df.selectExpr(
            f"int(pmod(xxhash64(doc_id, text), {num_tasks * PARTS_PER_TASK})) AS receiver",
            "*",
        )
    )
    minimizers_df = partitions.applyInArrow(
        lambda key, docs: stages.report_anchors(key[0].as_py(), _CorpusPart(docs)),
        MESSAGE_SCHEMA,
    )
    shared_df = group_by_receiver(minimizers_df).applyInArrow(
        lambda key, messages: stages.find_shared(key[0].as_py(), messages),
        MESSAGE_SCHEMA,
    )
    marks_df = group_by_receiver(
        apply_cogrouped(shared_df, stages.sort_part, MESSAGE_SCHEMA)
    ).applyInArrow(sort_shard, MESSAGE_SCHEMA)
    return apply_cogrouped(
        marks_df,
        stages.cut_part,
        f"{df.select('carried').schema.toNullable().toDDL()}, {CUT_SCHEMA}",
    )


class _CorpusPart:
    """A partition's texts concatenated in id order. The order is deterministic, so task retries see the same layout."""

    def __init__(self, documents: pa.Table):
        self.rows = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.text, self.offsets = flatten_bytes(
            self.rows["text"].fill_null(b"").combine_chunks()
        )
        self.doc_ids = self.rows["doc_id"].drop_null().to_numpy()

    def runs(self, length: int) -> MinimizerRuns:
        """Return the minimizer runs of the documents with a non-null id, which sort first."""
        offsets = self.offsets[: len(self.doc_ids) + 1]
        return find_minimizer_runs(self.text[: offsets[-1]], offsets, length)


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side logic for each deduplication stage, applied to one partition or shard at a time."""

    search: RepeatSearchConfig
    shards: int
    whole_characters: bool

    def report_anchors(self, partition_id: int, partition: _CorpusPart) -> pa.Table:
        keys, counts = np.unique(
            self._names(partition.runs(self.search.min_bytes).anchors),
            return_counts=True,
        )
        return _pack_messages(
            partition_id,
            keys >> 32,
            _build_records(MINIMIZER_DTYPE, keys, np.minimum(counts, MAX_COUNT)),
        )

    def find_shared(self, shard_id: int, messages: pa.Table) -> pa.Table:
        """Send each partition its non-unique minimizers, flagging the hot keys that would overload a shard."""
        senders, minimizers = _unpack_messages(messages, MINIMIZER_DTYPE)
        _, group_ids = np.unique(minimizers["bits"], return_inverse=True)
        skew_threshold = max(self.search.part_bytes // (2 * self.search.min_bytes), 2)
        totals = np.bincount(
            group_ids,
            np.where(minimizers["count"] == MAX_COUNT, np.inf, minimizers["count"]),
        )[group_ids]
        return _pack_messages(
            shard_id,
            senders[totals > 1],
            _build_records(
                MINIMIZER_DTYPE, minimizers["bits"], totals > skew_threshold
            )[totals > 1],
        )

    def sort_part(
        self, partition_id: int, partition: _CorpusPart, messages: pa.Table
    ) -> pa.Table:
        """Send the first occurrence of each substring in a partition to its shard, and mark all later occurrences.

        To avoid skew, substrings with a hot minimizer are routed by a hash of the whole substring instead.
        """
        length = self.search.min_bytes
        starts, counts, minimizers = partition.runs(length)
        shard_ids, shared = _unpack_messages(messages, MINIMIZER_DTYPE)
        keys = self._names(minimizers)
        shared_keys = shard_ids << 32 | shared["bits"]
        is_candidate = _is_in(keys, shared_keys)
        starts = starts[is_candidate]
        counts = counts[is_candidate]
        keys = keys[is_candidate]
        positions = _expand_ranges(starts, counts)
        doc_ids = partition.doc_ids[
            np.searchsorted(partition.offsets, starts, "right") - 1
        ]
        run_ids = np.repeat(np.arange(len(starts), dtype=np.int32), counts)

        is_shared = _build_coverage_mask(
            starts, counts + length - 1, len(partition.text)
        )
        compact_positions = np.cumsum(is_shared, dtype=np.int32)[positions] - 1
        first_indices = find_first_occurrences(
            partition.text[is_shared],
            compact_positions,
            length,
            self.search.bucket_suffixes,
        )
        is_first = first_indices == np.arange(len(positions), dtype=np.int32)
        source_indices = first_indices[~is_first]
        is_later = ~is_first
        is_duplicate = doc_ids[run_ids[source_indices]] < doc_ids[run_ids[is_later]]
        marks = _build_marks(
            positions[is_later],
            np.where(is_duplicate, UNCONDITIONAL_SOURCE, positions[source_indices]),
        )

        positions = positions[is_first]
        run_ids = run_ids[is_first]
        receivers = (keys >> 32).astype(np.int32)[run_ids]
        is_hot_key = _is_in(keys, shared_keys[shared["count"] > 0])[run_ids]
        receivers[is_hot_key] = (
            self._names(hash_substrings(partition.text, positions[is_hot_key], length))
            >> 32
        )
        start_indices, counts = _find_runs(
            positions, run_ids, receivers, (positions - starts[run_ids]) // MAX_COUNT
        )
        passages = _build_records(
            PASSAGE_DTYPE,
            doc_ids[run_ids[start_indices]],
            counts,
            positions[start_indices],
        )
        outgoing = _pack_messages(
            partition_id,
            receivers[start_indices],
            passages,
            lambda records: _extract_passage_bytes(partition.text, records, length),
        )
        return pa.concat_tables(
            [
                outgoing,
                _pack_messages(partition_id, np.full(len(marks), partition_id), marks),
            ]
        )

    def sort_shard(
        self, shard_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Mark substrings that also occur in an earlier document. Partition-local marks pass through unchanged.

        A substring present in every partition could exceed task memory, so passages are processed in chunks. Only
        passages containing the earliest occurrence of a substring so far are carried over to the next chunk.
        """
        length = self.search.min_bytes
        senders = np.empty(0, np.int64)
        passages = np.empty(0, PASSAGE_DTYPE)
        text = np.empty(0, np.uint8)
        for chunk in batch_by_size(
            batches, lambda batch: batch.nbytes, 2 * self.search.part_bytes
        ):
            messages = pa.Table.from_batches(chunk)
            yield from messages.filter(messages["passages"].is_null()).to_batches()
            messages = messages.filter(messages["passages"].is_valid())
            senders, passages = map(
                np.concatenate,
                zip(
                    (senders, passages),
                    _unpack_messages(messages, PASSAGE_DTYPE),
                    strict=True,
                ),
            )
            text = np.append(
                text, flatten_bytes(messages["passages"].combine_chunks())[0]
            )

            doc_order = np.argsort(passages["doc_id"], stable=True)
            counts = passages["count"].astype(np.int64)
            sizes = counts + length - 1
            passage_ids = np.repeat(doc_order.astype(np.int32), counts[doc_order])
            positions = _expand_ranges(
                (np.cumsum(sizes) - sizes)[doc_order], counts[doc_order]
            )
            doc_ids = passages["doc_id"][passage_ids]
            is_duplicate = (
                doc_ids[
                    find_first_occurrences(
                        text, positions, length, self.search.bucket_suffixes
                    )
                ]
                < doc_ids
            )

            partition_positions = _expand_ranges(
                passages["start"][doc_order], counts[doc_order]
            )
            duplicate_passage_ids = passage_ids[is_duplicate]
            start_indices, counts = _find_runs(
                partition_positions[is_duplicate], duplicate_passage_ids
            )
            marks = _build_records(
                MARK_DTYPE,
                partition_positions[is_duplicate][start_indices],
                counts,
                UNCONDITIONAL_SOURCE,
            )
            yield from _pack_messages(
                shard_id, senders[duplicate_passage_ids[start_indices]], marks
            ).to_batches()
            keep_mask = (
                np.bincount(passage_ids[~is_duplicate], minlength=len(passages)) > 0
            )
            senders = senders[keep_mask]
            passages = passages[keep_mask]
            text = text[np.repeat(keep_mask, sizes)]

    def cut_part(
        self, partition_id: int, partition: _CorpusPart, messages: pa.Table
    ) -> pa.Table:
        _, marks = _unpack_messages(messages, MARK_DTYPE)
        unconditional = marks[marks["source"] == UNCONDITIONAL_SOURCE]
        conditional = marks[marks["source"] != UNCONDITIONAL_SOURCE]
        is_duplicate = _build_coverage_mask(
            unconditional["start"], unconditional["count"], len(partition.text)
        )
        is_duplicate[_expand_ranges(conditional["start"], conditional["count"])] = (
            is_duplicate[_expand_ranges(conditional["source"], conditional["count"])]
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        doc_indices = np.searchsorted(partition.offsets, starts, "right") - 1
        ends = ends + self.search.min_bytes - 1
        if self.whole_characters:
            starts = _align_to_char_boundary(partition.text, starts, -1)
            ends = _align_to_char_boundary(partition.text, ends, 1)
        is_new_span = np.append(
            True, (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
        )[: len(starts)]
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        doc_indices = doc_indices[is_new_span]

        doc_starts = partition.offsets[doc_indices]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        span_offsets = np.searchsorted(doc_indices, np.arange(len(partition.offsets)))
        deduped_offsets = (
            partition.offsets - np.append(0, np.cumsum(ends - starts))[span_offsets]
        )
        deduped_texts = unflatten_bytes(
            partition.text[
                ~_build_coverage_mask(starts, ends - starts, len(partition.text))
            ],
            deduped_offsets,
        )
        columns = [
            partition.rows["carried"],
            np.diff(partition.offsets),
            pa.ListArray.from_arrays(span_offsets, spans),
        ]
        return pa.table(
            [*columns, deduped_texts.cast(pa.binary())],
            names=["carried", "n_bytes", "spans", "kept"],
        )

    def _names(self, hashes: np.ndarray) -> np.ndarray:
        """Convert hashes to keys with the shard id in the high 32 bits and the hash's low 32 bits as a fingerprint."""
        return (
            (hashes >> 32) * np.uint64(self.shards) >> 32 << 32 | hashes & 2**32 - 1
        ).view(np.int64)


def _build_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _pack_messages(
    sender: int,
    receivers: np.ndarray,
    records: np.ndarray,
    payload_fn: Callable | None = None,
) -> pa.Table:
    """Pack records into one row per receiver. `payload_fn` returns the records' payload bytes and their offsets."""
    order = np.argsort(receivers, stable=True)
    receivers = receivers[order]
    records = records.take(order)
    boundaries = np.append(np.flatnonzero(np.diff(receivers, prepend=-1)), len(order))
    passages = pa.nulls(len(boundaries) - 1)
    if payload_fn:
        data, offsets = payload_fn(records)
        passages = unflatten_bytes(data, offsets[boundaries])
    return pa.table(
        {
            "receiver": receivers[boundaries[:-1]].astype(np.int32),
            "sender": np.full(len(passages), sender, np.int32),
            "records": unflatten_bytes(
                records.view(np.uint8), boundaries * records.itemsize
            ).cast(pa.binary()),
            "passages": passages.cast(pa.binary()),
        }
    )


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack messages into parallel arrays of senders and records."""
    data, offsets = flatten_bytes(messages["records"].combine_chunks())
    senders = np.repeat(
        messages["sender"].to_numpy().astype(np.int64),
        np.diff(offsets) // dtype.itemsize,
    )
    return senders, data.view(dtype)


def _extract_passage_bytes(
    text: np.ndarray, passages: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    ends = passages["start"] + passages["count"] + (length - 1)
    view = memoryview(text)
    data = b"".join(
        [
            view[start:end]
            for start, end in zip(
                passages["start"].tolist(), ends.tolist(), strict=True
            )
        ]
    )
    return np.frombuffer(data, np.uint8), np.append(
        0, np.cumsum(ends - passages["start"])
    )


def _build_marks(positions: np.ndarray, sources: np.ndarray) -> np.ndarray:
    start_indices, counts = _find_runs(
        positions, np.where(sources == UNCONDITIONAL_SOURCE, 0, positions - sources)
    )
    return _build_records(
        MARK_DTYPE, positions[start_indices], counts, sources[start_indices]
    )


def _find_runs(
    positions: np.ndarray, *labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive positions with identical labels."""
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [np.diff(positions) != 1, *(values[1:] != values[:-1] for values in labels)]
    )
    start_indices = np.flatnonzero(is_run_start)
    return start_indices, np.diff(start_indices, append=len(positions))


def _expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Expand the ranges, in order, into one flat array of positions."""
    offsets = np.repeat(
        (starts - (np.cumsum(counts) - counts)).astype(np.int32), counts
    )
    return offsets + np.arange(len(offsets), dtype=np.int32)


def _build_coverage_mask(
    starts: np.ndarray, counts: np.ndarray, size: int
) -> np.ndarray:
    """Return a boolean mask of length `size` for the positions covered by the ranges, which may overlap."""
    order = np.argsort(starts)
    ends = np.maximum.accumulate((starts + counts)[order])
    boundaries = np.maximum.accumulate(np.column_stack([starts[order], ends]).ravel())
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _align_to_char_boundary(
    text: np.ndarray, positions: np.ndarray, step: int
) -> np.ndarray:
    """Shift each position by `step` until it is not on a UTF-8 continuation byte (`10xxxxxx`)."""
    is_continuation = np.append(text >> 6 == 2, False)
    while is_continuation[positions].any():
        positions = positions + step * is_continuation[positions]
    return positions
