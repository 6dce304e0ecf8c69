r"""Format conversations for training by concatenating token ids rather than tokenizing a single string.

A turn is `<|im_start|>role\ntext<|im_end|>\n`. Roles and texts are encoded separately, so no token crosses a
loss mask boundary, and the two markers are inserted as reserved ids that no text can produce. Texts are also
escaped, so the decoded string contains only the markers added by the template.
"""

import hashlib
import re
from collections.abc import Collection, Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby, islice, pairwise
from math import inf
from operator import itemgetter
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from knotwork.llm.texts import SLICE_BYTES, batch_by_size, split_ranges_by_size
from knotwork.llm.tokens import TOKEN_ID_DTYPE, TokenEncoder, ids_to_bytes
from knotwork.plans.ordinals import with_group_ordinal
from knotwork.plans.workspace import materialize, materialize_counted

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# The segments of a turn, in order.
START, HEADER, CONTENT, END, LINE_BREAK = SEGMENTS = range(5)
TURNS_PER_BLOCK = 1024
# A block is skewed if its row count exceeds this multiple of the turns per block.
BLOCK_SKEW_FACTOR = 2
MAX_PART_CHARS = 2**20
ROWS_PER_BATCH = 1024
MAX_IDS_PER_BATCH = 2**19
# Sentinel (role, text) added to a conversation's first block to signal that the conversation continues.
CONTINUATION_MARKER = (None, None)
# Partition key: rows that share these columns are formatted by the same task.
RUN = ("conv_id", "block", "first_part")
TURN_ORDER = ("turn", "role", "text")
FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "block": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)


def escape(text: str) -> str:
    r"""Insert a backslash into each `<|`. Already escaped sequences get one more, so escaping is reversible."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


class ChatTemplate:
    """Converts turns to token ids and back. The markers use the first two ids after the tokenizer's vocabulary.

    The loss mask covers the texts of `trained_roles`, plus their end markers if `train_on_turn_end` is set.
    """

    def __init__(
        self,
        tokenizer_path: str | None = None,
        trained_roles: Collection[str] = ("assistant",),
        train_on_turn_end: bool = False,
    ):
        self._encoder = TokenEncoder(tokenizer_path, specials_as_text=True)
        if not self._encoder.is_byte_level:
            raise ValueError(
                "Chat formatting needs a byte-level tokenizer, since others do not give texts back."
            )
        self._trained_roles = frozenset(trained_roles)
        self._first_untrained = LINE_BREAK if train_on_turn_end else END
        self.start_id = self._encoder.tokenizer.get_vocab_size()
        self.end_id = self.start_id + 1

    def assemble(
        self, chats: Sequence[Sequence[tuple[str, str]]]
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Yield the formatted text, token ids and loss mask for each list of `(role, text)` turns."""
        escaped_chats = [
            [(_format_role_header(role), escape(text)) for role, text in turns]
            for turns in chats
        ]
        strings = [
            "\n",
            *(segment for turns in escaped_chats for turn in turns for segment in turn),
        ]
        encoded = iter(self._encoder.encode(pa.array(strings, pa.large_string())))
        start = ids_to_bytes([self.start_id])
        end = ids_to_bytes([self.end_id])
        line_break = next(encoded)
        for turns, escaped_turns in zip(chats, escaped_chats, strict=True):
            segments = [
                ids
                for _ in turns
                for ids in (start, next(encoded), next(encoded), end, line_break)
            ]
            ids = np.frombuffer(b"".join(segments), TOKEN_ID_DTYPE).astype(np.int32)
            lengths = (
                np.array([len(segment) for segment in segments])
                // TOKEN_ID_DTYPE.itemsize
            )
            segment_offsets = (np.cumsum(lengths) - lengths).reshape(-1, len(SEGMENTS))
            trained_offsets = segment_offsets[
                [role in self._trained_roles for role, _ in turns]
            ]
            mask_deltas = np.zeros(len(ids), np.int8)
            mask_deltas[trained_offsets[:, CONTENT]] += 1
            mask_deltas[trained_offsets[:, self._first_untrained]] -= 1
            text = "".join(
                f"{TURN_START}{header}{content}{TURN_END}\n"
                for header, content in escaped_turns
            )
            yield text, ids, np.cumsum(mask_deltas) > 0

    def turns(
        self, ids: np.ndarray, mask: np.ndarray
    ) -> Iterator[tuple[str, str, str]]:
        """Decode `(role, text, loss_text)` for each turn using only the token ids and loss mask."""
        end_positions = np.flatnonzero(ids == self.end_id)
        in_turn = (np.cumsum(ids == self.start_id) > np.cumsum(ids == self.end_id)) & (
            ids != self.start_id
        )

        def decode_per_turn(is_selected: np.ndarray) -> list[str]:
            positions = np.flatnonzero(is_selected)
            return self._encoder.decode(
                ids[positions], np.append(0, np.searchsorted(positions, end_positions))
            )

        for turn, loss_text in zip(
            decode_per_turn(in_turn), decode_per_turn(in_turn & mask), strict=True
        ):
            role, _, text = turn.partition("\n")
            yield unquote(role), unescape(text), unescape(loss_text)


def _format_role_header(role: str) -> str:
    return re.sub("[%<\n]", lambda match: quote(match[0]), role) + "\n"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate,
    turns_per_block: int = TURNS_PER_BLOCK,
    max_part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows as `FORMATTED_SCHEMA` rows, shuffling the texts once.

    A typical conversation becomes one row in block 0, flagged `is_whole`. A very large one is distributed across
    tasks in blocks of `turns_per_block` turn numbers, and each block is split at turn boundaries into parts of about
    `max_part_chars`. Ordering the rows by `(block, part)` reconstructs the conversation. A block skewed by duplicate
    or null turn numbers is also distributed across tasks, which leaves gaps in its part numbers.

    Null roles and texts are treated as empty. Null turn numbers sort last. Ties are broken by role and text, and
    duplicate rows are kept as repeated turns. Rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input gives an empty result.
    """
    df = turns_df.select(
        F.col("conv_id").cast("bigint"),
        F.coalesce(F.expr(f"turn DIV {turns_per_block}"), F.lit(2**63 - 1)).alias(
            "block"
        ),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    df = _split_oversized_blocks(df, turns_per_block).select(*RUN, *TURN_ORDER)
    continuation_df = df.where("block <> 0 OR first_part <> 0").selectExpr(
        "conv_id", "0L AS block", "0L AS first_part"
    )
    df = df.unionByName(continuation_df.distinct(), allowMissingColumns=True)
    sorted_df = df.repartition(*RUN).sortWithinPartitions(
        *map(F.asc_nulls_last, df.columns)
    )
    format_parts = partial(_format_parts, template, max_part_chars)
    return sorted_df.drop("turn").mapInArrow(
        format_parts, from_arrow_schema(FORMATTED_SCHEMA)
    )


def _split_oversized_blocks(df: DataFrame, run_length: int) -> DataFrame:
    """Split skewed blocks into runs of consecutive rows. `first_part` is the run's offset in its block, 0 if unsplit."""
    keyed_df = df.withColumns(
        {"key": F.struct("conv_id", "block"), "first_part": F.expr("0L")}
    )
    skewed_keys_df, n_skewed_keys = materialize_counted(
        keyed_df.groupBy("key")
        .count()
        .where(f"count > {BLOCK_SKEW_FACTOR * run_length}")
    )
    if not n_skewed_keys:
        return keyed_df
    # Duplicate rows need a materialized unique id as a tiebreaker, or they would all be sorted by one task.
    skewed_df = materialize(
        keyed_df.join(skewed_keys_df, "key", "left_semi").withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    ranked_df = with_group_ordinal(
        skewed_df, ["key"], [*map(F.asc_nulls_last, TURN_ORDER), "copy"], "place"
    )
    runs_df = ranked_df.withColumn(
        "first_part", F.expr(f"place - place % {run_length}")
    )
    return keyed_df.join(skewed_keys_df, "key", "left_anti").unionByName(
        runs_df.select(*keyed_df.columns)
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _count_turn_chars(turn: tuple) -> float:
    """Return a turn's size in characters, or infinity for the continuation marker so that it gets its own part."""
    return (
        inf
        if turn == CONTINUATION_MARKER
        else len(TURN_START) + len(TURN_END) + sum(map(len, turn))
    )


def _parts(
    rows: Iterator[tuple], max_part_chars: int
) -> Iterator[tuple[tuple, list[tuple[str, str]]]]:
    """Yield the `(conv_id, block, part, is_whole)` key and the turns of each part."""
    for (conv_id, block, first_part), run_rows in groupby(
        rows, key=itemgetter(0, 1, 2)
    ):
        turn_batches = batch_by_size(
            map(itemgetter(3, 4), run_rows), _count_turn_chars, max_part_chars
        )
        for part, (turns, next_turns) in enumerate(
            pairwise(chain(turn_batches, [None])), first_part
        ):
            if turns != [CONTINUATION_MARKER]:
                yield (
                    conv_id,
                    block,
                    part,
                    block == part == 0 and not next_turns,
                ), turns


def _format_parts(
    template: ChatTemplate, max_part_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = _parts(_rows(batches), max_part_chars)
    for part_batch in batch_by_size(
        parts, lambda part: sum(map(_count_turn_chars, part[1])), SLICE_BYTES
    ):
        keys, chats = zip(*part_batch, strict=True)
        texts, ids, masks = zip(*template.assemble(chats), strict=True)
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, np.concatenate(values))
            for values in (ids, masks)
        )
        yield pa.record_batch(
            [*zip(*keys, strict=True), texts, *list_arrays], FORMATTED_SCHEMA
        )


def decode_turns(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add a `turns` column of `(role, text, loss_text)` structs decoded from each row's token ids."""
    turns_type = pa.list_(
        pa.struct(dict.fromkeys(["role", "text", "loss_text"], pa.string()))
    )

    def decode_slice(id_lists: pa.Array, masks: pa.Array) -> pa.Array:
        ids, mask = (
            list_array.flatten().to_numpy(zero_copy_only=False)
            for list_array in (id_lists, masks)
        )
        cumulative_turns = np.searchsorted(
            np.flatnonzero(ids == template.end_id), np.cumsum(id_lists.value_lengths())
        )
        decoded_turns = template.turns(ids, mask)
        return pa.array(
            [
                list(islice(decoded_turns, count))
                for count in np.diff(cumulative_turns, prepend=0)
            ],
            turns_type,
        )

    @F.arrow_udf("array<struct<role: string, text: string, loss_text: string>>")
    def decode_turns_udf(ids: pa.Array, masks: pa.Array) -> pa.Array:
        chunks = [
            decode_slice(ids[row_range], masks[row_range])
            for row_range in split_ranges_by_size(
                ids.value_lengths(), MAX_IDS_PER_BATCH
            )
        ]
        return pa.chunked_array(chunks, turns_type).combine_chunks()

    return formatted_df.withColumn("turns", decode_turns_udf("input_ids", "loss_mask"))


def audit_conversations(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    r"""Compute per-conversation digests of the training input, for validation against the source.

    `turns_sha256` covers `role\ntext\n` of every turn, and `loss_sha256` covers all text included in the loss.
    Single-row conversations are hashed without a shuffle. Hashing is inherently sequential, so the parts of any
    other conversation stream through one task, which keeps only the current part in memory.
    """
    transcript_sql = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    loss_text_sql = "array_join(turns.loss_text, '')"
    digests_sql = f"""struct(
        bigint(size(turns)) AS n_turns,
        sha2({transcript_sql}, 256) AS turns_sha256,
        bigint(length({loss_text_sql})) AS loss_chars,
        sha2({loss_text_sql}, 256) AS loss_sha256)"""
    parts_df = materialize(
        decode_turns(formatted_df, template).selectExpr(
            "conv_id",
            "block",
            "part",
            "bigint(length(text)) AS formatted_chars",
            f"if(is_whole, {digests_sql}, NULL) AS digests",
            "if(is_whole, NULL, turns) AS turns",
        )
    )
    single_part_df = parts_df.where("digests IS NOT NULL").select(
        "conv_id", "digests.*", "formatted_chars"
    )
    sorted_parts_df = (
        parts_df.where("digests IS NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "block", "part")
    )
    multipart_df = sorted_parts_df.select(
        "conv_id", "formatted_chars", "turns"
    ).mapInArrow(_digest_conversations, single_part_df.schema)
    return single_part_df.union(multipart_df)


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    digests = (
        (conv_id, _digest_conversation(parts))
        for conv_id, parts in groupby(_rows(batches), key=itemgetter(0))
    )
    for digest_batch in batched(digests, ROWS_PER_BATCH):
        conv_ids, rows = zip(*digest_batch, strict=True)
        yield pa.RecordBatch.from_pylist(rows).add_column(
            0, "conv_id", pa.array(conv_ids, pa.int64())
        )


def _digest_conversation(parts: Iterator[tuple]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, part_chars, turns in parts:
        n_turns += len(turns)
        formatted_chars += part_chars
        for turn in turns:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
            loss_hash.update(turn["loss_text"].encode())
            loss_chars += len(turn["loss_text"])
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
