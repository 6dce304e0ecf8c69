"""Detect faults in conversations and repair their structure with minimum-cost edits.

Each task processes one *segment* at a time, and nearly every conversation fits in a single segment. Longer ones are
split into segments that are solved independently for every possible entry state. Only these small transition tables
are aggregated to choose the boundary states, so the result is the same as solving the conversation unsplit. Text
stays in the JVM; the dynamic programming step receives only a role initial and a fault code per turn.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from knotwork.functions.text import string_literal
from knotwork.llm import role_edits
from knotwork.llm.role_edits import (
    BLANK,
    CLOSED,
    DUPLICATE,
    NOBODY,
    SOUND,
    TRUNCATED,
    SegmentTransition,
    EditCosts,
)
from knotwork.plans.ordinals import with_ordinal
from knotwork.plans.workspace import materialize, materialize_counted

WHITESPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = ".!?"
FAULT_CODES = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
VALID_ROLE_PAIRS = ("su", "ua", "au")
TRANSITIONS_TYPE = "array<struct<entry: int, exit: int, cost: bigint, n_turns: int>>"
PATH_TYPE = "array<struct<segment: bigint, entry: int, exit: int, first_turn: bigint>>"
EDITS_TYPE = (
    "cost bigint, audit string, outcome array<struct<index: int, role: string>>"
)


@dataclass(frozen=True)
class RepairConfig:
    """Edit costs and the maximum number of turns per segment. The segment size never affects results."""

    costs: EditCosts = EditCosts()
    segment_turns: int = 256


def repair_conversations(
    conversations: DataFrame, config: RepairConfig = RepairConfig()
) -> DataFrame:
    """Return repaired `(conv_id, turn, role, text)` rows, renumbered from 0, with `edit` and `former_turn` columns.

    Rows are ordered by turn (nulls first), then by role and text. Each row gets the first fault that applies: *blank*
    if it contains only whitespace, *duplicate* if an earlier row has the same role and text, or *truncated* if it does
    not end in one of `SENTENCE_TERMINATORS`. Blank and duplicate rows are always deleted. Roles are identified by
    their first letter, and inserted turns have empty text.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Texts are compared
    in full, other columns are ignored, and empty input produces an empty result.
    """
    turns = _repair_segments(conversations, config).selectExpr(
        "*", "posexplode(turns) AS (place, said)"
    )
    return turns.selectExpr(
        "conversation.conv_id", "first_turn + place AS turn", "said.*"
    )


def build_repair_report(
    conversations: DataFrame,
    config: RepairConfig = RepairConfig(),
    expected: DataFrame | None = None,
) -> DataFrame:
    r"""Summarize the faults that `repair_conversations` detects and the edits it applies, per conversation.

    `gaps` counts missing turn numbers between the first and last turn, and is null on 64-bit overflow. The remaining
    columns are the row count per fault, the number of `illegal` adjacent role pairs, the `cost` and `audit` trail of
    the edits, and the SHA-256 of the repaired `role:text` lines joined by `\n`. A `conv_id` in `expected` that has no
    rows is reported as an empty conversation.
    """
    lines_expr = r"array_join(transform(turns, said -> concat(said.role, ':', said.text)), '\n') AS lines"
    segments = _repair_segments(conversations, config).selectExpr(
        "* EXCEPT (turns)", lines_expr
    )
    summary_cols = ("conversation", "initials", "faults", "cost", "audit")
    unsplit_df = segments.where("is_whole").selectExpr(
        *summary_cols, "sha2(lines, 256) AS repaired_sha256"
    )
    split_df = (
        segments.where("NOT is_whole")
        .repartition("conversation")
        .sortWithinPartitions("conversation", "segment")
    )
    summaries = unsplit_df.union(
        split_df.select(*summary_cols, "lines").mapInArrow(
            _merge_segments, unsplit_df.schema.toNullable()
        )
    )

    turn_numbers = conversations.select("conv_id", "turn")
    turn_numbers = (
        turn_numbers
        if expected is None
        else turn_numbers.unionByName(
            expected.select("conv_id"), allowMissingColumns=True
        )
    )
    gaps_expr = "zeroifnull(CAST(max(turn) AS decimal(21)) - min(turn) + 1 - count(DISTINCT turn))"
    valid_pairs_expr = f"regexp_count(initials, '(?={'|'.join(VALID_ROLE_PAIRS)})')"
    return (
        turn_numbers.groupBy(F.struct("conv_id").alias("conversation"))
        .agg(F.expr(gaps_expr).try_cast("bigint").alias("gaps"))
        .join(summaries, "conversation", "left")
        .fillna(
            {
                "initials": "",
                "faults": "",
                "cost": 0,
                "audit": "",
                "repaired_sha256": hashlib.sha256().hexdigest(),
            }
        )
        .selectExpr(
            "conversation.conv_id",
            "gaps",
            *(
                f"bigint(regexp_count(faults, '{code}')) AS {name}"
                for name, code in FAULT_CODES.items()
            ),
            f"greatest(length(initials) - 1, 0L) - {valid_pairs_expr} AS illegal",
            "cost",
            "audit",
            "repaired_sha256",
        )
    )


def _repair_segments(conversations: DataFrame, config: RepairConfig) -> DataFrame:
    """Return each segment with its repaired `turns` and the `cost` and `audit` trail of its edits."""

    def compute_edits(
        initials: str, faults: str, entry_state: int, exit_state: int
    ) -> tuple:
        cost, audit = role_edits.find_min_cost_edits(
            initials, faults, entry_state, exit_state, config.costs
        )
        return cost, audit, list(role_edits.outcome(audit, initials, entry_state))

    repaired_turns_expr = """transform(outcome, step -> struct(
        coalesce(step.role, get(turns, step.index).role) AS role,
        coalesce(get(turns, step.index).text, '') AS text,
        CASE WHEN step.index IS NULL THEN 'insert' WHEN step.role IS NULL THEN 'keep' ELSE 'rerole' END AS edit,
        get(turns, step.index).turn AS former_turn))"""
    edits_col = _make_row_udf(compute_edits, EDITS_TYPE, remember=True)(
        "initials", "faults", "entry", "exit"
    )
    return (
        _plan_segments(conversations, config)
        .select("*", F.inline(F.array(edits_col)))
        .withColumn("turns", F.expr(repaired_turns_expr))
    )


def _plan_segments(conversations: DataFrame, config: RepairConfig) -> DataFrame:
    """Return the segments from `_detect_faults` with their entry state, exit state and first repaired turn number."""
    turns_df = conversations.selectExpr(
        "struct(conv_id) AS conversation",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    turn_counts = turns_df.groupBy("conversation").count()
    oversized_keys, n_oversized = materialize_counted(
        turn_counts.where(f"count > {config.segment_turns}").select("conversation")
    )
    unsplit_turns_df = (
        turns_df.join(oversized_keys, "conversation", "left_anti")
        if n_oversized
        else turns_df
    )
    unsplit_df = _detect_faults(
        unsplit_turns_df.selectExpr("*", "0L AS segment", "false AS said_before")
    ).selectExpr(
        "*",
        f"{NOBODY} AS entry",
        f"{CLOSED} AS exit",
        "0L AS first_turn",
        "true AS is_whole",
    )
    if not n_oversized:
        return unsplit_df
    split_df = materialize(
        _detect_faults(
            _assign_segments(
                turns_df.join(oversized_keys, "conversation", "left_semi"),
                config.segment_turns,
            )
        )
    )
    planned_df = split_df.join(
        _compute_best_paths(split_df, config.costs), ["conversation", "segment"]
    )
    return unsplit_df.unionByName(planned_df.withColumn("is_whole", F.lit(False)))


def _assign_segments(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    """Assign rows to segments by their global sort position and flag duplicates of earlier rows."""
    with_ids_df = materialize(
        turns_df.withColumn("serial", F.monotonically_increasing_id())
    )
    ranked_df = with_ordinal(
        with_ids_df, ["conversation", "turn", "role", "text", "serial"], "place"
    )
    first_occurrences = ranked_df.groupBy(
        "conversation", "role", F.sha2("text", 256)
    ).agg(F.min("place").alias("first_place"))
    return ranked_df.join(
        first_occurrences.select("first_place"), F.expr("place = first_place"), "left"
    ).selectExpr(
        *turns_df.columns,
        f"place div {segment_turns} AS segment",
        "first_place IS NULL AS said_before",
    )


def _detect_faults(turns_df: DataFrame) -> DataFrame:
    """Collect each segment's sorted `turns` and encode them as `initials` and `faults`, one character per turn."""
    last_char_expr = (
        f"right(trim(TRAILING {string_literal(WHITESPACE)} FROM text), 1) AS ending"
    )
    fault_expr = f"""CASE
        WHEN said.ending = '' THEN '{BLANK}'
        WHEN said.said_before OR exists(slice(turns, 1, place), earlier ->
            earlier.role = said.role AND earlier.text = said.text) THEN '{DUPLICATE}'
        WHEN contains('{SENTENCE_TERMINATORS}', said.ending) THEN '{SOUND}' ELSE '{TRUNCATED}' END"""
    return (
        turns_df.repartition("conversation", "segment")
        .groupBy("conversation", "segment")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(turn, role, text, said_before, {last_char_expr}))) AS turns"
            )
        )
        .selectExpr(
            "*",
            "array_join(transform(turns, said -> rpad(said.role, 1)), '') AS initials",
            f"array_join(transform(turns, (said, place) -> {fault_expr}), '') AS faults",
        )
    )


def _compute_best_paths(segments: DataFrame, costs: EditCosts) -> DataFrame:
    def find_best_path(segment_rows: list[dict]) -> list[tuple]:
        path = role_edits.select_best_transitions(
            [
                [SegmentTransition(**transition) for transition in row["ways"]]
                for row in segment_rows
            ],
            costs,
        )
        turn_offsets = accumulate(
            (transition.n_turns for transition in path), initial=0
        )
        return [
            (row["segment"], *transition[:2], offset)
            for row, transition, offset in zip(
                segment_rows, path, turn_offsets, strict=False
            )
        ]

    transitions_udf = _make_row_udf(
        lambda initials, faults: role_edits.compute_transitions(
            initials, faults, costs
        ),
        TRANSITIONS_TYPE,
    )
    return (
        segments.select(
            "conversation",
            F.struct(
                "segment", transitions_udf("initials", "faults").alias("ways")
            ).alias("part"),
        )
        .groupBy("conversation")
        .agg(F.sort_array(F.collect_list("part")).alias("parts"))
        .select(
            "conversation", F.inline(_make_row_udf(find_best_path, PATH_TYPE)("parts"))
        )
    )


def _make_row_udf(
    row_func: Callable, result_type: str, remember: bool = False
) -> Callable[..., Column]:
    """Wrap a row-wise function as an Arrow UDF. If `remember` is set, results are memoized within each batch."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        values = (column.to_pylist() for column in columns)
        return pa.array(
            map(cache(row_func) if remember else row_func, *values), arrow_type
        )

    return F.arrow_udf(apply_to_batch, data_type)


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge segments into one summary per conversation. Hashing is sequential, so text is streamed, not retained."""
    rows = (
        (batch.schema, batch.slice(row, 1).to_pylist()[0])
        for batch in batches
        for row in range(len(batch))
    )
    for (schema, conversation), group in groupby(
        rows, key=lambda row: (row[0], row[1]["conversation"])
    ):
        digest, separator, segments = hashlib.sha256(), "", []
        for _, segment in group:
            if lines := segment.pop("lines"):
                digest.update((separator + lines).encode())
                separator = "\n"
            segments.append(segment)
        merged = {
            name: "".join(map(itemgetter(name), segments))
            for name in ("initials", "faults", "audit")
        }
        merged |= {
            "conversation": conversation,
            "cost": sum(map(itemgetter("cost"), segments)),
        }
        summary = pa.RecordBatch.from_pylist(
            [merged | {"lines": digest.hexdigest()}], schema
        )
        yield summary.rename_columns({"lines": "repaired_sha256"})
