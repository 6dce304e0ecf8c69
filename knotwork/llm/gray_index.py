"""Link 64-bit codes within a small Hamming distance using Gray-ordered trees (based on Tang et al., 2015).

Adjacent codes in Gray order share most of their leading bits. Each tree node stores the bits common to all codes
in its subtree as a mask and a pattern. A search accumulates the Hamming distance to these patterns as it descends
and prunes a subtree as soon as the distance exceeds the threshold.

With a single sort order, each block of codes would be compared with hundreds of others. The codes are therefore
indexed under `max_distance + 1` bit rotations, each with a different prefix. Two matching codes share the whole prefix
in at least one rotation, so a search can also prune on prefix mismatches. This mostly limits comparisons to
neighbouring blocks.

Tree levels above the blocks are DataFrames joined by Spark. Levels within a block are arrays local to a task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.plans.frames import partition_by
from knotwork.plans.ordinals import number_rows
from knotwork.plans.workspace import materialize

CODE_BITS = 64
CODES_PER_BLOCK = 2**14
TABLE_FAN_OUT = 32
ARRAY_FAN_OUT = 4
SEARCHES_PER_BATCH = 2**16


def find_spanning_links(
    codes_df: DataFrame, max_distance: int, block_size: int = CODES_PER_BLOCK
) -> DataFrame:
    """Return `(src, dst)` edges with the same connected components as all pairs within `max_distance` bits.

    Expects distinct `(code)` rows. Every matching pair is found, but each task emits only a spanning forest of its
    pairs, so the edge count of a dense cluster is linear in its size.
    """
    if not 0 <= max_distance < CODE_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {CODE_BITS - 1}, not {max_distance}."
        )
    lead_bits = CODE_BITS // (max_distance + 1)
    blocks_df, max_block_id = _build_gray_blocks(
        codes_df, [i * lead_bits for i in range(max_distance + 1)], block_size
    )
    pairs_df = _find_candidate_block_pairs(
        blocks_df.drop("codes"), max_block_id, max_distance, lead_bits
    )
    for side in ("a", "b"):
        pairs_df = pairs_df.join(
            blocks_df.selectExpr("turn", f"node AS {side}", f"codes AS {side}_codes"),
            ["turn", side],
        )
    link_blocks = partial(_link_blocks, max_distance, lead_bits)
    return partition_by(pairs_df, "turn", "a", "b").mapInArrow(
        link_blocks, "src bigint, dst bigint"
    )


def with_gray_rank(df: DataFrame) -> DataFrame:
    """Add the `rank` of `code` in the reflected Gray sequence, offset by -2**63 so it sorts as a signed integer."""
    df = df.withColumn("rank", F.col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn("rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})"))
    return df.withColumn("rank", F.expr("rank ^ shiftleft(1L, 63)"))


def _build_gray_blocks(
    codes_df: DataFrame, rotations: list[int], block_size: int
) -> tuple[DataFrame, int]:
    """Group the codes, rotated left by `turn` bits, into Gray-ordered blocks.

    Returns `(turn, node, all_set, any_set, codes)` rows and an upper bound on the block ID.
    """
    rotated_df = codes_df.select(
        "code", F.explode(F.lit(rotations)).alias("turn")
    ).withColumn(
        "code",
        F.expr(f"shiftleft(code, turn) | shiftrightunsigned(code, {CODE_BITS} - turn)"),
    )
    numbered_df, row_count = number_rows(
        with_gray_rank(rotated_df), ["turn", "rank"], "position"
    )
    blocks_df = numbered_df.groupBy(
        "turn", F.expr(f"position DIV {block_size}").alias("node")
    ).agg(
        F.bit_and("code").alias("all_set"),
        F.bit_or("code").alias("any_set"),
        F.sort_array(F.collect_list(F.struct("rank", "code")))["code"].alias("codes"),
    )
    return materialize(blocks_df), row_count // block_size


def _find_candidate_block_pairs(
    nodes_df: DataFrame, max_node_id: int, max_distance: int, lead_bits: int
) -> DataFrame:
    """Return the `(turn, a, b)` node pairs of one level, with `a <= b`, whose common bits do not rule out a match."""
    if not max_node_id:
        return nodes_df.selectExpr("turn", "node AS a", "node AS b")
    parent_sql = f"node DIV {TABLE_FAN_OUT}"
    parents_df = nodes_df.groupBy("turn", F.expr(parent_sql).alias("node")).agg(
        F.bit_and("all_set").alias("all_set"), F.bit_or("any_set").alias("any_set")
    )
    pairs_df = _find_candidate_block_pairs(
        parents_df, max_node_id // TABLE_FAN_OUT, max_distance, lead_bits
    )
    for side in ("a", "b"):
        child_sql = f"struct(node, all_set AS pattern, ~(all_set ^ any_set) AS mask) AS {side}_child"
        pairs_df = pairs_df.join(
            nodes_df.selectExpr("turn", f"{parent_sql} AS {side}", child_sql),
            ["turn", side],
        )
    diff_bits_sql = "(a_child.pattern ^ b_child.pattern) & a_child.mask & b_child.mask"
    return (
        pairs_df.where(
            f"a_child.node <= b_child.node AND bit_count({diff_bits_sql}) <= {max_distance}"
        )
        .where(f"shiftrightunsigned({diff_bits_sql}, {CODE_BITS - lead_bits}) = 0")
        .selectExpr("turn", "a_child.node AS a", "b_child.node AS b")
    )


class GrayTree:
    """Search tree over one block of Gray-ordered codes. A node's mask excludes bits covered by its ancestors."""

    def __init__(self, codes: np.ndarray):
        all_set = any_set = codes
        self._levels = []
        while len(all_set) > 1:
            pattern = all_set
            common_mask = ~(all_set ^ any_set)
            offsets = np.arange(0, len(pattern), ARRAY_FAN_OUT)
            all_set = np.bitwise_and.reduceat(all_set, offsets)
            any_set = np.bitwise_or.reduceat(any_set, offsets)
            self._levels.append(
                (
                    pattern,
                    common_mask
                    & np.repeat(all_set ^ any_set, ARRAY_FAN_OUT)[: len(pattern)],
                )
            )
        self._levels.append((all_set, ~(all_set ^ any_set)))

    def search(
        self, queries: np.ndarray, max_distance: int, lead_bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and code indices for pairs within `max_distance` that share the first `lead_bits`."""
        prefix_mask = np.uint64(2**CODE_BITS - 2 ** (CODE_BITS - lead_bits))
        zeros = np.zeros(len(queries), np.int64)
        stack = [
            (
                len(self._levels) - 1,
                np.arange(len(queries)),
                zeros,
                zeros.astype(np.uint8),
            )
        ]
        while stack:
            level, query_idx, node_idx, distance = stack.pop()
            patterns, masks = self._levels[level]
            diff_bits = (
                queries[query_idx] ^ patterns.take(node_idx, mode="clip")
            ) & masks.take(node_idx, mode="clip")
            distance = distance + np.bitwise_count(diff_bits)
            candidates = np.flatnonzero(
                (distance <= max_distance)
                & (diff_bits & prefix_mask == 0)
                & (node_idx < len(patterns))
            )
            if not level:
                yield query_idx[candidates], node_idx[candidates]
                continue
            for start in range(0, len(candidates), SEARCHES_PER_BATCH):
                batch_idx = np.repeat(
                    candidates[start : start + SEARCHES_PER_BATCH], ARRAY_FAN_OUT
                )
                children = (
                    node_idx[batch_idx] * ARRAY_FAN_OUT
                    + np.arange(len(batch_idx)) % ARRAY_FAN_OUT
                )
                stack.append(
                    (level - 1, query_idx[batch_idx], children, distance[batch_idx])
                )


def _link_blocks(
    max_distance: int, lead_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pair in (pair for batch in batches for pair in batch.to_struct_array()):
        queries, indexed_codes = (
            pair[side].values.to_numpy().view(np.uint64)
            for side in ("a_codes", "b_codes")
        )
        codes, code_ids = np.unique(
            np.concatenate([queries, indexed_codes]), return_inverse=True
        )
        roots = np.arange(len(codes))
        for query_idx, match_idx in GrayTree(indexed_codes).search(
            queries, max_distance, lead_bits
        ):
            roots = _union_sets(
                roots, code_ids[query_idx], code_ids[len(queries) + match_idx]
            )
        rotation = pair["turn"].as_py()
        codes = (codes >> rotation | codes << (CODE_BITS - rotation) % CODE_BITS).view(
            np.int64
        )
        is_non_root = roots != np.arange(len(codes))
        yield pa.record_batch(
            {"src": codes[is_non_root], "dst": codes[roots[is_non_root]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each `left` and `right` pair and return every element's root."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
