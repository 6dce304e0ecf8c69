"""Build multiple Merkle trees in parallel, each distributed across as many tasks as it needs.

A node's position encodes the key of its *tile* and its slot in that tile. A tile is a single row that hashes several
levels locally, so a tree needs only one shuffle every few levels. Proofs are propagated down tile by tile and are
never shuffled per leaf.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.plans.frames import union_all
from knotwork.plans.workspace import materialize_with_metrics

NODE_COLUMNS = ("group", "position", "size", "digest")
MAX_TILE_SLOTS = 256
# One entry per level: the concatenated digests of a node's left siblings and of its right siblings.
PROOF_TYPE = "array<struct<left: string, right: string>>"


def build_proof_root_sql(digest_sql: str, proof_sql: str) -> str:
    """Return a SQL expression that recomputes the Merkle root from a digest and its proof."""
    return f"aggregate({proof_sql}, {digest_sql}, (below, step) -> sha2(concat(step.left, below, step.right), 256))"


class MerkleForest:
    """One Merkle tree per group of `(group, position, size, digest, ...)` leaves, with positions in `[0, size)`.

    Until a single root remains, every `arity` consecutive nodes are combined into the SHA-256 of their concatenated
    hex digests. The last parent in a level may have fewer children, or just one.
    """

    def __init__(self, leaves_df: DataFrame, arity: int):
        if not 2 <= arity <= MAX_TILE_SLOTS:
            raise ValueError(f"A node has 2 to {MAX_TILE_SLOTS} children.")
        *self._spans, self._slots = (
            arity**n
            for n in range(MAX_TILE_SLOTS.bit_length())
            if arity**n <= MAX_TILE_SLOTS
        )
        self._arity, self._tiers = arity, []
        nodes_df, unfinished = leaves_df, True
        while unfinished:
            tiles_df, metrics = materialize_with_metrics(
                self._tiles(nodes_df), unfinished="count_if(NOT is_top)"
            )
            self._tiers.append(tiles_df)
            nodes_df = tiles_df.where("NOT is_top").select(*NODE_COLUMNS)
            unfinished = metrics["unfinished"]

    def roots(self) -> DataFrame:
        """Return `(group, digest)` for the root of each tree. A single leaf is its own root."""
        return union_all(
            tiles_df.where("is_top").select("group", "digest")
            for tiles_df in self._tiers
        )

    def with_proofs(self, root_proofs_df: DataFrame) -> DataFrame:
        """Return the leaves with their inclusion proofs.

        `root_proofs_df` has one `(group, proof, ...)` row per tree. Its proof is appended to each leaf's proof, and
        its other columns are passed through.
        """
        nodes_df = None
        for tiles_df in reversed(self._tiers):
            proof_dfs = [
                tiles_df.where("is_top").drop("digest").join(root_proofs_df, "group")
            ]
            if nodes_df is not None:
                proof_dfs.append(
                    tiles_df.where("NOT is_top")
                    .join(nodes_df, ["group", "position"])
                    .drop("digest")
                )
            nodes_df = self._untiled(
                union_all(proof_dfs), root_proofs_df.drop("proof").columns
            )
        return nodes_df

    def _tiles(self, nodes_df: DataFrame) -> DataFrame:
        """Group nodes into tiles, with `nodes` in slot order and `levels` of digests. Each tile is a next-tier node."""
        node_sql = (
            f"struct({', '.join(nodes_df.drop('group', 'position', 'size').columns)})"
        )
        parents_sql = f"""transform(sequence(1, size(element_at(levels, -1)), {self._arity}),
            first -> sha2(array_join(slice(element_at(levels, -1), first, {self._arity}), ''), 256))"""
        levels_sql = f"""aggregate(filter({self._span_list}, span -> size > span), array(nodes.digest),
            (levels, span) -> array_append(levels, {parents_sql})) AS levels"""
        return (
            nodes_df.withColumn("tile", F.expr(f"position div {self._slots}"))
            .repartition("group", "tile")
            .groupBy("group", "tile", "size")
            .agg(
                F.expr(
                    f"map_from_entries(collect_list(struct(int(position % {self._slots}), {node_sql}))) AS by_slot"
                )
            )
            .selectExpr(
                "*",
                "transform(sequence(0, size(by_slot) - 1), slot -> by_slot[slot]) AS nodes",
            )
            .selectExpr(
                "group",
                "tile AS position",
                f"(size - 1) div {self._slots} + 1 AS size",
                f"size <= {self._slots} AS is_top",
                "nodes",
                levels_sql,
            )
            .selectExpr("*", "element_at(levels, -1)[0] AS digest")
        )

    def _untiled(self, tiles_df: DataFrame, passthrough_cols: list[str]) -> DataFrame:
        index_sql = f"int(slot div {self._span_list}[level])"
        left_count_sql = f"{index_sql} % {self._arity}"
        step_sql = f"""struct(array_join(slice(digests, {index_sql} - {left_count_sql} + 1, {left_count_sql}), '') AS left,
            array_join(slice(digests, {index_sql} + 2, {self._arity - 1} - {left_count_sql}), '') AS right)"""
        steps_sql = f"transform(slice(levels, 1, size(levels) - 1), (digests, level) -> {step_sql})"
        nodes_sql = f"inline(transform(nodes, (node, slot) -> struct(node, slot, {steps_sql}))) AS (node, slot, steps)"
        return tiles_df.selectExpr(
            *passthrough_cols, "position", "proof", nodes_sql
        ).selectExpr(
            *passthrough_cols,
            f"position * {self._slots} + slot AS position",
            "node.*",
            "concat(steps, proof) AS proof",
        )

    @property
    def _span_list(self) -> str:
        """SQL array of the number of tile slots spanned by one node at each level below the tile's root."""
        return f"array({', '.join(map(str, self._spans))})"
