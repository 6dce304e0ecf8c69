"""Merkle manifests: one root digest that commits to a whole dataset, plus a short inclusion proof per document.

Each source has its own tree over its documents, ordered by ID, so it can be verified or replaced independently.
The per-source roots, ordered by source, are the leaves of a top-level tree that produces the dataset root.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.bitmap_ranks import with_ranks
from knotwork.llm.hash_trees import PROOF_TYPE, MerkleForest, build_proof_root_sql
from knotwork.plans.ordinals import number_rows
from knotwork.plans.workspace import materialize


@dataclass(frozen=True)
class ManifestLayout:
    """The ordered columns hashed into each leaf, and the number of children per node."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    arity: int = 3

    def leaf(self, column_overrides: Mapping[str, str] | None = None) -> str:
        """Return SQL for a row's leaf digest. Each field is encoded as `<byte length>:<text>`, or `-` if null.

        `column_overrides` maps field names to alternative columns to read them from.
        """
        values = (
            f"string(`{(column_overrides or {}).get(name, name)}`)"
            for name in self.fields
        )
        encoded_fields = (
            f"coalesce(concat(octet_length({value}), ':', {value}), '-')"
            for value in values
        )
        return f"sha2(concat({', '.join(encoded_fields)}), 256)"


def build_manifest(
    documents_df: DataFrame,
    layout: ManifestLayout = ManifestLayout(),
    copy_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return `(doc_id, source, position, leaf, subroot, root, proof)` per row. Text is read once and never shuffled.

    `copy_cols` maps fields to columns holding a second copy to verify. If given, each entry also has a `folded_root`,
    recomputed from that copy and the proof, and a `verified` flag that is true if it matches the root.

    Text is hashed in full, and nulls hash differently from empty values. The null source sorts first, as do null IDs
    within a source. Rows with duplicate IDs become separate leaves, ordered by digest. Other columns are ignored,
    and empty input produces an empty manifest.
    """
    copies_match_sql = " AND ".join(
        [
            "true",
            *(f"`{field}` <=> `{copy}`" for field, copy in (copy_cols or {}).items()),
        ]
    )
    leaves_df = documents_df.selectExpr(
        "struct(source) AS group",
        "bigint(doc_id) AS id",
        f"{layout.leaf()} AS digest",
        f"if({copies_match_sql}, NULL, {layout.leaf(copy_cols)}) AS other_digest",
    )
    source_trees = MerkleForest(
        with_ranks(materialize(leaves_df), tie_break="digest"), layout.arity
    )
    subroots_df, source_count = number_rows(source_trees.roots(), ["group"], "position")
    top_tree = MerkleForest(
        subroots_df.selectExpr(
            "0 AS group",
            "position",
            f"{source_count}L AS size",
            "digest",
            "group AS tree",
        ),
        layout.arity,
    )
    root_df = top_tree.roots().selectExpr(
        "group", "digest AS root", f"CAST(array() AS {PROOF_TYPE}) AS proof"
    )
    subroot_proofs_df = top_tree.with_proofs(root_df).selectExpr(
        "tree AS group", "digest AS subroot", "root", "proof"
    )
    entries_df = source_trees.with_proofs(materialize(subroot_proofs_df))
    columns = [
        "id AS doc_id",
        "group.source",
        "position",
        "digest AS leaf",
        "subroot",
        "root",
        "proof",
    ]
    if not copy_cols:
        return entries_df.selectExpr(*columns)
    recomputed_df = entries_df.selectExpr(
        *columns,
        f"{build_proof_root_sql('coalesce(other_digest, digest)', 'proof')} AS folded_root",
    )
    return recomputed_df.withColumn("verified", F.expr("folded_root = root"))


def verify_documents(
    documents_df: DataFrame,
    manifest_df: DataFrame,
    root: str,
    layout: ManifestLayout = ManifestLayout(),
) -> DataFrame:
    """Return `(doc_id, leaf, status)` for each distinct leaf in the documents or manifest. Only `root` is trusted.

    A document is `verified` if its manifest proof resolves to `root`, `unproven` if it resolves to a different root,
    and `unlisted` if it has no manifest entry. A manifest leaf with no matching document is `missing`, so a modified
    document produces one `unlisted` row and one `missing` row.
    """
    actual_df = documents_df.selectExpr(
        "bigint(doc_id) AS held_id", f"{layout.leaf()} AS leaf", "true AS is_held"
    ).distinct()
    is_proven = F.bool_or(
        F.expr(build_proof_root_sql("leaf", "proof")).eqNullSafe(root)
    ).alias("is_proven")
    expected_df = manifest_df.groupBy("leaf").agg(
        F.min("doc_id").alias("listed_id"), is_proven
    )
    status_sql = """CASE WHEN is_held IS NULL THEN 'missing' WHEN is_proven IS NULL THEN 'unlisted'
        WHEN is_proven THEN 'verified' ELSE 'unproven' END AS status"""
    return actual_df.join(expected_df, "leaf", "full").selectExpr(
        "if(is_held, held_id, listed_id) AS doc_id", "leaf", status_sql
    )
