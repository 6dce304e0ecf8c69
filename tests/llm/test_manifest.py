"""Test bitmap ranks against sort order and the manifest against in-memory Merkle trees."""

import hashlib
import random

import pytest

from knotwork.llm.bitmap_ranks import with_ranks
from knotwork.llm.manifest import ManifestLayout, build_manifest, verify_documents
from knotwork.plans.frames import create_local_dataframe
from knotwork.plans.workspace import materialize
from tests.llm.corpus import CONFLICTING_COLUMNS, edge_case_rows
from tests.support import assert_same_rows, group_by_key, collect_rows

DOCUMENT_COLUMNS = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    """Return the root hash and each leaf's inclusion proof, as `(left, right)` sibling hashes per level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // span
            group_start = leaf_index // span // arity * arity
            proof.append(
                (
                    "".join(nodes[group_start:node_index]),
                    "".join(nodes[node_index + 1 : group_start + arity]),
                )
            )
        nodes, span = [
            digest(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)
        ], span * arity
    return nodes[0], proofs


def reference_manifest(rows, arity=3):
    """Yield the expected `(row, position, leaf, subroot, root, proof)` for each row."""
    by_source = group_by_key(
        (row[1], row)
        for row in sorted(
            rows, key=lambda r: (r[0] is not None, r[0], compute_leaf_hash(r))
        )
    )
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        build_merkle_tree([compute_leaf_hash(row) for row in by_source[source]], arity)
        for source in sources
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    for source, (subroot, proofs), subroot_proof in zip(
        sources, trees, subroot_proofs, strict=True
    ):
        for position, (row, proof) in enumerate(
            zip(by_source[source], proofs, strict=True)
        ):
            yield row, position, compute_leaf_hash(
                row
            ), subroot, root, proof + subroot_proof


def reference_audit(rows, get_audited_row):
    for row, _, leaf, subroot, root, proof in reference_manifest(rows):
        computed_hash = compute_leaf_hash(get_audited_row(row))
        for left, right in proof:
            computed_hash = digest(left, computed_hash, right)
        yield row[0], leaf, subroot, root, digest(
            *(left + right for left, right in proof)
        ), computed_hash, computed_hash == root


def edge_case_document_rows() -> list[tuple]:
    """Return rows covering source sizes near powers of three, a wide range of IDs, and the shared edge cases."""
    rng, source_sizes = random.Random(4), {
        None: 2,
        "": 1,
        "B": 3,
        "a": 4,
        "é": 243,
        "￿": 244,
        "😀": 730,
    }
    source_sizes |= {f"small {n}": 1 for n in range(250)}
    rows = [
        (
            rng.choice([n, -n - 1, 4096 * (n + 1), rng.getrandbits(63)]),
            source,
            "en",
            n,
            f"text\n{n}",
        )
        for source, size in source_sizes.items()
        for n in range(size)
    ]
    return rows + [
        (doc_id, "odd", None, None, text) for doc_id, text in edge_case_rows()
    ]


def create_documents_df(spark, rows):
    extra_columns = (
        f"'extra' AS {name}"
        for name in [*CONFLICTING_COLUMNS, "digest", "id", "leaf", "size", "proof"]
    )
    return create_local_dataframe(spark, rows, DOCUMENT_COLUMNS).selectExpr(
        "*", *extra_columns
    )


def test_ranks_match_sort_order_without_sorting_by_id(spark):
    ids = random.Random(1).sample(range(-9000, 30_000), 6000)
    rows = [(int(n % 3 > 0), doc_id) for n, doc_id in enumerate(ids)]
    ranked = with_ranks(
        materialize(create_local_dataframe(spark, rows, "group int, id bigint")), "id"
    )
    groups = group_by_key(sorted(rows))
    assert_same_rows(
        ranked,
        [
            (g, doc_id, rank, len(doc_ids))
            for g, doc_ids in groups.items()
            for rank, doc_id in enumerate(doc_ids)
        ],
    )
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert not [
        line for line in plan.splitlines() if "Sort [" in line and "id#" in line
    ]


@pytest.mark.parametrize("arity", [3, 17])
def test_manifest_matches_reference_merkle_trees(spark, arity):
    manifest = build_manifest(
        create_documents_df(spark, edge_case_document_rows()),
        ManifestLayout(arity=arity),
    )
    assert_same_rows(
        manifest.selectExpr(
            "* EXCEPT (proof)", "transform(proof, step -> array(step.left, step.right))"
        ),
        [
            (row[0], row[1], *rest)
            for row, *rest in reference_manifest(edge_case_document_rows(), arity)
        ],
    )


def test_verification_detects_edits_deletions_and_forged_entries(spark):
    rows = [(n, "web", "en", 1, str(n)) for n in range(5)]
    manifest = materialize(build_manifest(create_documents_df(spark, rows)))
    edited_row = (1, "web", "en", 1, "x")
    injected_row = (9, "web", "en", 1, "9")
    forged_entry = manifest.where("doc_id = 0").replace(
        {compute_leaf_hash(rows[0]): compute_leaf_hash(injected_row)}
    )
    tampered_documents = create_documents_df(
        spark, [rows[0], rows[0], edited_row, rows[2], rows[3], injected_row]
    )
    assert_same_rows(
        verify_documents(
            tampered_documents, manifest.union(forged_entry), manifest.first().root
        ).select("doc_id", "status"),
        [
            (0, "verified"),
            (1, "missing"),
            (1, "unlisted"),
            (2, "verified"),
            (3, "verified"),
            (4, "missing"),
        ]
        + [(9, "unproven")],
    )


def test_empty_input_produces_empty_manifest(spark):
    assert collect_rows(build_manifest(create_documents_df(spark, []))) == []
