import random
import re

import numpy as np
import pytest
import xxhash
from knotwork.llm.gray_index import GrayTree, find_spanning_links, with_gray_rank
from knotwork.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from knotwork.plans.frames import create_local_dataframe
from tests.llm.corpus import make_documents, edge_case_rows, prose
from tests.support import assert_same_rows, collect_rows


def to_signed_int64(code: int) -> int:
    return (code + 2**63) % 2**64 - 2**63


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def find_pairs_within_distance(codes, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a in codes
        for b in codes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def label_components(codes, edges) -> dict:
    components = {code: frozenset([code]) for code in codes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def reference_components(rows) -> list[tuple]:
    fingerprinted_rows = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    ]
    codes = {code for _, code in fingerprinted_rows}
    components = label_components(codes, find_pairs_within_distance(codes, 2))
    rows_with_id = sorted(
        (doc_id, code) for doc_id, code in fingerprinted_rows if doc_id is not None
    )
    min_id_by_component = {
        components[code]: doc_id for doc_id, code in reversed(rows_with_id)
    }
    return [
        (doc_id, code, min_id_by_component.get(components[code]))
        for doc_id, code in fingerprinted_rows
    ]


def generate_random_walk_fingerprints(seed: int) -> list[int]:
    """Generate one dense cluster and random walks in which some steps exceed the Hamming distance threshold."""
    rng = random.Random(seed)
    codes = [
        0,
        2**64 - 1,
        *(1 << a | 1 << b for a, b in (rng.sample(range(64), 2) for _ in range(150))),
    ]
    for _ in range(60):
        codes.append(rng.getrandbits(64))
        for _ in range(8):
            codes.append(
                codes[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    return sorted({to_signed_int64(code) for code in codes})


def test_gray_rank_inverts_reflected_gray_code(spark):
    ranks = [0, 1, 2, 3, 77, 2**63 - 1, 2**63, 2**64 - 1]
    codes = create_local_dataframe(
        spark, [(to_signed_int64(rank ^ rank >> 1),) for rank in ranks], "code bigint"
    )
    assert [rank + 2**63 for _, rank in collect_rows(with_gray_rank(codes))] == ranks


def test_gray_tree_search_matches_brute_force():
    codes = generate_random_walk_fingerprints(1)
    unsigned = np.array(codes).view(np.uint64)
    batches = GrayTree(unsigned).search(unsigned, 3, lead_bits=0)
    pairs = [
        (codes[a], codes[b])
        for query_indices, match_indices in batches
        for a, b in zip(query_indices, match_indices, strict=True)
    ]
    assert sorted(pairs) == find_pairs_within_distance(codes, 3)


@pytest.mark.parametrize(("max_distance", "block_codes"), [(2, 5), (3, 200)])
def test_spanning_links_preserve_connected_components_across_blocks(
    spark, max_distance, block_codes
):
    codes = generate_random_walk_fingerprints(2)
    edges = find_spanning_links(
        create_local_dataframe(spark, [(code,) for code in codes], "code bigint"),
        max_distance,
        block_codes,
    )
    assert label_components(codes, collect_rows(edges)) == label_components(
        codes, find_pairs_within_distance(codes, max_distance)
    )


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    original = prose("original", 5000)
    rows = [
        *edge_case_rows(),
        *((n, original.upper().replace("É", "é")) for n in range(10, 400)),
        (4, original + " more"),
    ]
    documents = make_documents(spark, rows)
    groups = find_near_duplicate_groups(documents).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(
        groups,
        [
            (doc_id, to_signed_int64(code), component_id)
            for doc_id, code, component_id in reference_components(rows)
        ],
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [rows[position] for position in (0, 3, 4, 5, 7, 8, 10, 11, -1)],
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
