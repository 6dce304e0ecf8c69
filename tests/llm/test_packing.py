import os
import random
import zlib
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from knotwork.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    find_best_fit_subset,
    pack_pieces,
    plan_sequences,
)
from knotwork.llm.tokens import TokenEncoder, ids_to_bytes
from knotwork.plans.frames import create_local_dataframe
from tests.llm.corpus import make_documents, edge_case_rows
from tests.support import assert_same_rows, group_by_key, collect_rows


@pytest.fixture(scope="module")
def encoder() -> TokenEncoder:
    return TokenEncoder()


def reference_token_ids(encoder: TokenEncoder, text: str | None) -> list[int]:
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_chunks(encoder: TokenEncoder, rows, capacity: int):
    for doc_id, text in rows:
        ids = [*reference_token_ids(encoder, text), 0]
        starts = sorted({0, *range(len(ids) % capacity, len(ids), capacity)})
        for piece, (start, end) in enumerate(
            zip(starts, [*starts[1:], len(ids)], strict=True)
        ):
            yield doc_id, piece, start, end - start, ids_to_bytes(ids[start:end])


def count_contiguous_sequences(packed, capacity: int) -> int:
    sequences = group_by_key(
        (row[0], row[1:])
        for row in sorted(
            collect_rows(packed.select("sequence_id", "offset", "length"))
        )
    )
    for spans in sequences.values():
        *offsets, total = accumulate([0, *(length for _, length in spans)])
        assert [offset for offset, _ in spans] == offsets and total <= capacity
    return len(sequences)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(file):
    encoder = TokenEncoder(f"{os.environ['TOKENIZER_DIR']}/{file}")
    rng = random.Random(1)
    parts = [
        "the",
        "é",
        "'s",
        "1",
        "!",
        " ",
        " ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "😀",
        "<|endoftext|>",
    ]
    parts += [".", ",", "'"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    assert encoder.encode(pa.array(["skipped", *texts])[1:]) == [
        ids_to_bytes(reference_token_ids(encoder, text)) for text in texts
    ]


def test_best_fit_subset_is_optimal():
    rng = random.Random(2)
    for _ in range(200):
        lengths, capacity = rng.choices(range(1, 30), k=8), rng.randrange(60)
        subset_sums = (
            sum(subset) for size in range(9) for subset in combinations(lengths, size)
        )
        selected = find_best_fit_subset(Counter(lengths), capacity)
        assert sum(selected) == max(
            total for total in subset_sums if total <= capacity
        ) and Counter(selected) <= Counter(lengths)


def test_plan_fills_sequences_and_stays_compact_for_large_counts():
    n = 10**12
    plan = list(plan_sequences({5: 4 * n, 4: 8 * n, 3: 4 * n, 2: 8 * n}, 10))
    assert plan == [
        ({5: 2}, 2 * n),
        ({4: 1, 3: 2}, 2 * n),
        ({4: 2, 2: 1}, 3 * n),
        ({2: 5}, n),
    ]


def test_edge_case_rows_round_trip_through_packing(spark, encoder):
    rows = [*edge_case_rows(), (1, " a" * 63), (2, " a" * 64), (3, " a" * 127)]
    packed = pack_pieces(
        split_into_pieces(make_documents(spark, rows), encoder, 64).selectExpr(
            "*", "1 row_id", "2 offset"
        ),
        64,
    )
    assert_same_rows(
        packed.select("doc_id", "piece", "start", "length", "ids"),
        reference_chunks(encoder, rows, 64),
    )
    sequences = dict(
        collect_rows(assemble_sequences(packed).select("sequence_id", "ids"))
    )
    assert len(sequences) == count_contiguous_sequences(packed, 64)
    for sequence_id, offset, ids in collect_rows(
        packed.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id].startswith(ids, 4 * offset)


def test_accepts_empty_input_and_rejects_oversized_pieces(spark, encoder):
    assert (
        pack_pieces(split_into_pieces(make_documents(spark, []), encoder)).count() == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_local_dataframe(
                spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            8,
        )
