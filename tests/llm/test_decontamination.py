import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from knotwork.llm.decontamination import (
    BenchmarkBlock,
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    summarize_leaked_items,
)
from knotwork.llm.suffix_array import SuffixArray
from knotwork.plans.frames import create_local_dataframe
from tests.llm.corpus import make_documents, edge_case_rows, prose
from tests.support import assert_same_rows, group_by_key

ITEM_COLUMNS = "item_id bigint, text string"
SUMMARY_EXPRESSIONS = (
    "doc_id",
    "n_words",
    "n_hit",
    "sort_array(array_distinct(matches.item_id))",
    "contaminated",
)


def reference_tokenize(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_overlap(rows, items, width: int = 13):
    tokenized_items = [
        (item_id, words)
        for item_id, text in items
        if (words := reference_tokenize(text))
    ]
    ngram_index = group_by_key(
        (words[i : i + width], item_id)
        for item_id, words in tokenized_items
        for i in range(max(len(words) - width, 0) + 1)
    )
    widths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = reference_tokenize(text)
        matches = [
            (i, n)
            for n in widths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        n_hit = len({position for i, n in matches for position in range(i, i + n)})
        item_ids = sorted(
            {item_id for i, n in matches for item_id in ngram_index[words[i : i + n]]}
        )
        yield doc_id, len(words), n_hit, item_ids, n_hit > 0 and 20 * n_hit >= len(
            words
        )


def test_suffixes_are_fully_sorted():
    rng = random.Random(1)
    for alphabet_size in (1, 2, 9):
        tokens = [*rng.choices(range(alphabet_size), k=300), alphabet_size]
        assert SuffixArray(np.array(tokens)).order.tolist() == sorted(
            range(301), key=lambda start: tokens[start:]
        )


def test_search_returns_earliest_longest_match():
    rng = random.Random(3)
    for _ in range(300):
        item, text = (rng.choices("ab", k=rng.randint(3, 40)) for _ in range(2))
        starts = ((a, b) for a in range(len(item)) for b in range(len(text)))
        length, a, b = max(
            (len(commonprefix([item[a:], text[b:]])), -a, -b) for a, b in starts
        )
        [(_, _, matches)] = BenchmarkBlock([(1, " ".join(item))], 3).search(
            pa.array([" ".join(text)])
        )
        assert matches == [(1, length, -b, -a)] * (length >= 3)


def test_long_and_repetitive_items_match_in_full():
    long_text = prose("essay", 100_000)
    block = BenchmarkBlock([(1, long_text), (2, "la " * 50_000)], 13)
    assert block.search(pa.array([f"1 2 {long_text}", "la " * 200_000])) == [
        (100_002, [(2, 100_002)], [(1, 100_000, 2, 0)]),
        (200_000, [(0, 200_000)], [(2, 50_000, 0, 0)]),
    ]


def test_shared_preamble_is_matched_once_per_document(monkeypatch):
    original_longer_match = SuffixArray.longer_match
    calls = []
    monkeypatch.setattr(
        SuffixArray,
        "longer_match",
        lambda *args: calls.append(1) or original_longer_match(*args),
    )
    preamble = prose("preamble", 30)
    block = BenchmarkBlock(
        [(n, f"item{n} {preamble} question{n}") for n in range(200)], 13
    )
    results = block.search(pa.array([f"{preamble} answer{n}" for n in range(100)]))
    assert results == [(31, [(0, 30)], [(n, 30, 0, 1) for n in range(200)])] * 100
    assert len(calls) == 100


def test_results_do_not_depend_on_shard_or_block_size(spark):
    rng = random.Random(2)

    def random_text(word_limit: int) -> str:
        return "".join(
            rng.choice("aBbÉ7") + rng.choice(" _,\n")
            for _ in range(rng.randrange(word_limit))
        )

    rows = [*edge_case_rows(), *((n, random_text(60)) for n in range(150))]
    items = [
        *((n % 20, random_text(9)) for n in range(25)),
        (30, None),
        (31, "echo " * 40),
        (32, "ONE!"),
        (33, rows[5][1]),
    ]
    documents = make_documents(spark, rows)
    benchmark = create_local_dataframe(spark, items, ITEM_COLUMNS)
    for config in (
        ContaminationConfig(window_words=4),
        ContaminationConfig(window_words=4, shard_bytes=500, block_bytes=1200),
    ):
        findings = find_contamination(documents, benchmark, config)
        assert_same_rows(
            findings.selectExpr(*SUMMARY_EXPRESSIONS),
            reference_overlap(rows, items, width=4),
        )


def test_locates_longest_matches_and_drops_documents_at_five_percent_overlap(spark):
    item_words = prose("item", 40).split()

    def make_contaminated_text(start: int, end: int, n_words: int) -> str:
        return f"{prose(n_words, n_words - (end - start))} {' '.join(item_words[start:end])}"

    rows = [
        (1, make_contaminated_text(5, 18, 260)),
        (2, make_contaminated_text(5, 18, 261)),
        (3, make_contaminated_text(2, 30, 50)),
        (4, make_contaminated_text(0, 12, 12)),
    ]
    rows += [(5, " ".join(item_words[12:24])), (3, None)]
    documents = make_documents(spark, rows).coalesce(1)
    benchmark = create_local_dataframe(spark, [(9, "-".join(item_words))], ITEM_COLUMNS)
    findings = find_contamination(documents, benchmark)
    expected_matches = [(1, 9, 13, 247, 5), (2, 9, 13, 248, 5), (3, 9, 28, 22, 2)]
    assert_same_rows(findings.selectExpr("doc_id", "inline(matches)"), expected_matches)
    assert_same_rows(summarize_leaked_items(findings), [(9, 3, 3, 28, 22, 2)])
    decontaminated = drop_contaminated(documents, benchmark)
    assert decontaminated.columns == documents.columns
    assert_same_rows(decontaminated.select("doc_id", "text"), [rows[1], *rows[3:]])
    assert drop_contaminated(documents, benchmark.limit(0)).count() == len(rows)
    assert drop_contaminated(documents.limit(0), benchmark).count() == 0
