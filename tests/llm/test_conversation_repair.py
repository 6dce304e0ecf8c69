"""Test `Trail` against lists, minimum-cost edits against brute force, and the job against a sequential reference."""

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product

import pytest

from knotwork.llm.conversation_repair import (
    RepairConfig,
    repair_conversations,
    build_repair_report,
)
from knotwork.llm.role_edits import CLOSED, NOBODY, EditCosts, find_min_cost_edits
from knotwork.llm.trails import HASH_MODULUS, Trail
from knotwork.plans.frames import create_local_dataframe
from tests.support import assert_same_rows, group_by_key, collect_rows


@pytest.mark.parametrize("modulus", [HASH_MODULUS, 3, 1])
def test_trail_ordering_matches_lists_despite_hash_collisions(modulus):
    rng = random.Random(1)
    trails = [Trail(modulus), Trail(modulus)]
    for _ in range(120):
        trails.append(
            rng.choice(trails[-15:]).extended(
                rng.choices([0, 0, 0, 1], k=rng.randint(1, 9))
            )
        )
    cases = [(trail, trail.letters()) for trail in trails]
    assert all(
        (a < b) == (a_list < b_list)
        for (a, a_list), (b, b_list) in product(cases, repeat=2)
    )


def test_extended_trail_shares_prefix():
    prefix = Trail().extended(b"KK" * 500)
    assert (
        prefix.extended(b"DIK").prefix(1000) is prefix and len(prefix.ancestors) == 10
    )


def brute_force_repair(role_codes, defect_codes, costs=EditCosts()):
    """Return `(cost, edit script, role codes)` by trying all edits left to right, memoizing each suffix's result."""

    @cache
    def repair_suffix(index, prefix_roles):
        candidates = (
            [(0, "", "")]
            if index == len(role_codes) and re.fullmatch("(s?(ua)+)?", prefix_roles)
            else []
        )
        for inserted in ("", "u", "a", "ua", "au", "uau", "aua"):
            insert_cost = costs.insert * len(inserted)
            insert_ops = "I" * len(inserted)
            if index == len(role_codes):
                candidates += (
                    [(insert_cost, insert_ops, inserted)]
                    if re.fullmatch("s?(ua)+", prefix_roles + inserted)
                    else []
                )
                continue
            truncation_cost = costs.truncated * (defect_codes[index] == "t")
            edits = [
                ("K", role_codes[index], truncation_cost),
                *(("R", role, costs.rerole + truncation_cost) for role in "ua"),
            ]
            for op, role, cost in [
                ("D", "", costs.delete),
                *(edits if defect_codes[index] in "-t" else []),
            ]:
                if re.fullmatch("s?(ua)*u?", roles := prefix_roles + inserted + role):
                    suffix = repair_suffix(index + 1, re.sub("(ua)+", "ua", roles))
                    candidates.append(
                        (
                            insert_cost + cost + suffix[0],
                            insert_ops + op + suffix[1],
                            inserted + role + suffix[2],
                        )
                    )
        return min(candidates)

    return repair_suffix(0, "")


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(2, 2, 2, 0), EditCosts(9, 5, 1, 4)]
)
def test_edit_script_minimizes_cost_and_breaks_ties_lexicographically(costs):
    rng = random.Random(2)
    cases = [
        ("".join(roles), "-" * size)
        for size in range(5)
        for roles in product("suax", repeat=size)
    ]
    for size in rng.choices(range(1, 14), k=150):
        cases.append(
            (
                "".join(rng.choices("suuuaaax", k=size)),
                "".join(rng.choices("-----bdt", k=size)),
            )
        )
    for role_codes, defect_codes in cases:
        cost, edit_script, _ = brute_force_repair(role_codes, defect_codes, costs)
        assert find_min_cost_edits(role_codes, defect_codes, NOBODY, CLOSED, costs) == (
            cost,
            edit_script,
        )


def reference_repair(rows, expected_ids=()):
    """Compute the expected repair report and repaired turns sequentially."""
    report, repaired_turns = [], []
    conversations = group_by_key(
        (conv_id, (turn, role or "", text or "")) for conv_id, turn, role, text in rows
    )
    for conv_id in {*conversations, *expected_ids}:
        turns = sorted(
            conversations[conv_id],
            key=lambda r: (r[0] is not None, r[0], r[1].encode(), r[2].encode()),
        )
        defect_codes, seen = "", set()
        for _, role, text in turns:
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            defect_codes += (
                "b"
                if not last_char
                else "d" if (role, text) in seen else "-" if last_char in ".!?" else "t"
            )
            seen.add((role, text))
        role_codes = "".join(role[:1] or "?" for _, role, _ in turns)
        cost, edit_script, new_roles = brute_force_repair(role_codes, defect_codes)
        turn_iter, role_iter, result = iter(turns), iter(new_roles), []
        for op in edit_script:
            turn, role, text = (None, None, "") if op == "I" else next(turn_iter)
            if op != "D":
                role_name = {"u": "user", "a": "assistant"}.get(next(role_iter))
                edit = {"K": "keep", "R": "rerole", "I": "insert"}[op]
                result.append(
                    (
                        conv_id,
                        len(result),
                        role if op == "K" else role_name,
                        text,
                        edit,
                        turn,
                    )
                )
        turn_numbers = {turn for turn, _, _ in turns} - {None}
        missing_turns = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            a + b not in ("su", "ua", "au") for a, b in pairwise(role_codes)
        )
        digest = hashlib.sha256(
            "\n".join(f"{row[2]}:{row[3]}" for row in result).encode()
        ).hexdigest()
        counts = (
            missing_turns if missing_turns < 2**63 else None,
            *map(defect_codes.count, "bdt"),
            invalid_transitions,
        )
        report.append((conv_id, *counts, cost, edit_script, digest))
        repaired_turns += result
    return report, repaired_turns


def malformed_conversation_rows() -> list[tuple]:
    # All turns are synthetic test data.
    rng = random.Random(3)
    roles = (
        ["user"] * 5
        + ["assistant"] * 5
        + ["system", "agent", "User", "éditeur", "", None]
    )
    texts = [
        None,
        "",
        " \t\v\n",
        "Yes.",
        "Yes.",
        "No! \r\n",
        "cut",
        "Why? ",
        "\x1c",
        "😀?",
    ]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, turn, 3, None]),
            rng.choice(roles),
            rng.choice(texts + [f"{turn}."] * 20),
        )
        for conv_id, size in [
            *((n, n % 9 + 1) for n in range(60)),
            (None, 12),
            (100, 150),
        ]
        for turn in range(size)
    ]
    rows += [(101, 5, "user", "Same.")] * 30 + [
        (102, n, "user", " ") for n in range(20)
    ]
    rows += [
        (103, -(2**63), "user", "long " * 200_000),
        (103, 2**63 - 1, "assistant", "Done."),
    ]
    return rows + [
        (104, 0, "system", "Alone."),
        *((105, n, "user", f"{n}?") for n in range(41)),
    ]


def create_conversations_df(spark, rows):
    conflicting_columns = (
        "segment",
        "conversation",
        "turns",
        "audit",
        "cost",
        "place",
        "count",
    )
    conversations = create_local_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return conversations.selectExpr(
        "*", *(f"'extra' AS {name}" for name in conflicting_columns)
    )


@pytest.mark.parametrize("segment_turns", [256, 4])
def test_report_and_repaired_turns_match_reference_regardless_of_segment_size(
    spark, segment_turns
):
    conversations = create_conversations_df(spark, malformed_conversation_rows())
    config = RepairConfig(segment_turns=segment_turns)
    expected_report, expected_turns = reference_repair(
        malformed_conversation_rows(), [7, 999]
    )
    expected_ids = create_local_dataframe(spark, [(7,), (999,)], "conv_id bigint")
    assert_same_rows(
        build_repair_report(conversations, config, expected_ids), expected_report
    )
    assert_same_rows(repair_conversations(conversations, config), expected_turns)


def test_empty_input_returns_empty_results(spark):
    empty_df = create_conversations_df(spark, [])
    assert (
        collect_rows(build_repair_report(empty_df))
        == collect_rows(repair_conversations(empty_df))
        == []
    )


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)
