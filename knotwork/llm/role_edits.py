"""Find minimum-cost edits that leave a conversation empty, or as an optional system turn plus user/assistant pairs.

A dynamic programming pass over the turns tracks the best edits for each possible last speaker. The *audit* string
encodes the edits by initial: Keep, Rerole, Delete, Insert. Cost ties are broken lexicographically. Audits are stored
as `Trail`s, so they are never copied, and breaking a tie requires a search for their common prefix.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from knotwork.llm.trails import Trail

NOBODY, SYSTEM, USER, ASSISTANT, CLOSED = STATES = range(5)
NEXT_ROLE = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
INSERTS_TO_CLOSE = {NOBODY: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free. A truncated turn adds a `truncated` penalty unless deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit costs at least 1, and a truncated turn no less than a sound one."
            )


class EditMove(NamedTuple):
    source: int
    target: int
    cost: int
    letters: bytes


class SegmentTransition(NamedTuple):
    """The minimum-cost path between two states through a segment of turns, with its number of output turns."""

    entry: int
    exit: int
    cost: int
    n_turns: int


def find_min_cost_paths(
    entry_state: int, steps: Iterable[Iterable[EditMove]]
) -> dict[int, tuple[int, Trail]]:
    """Return the minimum `(cost, trail)` for each state reachable by taking one move per step."""
    best = {entry_state: (0, Trail())}
    for moves in steps:
        next_best = {}
        for source, target, cost, opcodes in moves:
            if source in best and (
                target not in next_best
                or best[source][0] + cost <= next_best[target][0]
            ):
                candidate = best[source][0] + cost, best[source][1].extended(opcodes)
                next_best[target] = (
                    min(next_best[target], candidate)
                    if target in next_best
                    else candidate
                )
        best = next_best
    return best


def find_min_cost_edits(
    initials: str, faults: str, entry_state: int, exit_state: int, costs: EditCosts
) -> tuple[int, str]:
    """Return the minimum cost and its audit between two states, given each turn's role initial and fault code."""
    steps = [
        *_steps(initials, faults, costs),
        *([_get_closing_moves(costs)] if exit_state == CLOSED else []),
    ]
    cost, trail = find_min_cost_paths(entry_state, steps)[exit_state]
    return cost, bytes(trail.letters()).decode()


def outcome(
    audit: str, initials: str, entry_state: int
) -> Iterator[tuple[int | None, str | None]]:
    """Yield the original index (None if inserted) and new role (None if unchanged) of each turn an audit outputs."""
    state = entry_state
    indices = iter(range(len(initials)))
    for opcode in audit:
        index = None if opcode == "I" else next(indices)
        if opcode != "D":
            state = (
                SYSTEM
                if opcode == "K" and initials[index] == ROLE_NAMES[SYSTEM][0]
                else NEXT_ROLE[state]
            )
            yield index, None if opcode == "K" else ROLE_NAMES[state]


def compute_transitions(
    initials: str, faults: str, costs: EditCosts
) -> list[SegmentTransition]:
    """Summarize a segment of turns as its minimum-cost state transitions, sorted by audit within each entry state."""
    transitions = []
    for entry_state in NEXT_ROLE:
        paths = find_min_cost_paths(
            entry_state, _steps(initials, faults, costs)
        ).items()
        for exit_state, (cost, trail) in sorted(paths, key=lambda path: path[1][1]):
            transitions.append(
                SegmentTransition(
                    entry_state,
                    exit_state,
                    cost,
                    trail.length - trail.letters().count(ord("D")),
                )
            )
    return transitions


def select_best_transitions(
    segments: Sequence[Sequence[SegmentTransition]], costs: EditCosts
) -> list[SegmentTransition]:
    """Select one transition per segment with `find_min_cost_paths`, using each transition's index as its opcode.

    All audits of a segment end with the edit of its last turn, so none is a prefix of another and their order is final.
    """
    steps = [
        [
            EditMove(*transition[:3], bytes([index]))
            for index, transition in enumerate(segment)
        ]
        for segment in segments
    ]
    best_indices = find_min_cost_paths(NOBODY, [*steps, _get_closing_moves(costs)])[
        CLOSED
    ][1].letters()
    *preceding, last = (
        segment[index] for segment, index in zip(segments, best_indices, strict=False)
    )
    return [*preceding, last._replace(exit=CLOSED)]


def _steps(initials: str, faults: str, costs: EditCosts) -> Iterator[list[EditMove]]:
    return (
        _get_turn_moves(initial, fault, costs)
        for initial, fault in zip(initials, faults, strict=True)
    )


@cache
def _get_turn_moves(initial: str, fault: str, costs: EditCosts) -> list[EditMove]:
    """Return the candidate moves for one turn, sorted by cost.

    A second insert before the turn never helps, and an insert before a delete can go after it, so both are omitted.
    """
    moves = [EditMove(state, state, costs.delete, b"D") for state in NEXT_ROLE]
    penalty = costs.truncated * (fault == TRUNCATED)
    for state in NEXT_ROLE if fault in (SOUND, TRUNCATED) else ():
        if state == NOBODY and initial == ROLE_NAMES[SYSTEM][0]:
            moves.append(EditMove(state, SYSTEM, penalty, b"K"))
        for inserts, role in (
            (b"", NEXT_ROLE[state]),
            (b"I", NEXT_ROLE[NEXT_ROLE[state]]),
        ):
            cost, opcode = (
                (0, b"K") if initial == ROLE_NAMES[role][0] else (costs.rerole, b"R")
            )
            moves.append(
                EditMove(
                    state,
                    role,
                    costs.insert * len(inserts) + cost + penalty,
                    inserts + opcode,
                )
            )
    return sorted(moves, key=lambda move: move.cost)


def _get_closing_moves(costs: EditCosts) -> list[EditMove]:
    return [
        EditMove(state, CLOSED, costs.insert * count, b"I" * count)
        for state, count in INSERTS_TO_CLOSE.items()
    ]
