"""Estimate password strength from the minimum-cost segmentation into known patterns (based on Wheeler, 2016).

Costs are measured in bits (log2 of the number of guesses), so segment costs are additive.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache, cached_property
from itertools import chain
from math import inf, log2
from typing import NamedTuple

# Common passwords followed by placeholder words from examples and templates, most likely first.
COMMON_WORDS = """
    password secret admin welcome login letmein monkey dragon master sunshine princess football baseball shadow
    iloveyou love hello trustno hunter superman batman summer winter spring autumn freedom flower computer
    changeme change example sample test testing dummy fake demo default placeholder redacted hidden masked todo
    your my the this here goes me insert enter replace put some new old current none null undefined empty
    true false required optional invalid incorrect wrong expired missing unknown string value name user guest
    root pass word key token api access private public client server database config env get set foo bar
""".split()
# Maps leetspeak substitutions back to letters.
LEET_TABLE = str.maketrans("4@310$57", "aaeiosst")
LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
UNSHIFT_TABLE = str.maketrans('!@#$%^&*()_+{}:"<>?', "1234567890-=[];',./")
# QWERTY, with each row offset half a key to the right of the row above, and the alphabet as a single row.
KEYBOARD_LAYOUTS = (
    ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"),
    (string.ascii_lowercase,),
)
KEY_DIRECTIONS = ((0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0))

YEAR = "(?:19|20)[0-9]{2}"
MONTH = "(?:0[1-9]|1[0-2])"
DAY = "(?:0[1-9]|[12][0-9]|3[01])"
# Maps each date pattern to the number of guesses needed to enumerate it.
DATE_PATTERN_GUESSES = {
    YEAR: 200,
    f"{YEAR}[-/._]?{MONTH}[-/._]?{DAY}": 200 * 366 * 5,
    f"(?:{DAY}[-/._]?{MONTH}|{MONTH}[-/._]?{DAY})[-/._]?{YEAR}": 200 * 366 * 10,
    f"(?:{DAY}[-/._]?{MONTH}|{MONTH}[-/._]?{DAY})[-/._]?[0-9]{{2}}": 100 * 366 * 10,
}
DATE_CANDIDATE_PATTERN = re.compile("[0-9]{2}[-/._0-9]{2,8}")
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.punctuation + " ",
)
CHARACTER_BITS = {
    character: log2(len(alphabet)) for alphabet in ALPHABETS for character in alphabet
}
OTHER_CHARACTER_BITS = log2(100)
# Per-segment overhead for guessing which of the five pattern kinds it uses.
SEGMENT_BITS = log2(5)
MIN_WALK_KEYS = 3


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


def total_bits(segments: Sequence[Segment] | None) -> float:
    return (
        inf
        if segments is None
        else sum(SEGMENT_BITS + segment.bits for segment in segments)
    )


class GuessEstimator:
    """Estimates guessing cost from a dictionary of `words` (most likely first), dates, repeats and keyboard walks."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        self._word_list = "\n".join(words).lower()
        self._layouts = [_build_key_adjacency(rows) for rows in KEYBOARD_LAYOUTS]

    @cached_property
    def _ranks(self) -> dict[str, int]:
        return {
            word: rank
            for rank, word in enumerate(dict.fromkeys(self._word_list.split("\n")), 1)
        }

    @cached_property
    def _prefixes(self) -> set[str]:
        return {word[:end] for word in self._ranks for end in range(1, len(word) + 1)}

    def cheapest(self, password: str, below: float = inf) -> list[Segment] | None:
        """Return the segmentation of `password` that minimizes `total_bits`, or None if it costs `below` or more.

        Candidates are all substrings that form a word, a date, a keyboard walk or a repeat of their shortest unit.
        Patterns of unbounded length are not enumerated; their best partial matches are updated at each position.
        """
        min_costs, backpointers = [0.0], [None]
        unit_bits = cache(
            lambda unit: total_bits(self.cheapest(unit, below)) - SEGMENT_BITS
        )
        keys = password.translate(LOWERCASE_TABLE).translate(UNSHIFT_TABLE)
        matchers = [
            _match_brute_force(password, min_costs),
            self._listed(password),
            _match_repeats(password, min_costs, unit_bits),
        ]
        matchers += [
            _match_keyboard_walks(password, keys, adjacency, min_costs)
            for adjacency in self._layouts
        ]
        for candidates in zip(*matchers, strict=True):
            backpointers.append(
                min(
                    chain(*candidates),
                    key=lambda segment: min_costs[segment.start] + segment.bits,
                )
            )
            cost = (
                min_costs[backpointers[-1].start] + backpointers[-1].bits + SEGMENT_BITS
            )
            min_costs.append(cost if cost < below else inf)
            backpointers[-1] = backpointers[-1] if cost < below else None
        segments = backpointers[-1:] if backpointers[-1] else []
        while segments and segments[-1].start:
            segments.append(backpointers[segments[-1].start])
        return segments[::-1] if min_costs[-1] < inf else None

    def _listed(self, password: str) -> Iterator[list[Segment]]:
        """Yield the word and date matches ending at each position. The other matchers follow the same protocol."""
        lowered = password.translate(LOWERCASE_TABLE)
        matches_by_end = defaultdict(list)
        variants = dict.fromkeys([lowered, lowered.translate(LEET_TABLE)])
        for start in range(len(password)):
            words = (
                word
                for variant in variants
                for word in self._words(password, lowered, variant, start)
            )
            for segment in chain(words, _match_dates(password, start)):
                matches_by_end[segment.end].append(segment)
            yield matches_by_end.pop(start + 1, [])

    def _words(
        self, password: str, lowered: str, variant: str, start: int
    ) -> Iterator[Segment]:
        end = start + 1
        while end <= len(password) and (word := variant[start:end]) in self._prefixes:
            if word in self._ranks:
                leet_bits = sum(
                    a != b for a, b in zip(word, lowered[start:end], strict=True)
                )
                yield Segment(
                    "word",
                    start,
                    end,
                    log2(self._ranks[word])
                    + _case_bits(password[start:end])
                    + leet_bits,
                )
            end += 1


def _match_dates(password: str, start: int) -> Iterator[Segment]:
    candidate = DATE_CANDIDATE_PATTERN.match(password, start)
    for end in range(start + 4, candidate.end() + 1) if candidate else ():
        for pattern, guesses in DATE_PATTERN_GUESSES.items():
            if re.fullmatch(pattern, password[start:end]):
                yield Segment("date", start, end, log2(guesses))


def _match_brute_force(
    password: str, min_costs: list[float]
) -> Iterator[list[Segment]]:
    start, bits = 0, 0.0
    for end, character in enumerate(password, 1):
        if min_costs[end - 1] < min_costs[start] + bits:
            start, bits = end - 1, 0.0
        bits += CHARACTER_BITS.get(character, OTHER_CHARACTER_BITS)
        yield [Segment("brute_force", start, end, bits)]


def _match_repeats(
    password: str, min_costs: list[float], unit_bits: Callable[[str], float]
) -> Iterator[list[Segment]]:
    """Yield the repeats ending at each position, scored as the unit's cost plus log2 of the repeat count.

    The logarithm is concave, so once a start beats a later one it always will, and a start whose prefix is no cheaper
    than a later one's never can. Pruning these dominated starts leaves few candidates per phase of a run.
    """
    pending_runs, active_runs = sorted(_find_periodic_runs(password), reverse=True), []
    for end in range(1, len(password) + 1):
        while pending_runs and pending_runs[-1][0] < end:
            active_runs.append((*pending_runs.pop(), defaultdict(list)))
        active_runs, matches = [run for run in active_runs if end <= run[1]], []
        for run_start, _, period, starts_by_phase in active_runs:
            new_start, starts = end - 2 * period, starts_by_phase[end % period]
            if new_start >= run_start and min_costs[new_start] < inf:
                starts[:] = [
                    *(
                        start
                        for start in starts
                        if min_costs[start] < min_costs[new_start]
                    ),
                    new_start,
                ]
            if starts:
                _, best_start = min(
                    (min_costs[start] + log2(end - start), start) for start in starts
                )
                del starts[starts.index(best_start) + 1 :]
                bits = unit_bits(password[best_start : best_start + period]) + log2(
                    (end - best_start) // period
                )
                matches.append(Segment("repeat", best_start, end, bits))
        yield matches


def _find_periodic_runs(text: str) -> Iterator[tuple[int, int, int]]:
    """Yield `(start, end, period)` for each maximal run that spans at least twice its shortest period.

    Every such run covers two multiples of its period, so only those positions are checked.
    """
    reversed_text = text[::-1]
    covered_by_period = defaultdict(list)
    for period in range(1, len(text) // 2 + 1):
        covered = {
            pos for positions in covered_by_period.pop(period, ()) for pos in positions
        }
        end = 0
        for pos in range(0, len(text) - period, period):
            if (
                text[pos] == text[pos + period]
                and pos + period >= end
                and pos not in covered
            ):
                start = pos - _common_prefix_length(
                    reversed_text, len(text) - pos - period, period
                )
                end = pos + period + _common_prefix_length(text, pos, period)
                if end - start >= 2 * period:
                    yield start, end, period
                for multiple in range(2 * period, (end - start) // 2 + 1, period):
                    covered_by_period[multiple].append(
                        range(start + -start % multiple, end - multiple, multiple)
                    )


def _common_prefix_length(text: str, start: int, shift: int) -> int:
    """Return the length of the longest common prefix of `text[start:]` and `text[start + shift:]`."""
    pos, step = start, 1
    while step:
        next_pos = pos + step
        is_match = next_pos + shift <= len(text) and text.startswith(
            text[pos:next_pos], pos + shift
        )
        pos, step = (next_pos, 2 * step) if is_match else (pos, step // 2)
    return pos - start


def _case_bits(word: str) -> int:
    uppercase_count = sum(map(str.isupper, word))
    return (
        min(uppercase_count, 1) if word.isupper() or word.istitle() else uppercase_count
    )


def _build_key_adjacency(rows: Sequence[str]) -> dict[tuple[str, str], tuple[int, int]]:
    keys = {
        (row, column): key
        for row, row_keys in enumerate(rows)
        for column, key in enumerate(row_keys)
    }
    return {
        (key, keys[row + row_delta, column + column_delta]): (row_delta, column_delta)
        for (row, column), key in keys.items()
        for row_delta, column_delta in KEY_DIRECTIONS
        if (row + row_delta, column + column_delta) in keys
    }


def _match_keyboard_walks(
    password: str, keys: str, adjacency: dict, min_costs: list[float]
) -> Iterator[list[Segment]]:
    """Yield the keyboard walks ending at each position.

    The cost covers the first key, the direction and length of each straight run, and any use of Shift. A walk either
    starts within its last run or extends one of the two best walks (with and without Shift) ending at that run's start.
    """
    first_key_bits, direction, turn_pos, best_at_turn, best_walks = (
        log2(len(adjacency) / len(KEY_DIRECTIONS)),
        None,
        0,
        {},
        {},
    )
    for end in range(1, len(password) + 1):
        if (step := adjacency.get(tuple(keys[max(end - 2, 0) : end]))) != direction:
            direction, turn_pos, best_at_turn = step, end - 2, best_walks
        candidates = (
            [
                (start, start, first_key_bits, False)
                for start in range(turn_pos, end - 1)
            ]
            if step
            else []
        )
        candidates += [
            (start, turn_pos, bits, shifted)
            for shifted, (_, start, bits) in best_at_turn.items()
            if step
        ]
        best_walks, matches = {}, []
        for start, run_start, bits, shifted in candidates:
            bits += log2(len(KEY_DIRECTIONS) * (end - 1 - run_start))
            shifted = shifted or password[run_start:end] != keys[run_start:end]
            best_walks[shifted] = min(
                best_walks.get(shifted, (inf, inf)),
                (min_costs[start] + bits, start, bits),
            )
            matches += [Segment("keyboard", start, end, bits + shifted)] * (
                end - start >= MIN_WALK_KEYS
            )
        yield matches
