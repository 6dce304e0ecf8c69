"""Minimizers: keys that are equal for identical substrings at any offset and change only every dozen bytes or so.

A window's minimizer, or *anchor*, is its minimum k-gram hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
"""

from typing import NamedTuple

import numpy as np

from knotwork.llm.difference_cover import WORD_BYTES, sliding_view

# Small enough for one chunk's arrays to fit in a CPU core's cache.
CHUNK_BYTES = 2**15
# The odd multipliers of the SplitMix64 generator.
HASH_MULTIPLIERS = tuple(
    map(np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
)


class MinimizerRuns(NamedTuple):
    """Runs of `counts` consecutive windows, beginning at `starts`, that share the same anchor."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray


def find_minimizer_runs(
    text: np.ndarray, offsets: np.ndarray, length: int
) -> MinimizerRuns:
    """Return the minimizer runs of all `length`-byte windows that do not cross a document boundary in `offsets`."""
    is_valid_start = np.ones(len(text) + 1, bool)
    is_valid_start[np.maximum(np.subtract.outer(offsets, np.arange(1, length)), -1)] = (
        False
    )
    boundaries = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(text) - length + 1, CHUNK_BYTES):
        minimizers = _compute_minimizer_hashes(
            text[chunk_start : chunk_start + CHUNK_BYTES + length - 1], length
        )
        is_valid = is_valid_start[chunk_start : chunk_start + len(minimizers)]
        changes = np.flatnonzero(
            np.append(
                True,
                (minimizers[1:] != minimizers[:-1]) | (is_valid[1:] != is_valid[:-1]),
            )
        )
        boundaries.append(chunk_start + changes)
        anchors.append(_mix_hashes(minimizers[changes]))
    starts = np.concatenate(boundaries)
    counts = np.diff(starts, append=len(text) - length + 1)
    is_valid_run = is_valid_start[starts]
    return MinimizerRuns(
        starts[is_valid_run],
        counts[is_valid_run],
        np.concatenate(anchors)[is_valid_run],
    )


def hash_substrings(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length`-byte substring at each start offset."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in _word_offsets(length) if len(starts) else ():
        hashes = _mix_hashes(hashes + sliding_view(text, "<u8")[starts + offset])
    return hashes


def _compute_minimizer_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum k-gram hash of each `length`-byte window.

    With k just over half the window length, chance matches are rare and the minimizer still changes infrequently.
    """
    anchor_bytes = length * 9 // 16
    words = sliding_view(text, "<u8") * HASH_MULTIPLIERS[0]
    words ^= words >> 32
    hashes = np.zeros(len(text) - anchor_bytes + 1, np.uint64)
    for offset in _word_offsets(anchor_bytes):
        hashes += words[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIERS[1]
    width, target_width = 1, length - anchor_bytes + 1
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _word_offsets(length: int) -> list[int]:
    return [*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for multiplier in HASH_MULTIPLIERS[1:]:
        values = (values ^ values >> 30) * multiplier
    return values ^ values >> 31
