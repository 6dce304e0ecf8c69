"""Blockwise suffix array construction (Kärkkäinen, "Fast BWT in small space", 2007).

`COVER` is a difference cover: every residue modulo `PERIOD` is a difference of two of its members. For any two
positions, a common shift smaller than `PERIOD` therefore moves both into the *sample*, the positions whose residues
are in the cover. Once the sampled suffixes are ranked, two suffixes that share their first `PERIOD` bytes can be
compared with two rank lookups, regardless of the length of their common prefix.
"""

from collections.abc import Iterator

import numpy as np

from knotwork.llm.suffix_array import SuffixArray

PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)
WORD_BYTES = 8
SUFFIXES_PER_BUCKET = 2**16

_IS_SAMPLED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
# For each pair of residues, the smallest shift that moves both into the sample.
STEPS_TO_SAMPLE = (_IS_SAMPLED[:, None, :] & _IS_SAMPLED[None, :, :]).argmax(axis=2)
# Number of sampled positions before each position in the first two periods.
SAMPLE_PREFIX_COUNTS = np.searchsorted(
    np.add.outer([0, PERIOD], COVER).ravel(), np.arange(2 * PERIOD)
)


class BlockwiseSuffixSorter:
    """Sorts the suffixes of a byte string. The working set is the text, the sample ranks and one bucket at a time."""

    def __init__(self, text: np.ndarray, bucket_suffixes: int = SUFFIXES_PER_BUCKET):
        self._bucket_suffixes = bucket_suffixes
        self._draw = np.random.default_rng(0)
        self._words = sliding_view(np.pad(text, (0, 3 * PERIOD + WORD_BYTES)), "<u8")
        self._ranks = self._rank_sample(periods=len(text) // PERIOD + 1)

    def buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of the suffixes at `starts` as consecutive buckets of bounded size.

        Buckets are partitioned around splitters that are themselves suffixes, so even runs of identical bytes split.
        """
        stack = [starts]
        while stack:
            bucket = stack.pop()
            if len(bucket) > self._bucket_suffixes:
                candidates = self._sorted(np.unique(self._draw.choice(bucket, PERIOD)))
                chunks = np.array_split(bucket, len(bucket) // SUFFIXES_PER_BUCKET + 1)
                is_lower = np.concatenate(
                    [
                        self._precede(chunk, candidates[len(candidates) // 2])
                        for chunk in chunks
                    ]
                )
                stack += [bucket.compress(~is_lower), bucket.compress(is_lower)]
            elif len(bucket):
                yield self._sorted(bucket)

    def _rank_sample(self, periods: int) -> np.ndarray:
        """Rank the sampled suffixes by suffix-sorting the reduced string of their prefix ranks, grouped by residue.

        Each residue's sequence ends in a unique sentinel for its position past the end of the text. Later positions
        get smaller sentinels.
        """
        sample = np.add.outer(np.arange(periods) * PERIOD, COVER).ravel()
        prefix_order = self._by_first_period(sample)
        prefix_ranks = np.empty(len(sample) + len(COVER), np.int32)
        prefix_ranks[_sample_index(prefix_order.suffixes, 0)] = (
            np.cumsum(prefix_order.leads) + len(COVER) - 1
        )
        prefix_ranks[len(sample) :] = np.arange(len(COVER))[::-1]
        del sample, prefix_order
        ranks = np.empty(len(prefix_ranks), np.int32)
        ranks[SuffixArray(prefix_ranks.reshape(-1, len(COVER)).T.ravel()).order] = (
            np.arange(len(prefix_ranks))
        )
        return ranks.reshape(len(COVER), -1).T.ravel()

    def _sorted(self, bucket: np.ndarray) -> np.ndarray:
        """Sort by prefix, then break ties with a vectorized quicksort over all groups, using only sample ranks."""
        order = self._by_first_period(bucket)
        while len(order.tied):
            suffixes, group_ids = order.tied_suffixes()
            group_sizes = np.bincount(group_ids)
            pivots = suffixes[
                np.cumsum(group_sizes) - 1 - self._draw.integers(group_sizes)
            ][group_ids]
            order.refine(
                suffixes, 3 * group_ids + np.sign(self._rank_gaps(suffixes, pivots))
            )
        return order.suffixes

    def _by_first_period(self, starts: np.ndarray) -> "_PartialOrder":
        """Sort by at least `PERIOD` bytes. Each pass packs the group ID and as many bytes as fit into a 64-bit key."""
        order, depth = _PartialOrder(starts), 0
        while len(order.tied) and depth < PERIOD:
            suffixes, group_ids = order.tied_suffixes()
            n_bytes = (64 - int(group_ids[-1]).bit_length()) // 8
            keys = self._word_at(suffixes + depth) >> 64 - 8 * n_bytes
            order.refine(suffixes, keys | group_ids.view(np.uint64) << 8 * n_bytes)
            depth += n_bytes
        return order

    def _precede(self, suffixes: np.ndarray, splitter: int) -> np.ndarray:
        words = self._word_at(suffixes)
        splitter_word = self._word_at([splitter])
        is_lower = words < splitter_word
        tied = np.flatnonzero(words == splitter_word)
        for depth in range(WORD_BYTES, PERIOD, WORD_BYTES):
            words = self._word_at(suffixes[tied] + depth)
            splitter_word = self._word_at([splitter + depth])
            is_lower[tied], tied = words < splitter_word, tied[words == splitter_word]
        is_lower[tied] = self._rank_gaps(suffixes[tied], splitter) < 0
        return is_lower

    def _rank_gaps(self, suffixes: np.ndarray, pivots: np.ndarray | int) -> np.ndarray:
        """Return rank differences, negative where a suffix precedes its pivot. Assumes equal `PERIOD`-byte prefixes."""
        shifts = STEPS_TO_SAMPLE.take(
            _divmod_period(suffixes)[1] * PERIOD + _divmod_period(pivots)[1]
        )
        return self._ranks.take(_sample_index(suffixes, shifts)) - self._ranks.take(
            _sample_index(pivots, shifts)
        )

    def _word_at(self, positions: np.ndarray | list[int]) -> np.ndarray:
        return self._words[positions].byteswap(inplace=True)


class _PartialOrder:
    """Suffixes in sorted groups. `leads` flags each group's start, and `tied` indexes the suffixes still tied."""

    def __init__(self, starts: np.ndarray):
        self.suffixes = starts.astype(np.int64)
        self.tied = np.arange(len(starts))
        self.leads, self._is_fresh = self.tied == 0, True

    def tied_suffixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the tied suffixes and their group IDs."""
        return self.suffixes.take(self.tied), np.cumsum(self.leads.take(self.tied)) - 1

    def refine(self, suffixes: np.ndarray, keys: np.ndarray) -> None:
        """Sort the tied suffixes by `keys`, which must increase across groups and so are already nearly sorted."""
        order = np.argsort(keys, stable=not self._is_fresh)
        keys, is_group_start = keys.take(order), np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        self.suffixes[self.tied], self.leads[self.tied] = (
            suffixes.take(order),
            is_group_start[:-1],
        )
        self.tied, self._is_fresh = (
            self.tied.compress(~(is_group_start[:-1] & is_group_start[1:])),
            False,
        )


def find_first_occurrences(
    text: np.ndarray, starts: np.ndarray, length: int, bucket_suffixes: int
) -> np.ndarray:
    """For each entry in `starts`, return the index of the first entry with the same `length`-byte substring.

    Equal substrings are adjacent in the suffix array, so each bucket is scanned once and then discarded.
    """
    substrings = sliding_view(np.pad(text, (0, length)), f"S{length}")
    group_ids = np.empty(len(text), np.int32)
    first_in_group = np.full(len(starts), len(starts), np.int32)
    last_suffix, last_group_id = starts[:0], 0
    for bucket in BlockwiseSuffixSorter(text, bucket_suffixes).buckets(starts):
        sorted_substrings = substrings[
            np.append(last_suffix if len(last_suffix) else bucket[0], bucket)
        ]
        bucket_group_ids = last_group_id + np.cumsum(
            sorted_substrings[1:] != sorted_substrings[:-1]
        )
        group_ids[bucket], last_suffix, last_group_id = (
            bucket_group_ids,
            bucket[-1:],
            bucket_group_ids[-1],
        )
    group_ids = group_ids[starts]
    np.minimum.at(first_in_group, group_ids, np.arange(len(starts), dtype=np.int32))
    return first_in_group[group_ids]


def sliding_view(text: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding-window view of `text` with one `dtype` item at every byte offset where a full item fits."""
    return np.ndarray(len(text) - np.dtype(dtype).itemsize + 1, dtype, text, strides=1)


def _divmod_period(positions: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Compute `divmod(positions, PERIOD)` without modulo, because NumPy vectorizes only the division."""
    periods = positions // PERIOD
    return periods, positions - periods * PERIOD


def _sample_index(positions: np.ndarray | int, shifts: np.ndarray | int) -> np.ndarray:
    periods, residues = _divmod_period(positions)
    return periods * len(COVER) + SAMPLE_PREFIX_COUNTS.take(residues + shifts)
