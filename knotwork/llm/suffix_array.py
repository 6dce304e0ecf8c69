"""Suffix array over one shard of token sequences, with vectorized batch lookups."""

import numpy as np

FIRST_COMPARISON_TOKENS = 64


class SuffixArray:
    """Suffix array over `tokens`, which must be integers in `[0, len(tokens))` and end with a unique sentinel."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens.astype(np.int64)
        self.order = _sort_suffixes(self.tokens)

    def ranges(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each suffix of `query` at `starts`, the range of `order` matching its first `lengths` tokens.

        Prefixes containing a negative token, which denotes a token missing from the shard, are skipped. The rest are
        located by a binary search on their first few tokens, packed into one integer. Two more binary searches per
        additional token then narrow the non-empty ranges. Lookups are fastest when the query suffixes are sorted.
        """
        missing_counts = np.append(0, np.cumsum(query < 0, dtype=np.int32))
        active = np.flatnonzero(
            missing_counts.take(starts) == missing_counts.take(starts + lengths)
        )
        bits = int(self.tokens.max() + 1).bit_length()
        tokens_per_key = 62 // bits
        low = np.zeros(len(starts), np.int32)
        high = np.zeros(len(starts), np.int32)
        shift = bits * np.maximum(tokens_per_key - lengths[active].astype(np.int64), 0)
        keys = _pack_tokens(self.tokens, tokens_per_key, bits).take(self.order)
        targets = (
            _pack_tokens(query, tokens_per_key, bits).take(starts[active]) >> shift
        )
        low[active], high[active] = np.searchsorted(
            keys, targets << shift
        ), np.searchsorted(keys, targets + 1 << shift)
        for depth in range(tokens_per_key, lengths.max(initial=0)):
            active = active[(depth < lengths[active]) & (low[active] < high[active])]
            targets = query[starts[active] + depth]
            low[active] = self._first_reaching(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_reaching(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def always_follow(
        self, tokens: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return whether every suffix in each non-empty range is immediately preceded by the given token."""
        prev_tokens = self.tokens.take(self.order - 1)
        run_ids = np.cumsum(np.diff(prev_tokens, prepend=0) != 0)
        return (run_ids[low] == run_ids[high - 1]) & (prev_tokens[low] == tokens)

    def longer_match(
        self, position: int, suffix: np.ndarray, best_length: int
    ) -> int | None:
        """Return the match length of the query `suffix` at `position` if it exceeds `best_length`, else None."""
        max_length = min(len(self.tokens) - position, len(suffix))
        if (
            best_length >= max_length
            or self.tokens[position + best_length] != suffix[best_length]
        ):
            return None
        candidate = self.tokens[position : position + max_length]
        suffix = suffix[:max_length]
        window = FIRST_COMPARISON_TOKENS
        while not (mismatches := candidate[:window] != suffix[:window]).any():
            window *= 4
        return length if (length := int(mismatches.argmax())) > best_length else None

    def _first_reaching(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound in each range: the first suffix whose token at `depth` is at least the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = low[active] + (high[active] - low[active]) // 2
            is_below = self.tokens[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _pack_tokens(tokens: np.ndarray, count: int, bits: int) -> np.ndarray:
    """Pack the `count` tokens starting at each position into an integer key that preserves lexicographic order."""
    padded = np.pad(np.maximum(tokens, 0), (0, count))
    keys = np.zeros(len(tokens), np.int64)
    for depth in range(count):
        keys = keys << bits | padded[depth : depth + len(tokens)]
    return keys


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    count = len(tokens)
    order = np.arange(count)
    ranks = np.empty(count, np.int64)
    tied, prefix_length = np.arange(count), 2
    keys = tokens * count + np.roll(tokens, -1)
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied][key_order]
        keys = keys[key_order]
        order[tied] = suffixes
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * count + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order
