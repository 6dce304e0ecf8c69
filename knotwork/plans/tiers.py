"""Size-tiered compaction policy for tables that grow by appending parts."""

from collections.abc import Sequence

MIN_PARTS_TO_COMPACT = 4


def count_parts_to_compact(sizes: Sequence[int]) -> int:
    """Return the number of trailing parts to compact into one, or 0 if no compaction is needed.

    Compaction waits until several parts total at least twice the size of the largest. Each rewrite therefore at least
    doubles the size of a row's part, and a large part is never rewritten just to absorb a few small ones.
    """
    sizes = [max(size, 1) for size in sizes]
    candidate_counts = range(len(sizes), MIN_PARTS_TO_COMPACT - 1, -1)
    return next(
        (
            count
            for count in candidate_counts
            if sum(sizes[-count:]) >= 2 * max(sizes[-count:])
        ),
        0,
    )
