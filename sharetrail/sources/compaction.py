"""Size-based compaction policy for the parts of a growing table.

Compacting all parts whenever there are too many would rewrite years of history to absorb a few small batches. Instead,
a part is retained until the newer parts together are as large as it is. Merging then doubles its size, so each row is
rewritten about log2(batches) times, and rows superseded by newer parts never take much more space than live rows.
"""

from collections.abc import Sequence

# Reading an upserted table shuffles its changes, so compact them into the base at this fraction of its size.
MAX_CHANGE_SHARE = 0.25


def count_retained_parts(sizes: Sequence[int], *, upserted: bool = False) -> int:
    """Return how many parts, oldest first, to leave unchanged. The rest, at least two, should be compacted into one."""
    for index, size in enumerate(sizes[:-2]):
        if sum(sizes[index + 1 :]) >= size * (
            MAX_CHANGE_SHARE if upserted and not index else 1
        ):
            return index
    return max(len(sizes) - 2, 0)
