"""Multiway number partitioning with the Karmarkar-Karp largest differencing method."""

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple

# A window's load (total length) and its item indices.
Window = tuple[int, list[int]]


class _PartialPartition(NamedTuple):
    """A partition of a subset of the items, ordered by descending load spread. Empty windows are omitted."""

    negative_spread: int
    tie_breaker: int
    heaviest: int
    windows: list[Window]


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into balanced windows with a load of at most ``capacity``. No item may be longer than ``capacity``.

    Starts with the minimum number of windows that could hold the total length. While any window overflows, retries
    with enough additional windows to hold the overflow.
    """
    num_windows = math.ceil(sum(lengths) / capacity)
    while True:
        windows = difference(lengths, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return [items for _, items in windows]
        num_windows += math.ceil(overflow / capacity)


def difference(lengths: Sequence[int], num_windows: int) -> list[Window]:
    """Split items into at most ``num_windows`` windows by repeatedly merging the two partitions of largest spread."""
    heap = [
        _PartialPartition(-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        heapq.heappush(
            heap,
            _merge_partitions(heapq.heappop(heap), heapq.heappop(heap), num_windows),
        )
    return heap[0].windows if heap else []


def _merge_partitions(
    first: _PartialPartition, second: _PartialPartition, num_windows: int
) -> _PartialPartition:
    """Merge two partitions, pairing the most loaded windows of each with the least loaded of the other.

    The most loaded windows pair with empty ones and are unchanged, so only the least loaded are popped from the heaps.
    """
    smaller, larger = sorted((first.windows, second.windows), key=len)
    overlap = range(len(smaller) + len(larger) - num_windows)
    ascending = [heapq.heappop(larger) for _ in overlap]
    descending = [heapq.heappop(smaller) for _ in overlap][::-1]
    merged = [
        (load_a + load_b, ids_a + ids_b)
        for (load_a, ids_a), (load_b, ids_b) in zip(ascending, descending)
    ]
    for window in smaller + merged:
        heapq.heappush(larger, window)
    max_load = max(first.heaviest, second.heaviest, *(load for load, _ in merged))
    min_load = larger[0][0] if len(larger) == num_windows else 0
    return _PartialPartition(min_load - max_load, first.tie_breaker, max_load, larger)
