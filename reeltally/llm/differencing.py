"""Karmarkar-Karp multiway differencing for partitioning sizes into bins of near-equal load."""

import heapq
from collections.abc import Sequence

# A bin is a (total size, item indices) pair.
Bin = tuple[int, list[int]]


def partition_into_bins(sizes: Sequence[int], num_bins: int) -> list[Bin]:
    """Partition positive sizes into at most `num_bins` bins.

    Each size starts as its own partial partition. The two with the largest imbalance (maximum load
    minus minimum load) are repeatedly merged so their imbalances cancel, until one remains.
    """
    partials = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        _, index, max_load, bins = heapq.heappop(partials)
        _, _, other_max_load, other_bins = heapq.heappop(partials)
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        max_load = max(
            max_load, other_max_load, _merge_bin_heaps(bins, other_bins, num_bins)
        )
        min_load = bins[0][0] if len(bins) == num_bins else 0
        heapq.heappush(partials, (min_load - max_load, index, max_load, bins))
    return partials[0][3] if partials else []


def partition_within_capacity(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Partition sizes into balanced bins, adding bins until none exceeds `capacity`.

    The bin count is found by exponential search from its lower bound, followed by binary search.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError(f"A size exceeds the capacity of {capacity}")

    def try_partition(num_bins: int) -> list[Bin] | None:
        bins = partition_into_bins(sizes, num_bins)
        return bins if all(load <= capacity for load, _ in bins) else None

    infeasible_count = (
        max(-(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)) - 1
    )
    step = 1
    while (bins := try_partition(infeasible_count + step)) is None:
        infeasible_count = infeasible_count + step
        step = 2 * step
    while step := step // 2:
        if (candidate_bins := try_partition(infeasible_count + step)) is None:
            infeasible_count += step
        else:
            bins = candidate_bins
    return bins


def _merge_bin_heaps(bins: list[Bin], other_bins: list[Bin], num_bins: int) -> int:
    """Merge `other_bins` into `bins`, pairing high loads with low; return the largest merged load.

    Empty bins are not stored, so only the least-loaded bins of each heap need to be paired.
    """
    overlap = range(len(bins) + len(other_bins) - num_bins)
    ascending = [heapq.heappop(bins) for _ in overlap]
    descending = [heapq.heappop(other_bins) for _ in overlap][::-1]
    merged = [
        (a[0] + b[0], a[1] + b[1]) for a, b in zip(ascending, descending, strict=True)
    ]
    for bin_ in merged + other_bins:
        heapq.heappush(bins, bin_)
    return max((load for load, _ in merged), default=0)
