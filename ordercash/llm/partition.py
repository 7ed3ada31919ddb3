"""Karmarkar-Karp multiway differencing: split numbers into parts with near-equal sums."""

from __future__ import annotations

import heapq

import numpy as np


def near_equal_parts(sizes: np.ndarray, parts: int) -> np.ndarray:
    """The part (0 .. ``parts`` - 1) of every size, with sums as equal as differencing makes them.

    Every size starts as a partial partition: itself in one part, nothing in
    the others. The two partitions with the largest spread are merged, the
    fullest part of one with the emptiest of the other, until one is left.
    Ties are broken by position, so equal input gives equal output.
    """
    n = len(sizes)
    if n == 0 or parts == 1:
        return np.zeros(n, dtype=np.int64)
    # A partition keeps its part sums in ascending order, less the smallest of them.
    sums: list[np.ndarray | None] = []
    heap = []
    for i, size in enumerate(sizes.tolist()):
        own = np.zeros(parts, dtype=np.int64)
        own[-1] = size
        sums.append(own)
        heap.append((-size, i))
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        total = sums[a] + sums[b][::-1]
        order = np.argsort(total, kind="stable")
        total = total[order]
        total -= total[0]
        sums[a] = sums[b] = None
        merges.append((a, b, order))
        heapq.heappush(heap, (-int(total[-1]), len(sums)))
        sums.append(total)
    # Undo the merges from the last to the first, handing each partition's parts down.
    part_of: dict[int, np.ndarray] = {n + len(merges) - 1: np.arange(parts)}
    for step in range(len(merges) - 1, -1, -1):
        a, b, order = merges[step]
        merged = part_of.pop(n + step)
        down = np.empty(parts, dtype=np.int64)
        down[order] = merged
        part_of[a], part_of[b] = down, down[::-1]
    return np.array([part_of[i][-1] for i in range(n)], dtype=np.int64)


def pack_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of every size so that no window holds more than ``capacity``.

    Starts from the fewest windows that could hold the total and adds
    windows whenever the fullest one exceeds the capacity.
    """
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = near_equal_parts(sizes, windows)
        if np.bincount(window, weights=sizes, minlength=windows).max(initial=0) <= capacity:
            return window
        windows += 1
