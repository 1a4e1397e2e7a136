"""Best-fit-decreasing bin packing (Ding et al., "Fewer Truncations Improve Language Modeling")."""

import numpy as np


class _FreeSpaceTree:
    """A max segment tree that indexes bins (packed rows) by their free space.

    Leaves represent free-space values rather than bins, so a lookup is O(log capacity).
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = {}

    def add(self, bin_id: int, free_space: int) -> None:
        self._rows.setdefault(free_space, []).append(bin_id)
        self._set(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` as (bin id, free space); return None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._rows[free_space].pop()
        if not self._rows[free_space]:
            self._set(free_space, 0)
        return bin_id, free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins and return each item's bin id and offset within that bin.

    Lengths must be between 1 and ``capacity``. Items are packed longest first, ties in input order.
    """
    bin_ids, offsets = np.empty((2, len(lengths)), np.int32)
    open_bins, num_bins = _FreeSpaceTree(capacity), 0
    for item_idx in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item_idx])
        bin_id, free_space = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - free_space
        if free_space > length:
            open_bins.add(bin_id, free_space - length)
    return bin_ids, offsets
