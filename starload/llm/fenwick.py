"""Vectorized construction and search of Fenwick trees over block counts, one tree per text."""

from dataclasses import dataclass

import numpy as np

from starload.llm.batches import expand_counts


@dataclass(frozen=True)
class FenwickForest:
    """Multiple Fenwick trees stored in a single array, with one column per count.

    Tree ``t`` has ``sizes[t]`` nodes starting at row ``roots[t]``. Its node ``i`` (1-based) holds
    the sums over the ``i & -i`` blocks ending at block ``i``.
    """

    nodes: np.ndarray
    roots: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, sizes: np.ndarray) -> "FenwickForest":
        """Build one tree per ``sizes[t]`` consecutive rows, adding each node to its parent once."""
        nodes, (tree_ids, offsets) = counts.astype(np.int64), expand_counts(sizes)
        rows, stride = np.arange(len(nodes)), 1
        while len(rows):
            is_complete = (offsets[rows] + 1) & stride > 0
            children = rows[is_complete]
            children = children[offsets[children] + stride < sizes[tree_ids[children]]]
            nodes[children + stride] += nodes[children]
            rows, stride = rows[~is_complete], 2 * stride
        return cls(nodes, np.cumsum(sizes) - sizes, sizes)

    def descend(self, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find each tree's longest prefix of blocks whose first-column sum is within its limit.

        Returns the prefix lengths and the prefix sums of all columns. Uses binary lifting, so a
        search takes O(log size) steps.
        """
        prefix_lengths = np.zeros(len(limits), np.int64)
        prefix_sums = np.zeros((len(limits), self.nodes.shape[1]), np.int64)
        for level in reversed(range(int(self.sizes.max(initial=0)).bit_length())):
            stride = 1 << level
            tree_ids = np.flatnonzero(prefix_lengths + stride <= self.sizes)
            next_sums = (
                prefix_sums[tree_ids]
                + self.nodes[
                    self.roots[tree_ids] + prefix_lengths[tree_ids] + stride - 1
                ]
            )
            within_limit = next_sums[:, 0] <= limits[tree_ids]
            prefix_lengths[tree_ids[within_limit]] += stride
            prefix_sums[tree_ids[within_limit]] = next_sums[within_limit]
        return prefix_lengths, prefix_sums

    def totals(self) -> np.ndarray:
        """Return each tree's sums over all its blocks."""
        return self.descend(np.full(len(self.sizes), np.iinfo(np.int64).max))[1]
