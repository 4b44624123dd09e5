"""A packed R-tree over count vectors, used for a self-join under a Jaccard similarity threshold.

Each set is represented as a point holding its token count per hash bucket. Two sets share at most
the smaller count in each bucket, so the sum of element-wise minima is an upper bound on their
overlap. Applied to the upper corners of two bounding boxes, the bound holds for all sets inside.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

_FANOUT = 8
_NODE_PAIR_BATCH_SIZE = 64


@dataclass(frozen=True)
class Boxes:
    """One level of the tree. Each node has a bounding box and a minimum and maximum set size."""

    low: np.ndarray
    high: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    @classmethod
    def of_points(cls, points: np.ndarray) -> "Boxes":
        sizes = points.sum(axis=1, dtype=np.int64)
        return cls(points, points, sizes, sizes)

    def parents(self) -> "Boxes":
        low, min_sizes = (
            _reduce_per_parent(np.minimum, bound) for bound in (self.low, self.smallest)
        )
        high, max_sizes = (
            _reduce_per_parent(np.maximum, bound) for bound in (self.high, self.largest)
        )
        return Boxes(low, high, min_sizes, max_sizes)

    def may_link(self, a: np.ndarray, b: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return whether a set under node ``a`` and one under ``b`` could meet the threshold."""
        max_overlap = np.minimum(self.high[a], self.high[b]).sum(axis=1, dtype=np.int64)
        max_overlap = np.minimum(
            max_overlap, np.minimum(self.largest[a], self.largest[b])
        )
        min_size_a = self.smallest[a]
        min_size_b = self.smallest[b]
        min_union = np.maximum(
            min_size_a + min_size_b - max_overlap, np.maximum(min_size_a, min_size_b)
        )
        return max_overlap * threshold.denominator >= min_union * threshold.numerator


def _reduce_per_parent(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
    return reducer.reduceat(values, np.arange(0, len(values), _FANOUT))


def packing_order(points: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the sort-tile-recursive order within each group: by set size, then axis by axis."""
    order = np.lexsort((points.sum(axis=1), group_ids))
    group_ids = group_ids[order]
    for axis, slab_size in enumerate((_FANOUT**3, _FANOUT**2)):
        order = order[
            np.lexsort(
                (points[order, axis], np.arange(len(order)) // slab_size, group_ids)
            )
        ]
    return order


def find_candidate_pairs(
    points: np.ndarray,
    range_starts: np.ndarray,
    range_ends: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs not pruned by the overlap bound. ``points`` should be in packing order.

    Row ``i`` is joined only with rows in ``[range_starts[i], range_ends[i])``, so a single tree
    can serve many independent searches.
    """
    levels = [(Boxes.of_points(points), range_starts, range_ends)]
    while len(levels[-1][1]) > 1:
        boxes, starts, ends = levels[-1]
        parent_ranges = _reduce_per_parent(np.minimum, starts), _reduce_per_parent(
            np.maximum, ends
        )
        levels.append((boxes.parents(), *parent_ranges))
    child_offsets_a, child_offsets_b = np.divmod(np.arange(_FANOUT**2), _FANOUT)

    def descend(height: int, a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
        boxes, starts, ends = levels[height]
        exists = a < len(starts)
        a = a[exists]
        b = b[exists]
        rows_per_node = _FANOUT**height
        in_range = (b * rows_per_node < ends[a]) & ((b + 1) * rows_per_node > starts[a])
        a, b = a[in_range], b[in_range]
        is_candidate = boxes.may_link(a, b, threshold)
        a = a[is_candidate, None]
        b = b[is_candidate, None]
        if not height:
            yield np.hstack([a, b], dtype=np.int32)
            return
        for batch_start in range(0, len(a), _NODE_PAIR_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _NODE_PAIR_BATCH_SIZE)
            children_a = a[batch] * _FANOUT + child_offsets_a
            children_b = b[batch] * _FANOUT + child_offsets_b
            yield from descend(height - 1, children_a.ravel(), children_b.ravel())

    root = np.zeros(1, np.int64)
    pairs = np.vstack(
        [np.empty((0, 2), np.int32), *descend(len(levels) - 1, root, root)]
    )
    return pairs[:, 0], pairs[:, 1]
