"""An R-tree over the count vectors of a bounded batch of sets, searched within a single task.

Elements are hashed into groups, and each set is represented by its vector of counts per group. The
sum of two vectors' element-wise minima is an upper bound on the sets' overlap. Replacing one vector
with the upper corner of a node's bounding box extends the bound to every set under that node, so a
search can prune the whole subtree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

LEAF_SIZE = 16


def is_similar(overlap, size, other_size, threshold_pct: int):
    """Check whether the Jaccard similarity reaches ``threshold_pct``, using integer arithmetic."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


class _Node:
    """An R-tree node and its bounding box.

    Nodes larger than ``LEAF_SIZE`` are halved on the coordinate, or set size, with the widest range.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, members: np.ndarray):
        member_points = points[members]
        self.members, self.children = members, []
        self.corner = member_points.max(axis=0)
        self.smallest = sizes[members].min()
        if len(members) > LEAF_SIZE:
            axes = np.column_stack([member_points, sizes[members]])
            order = np.argsort(axes[:, np.ptp(axes, axis=0).argmax()], kind="stable")
            halves = np.array_split(members[order], 2)
            self.children = [_Node(points, sizes, half) for half in halves]


class CountTree:
    """Finds the similar pairs among non-empty sets, each a sorted array of 64-bit hashes."""

    def __init__(self, sets: Sequence[np.ndarray], threshold_pct: int, n_groups: int):
        self._sets, self._percent = sets, threshold_pct
        self._sizes = np.array([len(elements) for elements in sets])
        counts = [
            np.bincount(elements % n_groups, minlength=n_groups) for elements in sets
        ]
        self._points = np.array(counts, np.int32)

    def _may_be_similar(
        self, queries: np.ndarray, corner: np.ndarray, min_size: int
    ) -> np.ndarray:
        max_overlap = np.minimum(self._points[queries], corner).sum(axis=1)
        return is_similar(
            max_overlap,
            self._sizes[queries],
            np.maximum(min_size, max_overlap),
            self._percent,
        )

    def _verify(self, left_idx: int, right_idx: int) -> bool:
        left = self._sets[left_idx]
        right = self._sets[right_idx]
        overlap = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return is_similar(overlap, len(left), len(right), self._percent)

    def search(
        self,
        queries: np.ndarray,
        indexed: np.ndarray,
        labels: np.ndarray,
        spanning: bool,
    ) -> Iterator[tuple[int, int]]:
        """Yield similar ``(query, member)`` pairs with ``query < member`` and different ``labels``.

        Members come from ``indexed``. With ``spanning``, each match also merges its two labels, so
        only the pairs needed to form the same connected components are verified and yielded, even
        if all sets are similar.
        """
        labels = labels.copy()
        stack = [(_Node(self._points, self._sizes, indexed), queries)]
        while stack:
            node, candidates = stack.pop()
            candidates = candidates[candidates < node.members.max()]
            if (labels[node.members] == labels[node.members[0]]).all():
                candidates = candidates[labels[candidates] != labels[node.members[0]]]
            candidates = candidates[
                self._may_be_similar(candidates, node.corner, node.smallest)
            ]
            if len(candidates) and node.children:
                stack += [(child, candidates) for child in node.children]
            elif len(candidates):
                for member in node.members:
                    eligible = candidates[
                        (candidates < member) & (labels[candidates] != labels[member])
                    ]
                    may_match = self._may_be_similar(
                        eligible, self._points[member], self._sizes[member]
                    )
                    for query in eligible[may_match]:
                        if labels[query] != labels[member] and self._verify(
                            query, member
                        ):
                            if spanning:
                                labels[labels == labels[query]] = labels[member]
                            yield query, member
