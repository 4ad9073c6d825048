"""Set similarity join within a single tile, using dual-tree traversal of a signature tree.

Each token shared by at least two sets in the tile is assigned a bit. A node stores the bitwise OR
of its sets' bitmaps and their size range, which bound the overlap between any set in its subtree
and any set in another. Node pairs that cannot meet the threshold are pruned; for two leaves the
bound is exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass
class _Node:
    bitmap: int
    smallest: int
    largest: int
    most_shared: int
    first: int
    count: int = 1
    children: tuple[_Node, ...] = ()
    connected: bool = True


class SignatureTree:
    """A tree index over non-empty sets, each given as a sorted array of distinct tokens."""

    def __init__(self, sets: Sequence[np.ndarray], threshold_percent: int):
        self.percent = threshold_percent
        self.pairs_visited = 0
        self._parents = list(range(len(sets)))
        # Sort similar sets together: they have similar sizes and usually the same first token.
        order = sorted(
            self._parents, key=lambda i: (len(sets[i]).bit_length(), sets[i][0])
        )
        leaves = _build_leaves(sets)
        self._root = _build_tree([leaves[index] for index in order])

    def links(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(index_a, index_b, overlap)`` for each pair of sets that meets the threshold."""
        return self._within(self._root)

    def components(self) -> list[int]:
        """Return the smallest index in each set's connected component.

        Nodes known to be connected are skipped, so a cluster of near-duplicates takes linear time.
        """
        for index_a, index_b, _ in self._within(self._root):
            min_root, max_root = sorted((self._find(index_a), self._find(index_b)))
            self._parents[max_root] = min_root
        return [self._find(index) for index in range(len(self._parents))]

    def _within(self, node: _Node) -> Iterator[tuple[int, int, int]]:
        if node.children and self._possible_overlap(node, node):
            left, right = node.children
            yield from self._within(left)
            yield from self._within(right)
            yield from self._across(left, right)
            node.connected = self._connected(left, right)

    def _across(self, left: _Node, right: _Node) -> Iterator[tuple[int, int, int]]:
        if self._connected(left, right) or not (
            overlap := self._possible_overlap(left, right)
        ):
            return
        if left.count < right.count:
            left, right = right, left
        if not left.children:
            yield left.first, right.first, overlap
        for child in left.children:
            yield from self._across(child, right)

    def _possible_overlap(self, left: _Node, right: _Node) -> int:
        """Return an upper bound on set overlap across two nodes, or 0 if no pair can match."""
        self.pairs_visited += 1
        if 100 * min(left.largest, right.largest) < self.percent * max(
            left.smallest, right.smallest
        ):
            return 0
        overlap = min(
            left.most_shared,
            right.most_shared,
            (left.bitmap & right.bitmap).bit_count(),
        )
        min_union = left.smallest + right.smallest - overlap
        return overlap if 100 * overlap >= self.percent * min_union else 0

    def _connected(self, left: _Node, right: _Node) -> bool:
        both_connected = left.connected and right.connected
        return both_connected and self._find(left.first) == self._find(right.first)

    def _find(self, index: int) -> int:
        parents = self._parents
        while parents[index] != index:
            parents[index] = parents[parents[index]]
            index = parents[index]
        return index


def _build_leaves(sets: Sequence[np.ndarray]) -> list[_Node]:
    _, codes, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    bit_positions = np.cumsum(is_shared)
    leaves = []
    for index, set_codes in enumerate(
        np.split(codes, np.cumsum([len(tokens) for tokens in sets])[:-1])
    ):
        bits = np.zeros(bit_positions[-1] + 1, bool)
        bits[bit_positions[set_codes[is_shared[set_codes]]]] = True
        bitmap = int.from_bytes(np.packbits(bits).tobytes())
        leaves.append(
            _Node(bitmap, len(set_codes), len(set_codes), bitmap.bit_count(), index)
        )
    return leaves


def _build_tree(leaves: list[_Node]) -> _Node:
    if len(leaves) == 1:
        return leaves[0]
    left = _build_tree(leaves[: len(leaves) // 2])
    right = _build_tree(leaves[len(leaves) // 2 :])
    return _Node(
        bitmap=left.bitmap | right.bitmap,
        smallest=min(left.smallest, right.smallest),
        largest=max(left.largest, right.largest),
        most_shared=max(left.most_shared, right.most_shared),
        first=left.first,
        count=len(leaves),
        children=(left, right),
        connected=False,
    )
