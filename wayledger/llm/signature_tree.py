"""Signature trees and dual-tree traversal for a set similarity join within a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from wayledger.llm.arrays import run_offsets
from wayledger.llm.words import ShingleBags

_BITS_PER_TOKEN = 16


@dataclass
class Node:
    """A tree node holding the combined signature of the sets in its subtree.

    `bitmap` is the OR of their token bitmaps. Because of hash collisions, a set can have up to
    `slack` more tokens than set bits. `shared` is the maximum number of tokens that any set shares
    with other sets. `is_united` is true once all the sets are known to be in the same connected
    component as the set at index `member`.
    """

    bitmap: int
    slack: int
    smallest: int
    largest: int
    shared: int
    member: int
    height: int = 0
    children: tuple[Node, ...] = ()
    is_united: bool = True


def token_bitmap(tokens: np.ndarray, width: int) -> np.ndarray:
    """Set one of `width` bits for each token and return the bitmap packed into bytes."""
    bits = np.zeros(width, bool)
    bits[tokens % width] = True
    return np.packbits(bits)


def build_tree(leaves: Sequence[Node]) -> Node:
    """Build a balanced binary tree from `leaves`, preserving their order."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = build_tree(leaves[:middle])
    right = build_tree(leaves[middle:])
    return Node(
        bitmap=left.bitmap | right.bitmap,
        slack=max(left.slack, right.slack),
        smallest=min(left.smallest, right.smallest),
        largest=max(left.largest, right.largest),
        shared=max(left.shared, right.shared),
        member=left.member,
        height=right.height + 1,
        children=(left, right),
        is_united=False,
    )


class TreeJoin:
    """Finds connected components of non-empty sets linked by Jaccard similarity >= `threshold`.

    Each set has a component label, and sets with the same label are already connected. A node
    pair is pruned if the upper bound on overlap from its signatures is too low, or if all its sets
    are already in one component. A group of duplicates therefore costs one comparison per set.
    """

    def __init__(self, sets: ShingleBags, labels: Sequence[int], threshold: Fraction):
        self._part = threshold.numerator
        self._whole = threshold.denominator
        self._labels = labels
        self._parent = {label: label for label in labels}
        self._sizes = np.diff(sets.bounds).tolist()
        # Drop tokens unique to one set: they add no overlap and would only saturate the bitmaps.
        is_shared = _is_duplicated(sets.names)
        self._tokens = [
            sets.names[start:end][is_shared[start:end]]
            for start, end in pairwise(sets.bounds.tolist())
        ]
        self._width = _BITS_PER_TOKEN * (int(is_shared.sum()) // len(labels) + 1)
        self.pairs_visited = 0

    def tree(self, members: Sequence[int]) -> Node:
        """Build a tree over the sets in `members`, sorted to keep similar sets adjacent."""
        ordered = sorted(
            members, key=lambda i: (self._tokens[i][:1].tolist(), self._sizes[i])
        )
        return build_tree([self._leaf(member) for member in ordered])

    def link_within(self, node: Node) -> None:
        """Merge the components of similar sets within a subtree."""
        for child in node.children:
            self.link_within(child)
        if node.children:
            self.link_between(*node.children)

    def link_between(self, left: Node, right: Node) -> None:
        """Merge the components of similar sets across two subtrees."""
        self.pairs_visited += 1
        if self._are_connected(left, right) or not self._may_link(left, right):
            return
        if left.height < right.height:
            left, right = right, left
        for child in left.children:
            self.link_between(child, right)
        if not left.children:
            tokens = self._tokens[left.member], self._tokens[right.member]
            overlap = len(np.intersect1d(*tokens, assume_unique=True))
            if self._suffices(overlap, left.smallest + right.smallest - overlap):
                min_root, max_root = sorted((self._root_of(left), self._root_of(right)))
                self._parent[max_root] = min_root

    def renamed(self) -> dict[int, int]:
        """Map each non-root label to the smallest label in its connected component."""
        return {
            label: self._root(label)
            for label in self._parent
            if self._parent[label] != label
        }

    def _leaf(self, member: int) -> Node:
        tokens = self._tokens[member]
        size = self._sizes[member]
        bitmap = int.from_bytes(token_bitmap(tokens, self._width).tobytes())
        return Node(
            bitmap, len(tokens) - bitmap.bit_count(), size, size, len(tokens), member
        )

    def _may_link(self, left: Node, right: Node) -> bool:
        if not self._suffices(
            min(left.largest, right.largest), max(left.smallest, right.smallest)
        ):
            return False
        common_bits = (left.bitmap & right.bitmap).bit_count()
        max_overlap = min(
            common_bits + min(left.slack, right.slack), left.shared, right.shared
        )
        min_union = (
            max(left.smallest, max_overlap)
            + max(right.smallest, max_overlap)
            - max_overlap
        )
        return self._suffices(max_overlap, min_union)

    def _suffices(self, overlap: int, union: int) -> bool:
        return overlap * self._whole >= union * self._part

    def _are_connected(self, left: Node, right: Node) -> bool:
        is_same_root = self._root_of(left) == self._root_of(right)
        return is_same_root and self._is_united(left) and self._is_united(right)

    def _is_united(self, node: Node) -> bool:
        node.is_united = node.is_united or self._are_connected(*node.children)
        return node.is_united

    def _root_of(self, node: Node) -> int:
        return self._root(self._labels[node.member])

    def _root(self, label: int) -> int:
        while (parent := self._parent[label]) != label:
            self._parent[label] = self._parent[parent]
            label = parent
        return label


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    counts = np.diff(run_offsets(values[order]))
    duplicate_mask = np.empty(len(values), bool)
    duplicate_mask[order] = np.repeat(counts > 1, counts)
    return duplicate_mask
