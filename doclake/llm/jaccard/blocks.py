"""Lower levels of the signature tree, from a block down to its sets, processed within one task.

Every shingle shared by at least two sets gets a dedicated bit. The overlap bound for two leaves is
therefore their exact intersection size, so candidates need no separate verification step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from doclake.llm.batches import lengths_to_offsets


@dataclass(slots=True)
class _Node:
    """Summary of a subtree's sets: the OR of their bitmaps, minimum size and maximum bit count.

    ``group`` comes from one of the sets, and applies to all of them once they are ``connected``.
    """

    bitmap: int
    min_size: int
    max_shared: int
    group: int
    n_sets: int = 1
    children: tuple[_Node, ...] = ()
    connected: bool = True


def link_blocks(sets: pa.Table, is_right: np.ndarray | None, percent: int) -> pa.Table:
    """Return edges connecting the groups of similar sets: at most one per ``group``, not all pairs.

    If the ``is_right`` mask is given, only sets on opposite sides are compared.
    """
    families, groups, sizes = (
        sets[name].to_numpy() for name in ("family", "group", "size")
    )
    shingles = sets["shingles"].to_numpy()
    order = np.lexsort((sizes, groups, families))
    traversal = _DualTraversal(percent)
    for rows in np.split(order, np.flatnonzero(np.diff(families[order])) + 1):
        bitmaps = _build_exact_bitmaps(shingles[rows])
        leaves = [
            (row, _Node(bitmap, int(sizes[row]), bitmap.bit_count(), int(groups[row])))
            for row, bitmap in zip(rows, bitmaps)
            if 100 * bitmap.bit_count() >= percent * sizes[row]
        ]
        if is_right is None:
            traversal.within(_build_tree([leaf for _, leaf in leaves]))
        else:
            sides = (
                [leaf for row, leaf in leaves if is_right[row] == side]
                for side in (0, 1)
            )
            traversal.between(*map(_build_tree, sides))
    nodes = list(traversal.leaders)
    edges = {"node": nodes, "other": list(map(traversal.find, nodes))}
    return pa.table(edges, pa.schema(dict.fromkeys(edges, pa.int64())))


def _build_exact_bitmaps(sets: np.ndarray) -> list[int]:
    """Encode each set as an integer bitmap with one bit per shingle shared with another set."""
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    bit_positions = lengths_to_offsets(counts > 1)
    bitmaps = []
    for set_codes in np.split(codes, lengths_to_offsets(list(map(len, sets)))[1:-1]):
        bits = np.zeros(bit_positions[-1], bool)
        bits[bit_positions[set_codes[counts[set_codes] > 1]]] = True
        bitmaps.append(int.from_bytes(np.packbits(bits).tobytes()))
    return bitmaps


def _build_tree(leaves: list[_Node]) -> _Node | None:
    """Build a balanced binary tree, preserving leaf order."""
    if len(leaves) <= 1:
        return leaves[0] if leaves else None
    a = _build_tree(leaves[: len(leaves) // 2])
    b = _build_tree(leaves[len(leaves) // 2 :])
    return _Node(
        bitmap=a.bitmap | b.bitmap,
        min_size=min(a.min_size, b.min_size),
        max_shared=max(a.max_shared, b.max_shared),
        group=a.group,
        n_sets=len(leaves),
        children=(a, b),
        connected=a.connected and b.connected and a.group == b.group,
    )


class _DualTraversal:
    """Dual-tree traversal that merges the groups of similar sets using union-find."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.leaders: dict[int, int] = {}

    def find(self, group: int) -> int:
        parents = self.leaders
        while group in parents:
            parents[group] = parents.get(parents[group], parents[group])
            group = parents[group]
        return group

    def within(self, node: _Node | None) -> None:
        if node and not node.connected:
            for child in node.children:
                self.within(child)
            self.between(*node.children)
            self._note_if_connected(node)

    def between(self, a: _Node | None, b: _Node | None) -> None:
        if not a or not b:
            return
        if a.connected and b.connected and self.find(a.group) == self.find(b.group):
            return
        max_overlap = min((a.bitmap & b.bitmap).bit_count(), a.max_shared, b.max_shared)
        if (100 + self.percent) * max_overlap < self.percent * (
            a.min_size + b.min_size
        ):
            return
        if a.n_sets < b.n_sets:
            a, b = b, a
        if a.children:
            for child in a.children:
                self.between(child, b)
            self._note_if_connected(a)
        else:
            min_root, max_root = sorted((self.find(a.group), self.find(b.group)))
            self.leaders[max_root] = min_root

    def _note_if_connected(self, node: _Node) -> None:
        a, b = node.children
        if not node.connected and a.connected and b.connected:
            node.connected = self.find(a.group) == self.find(b.group)
