"""Cover trees over unit vectors, and all pairs of two trees within a similarity.

A node covers its points from one of them within a radius that halves from
level to level.  Two nodes whose centres are further apart than their radii
and the wanted distance hold no pair; two nodes that cannot hold any pair
beyond it are linked as wholes, without looking at their points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

#: Room for rounding in bounds; pairs near the limit are compared by their own cosine.
_SLACK = 1e-9
_TILE = 512

#: Point pairs of two small nodes that are compared at once instead of level by level, and all such pairs held at a time.
_FEW = 64
_HELD = 1 << 16


@dataclass
class Node:
    """Points ``members`` (row numbers), all within ``radius`` of ``centre``."""

    centre: int
    members: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def distance(cosine: np.ndarray) -> np.ndarray:
    """Distance of unit vectors from their cosine."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosine))


def build(unit: np.ndarray, members: np.ndarray, reach: float = 2.0, finest: float = 0.05) -> Node:
    """The tree of some rows of ``unit``; every level covers with half the reach of the one above."""
    far = distance(unit[members] @ unit[members[0]])
    far[0] = 0.0
    root = Node(int(members[0]), members, float(far.max()))
    open_nodes = [(root, reach / 2)]
    while open_nodes:
        node, reach = open_nodes.pop()
        if len(node.members) < 2 or node.radius <= finest:
            continue
        node.children = list(_cover(unit, node.members, reach))
        open_nodes += [(child, reach / 2) for child in node.children if len(child.members) > 1]
    return root


def _cover(unit: np.ndarray, left: np.ndarray, reach: float) -> Iterator[Node]:
    """Nodes within ``reach``: the first point not covered yet takes all that are near it."""
    least = 1.0 - reach * reach / 2
    while len(left):
        cosine = unit[left[:_TILE]] @ unit[left].T
        near, open_points = cosine >= least, np.ones(len(left), bool)
        for at in range(len(cosine)):
            if open_points[at]:
                mine = np.flatnonzero(near[at] & open_points)
                mine = np.concatenate(([at], mine[mine != at]))
                open_points[mine] = False
                radius = float(distance(cosine[at, mine[1:]].min())) if len(mine) > 1 else 0.0
                yield Node(int(left[at]), left[mine], radius)
        left = left[open_points]


class Links:
    """Counts of linked partners and links that connect what is connected."""

    def __init__(self, unit: np.ndarray, cosine: float):
        self.unit, self.cosine, self.within = unit, cosine, float(distance(np.float64(cosine)))
        self.count = np.zeros(len(unit), np.int64)
        self.ends: list[tuple[np.ndarray, np.ndarray]] = []

    def _all(self, a: np.ndarray, b: np.ndarray) -> None:
        """Every point of ``a`` with every point of ``b`` (disjoint)."""
        self.count[a] += len(b)
        self.count[b] += len(a)
        self.ends += [(a, np.full(len(a), b[0])), (b, np.full(len(b), a[0]))]

    def inside(self, node: Node) -> None:
        """Link the pairs among a node's own points."""
        if len(node.members) < 2:
            return
        if 2 * node.radius <= self.within - _SLACK:
            self.count[node.members] += len(node.members) - 1
            self.ends.append((node.members, np.full(len(node.members), node.centre)))
        elif node.children:
            for child in node.children:
                self.inside(child)
            self._between(node.children, node.children, True)
        else:
            self._compare(node.members, node.members, True)

    def across(self, a: Node, b: Node) -> None:
        """Link the pairs between two nodes without common points."""
        if a.children or b.children:
            self._between(a.children or [a], b.children or [b], False)
        else:
            self._compare(a.members, b.members, False)

    def _compare(self, a: np.ndarray, b: np.ndarray, same: bool) -> None:
        for at in range(0, len(a), _TILE):
            near = self.unit[a[at : at + _TILE]] @ self.unit[b].T >= self.cosine
            if same:
                near = np.triu(near, at + 1)
            i, j = np.nonzero(near)
            self._pairs(a[at + i], b[j])

    def _few(self, left: list[Node], right: list[Node], i: np.ndarray, j: np.ndarray) -> None:
        """Compare the points of many pairs of small nodes."""
        a, b = [left[x].members for x in i], [right[y].members for y in j]
        wide = np.array([len(y) for y in b])
        a = np.concatenate([np.repeat(x, n) for x, n in zip(a, wide)])
        b = np.concatenate([np.tile(y, len(left[x].members)) for x, y in zip(i, b)])
        near = np.einsum("ij,ij->i", self.unit[a], self.unit[b]) >= self.cosine
        self._pairs(a[near], b[near])

    def _pairs(self, a: np.ndarray, b: np.ndarray) -> None:
        np.add.at(self.count, a, 1)
        np.add.at(self.count, b, 1)
        self.ends.append((a, b))

    def _between(self, left: list[Node], right: list[Node], same: bool) -> None:
        centre = [np.array([n.centre for n in side]) for side in (left, right)]
        radius = [np.array([n.radius for n in side]) for side in (left, right)]
        sizes = [np.array([len(n.members) for n in side]) for side in (left, right)]
        for at in range(0, len(left), _TILE):
            rows = slice(at, at + _TILE)
            cosine = self.unit[centre[0][rows]] @ self.unit[centre[1]].T
            apart, reach = distance(cosine), radius[0][rows, None] + radius[1]
            near = apart <= self.within + reach + _SLACK
            if same:
                near = np.triu(near, at + 1)
            i, j = np.nonzero(near)
            single = (sizes[0][at + i] == 1) & (sizes[1][j] == 1)
            linked = single & (cosine[i, j] >= self.cosine)
            self._pairs(centre[0][at + i[linked]], centre[1][j[linked]])
            few = ~single & (sizes[0][at + i] * sizes[1][j] <= _FEW)
            for part in range(0, int(few.sum()), _HELD // _FEW):
                chosen = slice(part, part + _HELD // _FEW)
                self._few(left, right, at + i[few][chosen], j[few][chosen])
            for x, y in zip(i[~single & ~few], j[~single & ~few]):
                if apart[x, y] + reach[x, y] <= self.within - _SLACK:
                    self._all(left[at + x].members, right[y].members)
                else:
                    self.across(left[at + x], right[y])

    def groups(self) -> np.ndarray:
        """For every point the smallest row number it is connected to."""
        root = np.arange(len(self.unit))
        if self.ends:
            a, b = (np.concatenate(side) for side in zip(*self.ends))
            while (root[a] != root[b]).any():
                low = np.minimum(root[a], root[b])
                np.minimum.at(root, root[a], low)
                np.minimum.at(root, root[b], low)
                root = root[root]
                while (root != root[root]).any():
                    root = root[root]
        return root
