"""A prefix tree over ordered sets of numbers, searched for similar sets."""

from __future__ import annotations

import numpy as np


class _Node:
    __slots__ = ("tokens", "depth", "children", "members")

    def __init__(self, tokens: np.ndarray, depth: int):
        self.tokens, self.depth = tokens, depth  # tokens below the parent; how many lie above them
        self.children: list[_Node] = []
        self.members: list[int] = []  # sets that end here


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``begin`` to ``begin + size - 1`` of every pair, one range after another."""
    stop = np.cumsum(size)
    return np.repeat(begin - stop + size, size) + np.arange(stop[-1] if len(stop) else 0)


class SetTrie:
    """Ascending sets. Sets with the same first members share a path, and a search counts a
    path's overlap once for all sets below it. It goes down level by level, with all nodes of
    a level that are still possible in one step."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        sizes = np.array([len(s) for s in sets])
        values, ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._sets, self._percent = np.split(ids, np.cumsum(sizes)[:-1]), percent
        self._own = np.zeros(len(values), dtype=bool)  # members of the set that is searched for
        self._lay_out(self._build(sorted(
            range(len(sets)), key=lambda i: self._sets[i].astype(">u8").tobytes())))

    def _build(self, order: list[int]) -> _Node:
        root = _Node(self._sets[order[0]][:0], 0)
        path = [root]
        last = None
        for i in order:
            own = self._sets[i]
            shared = 0
            if last is not None:
                n = min(len(own), len(last))
                differs = np.flatnonzero(own[:n] != last[:n])
                shared = int(differs[0]) if len(differs) else n
            while path[-1].depth >= shared and len(path) > 1:
                path.pop()
            top = path[-1]
            if top.depth + len(top.tokens) > shared:  # the path parts inside this node
                cut = shared - top.depth
                lower = _Node(top.tokens[cut:], shared)
                lower.children, lower.members = top.children, top.members
                top.tokens, top.children, top.members = top.tokens[:cut], [lower], []
            if len(own) > shared:
                new = _Node(own[shared:], shared)
                top.children.append(new)
                path.append(new)
            path[-1].members.append(i)
            last = own
        return root

    def _lay_out(self, root: _Node) -> None:
        """Hold the nodes as arrays, level by level, so that a node's children are neighbours."""
        nodes, parent, child = [root], [-1], []
        for i, node in enumerate(nodes):
            child.append(len(nodes))
            nodes += node.children
            parent += [i] * len(node.children)
        self._parent, self._child = parent, np.array(child)
        self._children = np.array([len(n.children) for n in nodes])
        self._length = np.array([len(n.tokens) for n in nodes])
        self._begin = np.cumsum(self._length) - self._length
        self._tokens = np.concatenate([n.tokens for n in nodes])
        self._last = np.array([n.tokens[-1] if len(n.tokens) else -1 for n in nodes])
        self._depth = np.array([n.depth for n in nodes]) + self._length
        self._members = [n.members for n in nodes]
        self._node = {i: k for k, own in enumerate(self._members) for i in own}
        self._ending = np.array([len(own) for own in self._members])  # sets not taken yet that end here
        self._open = self._ending.copy()  # and in the whole subtree
        self._least = np.where(self._ending > 0, self._depth, 2**62)  # sizes of the subtree's sets
        self._most = np.where(self._ending > 0, self._depth, 0)
        for i in range(len(nodes) - 1, 0, -1):
            up = parent[i]
            self._open[up] += self._open[i]
            self._least[up] = min(self._least[up], self._least[i])
            self._most[up] = max(self._most[up], self._most[i])

    def take(self, i: int) -> None:
        """Leave set ``i`` out of later searches."""
        node = self._node[i]
        self._members[node].remove(i)
        self._ending[node] -= 1
        while node >= 0:
            self._open[node] -= 1
            node = self._parent[node]

    def any_left(self) -> bool:
        return self._open[0] > 0

    def similar(self, i: int) -> list[int]:
        """The sets not taken yet whose Jaccard similarity with set ``i`` is at least the limit."""
        own, percent = self._sets[i], self._percent
        size = len(own)
        self._own[own] = True
        found: list[int] = []
        nodes, overlap = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
        while len(nodes):
            length, depth = self._length[nodes], self._depth[nodes]
            same = np.cumsum(np.append(0, self._own[self._tokens[_ranges(self._begin[nodes], length)]]))
            stop = np.cumsum(length)
            overlap = overlap + same[stop] - same[stop - length]
            # The overlap that the smallest set below needs, and what the members to come can add.
            least = np.maximum(self._least[nodes], -(-percent * size // 100))
            need = -(-percent * (size + least) // (100 + percent))
            to_come = np.minimum(self._most[nodes] - depth,
                                 size - np.searchsorted(own, self._last[nodes], side="right"))
            possible = overlap + to_come >= need
            nodes, overlap, depth = nodes[possible], overlap[possible], depth[possible]
            hit = (self._ending[nodes] > 0) & (100 * overlap >= percent * (size + depth - overlap))
            for node in nodes[hit].tolist():
                found += self._members[node]
            children = self._children[nodes]
            overlap = np.repeat(overlap, children)
            nodes = _ranges(self._child[nodes], children)
            possible = ((self._open[nodes] > 0) & (percent * self._least[nodes] <= 100 * size)
                        & (100 * self._most[nodes] >= percent * size))
            nodes, overlap = nodes[possible], overlap[possible]
        self._own[own] = False
        return found


def may_link(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Per set a label that all sets linked with it share.

    With members in one common order, rarest first, similar sets share one of
    their first ones: of n members, all but ``percent`` % of n, plus one.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, member, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(times), dtype=np.int64)
    rank[np.argsort(times, kind="stable")] = np.arange(len(times))
    entries = np.sort(owner << 32 | rank[member])
    place = np.arange(len(entries)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = entries[place <= np.repeat(sizes - -(-percent * sizes // 100), sizes)]
    owner, member = first >> 32, first & 0xFFFFFFFF
    shared = member >= np.count_nonzero(times == 1)
    owner, member = owner[shared], member[shared]
    label = np.arange(len(sets))
    lowest = np.empty(len(times), dtype=np.int64)
    while True:
        lowest[member] = len(sets)
        np.minimum.at(lowest, member, label[owner])
        lower = label.copy()
        np.minimum.at(lower, owner, lowest[member])
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Per set the index of the first set of its connected group."""
    group = np.arange(len(sets))
    label = may_link(sets, percent)
    order = np.argsort(label, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(label[order])) + 1):
        if len(own) > 1:
            group[own] = own[_linked([sets[i] for i in own], percent)]
    return group


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """``similar_groups`` by one prefix tree over all of ``sets``."""
    trie = SetTrie(sets, percent)
    group = np.full(len(sets), -1)
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first] = first
        trie.take(first)
        waiting = [first]
        while waiting and trie.any_left():
            for i in trie.similar(waiting.pop()):
                group[i] = first
                trie.take(i)
                waiting.append(i)
    return group
