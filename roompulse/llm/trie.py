"""Vectorized lookup of vocabulary pieces in batches of words."""

from collections.abc import Iterator, Sequence

import numpy as np

_DEAD, _ROOT = 0, 1


class ByteTrie:
    """A trie stored as a flat transition table. Each byte takes two 4-bit transitions to keep the table small.

    ``node_of[i]`` is the terminal node of piece ``i``.
    """

    def __init__(self, pieces: Sequence[bytes]):
        transitions: dict[int, int] = {}
        self.node_of = np.empty(len(pieces), dtype=np.int32)
        for index, piece in enumerate(pieces):
            node = _ROOT
            for byte in piece:
                node = transitions.setdefault(
                    node * 16 + (byte >> 4), len(transitions) + 2
                )
                node = transitions.setdefault(
                    node * 16 + (byte & 15), len(transitions) + 2
                )
            self.node_of[index] = node
        self.n_nodes = len(transitions) + 2
        self._next = np.full(self.n_nodes * 16, _DEAD, dtype=np.int32)
        self._next[list(transitions)] = list(transitions.values())

    def walk(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse the trie for all slices ``data[starts[i]:ends[i]]`` at once, byte by byte, until none match.

        Each step yields the indices ``i`` that still match, their nodes, and whether each slice is fully consumed.
        """
        active = np.arange(len(starts))
        pos = starts
        nodes = np.full(len(starts), _ROOT, dtype=np.int32)
        while len(active):
            byte = data.take(pos, mode="clip")
            nodes = self._next.take(
                self._next.take(nodes * 16 + (byte >> 4)) * 16 + (byte & 15)
            )
            matched = np.flatnonzero((nodes != _DEAD) & (pos < ends))
            active = active.take(matched)
            pos = pos.take(matched) + 1
            ends = ends.take(matched)
            nodes = nodes.take(matched)
            if len(active):
                yield active, nodes, pos == ends
