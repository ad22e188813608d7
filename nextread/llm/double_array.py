"""Double-array trie (Aoe 1989).

Each node is identified by its array slot. Its child for a given code is at ``base[node] + code``,
provided that ``check`` at that slot equals the node. ``check`` therefore also stores each node's
parent.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ROOT = 0
ABSENT = -1

# Number of candidate bases, and of children, tested at a time when placing a branching node.
_BASE_BATCH_SIZE = 64
_CHILD_BATCH_SIZE = 256


class TrieLevel(NamedTuple):
    """Sorted indices of the sequences that reach a given depth, and their codes at that depth."""

    sequences: np.ndarray
    codes: np.ndarray


class DoubleArrayTrie:
    """A trie over ``num_sequences`` sequences of dense codes, built level by level."""

    def __init__(self, num_sequences: int, levels: list[TrieLevel]):
        self.base = np.zeros(1, np.int32)
        self.check = np.full(1, ROOT, np.int32)
        self._first_hole = self._frontier = ROOT + 1
        states = np.full(num_sequences, ROOT, np.int64)
        for sequences, codes in levels:
            edges = np.unique(states[sequences] << 32 | codes)
            self._add_children(edges >> 32, edges & 0xFFFFFFFF)
            states[sequences] = self.base[states[sequences]] + codes

    def children(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding code, or ``ABSENT`` if there is none."""
        slots = (self.base[nodes] + codes).astype(np.int64)
        in_bounds = (nodes != ABSENT) & (slots > ROOT) & (slots < len(self.check))
        return np.where(
            in_bounds & (self.check.take(slots, mode="clip") == nodes), slots, ABSENT
        )

    def walk(self, num_sequences: int, levels: list[TrieLevel]) -> Iterator[np.ndarray]:
        """Traverse from the root, yielding the nodes that the sequences reach at each level."""
        states = np.full(num_sequences, ROOT, np.int64)
        for sequences, codes in levels:
            states[sequences] = self.children(states[sequences], codes)
            yield states[sequences]

    def _add_children(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Insert sorted edges: place branching nodes first, then fill gaps with single children."""
        nodes, starts, fan_outs = np.unique(
            parents, return_index=True, return_counts=True
        )
        for i in np.flatnonzero(fan_outs > 1).tolist():
            child_codes = codes[starts[i] : starts[i] + fan_outs[i]]
            base = self._fitting_slot(child_codes - child_codes[0]) - child_codes[0]
            self.base[nodes[i]], self.check[base + child_codes] = base, nodes[i]
        unary_indices = np.flatnonzero(fan_outs == 1)
        if len(unary_indices):
            free_slots = self._free_slots(self._first_hole, len(unary_indices))
            self.base[nodes[unary_indices]] = free_slots - codes[starts[unary_indices]]
            self.check[free_slots], self._first_hole = (
                nodes[unary_indices],
                free_slots[-1] + 1,
            )

    def _fitting_slot(self, offsets: np.ndarray) -> int:
        """Find the next slot where all sorted ``offsets`` are free. Slots are never retried."""
        while True:
            candidates = slots = self._free_slots(self._frontier, _BASE_BATCH_SIZE)
            self._reserve(slots[-1] + offsets[-1] + 1)
            for start in range(0, len(offsets), _CHILD_BATCH_SIZE):
                child_slots = (
                    slots[:, None] + offsets[start : start + _CHILD_BATCH_SIZE]
                )
                slots = slots[(self.check[child_slots] == ABSENT).all(axis=1)]
                if not len(slots):
                    break
            self._frontier = (slots[0] if len(slots) else candidates[-1]) + 1
            if len(slots):
                return slots[0]

    def _free_slots(self, start: int, count: int) -> np.ndarray:
        """Return the first ``count`` free slots at or after ``start``."""
        search_size = count
        while True:
            search_size *= 2
            self._reserve(start + search_size)
            free_offsets = np.flatnonzero(
                self.check[start : start + search_size] == ABSENT
            )
            if len(free_offsets) >= count:
                return start + free_offsets[:count]

    def _reserve(self, capacity: int) -> None:
        if capacity > len(self.check):
            pad_width = (0, max(capacity - len(self.check), len(self.check) // 2))
            self.base = np.pad(self.base, pad_width)
            self.check = np.pad(self.check, pad_width, constant_values=ABSENT)
