"""A double-array trie with vectorized prefix search from multiple start positions."""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np


class DoubleArrayTrie:
    """A trie that maps byte strings to integer values.

    State ``s`` transitions on byte ``b`` to ``t = base[s] + b``, provided that ``check[t] == s``.
    """

    def __init__(self, values: Mapping[bytes, int]):
        children = defaultdict(set)
        for key in values:
            for depth, byte in enumerate(key):
                children[key[:depth]].add(byte)
        bases = _assign_base_offsets(children)

        def get_state(prefix: bytes) -> int:
            return bases[prefix[:-1]] + prefix[-1] if prefix else 0

        size = max(bases.values(), default=0) + 256
        self.base = np.zeros(size, np.int32)
        self.check, self.value = np.full((2, size), -1, np.int32)
        for prefix, base in bases.items():
            self.base[get_state(prefix)] = base
            self.check[[base + byte for byte in children[prefix]]] = get_state(prefix)
        self.value[list(map(get_state, values))] = list(values.values())

    def matches(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index ``i`` and value of every key that is a prefix of ``data[starts[i]:ends[i]]``."""
        query_ids = np.arange(len(starts))
        states = np.zeros(len(starts), np.int32)
        positions = starts
        matched_ids = [query_ids[:0]]
        matched_values = [states[:0]]
        while len(query_ids):
            next_states = self.base[states] + data[positions]
            is_valid = self.check[next_states] == states
            values = self.value[next_states]
            hits = np.flatnonzero(is_valid & (values >= 0))
            matched_ids.append(query_ids[hits])
            matched_values.append(values[hits])
            active = np.flatnonzero(is_valid & (positions + 1 < ends[query_ids]))
            query_ids = query_ids[active]
            states = next_states[active]
            positions = positions[active] + 1
        query_ids = np.concatenate(matched_ids)
        order = np.argsort(query_ids, kind="stable")
        return query_ids[order], np.concatenate(matched_values)[order]


def _assign_base_offsets(children: Mapping[bytes, set[int]]) -> dict[bytes, int]:
    """Assign each node a base offset that puts all its children in free slots, highest fan-out first."""
    occupied = bytearray(512)
    bases = {}
    cursors = defaultdict(int)
    for prefix in sorted(children, key=lambda node: -len(children[node])):
        first_byte, *other_bytes = sorted(children[prefix])
        slot = occupied.index(0, max(cursors[len(other_bytes)], first_byte + 1))
        while any(occupied[slot - first_byte + byte] for byte in other_bytes):
            slot = occupied.index(0, slot + 1)
        bases[prefix], cursors[len(other_bytes)] = slot - first_byte, slot
        occupied.extend(bytes(max(0, slot + 768 - len(occupied))))
        for byte in children[prefix]:
            occupied[slot - first_byte + byte] = 1
    return bases
