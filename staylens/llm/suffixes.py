"""Suffix arrays and common prefixes of many short texts at once, in numpy."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


class SuffixArray:
    """All suffixes of a list of texts, laid end to end, in order.

    values: positive integers; sizes: length of each text. A suffix ends with its text,
    and of two equal suffixes the one of the earlier text comes first.

    order: positions in suffix order. rank: place of each position in it. ends: where
    each position's text ends. shared: length of the common prefix with the suffix
    before it in order.

    With a ``depth``, suffixes are sorted by their first ``depth`` values alone. Those of at
    least that length that agree in them have the same rank, and there is no ``shared``.
    """

    def __init__(self, values: np.ndarray, sizes: np.ndarray, depth: int | None = None):
        self.values = values
        self.sizes = np.asarray(sizes, np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.ends = np.repeat(self.starts + self.sizes, self.sizes).astype(np.int32)
        self._sort(depth)
        if depth is None:
            self._compare()

    def _sort(self, depth: int | None) -> None:
        """Larsson and Sadakane: sort by a short prefix, then refine unsettled groups by doubling its length."""
        n = len(self.values)
        place = np.arange(n, dtype=np.int32)
        bits = max(1, int(self.values.max(initial=1)).bit_length())
        known = min(max(1, 63 // bits), depth or 63)
        key = np.zeros(n, np.int64)
        for step in range(known):
            key <<= bits
            key[: max(n - step, 0)] |= np.where(place[: max(n - step, 0)] + step < self.ends[: max(n - step, 0)], self.values[step:], 0)
        self.order = np.argsort(key).astype(np.int32)
        key = key[self.order]
        head = np.ones(n, bool)
        head[1:] = key[1:] != key[:-1]
        del key
        self.rank = np.empty(n, np.int32)
        self.rank[self.order] = np.maximum.accumulate(np.where(head, place, 0))
        open_slots = place[~(head & np.append(head[1:], True))]
        texts = len(self.sizes)
        while len(open_slots) and known != depth:
            at = self.order[open_slots]
            # The last step to the depth goes over some values twice.
            step = known if depth is None else min(known, depth - known)
            then = at + step
            inside = then < self.ends[at]
            # Past its end a suffix counts as its text's number, below all ranks.
            second = np.searchsorted(self.starts, at[~inside], "right")
            follow = self.rank[np.minimum(then, n - 1)].astype(np.int64) + texts + 1
            follow[~inside] = second
            key = self.rank[at].astype(np.int64) * (n + texts + 2) + follow
            by = np.argsort(key)
            key, at = key[by], at[by]
            self.order[open_slots] = at
            head = np.ones(len(at), bool)
            head[1:] = key[1:] != key[:-1]
            self.rank[at] = np.maximum.accumulate(np.where(head, open_slots, 0))
            open_slots = open_slots[~(head & np.append(head[1:], True))]
            known += step

    def _compare(self, block: int = 32) -> None:
        """Kasai's pass, for all texts side by side: one position on, a common prefix is at most one shorter."""
        n = len(self.values)
        self.shared = np.zeros(n, np.int32)
        if not n:
            return
        blocks = sliding_window_view(np.concatenate([self.values, np.zeros(block, self.values.dtype)]), block)
        by_size = np.argsort(-self.sizes, kind="stable")
        starts, sizes = self.starts[by_size], self.sizes[by_size]
        length = np.zeros(len(starts), np.int64)
        live = np.searchsorted(-sizes, -np.arange(int(sizes[0])), "left")
        for step in range(int(sizes[0])):
            at = starts[: live[step]] + step
            length = np.maximum(length[: len(at)] - 1, 0)
            rank = self.rank[at]
            other = self.order[np.maximum(rank - 1, 0)]
            most = np.where(rank > 0, np.minimum(self.ends[at] - at, self.ends[other] - other), 0)
            length = np.minimum(length, most)
            lanes = np.flatnonzero(length < most)
            while len(lanes):
                differ = blocks[at[lanes] + length[lanes]] != blocks[other[lanes] + length[lanes]]
                equal = np.where(differ.any(axis=1), differ.argmax(axis=1), block)
                length[lanes] = np.minimum(length[lanes] + equal, most[lanes])
                lanes = lanes[(equal == block) & (length[lanes] < most[lanes])]
            self.shared[rank] = length
