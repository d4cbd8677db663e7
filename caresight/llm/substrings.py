"""Looking up substrings of many byte strings at once in a fixed vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from caresight.llm.words import mix

_BASE = 0x9E3779B97F4A7C15
_SLOT_BITS = 21


class SubstringIndex:
    """Ids of the strings of a vocabulary by a hash of their bytes; a second table takes what clashes in the first."""

    def __init__(self, ids: dict[bytes, int]):
        self._letter = np.random.default_rng(3).integers(1, 2**64, size=256, dtype=np.uint64) | np.uint64(1)
        self.longest = max(map(len, ids))
        self._power = np.cumprod(np.full(self.longest, _BASE, dtype=np.uint64))
        values = np.array(list(ids.values()), dtype=np.int32)
        keys = np.array([(self._letter[list(s)] * self._power[: len(s)]).sum(dtype=np.uint64) for s in ids], dtype=np.uint64)
        self._tables = []
        for turn in (0, 1):
            slots = self._slots(keys, turn)
            table_keys, table_ids = np.zeros(1 << _SLOT_BITS, dtype=np.uint64), np.full(1 << _SLOT_BITS, -1, dtype=np.int32)
            table_keys[slots], table_ids[slots] = keys, values
            self._tables.append((table_keys, table_ids))
            left = table_ids[slots] != values
            keys, values = keys[left], values[left]
        if len(keys):
            raise ValueError("the vocabulary is too large for the index")

    @staticmethod
    def _slots(keys: np.ndarray, turn: int) -> np.ndarray:
        return (mix(~keys if turn else keys) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, dtype=np.int32)
        for turn, (table_keys, table_ids) in enumerate(self._tables):
            slots = self._slots(keys, turn)
            found = np.where(table_keys[slots] == keys, table_ids[slots], found)
        return found

    def arcs(self, words: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``start, end, rows, ids``: vocabulary entries at each place of ``words``, which are sorted by length.

        Places come in order of their start, so all entries that end at a place come before those that start there.
        """
        lengths = np.array([len(w) for w in words])
        width = int(lengths[-1])
        table = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), dtype=np.uint8).reshape(len(words), width)
        letters = np.ascontiguousarray(self._letter[table.T])
        for start in range(width):
            live = int(np.searchsorted(lengths, start, side="right"))
            keys = np.zeros(len(words) - live, dtype=np.uint64)
            for size in range(1, min(self.longest, width - start) + 1):
                skip = int(np.searchsorted(lengths, start + size)) - live
                if skip > 0:
                    keys, live = keys[skip:], live + skip
                keys += letters[start + size - 1, live:] * self._power[size - 1]
                ids = self._find(keys)
                at = np.flatnonzero(ids >= 0)
                if len(at):
                    yield start, start + size, live + at, ids[at]


def by_length(words: list[bytes], at_once: int = 20_000, most_bytes: int = 2_000_000) -> Iterator[np.ndarray]:
    """Places of ``words`` in groups of similar length, shortest first, each of bounded size."""
    lengths = np.array([len(w) for w in words])
    order = np.argsort(lengths, kind="stable")
    first = 0
    while first < len(order):
        last = min(first + at_once, len(order))
        while last - first > 1 and (last - first) * lengths[order[last - 1]] > most_bytes:
            last = first + (last - first) // 2
        yield order[first:last]
        first = last
