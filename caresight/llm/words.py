"""Words and word shingles of many texts at once, hashed with numpy over Arrow buffers.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A to Z count as a to z. Hashes are 64 bits wide
and the same in every process, so they can be joined on. All functions work on
slices of about ``SLICE_BYTES`` of text, so a task's memory does not depend on
how many texts Spark puts into one Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**64, size=256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_SPACE] = 0
_CASED_BYTE = _BYTE.copy()
_BASE = 0x9E3779B97F4A7C15
_STEP = _rng.integers(1, 2**64, size=4096, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_CASED_BYTE[65:91] = mix(_BYTE[65:91]) | np.uint64(1)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first, last, data, offsets`` of consecutive texts that hold about ``slice_bytes`` together.

    ``data`` are the UTF-8 bytes and ``offsets`` the text boundaries in them; a null text is empty.
    A text longer than ``slice_bytes`` forms a slice of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


@dataclass
class Words:
    """The words of some texts: one hash each, where they start and end, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> Words:
    """Words of texts given as UTF-8 bytes and text boundaries; A to Z count as a to z if ``fold_case``."""
    n = len(data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    bounds = offsets[offsets < n]
    begins[bounds] = solid[bounds]
    starts = np.flatnonzero(begins)
    closes = solid
    closes[:-1] &= ~solid[1:] | begins[1:]
    ends = np.flatnonzero(closes) + 1
    if len(starts) == 0:
        return Words(np.zeros(0, dtype=np.uint64), starts, ends, np.zeros(len(offsets), dtype=np.int64))
    place = np.arange(n, dtype=np.int64)
    place -= np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [n]))))
    longest = int((ends - starts).max())
    powers = np.cumprod(np.full(longest, _BASE, dtype=np.uint64))
    np.minimum(place, longest - 1, out=place)
    values = (_BYTE if fold_case else _CASED_BYTE)[data] * powers[place]
    hashes = mix(np.add.reduceat(values, starts))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``hashes, offsets``: every run of ``size`` words of each text, in order and with repeats.

    A text with fewer words gives one shingle, its whole sequence; one without words gives none.
    """
    counts = words.counts
    owner = words.owner()
    place = np.arange(len(words.hashes)) - words.offsets[owner]
    out = np.zeros(len(words.hashes), dtype=np.uint64)
    for j in range(size):
        inside = place + j < counts[owner]
        here = np.flatnonzero(inside)
        out[here] += words.hashes[here + j] * _STEP[j]
    kept = (place == 0) | (place + size <= counts[owner])
    offsets = np.concatenate(([0], np.cumsum(np.where(counts == 0, 0, np.maximum(counts - size + 1, 1)))))
    return mix(out[kept]), offsets


def byte_ngrams(data: np.ndarray, offsets: np.ndarray, sizes: tuple[int, ...], fold_case: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``text, hash`` of every run of n bytes within a text, for each n of ``sizes`` (ascending).

    All white space counts as one character; A to Z count as a to z if ``fold_case``.
    """
    table = _BYTE.copy()
    table[_SPACE] = 0x51_7C_C1_B7_27_22_0A_95
    if not fold_case:
        table[65:91] = mix(table[65:91])
    values = table[data]
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    total = np.zeros(len(data), dtype=np.uint64)
    done = 0
    for size in sizes:
        for j in range(done, size):
            total[: len(data) - j] += values[j:] * _STEP[j]
        done = size
        inside = left >= size
        yield owner[inside], mix(total[inside] + np.uint64(size))


def join_words(data: np.ndarray, words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``letters, offsets, starts``: each text's ``kept`` words (one flag per word) with one space between them.

    ``offsets`` are the text boundaries in ``letters``, ``starts`` the places of the kept words.
    """
    at = np.flatnonzero(kept)
    owner = words.owner()[at]
    more = np.append(owner[1:] == owner[:-1], False)[: len(at)]
    spaced = data.copy()
    spaced[words.ends[at[more]]] = 32
    change = np.zeros(len(data) + 2, dtype=np.int8)
    change[words.starts[at]] += 1
    change[words.ends[at] + more] -= 1
    letters = spaced[np.cumsum(change[: len(data)], dtype=np.int8).astype(bool)]
    sizes = words.ends[at] - words.starts[at] + more
    per_text = np.bincount(owner, weights=sizes, minlength=len(words.offsets) - 1).astype(np.int64)
    return letters, np.concatenate(([0], np.cumsum(per_text))), np.cumsum(sizes) - sizes


def word_strings(data: np.ndarray, words: Words, chosen: np.ndarray) -> pa.Array:
    """The chosen words as strings, with A to Z in lower case."""
    starts, lengths = words.starts[chosen], words.ends[chosen] - words.starts[chosen]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    letters = data[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pa.StringArray.from_buffers(len(chosen), pa.py_buffer(offsets.tobytes()), pa.py_buffer(letters.tobytes()))
