"""Hashed words of Arrow text columns, computed with numpy over the raw bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked on in groups of about this many bytes, which bounds the memory.
GROUP_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Letters, digits and every byte of a non-ASCII character.
WORD_BYTES = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, size: int) -> np.ndarray:
    out = np.full(size + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_CACHED = {base: _powers(base, 2 * GROUP_BYTES) for base in (_BASE, _INVERSE)}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    return _CACHED[base] if size < len(_CACHED[base]) else _powers(base, size)


def text_groups(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, bytes) of successive groups of texts; nulls count as empty.

    A text longer than a group is a group of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


class Words(NamedTuple):
    """Words of a group of texts: ``bounds[i]:bounds[i + 1]`` are those of text i."""

    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word."""
        return _span_hashes(self.sums, self.starts, np.minimum(self.ends, self.starts + size))


def _span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts])


def hashed_words(offsets: np.ndarray, data: np.ndarray, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """Hash each run of ``word_bytes``.

    With running sums of byte times power, any span's polynomial hash is one
    difference, brought to a common power.
    """
    inside = word_bytes[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _power_table(_BASE, len(data))[:len(data)], out=sums[1:])
    return Words(np.searchsorted(starts, offsets), _span_hashes(sums, starts, ends), starts, ends, sums)
