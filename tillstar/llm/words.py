"""Vectorised word hashing shared by the text operators.

Texts arrive as Arrow string arrays. Words are found and hashed on the UTF-8
bytes with numpy, half a megabyte at a time, so memory stays bounded while
whole texts are read, however long they are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Tasks get these helpers by value, also where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_VALUES = np.random.RandomState(7).randint(0, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_TABLES: dict[str, np.ndarray] = {}


def byte_set(*spans: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask that is true for the given inclusive byte ranges."""
    mask = np.zeros(256, dtype=bool)
    for low, high in spans:
        mask[low:high + 1] = True
    return mask


#: ASCII white space; everything else belongs to a word.
SPACES = byte_set((0x09, 0x0D), (0x20, 0x20))
#: ASCII characters other than digits and letters.
NON_ALNUM = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if "up" not in _TABLES or len(_TABLES["up"]) < count:
        size = max(count, 2 * PIECE_BYTES)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            _TABLES[name] = np.multiply.accumulate(table)
    return _TABLES["up"][:count], _TABLES["down"][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64-bit result (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` owns words ``bounds[i]`` up to
    ``bounds[i + 1]``; ``begin`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start words and hashes of all runs of ``length`` words in one text."""
        return windows(self.hashes, self.bounds, length)


def windows(hashes: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of all runs of ``length`` values that stay
    between two neighbouring ``bounds``."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = _powers(len(hashes))
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up, out=sums[1:])
    values = mix((sums[length:] - sums[:-length]) * down[:count])
    last = np.repeat(bounds[1:], np.diff(bounds))[:count]
    start = np.flatnonzero(np.arange(count) + length <= last)
    return start, values[start]


def _scan(data: np.ndarray, starts: np.ndarray, separators: np.ndarray, values: np.ndarray):
    """Word hashes and byte positions; ``starts`` are the texts' first bytes."""
    inside = ~separators[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    starts = starts[starts < len(data)]
    opens[starts] = inside[starts]
    ends = starts[starts > 0] - 1
    closes[ends] = inside[ends]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin]), begin, end


def find_words(texts: pa.Array, separators: np.ndarray = SPACES, fold_case: bool = False) -> Words:
    """All words of the texts; a null text has none. ``fold_case`` treats A-Z
    as a-z."""
    values = _BYTE_VALUES
    if fold_case:
        values = values.copy()
        values[65:91] = values[97:123]
    data, offsets = text_bytes(texts)
    found, position = [], 0
    while position < len(data):
        # A piece ends at a text's start or, inside a long text, at a separator.
        stop = min(position + PIECE_BYTES, len(data))
        while stop < len(data):
            gaps = np.flatnonzero(separators[data[max(position, stop - 4096):stop]])
            if len(gaps):
                stop = max(position, stop - 4096) + int(gaps[-1]) + 1
                break
            stop = min(stop + 4096, len(data))
        inner = offsets[np.searchsorted(offsets, position):np.searchsorted(offsets, stop)]
        hashes, begin, end = _scan(data[position:stop], inner - position, separators, values)
        found.append((hashes, begin + position, end + position))
        position = stop
    if found:
        hashes, begin, end = (np.concatenate(x) for x in zip(*found, strict=True))
    else:
        hashes, begin, end = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return Words(data, hashes, np.searchsorted(begin, offsets), begin, end)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts and the offsets at which each starts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text",
                  limit: int = 2 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that each holds about ``limit`` bytes of text,
    or a single longer one."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
        # Workers outlive their task; Arrow would keep the memory of batches that are gone.
        pa.default_memory_pool().release_unused()
