"""Words of many texts at once, as arrays over their UTF-8 bytes.

Splitting, lower-casing of A-Z and hashing work on bytes, so a batch of texts needs a few
array operations instead of a Python step for each word. Texts are taken whole; a batch is
cut between texts so that the arrays stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# An odd multiplier has an inverse modulo 2**64, which lets a word's code be cut out of
# running sums over the whole block.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if len(table) <= 2 * BLOCK_BYTES:
            _powers[base] = table
    return table[:size]


def mix(code: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes, so that close codes end far apart."""
    code = code ^ (code >> np.uint64(32))
    code = code * np.uint64(0xD6E8FEB86659FD93)
    code = code ^ (code >> np.uint64(29))
    code = code * np.uint64(0xFF51AFD7ED558CCD)
    return code ^ (code >> np.uint64(32))


@dataclass
class Words:
    """Words in text order: first byte, end, row of the text, each text's first word."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray

    @property
    def per_row(self) -> np.ndarray:
        return np.diff(self.first)


@dataclass
class TextBlock:
    """Whole texts in one byte array; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray
    offset: int

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes in each text."""
        total = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def lowered(self) -> TextBlock:
        return TextBlock(LOWER[self.data], self.bounds, self.offset)

    def words(self, separators: np.ndarray = WHITE_SPACE) -> Words:
        """Longest runs of bytes that are no separators; a word never spans two texts."""
        inside = ~separators[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        start = np.flatnonzero(inside & (edge[:-1] | ~before))
        end = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
        first = np.searchsorted(start, self.bounds)
        return Words(start, end, np.repeat(np.arange(len(self)), np.diff(first)), first)

    def codes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; equal bytes give equal codes everywhere."""
        powers = _power_table(_FACTOR, len(self.data))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
        own = (sums[end] - sums[start]) * _power_table(_INVERSE, len(self.data) + 1)[start]
        return mix(own + (end - start).astype(np.uint64))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a column of texts into blocks of about ``block_bytes``; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + block_bytes, "right")) - 1)
        to = min(to, len(texts))
        yield TextBlock(data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at], at)
        at = to


def shingles(codes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every run of ``size`` words within one text, and the index of its first word."""
    at = np.arange(max(0, len(codes) - size + 1))
    at = at[words.row[at] == words.row[at + size - 1]]
    code = np.zeros(len(at), np.uint64)
    for k in range(size):
        code = code * np.uint64(0xC2B2AE3D27D4EB4F) + codes[at + k]
    return mix(code), at
