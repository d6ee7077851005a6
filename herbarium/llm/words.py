"""Vectorised word hashing for Arrow text columns, shared by the corpus operators.

Texts are handled as UTF-8 bytes.  A word is a maximal run of bytes outside a
separator set; its hash is a 64-bit polynomial over the word's bytes, with A-Z
lower-cased.  Everything runs on slices of a few megabytes, so memory does not
grow with the batch, only with the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = WHITESPACE + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]


class WordSlice(NamedTuple):
    """Words of texts ``first`` to ``first + len(bounds) - 1`` of a column.

    Text ``k`` of the slice has the words ``bounds[k]:bounds[k + 1]`` of ``hashes``;
    ``starts`` and ``ends`` are byte positions within ``data``.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


class _Powers:
    """Powers of the polynomial base and of its inverse, grown when a longer text arrives."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES)
            steps = np.full(size, _BASE, np.uint64)
            back = np.full(size, _INVERSE, np.uint64)
            steps[0] = back[0] = 1
            self.up, self.down = np.cumprod(steps), np.cumprod(back)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def polynomial_sums(data: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and inverse powers: bytes a to b hash to ``(sums[b] - sums[a]) * powers[a]``."""
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    up, down = _powers.get(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:-1], out=total[1:])
    return total, down


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; NULL reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def hashed_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Iterator[WordSlice]:
    """Hash all words of a text column, slice by slice."""
    if not len(texts):
        return
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    data, offsets = text_buffers(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1)
        high = min(high, len(texts))
        part = data[offsets[low] : offsets[high]]
        own = offsets[low : high + 1] - offsets[low]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = is_word[part]
        edges = np.zeros(len(part) + 1, bool)
        edges[own] = True  # a word never runs from one text into the next
        starts = np.flatnonzero(inside[1:] & (edges | ~inside[:-1]))
        ends = np.flatnonzero(inside[:-1] & (edges | ~inside[1:]))
        total, down = polynomial_sums(part, fold_case=True)
        hashes = mix((total[ends] - total[starts]) * down[starts])
        yield WordSlice(low, np.searchsorted(starts, own), hashes, starts, ends, part, own)
        low = high


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words; of the whole sequence when it is shorter."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    out = hashes[: len(hashes) - size + 1].copy()
    for k in range(1, size):
        out = mix(out * np.uint64(0x9FB21C651E98DF25) + hashes[k : len(hashes) - size + 1 + k])
    return out
