"""Words of many texts at once, as numpy arrays over Arrow's text buffers.

No Python object is made per word: a batch of texts becomes one byte array, and
words, their 64-bit hashes and shingles are computed over it in a few passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text worked on at once: arrays of eight bytes and more are made for each of its bytes.
SLICE_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes between words: ASCII white space; or all ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = np.random.default_rng(13).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


class Words(NamedTuple):
    """Words in text order. first[i]:first[i + 1] are the words of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def rows(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full((1 << bits) - 1, b, np.uint64))])
                 for b in (_BASE, pow(_BASE, -1, 2**64)))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each starts; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that working arrays stay small; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, low = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), 0
    while low < len(lengths):
        high = max(low + 1, int(np.searchsorted(total, total[low] + limit, "right")) - 1)
        yield batch.slice(low, high - low)
        low = high


def split_words(texts: pa.Array, separators: np.ndarray, lower: bool = True) -> Words:
    """Words of every text, A-Z lower-cased unless told not to: the runs of bytes that are no separators."""
    data, offsets = text_buffers(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64))
    data = LOWER[data] if lower else data
    inside = ~separators[data]
    apart = np.empty(len(data) + 1, bool)  # apart[i]: no word runs from byte i - 1 to byte i
    apart[1:-1] = ~(inside[1:] & inside[:-1])
    apart[offsets] = True
    starts = np.flatnonzero(inside & apart[:-1])
    ends = np.flatnonzero(inside & apart[1:]) + 1
    powers, inverses = _powers(max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return Words(data, starts, ends, np.searchsorted(starts, offsets), mix((sums[ends] - sums[starts]) * inverses[starts]))


def word_hash(word: str) -> int:
    """The hash that split_words gives this word."""
    return int(split_words(pa.array([word]), np.zeros(256, bool)).hashes[0])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and the number of them before each text.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts, hashes = np.diff(words.first), words.hashes
    n = len(hashes)
    total = np.zeros(n, np.uint64)
    for j in range(min(size, n)):
        total[:n - j] += hashes[j:] * _PLACES[j]
    rows = words.rows()
    left = words.first[rows + 1] - np.arange(n)
    for have in range(1, size):  # short texts: sum their own words only
        at = words.first[:-1][counts == have]
        total[at] = np.uint64(have) + sum((hashes[at + j] * _PLACES[j] for j in range(have)), np.zeros(len(at), np.uint64))
    kept = (left >= size) | ((counts[rows] < size) & (left == counts[rows]))
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(total[kept]), np.concatenate([[0], np.cumsum(made)])
