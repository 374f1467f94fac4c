"""Words and word shingles of Arrow text columns as 64-bit hashes, computed on whole buffers.

A word is a maximal run of bytes outside tab, line feed, vertical tab, form
feed, carriage return and space; A-Z count as a-z.  UTF-8 never uses those
bytes inside a longer character, so bytes can be scanned directly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

WINDOW_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=_U) * _U(0xD1342543DE82EF95))
    codes[65:91] = codes[97:123]
    codes[~_IS_WORD] = 0
    return codes


_CODES = _byte_codes()


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    def run(base: int) -> np.ndarray:
        steps = np.full(n, base & (2**64 - 1), _U)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return run(_BASE), run(pow(_BASE, -1, 2**64))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _window_hashes(data: np.ndarray, row_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of each word of one window; a word never spans a row start."""
    is_word = _IS_WORD[data]
    before = np.empty_like(is_word)
    before[0] = False
    before[1:] = is_word[:-1]
    before[row_starts] = False
    starts = np.flatnonzero(is_word & ~before)
    if not len(starts):
        return starts, np.zeros(0, _U)
    power, inverse = _powers(1 << max(20, int(len(data) - 1).bit_length()))
    sums = np.add.reduceat(_CODES[data] * power[:len(data)], starts)
    return starts, mix(sums * inverse[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row the offset of its first word (plus the total)."""
    data, offsets = text_buffer(texts)
    hashes, positions, at = [], [], 0
    while at < len(data):
        end = min(at + WINDOW_BYTES, len(data))
        if end < len(data):
            gaps = np.flatnonzero(~_IS_WORD[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:  # one very long word: go on to its end
                while end < len(data) and _IS_WORD[data[end]]:
                    end += 1
        inside = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        starts, found = _window_hashes(data[at:end], inside)
        hashes.append(found)
        positions.append(starts + at)
        at = end
    if not hashes:
        return np.zeros(0, _U), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(positions), offsets)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; all words as one run where there are fewer."""
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    width = min(size, len(words))
    out = np.full(n, width, _U)
    for k in range(width):
        out = mix(out * _U(0xC2B2AE3D27D4EB4F) + words[k:k + n])
    return np.unique(out)
