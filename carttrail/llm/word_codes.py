"""64-bit codes for the words of many texts at once, computed with NumPy on Arrow buffers.

A word is a maximal run of bytes that are not separators.  Its code is a
polynomial hash of its bytes (taken from prefix sums over the whole buffer, so
no Python loop runs over words), followed by a bit mixer.  Equal words have
equal codes in every batch, task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\x09\x0a\x0b\x0c\x0d\x20"
PUNCTUATION = WHITE_SPACE + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    codes: np.ndarray    # uint64, one per word, texts one after another
    stems: np.ndarray    # uint64, code of each word's first bytes
    offsets: np.ndarray  # int64, words of text i are codes[offsets[i]:offsets[i + 1]]


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective mixer of 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _separator_table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = True
    return table


def _fold_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return table


_FOLD = _fold_table()


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and the offset of each text."""
    large = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(large.buffers()[1], dtype=np.int64)[large.offset:large.offset + len(large) + 1]
    if len(large) == 0 or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(large) + 1, np.int64)
    data = np.frombuffer(large.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Cut a batch into runs of texts of about ``max_bytes``; a longer text is a run of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets = buffer_of(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield texts.slice(start, end - start)
        start = end


def word_codes(texts: pa.Array, separators: bytes = WHITE_SPACE, stem_bytes: int = 4) -> Words:
    """Codes of all words of the texts, with A-Z lower-cased; call it on slices of bounded size."""
    data, text_offsets = buffer_of(texts)
    n = len(data)
    if n == 0:
        empty = np.zeros(0, np.uint64)
        return Words(empty, empty, np.zeros(len(text_offsets), np.int64))
    inside = ~_separator_table(separators)[data]
    first = np.empty(n, dtype=bool)
    first[0] = True
    np.logical_not(inside[:-1], out=first[1:])
    begins = text_offsets[:-1][text_offsets[:-1] < n]
    first[begins] = True
    starts = np.flatnonzero(inside & first)
    last = np.empty(n, dtype=bool)
    last[-1] = True
    np.logical_not(inside[1:], out=last[:-1])
    last[begins[begins > 0] - 1] = True
    ends = np.flatnonzero(inside & last) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[_FOLD[data]] * _powers(_BASE, n), dtype=np.uint64, out=sums[1:])
    back = _powers(_BASE_INVERSE, n)[starts]
    codes = mix64((sums[ends] - sums[starts]) * back)
    stems = mix64((sums[np.minimum(starts + stem_bytes, ends)] - sums[starts]) * back + np.uint64(1))
    return Words(codes, stems, np.searchsorted(starts, text_offsets).astype(np.int64))


def shingle_codes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``width`` words, repeats included, and the offset of each text's codes.

    A text with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    codes, _, offsets = word_codes(texts)
    counts = np.diff(offsets)
    if len(codes) == 0:
        return codes, offsets
    runs = np.full(len(codes), np.uint64(width))
    for k in range(width):
        runs[:len(codes) - k] += mix64(codes[k:] + np.uint64(k + 1)) * np.uint64(2 * k + 3)
    room = np.repeat(offsets[1:], counts) - np.arange(len(codes))
    wanted = room >= width
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        words = codes[offsets[i]:offsets[i + 1]]
        total = np.uint64(len(words))
        with np.errstate(over="ignore"):
            for k, code in enumerate(words):
                total = total + mix64(np.array([code + np.uint64(k + 1)]))[0] * np.uint64(2 * k + 3)
        runs[offsets[i]] = total
        wanted[offsets[i]] = True
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return mix64(runs[wanted]), np.concatenate([[0], np.cumsum(sizes)])
