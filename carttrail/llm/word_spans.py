"""Words with their places and 64-bit codes, read block by block so that long texts need little extra memory.

Texts are read as one buffer of UTF-8 bytes.  Blocks of a quarter of a megabyte end
between words; only the words' codes and places are kept for a whole text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from carttrail.llm.word_codes import _BASE, _BASE_INVERSE, _BYTE_CODES, _FOLD, _powers, _separator_table, buffer_of, mix64

BLOCK_BYTES = 1 << 18


class WordSpans(NamedTuple):
    data: np.ndarray     # bytes of all texts
    starts: np.ndarray   # first byte of each word
    ends: np.ndarray     # byte after each word
    codes: np.ndarray    # uint64, equal for equal words in every task and run
    pieces: np.ndarray   # number that changes between words parted by a break or by the end of a text
    offsets: np.ndarray  # words of text i are those from offsets[i] to offsets[i + 1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for ``n`` places."""
    return _powers(_BASE, max(n, 1)), _powers(_BASE_INVERSE, max(n, 1))


def word_spans(texts: pa.Array, separators: bytes, breaks: bytes = b"", lower: bool = False) -> WordSpans:
    """Split texts at ``separators`` and ``breaks``; ``lower`` lower-cases A-Z first."""
    data, ends_of_texts = buffer_of(texts)
    if lower:
        data = _FOLD[data]
    apart, broken = _separator_table(separators + breaks), _separator_table(breaks)
    bounds, n = ends_of_texts[1:], len(data)
    starts, ends, codes, pieces = [], [], [], []
    at = passed = 0
    while at < n:
        end = min(at + BLOCK_BYTES, n)
        if end < n:  # go on to the end of the word or of the text
            stop = int(bounds[np.searchsorted(bounds, end)])
            gap = None
            while end < stop and gap is None:
                ahead = np.flatnonzero(apart[data[end:min(end + 4096, stop)]])
                gap = int(ahead[0]) if len(ahead) else None
                end = end + gap if gap is not None else min(end + 4096, stop)
        block = data[at:end]
        inside = ~apart[block]
        cuts = bounds[np.searchsorted(bounds, at, side="right"):np.searchsorted(bounds, end)] - at
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        begins[cuts] = inside[cuts]
        stops[cuts - 1] = inside[cuts - 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        up, down = powers(len(block))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[block] * up[:len(block)], out=sums[1:])
        codes.append(mix64((sums[last] - sums[first]) * down[first]))
        if breaks:
            hard = np.cumsum(broken[block])
            pieces.append(hard[first] + passed)
            passed += int(hard[-1])
        starts.append(first + at)
        ends.append(last + at)
        at = end
    joined = lambda xs, kind: np.concatenate(xs) if xs else np.zeros(0, kind)
    start = joined(starts, np.int64)
    offsets = np.searchsorted(start, ends_of_texts).astype(np.int64)
    piece = np.repeat(np.arange(len(texts)), np.diff(offsets))
    if breaks:
        piece = piece + joined(pieces, np.int64)
    return WordSpans(data, start, joined(ends, np.int64), joined(codes, np.uint64), piece, offsets)


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges as an Arrow string array."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[places])).cast(pa.string())


def range_codes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """Code of the words from ``starts`` to before ``ends``, for each pair of word numbers."""
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix64(codes + np.uint64(seed)) * up[:len(codes)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def run_codes(codes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Code of the ``width`` words from each word on; the last ``width - 1`` places have none."""
    starts = np.arange(max(len(codes) - width + 1, 0))
    return range_codes(codes, starts, starts + width, seed)
