"""Vectorised hashing of words and word shingles, straight from the UTF-8 bytes of Arrow columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; the letters A-Z count as a-z.  Texts of any length
are hashed whole, in windows of bounded memory that end between words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WINDOW = 1 << 17
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, WINDOW)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), WINDOW)
_CODE = np.random.default_rng(20240917).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODE[65:91] = _CODE[97:123]
_CODE[_SPACE] = 0
_STEP = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


def mix(h: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each of ``h`` (one to one)."""
    h = (h ^ (h >> np.uint64(30))) * _STEP[0]
    h = (h ^ (h >> np.uint64(27))) * _STEP[1]
    return h ^ (h >> np.uint64(31))


def byte_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each row; a null counts as an empty text."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for start, end, known in zip(offsets[:-1].tolist(), offsets[1:].tolist(), valid.tolist()):
        yield data[start:end] if known else data[:0]


def _hash_window(b: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start = ~space
    start[1:] &= space[:-1]
    starts = np.flatnonzero(start)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    sums = np.add.reduceat(_CODE[b] * _POWER[:len(b)], starts)
    return mix(sums * _INVERSE[starts]), starts


def word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash and first byte of every word of a text given as bytes."""
    space = _SPACE[text]
    if len(text) <= WINDOW:
        return _hash_window(text, space)
    hashes, starts, at = [], [], 0
    while at < len(text):
        end = min(at + WINDOW, len(text))
        if end < len(text):
            gaps = np.flatnonzero(space[at:end])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:  # one word longer than a window: hashed piece by piece into one value
                stop = np.flatnonzero(space[end:])
                stop = end + int(stop[0]) if len(stop) else len(text)
                value = np.array([stop - at], np.uint64)
                for piece in range(at, stop, WINDOW):
                    part = text[piece:min(piece + WINDOW, stop)]
                    value = mix(value + np.sum(_CODE[part] * _POWER[:len(part)], keepdims=True))
                hashes.append(value)
                starts.append(np.array([at]))
                at = stop
                continue
        h, s = _hash_window(text[at:end], space[at:end])
        hashes.append(h)
        starts.append(s + at)
        at = end
    return np.concatenate(hashes), np.concatenate(starts)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words, sorted; a shorter text is one run of all its words."""
    if not len(words):
        return words
    if len(words) < size:
        value = np.array([len(words)], np.uint64)
        for i in range(len(words)):
            value = mix(value * _STEP[2] + words[i:i + 1])
        return value
    return np.unique(ordered_shingles(words, size))


def ordered_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the run of ``size`` words that starts at each word; there must be ``size`` words at least."""
    total = words[:len(words) - size + 1].copy()
    for i in range(1, size):
        total = total * _STEP[2] + words[i:len(words) - size + 1 + i]
    return mix(total)


def word_ends(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """End byte of the words that start at ``starts``."""
    blank = np.append(np.flatnonzero(_SPACE[text]), len(text))
    return blank[np.searchsorted(blank, starts)]
