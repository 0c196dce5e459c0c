"""The words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. Words, lines and word windows are compared by
64-bit hashes, which depend on their bytes alone, so they agree between tasks.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; the arrays of a block take about 50 times as much.
BLOCK_BYTES = 500_000

_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(string.punctuation.encode())] = True
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words in text order. `text` is the index of the text that holds a word."""

    data: np.ndarray  # the bytes of all texts
    bounds: np.ndarray  # where each text begins in data, and the end of the last
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _BASE, np.uint64))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span [start, end); spans may not be empty."""
    size = end - start
    hashes = np.empty(len(start), np.uint64)
    if not len(start):
        return hashes
    powers = _powers(int(size.max()))
    total = np.cumsum(size)
    cuts = np.searchsorted(total, np.arange(0, total[-1], BLOCK_BYTES), "left")
    for a, b in zip(cuts, [*cuts[1:], len(start)], strict=True):
        if a == b:
            continue
        first = total[a:b] - size[a:b] - (total[a] - size[a])
        within = np.arange(int(total[b - 1] - total[a] + size[a])) - np.repeat(first, size[a:b])
        values = _BYTE_VALUES[data[within + np.repeat(start[a:b], size[a:b])]]
        hashes[a:b] = np.add.reduceat(values * powers[within], first)
    return mix(hashes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the bounds of each; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.empty(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(texts: pa.Array, fold: bool = False, part_punctuation: bool = False) -> Words:
    """All words; folded, those of the texts in lower case and without ASCII punctuation.

    Lower case covers the letters of ASCII and Latin-1. With `part_punctuation`,
    runs of ASCII punctuation are words of their own.
    """
    data, bounds = text_bytes(texts)
    if fold:
        data = _LOWER[data]
        # In UTF-8 the capitals from A with grave on are 0xC3 and 0x80 to 0x9E, 0x97 being a sign.
        accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
        data[accented[data[accented] != 0x97]] += 0x20
        keep = ~_PUNCTUATION[data]
        bounds = np.concatenate(([0], np.cumsum(keep)))[bounds]
        data = data[keep]
    inside = ~_SPACE[data]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    ends[:-1] &= ~inside[1:]
    last = edges[edges > 0] - 1
    ends[last] = inside[last]
    if part_punctuation:
        mark = _PUNCTUATION[data]
        change = (mark[1:] != mark[:-1]) & inside[1:] & inside[:-1]
        begins[1:] |= change
        ends[:-1] |= change
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(bounds, start, "right") - 1
    return Words(data, bounds, start, end, text, hash_spans(data, start, end))


def find_lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of each non-empty line; lines end at a line feed."""
    breaks = np.flatnonzero(data == ord("\n"))
    start = np.unique(np.concatenate((bounds[:-1], breaks + 1)))
    start = start[start < len(data)]
    end = np.minimum(
        np.append(breaks, len(data))[np.searchsorted(breaks, start)],
        bounds[np.searchsorted(bounds, start, "right")],
    )
    full = end > start
    start, end = start[full], end[full]
    return start, end, np.searchsorted(bounds, start, "right") - 1


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every window of `size` words, in text order.

    A text with fewer words has one window, of all its words.
    """
    n_texts = len(words.bounds) - 1
    n_words = np.bincount(words.text, minlength=n_texts)
    first = np.cumsum(n_words) - n_words
    n_windows = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    text = np.repeat(np.arange(n_texts), n_windows)
    at = np.arange(len(text)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows) + first[text]
    hashes = np.zeros(len(text), np.uint64)
    padded = np.concatenate((words.hash, np.zeros(size, np.uint64)))
    for k, factor in enumerate(_powers(size)):
        value = padded[at + k] * factor
        hashes += value if k == 0 else np.where(k < n_words[text], value, 0)
    return text, mix(hashes)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `limit` bytes of text, or of one row."""
    for batch in batches:
        size = np.diff(text_bytes(batch.column(column))[1])
        part = np.cumsum(size) // limit
        cuts = np.flatnonzero(np.diff(part, prepend=-1)) if len(size) else []
        for a, b in zip(cuts, [*cuts[1:], len(size)], strict=True):
            yield batch.slice(a, b - a)
