"""Words of texts as Arrow dictionaries and 64-bit hashes, a batch at a time.

A word is a longest run of characters other than blank, tab, line feed, vertical
tab, form feed and carriage return.  A null text counts as empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX = np.uint64(0x9E3779B97F4A7C15)
#: A-Z in lower case, every other byte as it is.
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
#: Bytes that part words: white space, or all ASCII other than letters and digits.
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
MARKS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
#: Masks that keep the first n bytes of a little-endian 64-bit number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class BatchWords(NamedTuple):
    """The words of a batch of texts: ``distinct[codes[starts[i]:starts[i + 1]]]`` are those of text i."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def batch_words(texts: pa.Array, lower: bool = False) -> BatchWords:
    """Split texts into words, each distinct word once; ``lower`` lower-cases A-Z."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    kept = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    ends = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))))
    starts = np.concatenate(([0], np.cumsum(kept)))[ends]
    coded = flat.dictionary_encode()
    return BatchWords(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)[kept], starts)


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after the other, and where each text starts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; ``between`` marks the bytes that part words."""
    inside = ~between[data]
    cut = np.zeros(len(data) + 1, np.bool_)
    cut[offsets] = True
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    return np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1


def hashed_words(texts: pa.Array, between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word with A-Z in lower case, and where each text's words start."""
    data, offsets = text_bytes(texts)
    first, end = word_spans(data, offsets, between)
    eights = np.lib.stride_tricks.sliding_window_view(np.concatenate((LOWER[data], np.zeros(8, np.uint8))), 8)
    hashes = (end - first).astype(np.uint64) * MIX
    todo, at = np.arange(len(first)), first
    while len(todo):
        left = end[todo] - at
        part = eights[at].view(np.uint64)[:, 0] & FIRST_BYTES[np.minimum(left, 8)]
        hashes[todo] = mixed(hashes[todo] ^ part)
        longer = left > 8
        todo, at = todo[longer], at[longer] + 8
    return hashes, np.searchsorted(first, offsets)


def word_windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words within a text, and where each text's runs start.

    A text with fewer words, but at least one, has a single run of all its words.
    """
    sizes = np.diff(starts)
    ends = np.repeat(starts[1:], sizes)
    at = np.arange(len(hashes))
    runs = hashes.copy()
    for i in range(1, width):
        inside = at + i < ends
        runs = mixed(runs) + np.where(inside, hashes[np.minimum(at + i, len(hashes) - 1)], np.uint64(i))
    kept = (at + width <= ends) | (at == np.repeat(starts[:-1], sizes))
    return runs[kept], np.concatenate(([0], np.cumsum(kept)))[starts]


def text_slices(texts: pa.Array, max_bytes: int, max_rows: int = 1 << 30):
    """Consecutive slices of a text array of about ``max_bytes`` and at most ``max_rows`` each; one longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = min(first + max_rows, max(first + 1, int(np.searchsorted(ends, done + max_bytes, side="right"))))
        yield first, texts.slice(first, last - first)
        first = last
