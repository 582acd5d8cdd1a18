"""64-bit hashes of the words and word shingles of many texts at once.

Words are runs of non-blank characters (blank: space and U+0009..U+000D) with
A-Z lower-cased. A batch of texts is handled as one UTF-8 byte array, so the
cost per byte is a few vectorised operations. Equal words always get equal
hashes; two different ones collide with a chance of about 2^-60, which the
callers accept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values, so that every output bit is usable."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random value of each byte (A-Z as a-z), and its kind: 0 is a blank. As
    words, all other bytes are one kind; as tokens, signs are a second one."""
    codes = np.arange(256, dtype=np.uint64)
    lowered = codes.copy()
    lowered[65:91] += np.uint64(32)
    values = mix((lowered + np.uint64(1)) * _BASE)
    words = np.ones(256, dtype=np.uint8)
    words[[32, 9, 10, 11, 12, 13]] = 0
    letters = (codes >= 128) | ((lowered >= 97) & (lowered <= 122)) | ((codes >= 48) & (codes <= 57))
    return values, words, np.where(letters | (words == 0), words, 2).astype(np.uint8)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and its inverse modulo 2^64 for i below n."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up = np.full(n, _BASE, dtype=np.uint64)
    down = np.full(n, inverse, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made from one stays small."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)
    pa.default_memory_pool().release_unused()  # the worker lives on


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, end row, bytes, row offsets into them). A null counts as
    an empty text. A single text longer than the limit makes a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def hash_words(data: np.ndarray, offsets: np.ndarray, signs_apart: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a run of texts, and where each text's words begin.

    With ``signs_apart``, runs of signs are words of their own, apart from the
    letters and digits they touch.
    """
    values, as_words, as_tokens = _byte_tables()
    size = len(data)
    if size == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    kind = np.zeros(size + 2, dtype=np.uint8)
    kind[1:-1] = (as_tokens if signs_apart else as_words)[data]
    turns = kind[1:] != kind[:-1]
    turns[offsets[:-1]] = True
    turns = np.flatnonzero(turns)
    starts, ends = turns[kind[turns + 1] > 0], turns[kind[turns] > 0]
    up, down = _powers(1 << max(SLICE_BYTES.bit_length(), int(size).bit_length()))
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(values[data] * up[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets)


def hash_runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, width):
        total = total * _FOLD + words[k:k + n]
    return mix(total)


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order.

    A text with fewer than ``width`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    for _, _, data, offsets in text_slices(column):
        words, bounds = hash_words(data, offsets)
        runs = hash_runs(words, width)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            elif b > a:
                yield mix(hash_runs(words[a:b], b - a) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
