"""Vectorised helpers on the UTF-8 bytes of Arrow text columns.

The operators on text read whole record batches and work on the column's own
byte buffer with NumPy, so no Python string is made for each word.  Batches
are cut into slices of a few megabytes, which bounds a task's memory whatever
the number of rows in a batch; a longer document is a slice of its own.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


SLICE_BYTES = 1 << 21
HASHED_AT_ONCE = 1 << 16

_MULTIPLIER = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def seeded(seed: int, size: int) -> np.ndarray:
    """``size`` reproducible 64-bit values."""
    steps = np.arange(1, size + 1, dtype=np.uint64) + np.uint64(seed * 1_000_003)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15))


_BYTE_VALUES = seeded(1, 256)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table[:size]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a byte array; the input of :func:`span_hashes`."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    powers = _power_table(_MULTIPLIER, len(data))
    for start in range(0, len(data), HASHED_AT_ONCE):
        some = slice(start, start + HASHED_AT_ONCE)
        np.multiply(_BYTE_VALUES[data[some]], powers[some], out=out[1:][some])
    return np.cumsum(out, out=out)


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``[start, end)``: equal spans, equal hashes."""
    return mix((prefix[ends] - prefix[starts]) * _power_table(_INVERSE, len(prefix))[starts])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offsets of its rows; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``size`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def returns_memory(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """Let a task's function give freed memory back to the system when it ends.

    Python workers live on for later tasks.  Their allocators otherwise keep what
    the largest task so far needed, beside all that later jobs need.
    """
    @functools.wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            pa.default_memory_pool().release_unused()
            # NumPy's arrays come from the C library, which only glibc can be asked to trim.
            trim = getattr(ctypes.pythonapi, "malloc_trim", None)
            if trim:
                trim(ctypes.c_size_t(0))

    return run


def is_space() -> np.ndarray:
    """Which byte values separate words: the space and the controls 9 to 13."""
    table = np.zeros(256, dtype=bool)
    table[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
    return table


_SPACE = is_space()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def to_lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               in_word: np.ndarray = ~_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each row's range among them.

    ``in_word`` tells for each byte value whether it belongs to a word.
    """
    solid = in_word[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = solid[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = solid[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A to Z in lower case, and each row's range among them."""
    starts, ends, rows = word_spans(data, offsets)
    return span_hashes(prefix_hashes(_LOWER[data]), starts, ends), rows


def shingles(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and each row's range.

    A row with fewer words has its whole sequence as its one shingle; a row
    without words has none.
    """
    counts = np.diff(rows)
    ends = np.repeat(rows[1:], counts)
    index = np.arange(len(words))
    first = np.flatnonzero((index + size <= ends) | ((index == np.repeat(rows[:-1], counts))))
    total = np.zeros(len(first), dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    for step, factor in enumerate(seeded(2, size) | np.uint64(1)):
        inside = first + step < ends[first]
        total += np.where(inside, (padded[first + step] + np.uint64(step + 1)) * factor, np.uint64(0))
    per_row = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mix(total), np.concatenate([[0], np.cumsum(per_row)])


def distinct_per_row(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each row, and each row's range."""
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order], kind="stable")]
    hashes, owner = hashes[order], owner[order]
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[keep], np.searchsorted(owner[keep], np.arange(len(rows)))


def window_hashes(prefix: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all spans of ``size`` bytes, by start."""
    if len(prefix) <= size:
        return np.zeros(0, dtype=np.uint64)
    return mix((prefix[size:] - prefix[:-size]) * _power_table(_INVERSE, len(prefix))[:-size])


def merge_spans(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Unite the spans ``[start, end)`` of each owner where they touch or overlap."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    if not len(owner):
        return owner, start, end
    place = np.cumsum(np.concatenate([[0], owner[1:] != owner[:-1]])) << 40
    reach = np.maximum.accumulate(place + end)
    first = np.flatnonzero(np.concatenate([[True], (place + start)[1:] > reach[:-1]]))
    return owner[first], start[first], (reach - place)[np.append(first[1:], len(owner)) - 1]
