"""Word and word-window hashes of whole Arrow text batches, computed without a Python loop over words.

A word is a maximal run of bytes other than space and the control characters tab to carriage
return, as `[^\\x20\\x09-\\x0D]+` finds them. Its hash is a polynomial over its bytes, taken from
running sums, so the cost is a few array passes over the text. Texts are worked on in slices of
a quarter of a megabyte, which bounds memory however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, SLICE_BYTES + 1)
_INVERSES = _powers(pow(_BASE, -1, 2**64), SLICE_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _slice_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _POWERS, _INVERSES
    if len(data) >= len(powers):
        powers, inverses = _powers(_BASE, len(data) + 1), _powers(pow(_BASE, -1, 2**64), len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), starts, ends


def text_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of each word of one text given as bytes."""
    if len(data) <= SLICE_BYTES:
        return _slice_words(data)
    parts, at = [], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data) and not _SPACE[data[end]]:  # to the end of the word
            after = np.flatnonzero(_SPACE[data[end : end + SLICE_BYTES]])
            end = end + int(after[0]) if len(after) else min(end + SLICE_BYTES, len(data))
        hashes, starts, ends = _slice_words(data[at:end])
        parts.append((hashes, starts + at, ends + at))
        at = end
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's first byte, one more entry than rows (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def batch_words(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For runs of rows of about ``SLICE_BYTES``: the rows, the hashes of all their words, and each row's first word.

    The last array has one entry more than there are rows in the run.
    """
    data, offsets = text_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        last = min(last, rows)
        if last == row + 1:
            hashes = text_words(data[offsets[row] : offsets[last]])[0]
            yield slice(row, last), hashes, np.array([0, len(hashes)])
        else:
            # A space between rows keeps the last word of one apart from the first of the next.
            sizes = np.diff(offsets[row : last + 1])
            gap = np.arange(last - row)
            joined = np.full(int(sizes.sum()) + last - row, 32, np.uint8)
            at = np.ones(len(joined), bool)
            at[np.cumsum(sizes) + gap] = False
            joined[at] = data[offsets[row] : offsets[last]]
            hashes, starts, _ = text_words(joined)
            firsts = np.concatenate([[0], np.cumsum(sizes + 1)])
            yield slice(row, last), hashes, np.searchsorted(starts, firsts)
        row = last


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n consecutive words; windows across the rows of a run are the caller's to skip."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    total = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        total = total * _STEP + words[k : len(words) - n + 1 + k]
    return mix(total)
