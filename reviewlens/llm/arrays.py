"""Words, lines and hashes of many texts at once, as numpy arrays over Arrow's text buffers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are turned into arrays together; a longer text is taken alone.
RUN_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_STEP, -1, 1 << 64)

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Maps the bytes of A-Z to those of a-z and every other byte to itself.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; a bijection, so distinct values stay distinct."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        x = np.full(n, base, np.uint64)
        x[0] = 1
        return np.cumprod(x, dtype=np.uint64)

    return of(_STEP), of(_INVERSE)


class Run:
    """Consecutive texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and per-text offsets of the longest stretches where ``inside`` holds, cut at text borders."""
        n = len(self.data)
        before = np.empty(n, bool)
        after = np.empty(n, bool)
        if n:
            before[0] = after[-1] = False
            before[1:] = inside[:-1]
            after[:-1] = inside[1:]
            before[self.offsets[:-1][self.offsets[:-1] < n]] = False
            after[self.offsets[1:][self.offsets[1:] > 0] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, data: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
        data = self.data if data is None else data
        size = 1 << max(20, int(len(data)).bit_length())
        power, inverse = _powers(size)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    def words(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and where each text's words begin (one more entry than texts)."""
        starts, ends, offsets = self.spans(~IS_SPACE[self.data])
        return self.hashes(starts, ends, LOWER[self.data] if lower else None), offsets


def runs(texts: pa.Array | pa.ChunkedArray, size: int = RUN_BYTES) -> Iterator[Run]:
    """The texts (null counts as empty) in order, as runs of about ``size`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        to = min(to, len(texts))
        yield Run(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at)
        at = to


def windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each ``width``-word window that lies in one text, and the windows' offsets per text.

    A text of fewer words has no window.
    """
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    if not starts[-1]:
        return np.empty(0, np.uint64), starts
    at = np.arange(starts[-1]) + np.repeat(offsets[:-1] - starts[:-1], counts)
    out = hashes[at]
    for k in range(1, width):
        out = mix(out * np.uint64(_STEP) + hashes[at + k])
    return out, starts


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Whole groups of rows that share the first column's value, from batches sorted by it.

    Each item holds some groups and where they begin and end.
    """
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if len(cuts):
            yield batch.slice(0, cuts[-1]), np.concatenate([[0], cuts])
            batch = batch.slice(cuts[-1])
        rest = batch
    if rest is not None and len(rest):
        yield rest, np.array([0, len(rest)])
