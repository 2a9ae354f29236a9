"""Words and word shingles of Arrow text columns, as 64-bit hashes computed on whole batches at once.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time, which bounds the working memory of a task (one longer text is handled alone).
SLICE_BYTES = 2_000_000
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    steps = np.full(n, base % 2**64, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def sliced(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // size)) + 1
    edges = [0, *cuts.tolist(), len(batch)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


class Words:
    """The words of each row of a text column: byte spans, 64-bit hashes and the first word of each row."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        rows = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8)[rows[0] : rows[-1]] if data is not None else np.zeros(0, np.uint8)
        rows = rows - rows[0]
        d = self.data
        if lower:
            d = d + np.uint8(32) * ((d >= 65) & (d <= 90))
        inside = np.zeros(len(d) + 1, bool)
        inside[:-1] = ~((d == 32) | ((d >= 9) & (d <= 13)))
        first = inside[:-1].copy()
        first[1:] &= ~inside[:-2]
        edges = rows[:-1][rows[:-1] < len(d)]
        first[edges] = inside[edges]
        self.starts = np.flatnonzero(first)
        self.row_starts = np.searchsorted(self.starts, rows)
        self._bytes, self._inside, self._rows = d, inside, rows

    @property
    def ends(self) -> np.ndarray:
        last = self._inside[:-1] & ~self._inside[1:]
        edges = self._rows[1:][self._rows[1:] > 0] - 1
        last[edges] = self._inside[edges]
        return np.flatnonzero(last) + 1

    def hashes(self) -> np.ndarray:
        """One hash for each word, the same wherever the word stands."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        terms = codes[self._bytes] * powers(_BASE, len(self._bytes))
        terms[~self._inside[:-1]] = 0
        back = powers(pow(_BASE, -1, 2**64), len(self._bytes))
        return mixed(np.add.reduceat(terms, self.starts) * back[self.starts])


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and hashes of all 5-word shingles, A-Z lower-cased; a shorter text is one shingle."""
    words = Words(texts, lower=True)
    hashed, first = words.hashes(), words.row_starts
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1)))
    begin = np.arange(len(row)) - np.searchsorted(row, np.arange(len(counts)))[row] + first[row]
    padded = np.concatenate([hashed, np.zeros(SHINGLE_WORDS, np.uint64)])
    weights, total = powers(0xD6E8FEB86659FD93, SHINGLE_WORDS), np.zeros(len(row), np.uint64)
    for k in range(SHINGLE_WORDS):
        total += np.where(counts[row] > k, padded[begin + k], np.uint64(0)) * weights[k]
    return row, mixed(total)
