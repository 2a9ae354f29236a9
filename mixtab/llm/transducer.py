"""A finite-state pass over the UTF-8 bytes of Arrow text columns, driven by a table with a row for each byte value.

The state after a byte says whether it belongs to a word.  A step from outside a word to inside one starts a span, and
one back ends it; the other marks of a byte are counted for each text.  Whole batches take each step at once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mixtab.llm.words import mixed

#: Marks that every table sets: the byte belongs to a word, or starts a code point.
WORD, POINT = 1, 2
#: Words up to this many bytes are hashed and compared in steps of 8 bytes, longer ones each on its own.
SHORT = 64


def byte_table(not_in_words: str, marks: dict[int, str]) -> np.ndarray:
    """The marks of each byte value: ASCII characters outside words, and further marks with their characters."""
    table = np.full(256, WORD | POINT, np.uint8)
    table[0x80:0xC0] = WORD
    table[list(not_in_words.encode())] &= 0xFF ^ WORD
    for mark, characters in marks.items():
        table[list(characters.encode())] |= mark
    return table


class Spans:
    """Words of each text of a column as byte spans, and the number of bytes with a mark in each text.

    A null text is empty.  ``lower`` lower-cases A-Z in the words (not for marks).
    """

    def __init__(self, texts: pa.Array, table: np.ndarray, lower: bool = False):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        rows = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8)[rows[0] : rows[-1]] if data is not None else np.zeros(0, np.uint8)
        self.rows = rows - rows[0]
        self.marks = table[raw]
        # Eight zeros at the end let every byte be read as the first of eight.
        self.bytes = np.concatenate([raw, np.zeros(8, np.uint8)])
        if lower:
            self.bytes += np.uint8(32) * ((self.bytes >= 65) & (self.bytes <= 90))
        inside = np.concatenate([self.marks & WORD, [0]]).astype(np.int8)
        steps = np.diff(inside, prepend=np.int8(0))
        cuts = self.rows[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(raw))])
        # A word ends with its text, even if the next text goes on with one.
        through = cuts[(inside[cuts] == 1) & (inside[cuts - 1] == 1)]
        self.starts = np.sort(np.concatenate([np.flatnonzero(steps == 1), through]))
        self.sizes = np.sort(np.concatenate([np.flatnonzero(steps == -1), through])) - self.starts
        self.row_starts = np.searchsorted(self.starts, self.rows)

    def count(self, mark: int) -> np.ndarray:
        """How many bytes of each text have the mark."""
        return np.diff(np.searchsorted(np.flatnonzero(self.marks & mark), self.rows))

    @property
    def word_counts(self) -> np.ndarray:
        return np.diff(self.row_starts)

    @property
    def word_rows(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.rows) - 1), self.word_counts)

    def word(self, i: int) -> bytes:
        return self.bytes[self.starts[i] : self.starts[i] + self.sizes[i]].tobytes()

    def words(self, which: np.ndarray) -> pa.Array:
        """The chosen words as texts."""
        sizes = self.sizes[which]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(offsets[-1]) + np.repeat(self.starts[which] - offsets[:-1], sizes)
        return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.bytes[at])).cast(pa.string())

    def _eight(self, at: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Eight bytes from each place as a number, without those beyond the ``left`` last ones of a word."""
        every = np.ndarray(len(self.bytes) - 7, "<u8", self.bytes.data, strides=(1,))
        unused = (8 - np.minimum(left, 8)).astype(np.uint64) * np.uint64(8)
        return every[at] << unused

    def hashes(self) -> np.ndarray:
        """64-bit hashes of the words, the same wherever a word stands."""
        found = mixed(self.sizes.astype(np.uint64))
        for at in range(0, SHORT, 8):
            more = np.flatnonzero(self.sizes > at) if at else slice(None)
            if at and not len(more):
                break
            found[more] = mixed(found[more] * np.uint64(0x9E3779B97F4A7C15) ^ self._eight(self.starts[more] + at, self.sizes[more] - at))
        for i in np.flatnonzero(self.sizes > SHORT):
            found[i] = int.from_bytes(hashlib.blake2b(self.word(i), digest_size=8).digest(), "little")
        return found

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the words a[i] and b[i] are equal, byte by byte."""
        equal = self.sizes[a] == self.sizes[b]
        for at in range(0, SHORT, 8):
            more = np.flatnonzero(equal & (self.sizes[a] > at))
            if not len(more):
                break
            left = self.sizes[a[more]] - at
            equal[more] = self._eight(self.starts[a[more]] + at, left) == self._eight(self.starts[b[more]] + at, left)
        for i in np.flatnonzero(equal & (self.sizes[a] > SHORT)):
            equal[i] = self.word(a[i]) == self.word(b[i])
        return equal

    def distinct_counts(self) -> np.ndarray:
        """How many different words each text has.

        All words go into one open hash table.  A word that finds its place taken is dropped if the word there is of
        the same text and equal byte by byte, and else tries the next place.
        """
        size = 1 << max(4, int(2 * len(self.starts)).bit_length())
        table = np.full(size, -1, np.int64)
        rows = self.word_rows
        keys = mixed(self.hashes() + rows.astype(np.uint64))
        waiting = np.arange(len(keys))
        place = (keys & np.uint64(size - 1)).astype(np.int64)
        while len(waiting):
            free = table[place] < 0
            table[place[free]] = waiting[free]
            there = table[place]
            # Most words differ from the one in their place already by their hashes.
            alike = np.flatnonzero((keys[there] == keys[waiting]) & (rows[there] == rows[waiting]))
            done = np.zeros(len(waiting), bool)
            done[alike] = self.same(waiting[alike], there[alike])
            waiting, place = waiting[~done], (place[~done] + 1) & (size - 1)
        return np.bincount(rows[table[table >= 0]], minlength=len(self.rows) - 1)
