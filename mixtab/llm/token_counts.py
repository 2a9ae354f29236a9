"""Token counts of document sections, from one encoding of each whole document."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtab.llm.words import sliced

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space so long that the pattern above, which tries every length of it, would run out of stack.  Python alone
#: takes four control characters for white space.
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{1000,}")


def byte_ranks(folder: str | None = None) -> str:
    """The byte-level vocabulary from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        return f.read()


def section_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """One row per section: doc_id, section (from 0), n_bytes and n_tokens.

    A section is a line with its line break.  The whole text is encoded once; a token that spans sections counts for
    the one that holds most of its bytes, and for the first of those that hold equally many.  So a document's counts
    add up to its token count.  A null or empty text is one empty section.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        encode, encode_whole = (
            tiktoken.Encoding("bytes", pat_str=split, mergeable_ranks=table, special_tokens={}).encode_ordinary for split in (SPLIT, r"(?s).+")
        )
        length = np.zeros(max(table.values()) + 1, np.int64)
        length[list(table.values())] = [len(token) for token in table]
        for batch in batches:
            for part in sliced(batch, "text"):
                found = [_sections(text or "", _encoded(text or "", encode, encode_whole), length) for text in part.column("text").to_pylist()]
                n = [len(size) for size, _ in found]
                row = np.repeat(np.arange(len(part)), n)
                section = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                sizes, counts = (np.concatenate([f[k] for f in found]) for k in (0, 1))
                arrays = [part.column("doc_id").take(pa.array(row)), pa.array(section), pa.array(sizes), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "section", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, section long, n_bytes long, n_tokens long")


def _encoded(text: str, encode: Callable[[str], list[int]], encode_whole: Callable[[str], list[int]]) -> list[int]:
    """The tokens of a text.  Long white space is a piece of its own, but for the last character if text follows it."""
    ids, done = [], 0
    for blank in LONG_BLANK.finditer(text):
        end = blank.end() - (blank.end() < len(text))
        ids += encode(text[done : blank.start()]) + encode_whole(text[blank.start() : end])
        done = end
    return ids + encode(text[done:])


def _sections(text: str, ids: list[int], length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and tokens of each section of one text."""
    data = np.frombuffer(text.encode(), np.uint8)
    breaks = np.flatnonzero(data == 10) + 1
    edges = np.unique(np.concatenate([[0], breaks, [len(data)]])) if len(data) else np.zeros(2, np.int64)
    ids = np.array(ids, np.int64)
    ends = np.cumsum(length[ids])
    starts = ends - length[ids]
    first = np.searchsorted(edges, starts, side="right") - 1
    last = np.searchsorted(edges, ends - 1, side="right") - 1
    for i in np.flatnonzero(first != last):
        cuts = np.clip(edges[first[i] : last[i] + 2], starts[i], ends[i])
        first[i] += int(np.diff(cuts).argmax())
    return np.diff(edges), np.bincount(first, minlength=len(edges) - 1)
