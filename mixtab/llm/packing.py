"""Packing token sequences of fixed length with as little padding as possible."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtab.llm.staging import staged
from mixtab.llm.tokens import ENCODED_BYTES, word_tokenizer
from mixtab.llm.words import sliced

SEQUENCE_TOKENS = 2048
#: Id that ends every document.
END_ID = 0
#: Configurations that the linear program may price, and the share of a length's pieces that one may take at once.
PRICED, STEP = 300, 0.2
#: Pieces of one length that are numbered together (about).
NUMBERED_TOGETHER = 5000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def word_tokenizer_json(folder: str | None = None) -> str:
    """The lower-casing word tokenizer from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def token_pieces(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Each document's ids and the end id, cut into pieces only where they exceed a sequence.

    A null or empty text is the end id alone.  ``ids_crc32`` is the checksum of the piece's 32-bit ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_json)
        for batch in batches:
            for part in sliced(batch, "text", ENCODED_BYTES):
                yield _cut(part.column("doc_id"), *tokenizer.encode(part.column("text")))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PIECES)


def packed(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """The pieces of all documents with their place: ``sequence_id`` and ``offset``, gapless from 0.

    Only the number of pieces of each length reaches the driver (at most 2048 numbers).  There a plan is made that
    says which lengths share a sequence; every piece then finds its place from its number among those of its length.
    """
    pieces = staged(token_pieces(docs, tokenizer_json), "pieces")
    counts = pieces.groupBy("length").count()
    histogram = {r["length"]: r["count"] for r in counts.collect()}
    places = _places(plan(histogram))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, number, sequence, offset = places
        for batch in batches:
            key = (batch.column("length").to_numpy() << 48) + batch.column("number").to_numpy()
            at = np.searchsorted(first, key, side="right") - 1
            found = [pa.array(sequence[at] + key - first[at]), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *found], [*batch.schema.names[:5], "sequence_id", "offset"])

    return _numbered(pieces, counts).mapInArrow(run, _PIECES + ", sequence_id long, offset long")


def plan(histogram: dict[int, int]) -> list[tuple[dict[int, int], int]]:
    """Configurations (length -> pieces in one sequence) and how many sequences use each; all pieces are used once.

    The linear program over configurations asks for as few sequences as cover the histogram.  Multiplicative weights
    solve it: each length's weight falls as it is covered, and a knapsack over the weights prices the next
    configuration.  Scaled to use no length more than it has and rounded down, it leaves some pieces, which go
    together by best fit, the longest first.
    """
    left = {length: n for length, n in histogram.items() if n}
    out: list[tuple[dict[int, int], int]] = []
    for config, times in _fractional(dict(left)):
        times = min([int(times), *(left.get(length, 0) // k for length, k in config.items())])
        if times:
            _take(left, config, times)
            out.append((config, times))
    while left:
        config, room = {}, SEQUENCE_TOKENS
        lengths = np.array(sorted(left))
        while (at := int(np.searchsorted(lengths, room, side="right")) - 1) >= 0:
            length = int(lengths[at])
            config[length] = min(left[length], room // length)
            room -= length * config[length]
            lengths = lengths[:at]
        times = min(left[length] // k for length, k in config.items())
        _take(left, config, times)
        out.append((config, times))
    return out


def _take(left: dict[int, int], config: dict[int, int], times: int) -> None:
    for length, k in config.items():
        left[length] -= k * times
        if not left[length]:
            del left[length]


def _fractional(histogram: dict[int, int]) -> list[tuple[dict[int, int], float]]:
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    need = np.array([histogram[n] for n in lengths.tolist()], float)
    covered, used = np.zeros(len(lengths)), {}
    for _ in range(PRICED):
        config = _knapsack(lengths, np.exp(-(covered - covered.min()) / STEP) * lengths)
        at, k = np.unique(config, return_counts=True)
        amount = STEP * float((need[at] / k).min())
        covered[at] += k * amount / need[at]
        name = tuple(zip(lengths[at].tolist(), k.tolist()))
        used[name] = used.get(name, 0.0) + amount
    scale = covered.max()
    return [(dict(name), amount / scale) for name, amount in sorted(used.items(), key=lambda x: -x[1])]


def _knapsack(lengths: np.ndarray, value: np.ndarray) -> list[int]:
    """Positions in ``lengths`` (with repeats) that fill one sequence with the greatest value."""
    best, last = np.zeros(SEQUENCE_TOKENS + 1), np.full(SEQUENCE_TOKENS + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(SEQUENCE_TOKENS + 1), side="right")
    for room in range(int(lengths[0]), SEQUENCE_TOKENS + 1):
        total = best[room - lengths[: fitting[room]]] + value[: fitting[room]]
        last[room] = at = int(total.argmax())
        best[room] = total[at]
    out, room = [], SEQUENCE_TOKENS
    while room >= lengths[0]:
        out.append(int(last[room]))
        room -= int(lengths[last[room]])
    return out


def _places(configs: list[tuple[dict[int, int], int]]) -> tuple[np.ndarray, ...]:
    """Runs of places by (length, number among the pieces of that length): first, run length, sequence, offset."""
    rows, number, sequence = [], {}, 0
    for config, times in configs:
        offset = 0
        for length, k in config.items():
            for _ in range(k):
                rows.append(((length << 48) + number.get(length, 0), times, sequence, offset))
                number[length] = number.get(length, 0) + times
                offset += length
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T.copy())


def _numbered(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, a frequent length in groups that are numbered apart."""
    spread = counts.select("length", F.ceil(F.col("count") / NUMBERED_TOGETHER).alias("groups"))
    # One row per length: at most 2048.
    grouped = pieces.join(F.broadcast(spread), "length").withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.col("groups"))
    )
    before = grouped.groupBy("length", "group").count().select(
        F.col("length").alias("of"), F.col("group").alias("of_group"),
        F.expr("sum(count) over (partition by length order by group) - count").alias("before"),
    )
    order = "row_number() over (partition by length, group order by doc_id, piece, ids_crc32)"
    return (
        grouped.withColumn("within", F.expr(order) - 1)
        .join(before, F.expr("length = of and group = of_group"))
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("within")).alias("number"))
    )


def _cut(doc_id: pa.Array, ids: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    rows = len(doc_id)
    ended = np.insert(ids, first[1:], END_ID).astype("<u4")
    first = first + np.arange(rows + 1)
    count = -(-np.diff(first) // SEQUENCE_TOKENS)
    row = np.repeat(np.arange(rows), count)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start = piece * SEQUENCE_TOKENS
    length = np.minimum(np.diff(first)[row] - start, SEQUENCE_TOKENS)
    begin = first[row] + start
    sums = [zlib.crc32(ended[a : a + n]) for a, n in zip(begin.tolist(), length.tolist())]
    arrays = [doc_id.take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
    return pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"])
