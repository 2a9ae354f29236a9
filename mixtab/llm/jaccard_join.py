"""Self-join of documents on the Jaccard similarity of their 5-word shingles, by adaptive multi-match prefixes.

Two sets that share enough shingles must share some among the rarest of each (a prefix in one global order).
A longer prefix that must share several shingles gives fewer candidates for more postings; every document picks
the length whose estimated cost is least.  Order and costs come from the frequencies of the most frequent shingles,
counted over all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixtab.llm.components import connected
from mixtab.llm.staging import staged
from mixtab.llm.words import shingles, sliced

#: Similarity from which two documents are linked, in percent.
PERCENT = 75
#: About so many of the most frequent shingles are counted, and every task gets the counts (16 bytes each).
KNOWN_SHINGLES = 200_000
#: Bits of a shingle's hash that name its cell; the cells' totals tell which shingles may be frequent.
CELL_BITS = 21
#: Cells that are added up together.
BLOCK_CELLS = 2**15
#: Most shared shingles that a prefix may ask for.
MOST_MATCHES = 4
#: Cost of checking a candidate, in postings read.
CHECK_COST = 20.0
#: Sets that share a prefix shingle from which they are first compared with a leader, not with each other.
CROWDED = 10

_SETS = "doc_id long, set_key long, n_shingles long, matches int, prefix array<long>"


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Per document: a key of its shingle set, the set's size, and its prefix, rarest shingles first.

    Null texts and texts without words have size 0, a null key and an empty prefix.
    """
    known = _frequent_shingles(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                yield _sets(part, *known)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SETS)


def jaccard_components(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Documents link when 100 * |intersection| >= 75 * |union| of their shingle sets.  A document without words
    links with nothing and is its own component, also where its doc_id is null.  Equal texts are joined once and
    then share their component, so copies are never paired.
    """
    sets = staged(shingle_sets(docs), "sets")
    postings = staged(_postings(sets), "postings")

    # First each document of a large group against one other, so that near copies become one component with about
    # one link for each member; then whatever pairs are left between different components.
    between, links = postings.withColumn("own", F.col("set_key")), None
    for pairs_of in (_pairs_with_leaders, _pairs_between):
        more = staged(_checked(pairs_of(between), docs, sets), "links")
        links = more if links is None else links.unionByName(more)
        found = staged(connected(links), "components")
        if pairs_of is not _pairs_between:
            between = staged(_between(postings, found), "between")

    members = sets.where("set_key is not null").select("doc_id", "set_key")
    least = members.groupBy("set_key").agg(F.min("doc_id").alias("least"))
    keyed = least.join(found, least.set_key == found.node, "left").select(
        "set_key", "least", F.coalesce("component", "set_key").alias("component")
    )
    roots = keyed.groupBy("component").agg(F.min("least").alias("component_id"))
    components = keyed.join(roots, "component").select("set_key", "component_id")
    return sets.join(components, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_per_component(docs: DataFrame) -> DataFrame:
    """The documents whose doc_id names their component; of rows repeated in full one stays.

    Columns and texts are untouched.  Documents with a null doc_id or without words stay.
    """
    kept = jaccard_components(docs).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.where("doc_id is null")).select(docs.columns)


def _frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and the number of documents that hold each.

    No shingle is more frequent than any of its cells, so only those whose cells are all full are counted one by one.
    """
    cells = _cell_counts(docs)
    least = max(2, int(np.partition(cells, -KNOWN_SHINGLES - 1)[:, -KNOWN_SHINGLES - 1].min()) + 1)
    full = cells >= least

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, token in _shingles(batches):
            may = np.logical_and.reduce([full[i][cell] for i, cell in enumerate(_cells(token))])
            token, count = np.unique(_distinct(row[may], token[may])[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(count)], ["token", "count"])

    counts = docs.select("text").mapInArrow(run, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))
    top = counts.where(F.col("count") >= least).toArrow()
    token, count = (top.column(c).to_numpy() for c in ("token", "count"))
    order = np.argsort(token.view(np.uint64))
    return token.view(np.uint64)[order], count[order]


def _cell_counts(docs: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall into each cell, by two hashes; each task adds up its own first."""
    size = 2**CELL_BITS

    def packed(block: np.ndarray, cells: np.ndarray) -> pa.RecordBatch:
        counts = [zlib.compress(c.tobytes(), 1) for c in cells]
        return pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), pa.array(counts, pa.binary())], ["block", "cells"])

    def unpacked(cells: bytes) -> np.ndarray:
        return np.frombuffer(zlib.decompress(cells), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, size), np.int64)
        for _, token in _shingles(batches):
            for of, cell in zip(counts, _cells(token)):
                of += np.bincount(cell, minlength=size)
        blocks = counts.reshape(-1, BLOCK_CELLS)
        filled = np.flatnonzero(blocks.any(axis=1))
        yield packed(filled, blocks[filled])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block, cells in zip(*(column.to_pylist() for column in batch.columns)):
                sums[block] = sums.get(block, 0) + unpacked(cells)
        yield packed(list(sums), list(sums.values()))

    kind = "block long, cells binary"
    out = np.zeros((2 * size // BLOCK_CELLS, BLOCK_CELLS), np.int64)
    for block, cells in docs.select("text").mapInArrow(run, kind).repartition("block").mapInArrow(total, kind).collect():
        out[block] = unpacked(cells)
    return out.reshape(2, size)


def _cells(token: np.ndarray) -> list[np.ndarray]:
    """Each shingle's cell by either hash: the first bits of its own hash and those after them."""
    return [(token << np.uint64(i * CELL_BITS) >> np.uint64(64 - CELL_BITS)).view(np.int64) for i in range(2)]


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for part in sliced(batch, "text"):
            yield shingles(part.column("text"))


def _distinct(row: np.ndarray, token: np.ndarray, often: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Each row's different shingles, the rarest first and then by hash."""
    often = np.zeros(len(token), np.int64) if often is None else often
    order = np.lexsort((token, often, row))
    row, token, often = row[order], token[order], often[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (token[1:] != token[:-1])
    return row[new], token[new], often[new]


def _keys(first: np.ndarray, token: np.ndarray) -> np.ndarray:
    """One 64-bit key for each row's set, whatever the order; of no use for empty sets."""
    return np.add.reduceat(np.append(token * (token | np.uint64(1)), np.uint64(0)), first[:-1]).view(np.int64)


def _sets(part: pa.RecordBatch, known: np.ndarray, known_count: np.ndarray) -> pa.RecordBatch:
    rows = len(part)
    row, token = shingles(part.column("text"))
    often = np.zeros(len(token), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, token), len(known) - 1)
        often = np.where(known[at] == token, known_count[at], 0)
    row, token, often = _distinct(row, token, often)
    size = np.bincount(row, minlength=rows)
    first = np.concatenate([[0], np.cumsum(size)])
    total = np.concatenate([[0], np.cumsum(often)])
    # With k matches asked for, the k-prefix leaves out ceil(0.75 n) - k shingles.
    spare = size - (PERCENT * size + 99) // 100
    best, matches = np.full(rows, np.inf), np.ones(rows, np.int64)
    for k in range(1, MOST_MATCHES + 1):
        length = spare + k
        read = total[first[:-1] + np.minimum(length, size)] - total[first[:-1]]
        cost = np.where((length <= size) | (k == 1), length + read * (1 + CHECK_COST / k), np.inf)
        matches[cost < best] = k
        best = np.minimum(best, cost)
    length = np.minimum(spare + matches, size)
    inside = np.arange(len(row)) - first[row] < length[row]
    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
    arrays = [
        part.column("doc_id"),
        pa.array(_keys(first, token), mask=size == 0),
        pa.array(size.astype(np.int64)),
        pa.array(matches.astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(ends), pa.array(token[inside].view(np.int64))),
    ]
    return pa.RecordBatch.from_arrays(arrays, ["doc_id", "set_key", "n_shingles", "matches", "prefix"])


def _postings(sets: DataFrame) -> DataFrame:
    """Prefix shingles that stand in the prefixes of two different sets or more: one row for each set."""
    rows = sets.where("n_shingles > 0").select(
        "set_key", F.col("n_shingles").cast("int").alias("n"), "matches", F.posexplode("prefix").alias("at", "token")
    )
    shared = rows.repartition("token").withColumns(
        {"low": F.expr("min(set_key) over (partition by token)"), "high": F.expr("max(set_key) over (partition by token)")}
    )
    return shared.where("low < high").drop("low", "high").dropDuplicates(["token", "set_key"])


def _side(postings: DataFrame, suffix: str, *more: str) -> DataFrame:
    return postings.select("token", *(F.col(c).alias(c + suffix) for c in ("set_key", "n", "matches", "at", *more)))


def _candidates(shared: DataFrame) -> DataFrame:
    """Pairs whose shared prefix shingles allow the similarity.

    Both sides asked for a number of matches; the lower one holds.  Beyond the prefixes a pair can share no more
    than the shingles that the prefix of one side leaves out, and none stands before the first shared one.
    """
    beyond = "greatest(({0} * n_{1} + 99) div 100 - matches_{1}, 0)"
    return (
        shared.groupBy(F.least("set_key_a", "set_key_b").alias("a"), F.greatest("set_key_a", "set_key_b").alias("b"))
        .agg(
            F.count("*").alias("found"),
            F.min(F.least("matches_a", "matches_b")).alias("asked"),
            F.max(F.greatest(F.expr(beyond.format(PERCENT, "a")), F.expr(beyond.format(PERCENT, "b")))).alias("beyond"),
            F.max(F.least(F.expr("n_a - at_a"), F.expr("n_b - at_b"))).alias("after_first"),
            F.min(F.expr("n_a + n_b")).alias("sizes"),
        )
        .withColumn("most", F.least("after_first", F.expr("found + beyond")))
        .where(f"found >= asked and 100 * most >= {PERCENT} * (sizes - most)")
        .select("a", "b")
    )


def _between(postings: DataFrame, found: DataFrame) -> DataFrame:
    """Postings of shingles that different components share, each with its set's component ``own``."""
    # A set looks its component up once, not once for each of its shingles.
    sets = postings.groupBy("set_key").agg(F.collect_list(F.struct("token", "n", "matches", "at")).alias("rows"))
    own = sets.join(found, sets.set_key == found.node, "left").select(
        "set_key", F.coalesce("component", "set_key").alias("own"), F.inline("rows")
    )
    ends = {"low": F.expr("min(own) over (partition by token)"), "high": F.expr("max(own) over (partition by token)")}
    return own.withColumns(ends).where("low < high").drop("low", "high")


def _pairs_with_leaders(between: DataFrame) -> DataFrame:
    """Each set of a crowded shingle with one of another component: the leader that it meets at most shingles.

    A shingle is led by the set in which it stands earliest, since that one has fewest shingles of its own.
    """
    leader = (
        between.groupBy("token")
        .agg(F.min(F.struct("at", "set_key", "own")).alias("first"), F.count("*").alias("sets"))
        .where(F.col("sets") >= CROWDED)
        .select("token", F.col("first.set_key").alias("leader"), F.col("first.own").alias("led"))
    )
    met = between.join(leader, "token").where("own <> led").groupBy("set_key", "leader").count()
    best = met.groupBy("set_key").agg(F.max(F.struct("count", "leader")).alias("most"))
    return best.select(F.col("set_key").alias("a"), F.col("most.leader").alias("b"))


def _pairs_between(between: DataFrame) -> DataFrame:
    """Pairs that share a shingle and lie in different components.

    ``earlier`` counts a set's shingles before this one that other components have too.  What a pair shares up to
    here is among them, which rules out most pairs of heavily edited copies before they are made.
    """
    ranked = staged(
        between.withColumn("earlier", F.expr("row_number() over (partition by set_key order by at) - 1")), "ranked"
    )
    most = "(least(earlier_a, earlier_b) + least(n_a - at_a, n_b - at_b))"
    pairs = _side(ranked, "_a", "own", "earlier").join(_side(ranked, "_b", "own", "earlier"), "token")
    return _candidates(pairs.where(f"own_a < own_b and 100 * {most} >= {PERCENT} * (n_a + n_b - {most})"))


def _checked(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that are similar enough, compared on their whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text_a"):
                yield part.filter(pa.array(_similar(part))).select(["a", "b"])

    pairs = staged(pairs, "pairs")
    texts = staged(_texts(pairs, docs, sets), "texts")
    left = texts.select(F.col("set_key").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("set_key").alias("b"), F.col("text").alias("text_b"))
    kind = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, kind)


def _texts(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """One text for each set in the pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                row, token, _ = _distinct(*shingles(part.column("text")))
                key = _keys(np.searchsorted(row, np.arange(len(part) + 1)), token)
                yield part.filter(pa.array(key == part.column("set_key").to_numpy()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    # Written first, so that Spark knows the size: a small table is broadcast and no text is shuffled for it.
    of = staged(sets.join(wanted, "set_key").groupBy("set_key").agg(F.min("doc_id").alias("id")), "text-ids")
    found = docs.where("text is not null").join(of, docs.doc_id.eqNullSafe(of.id)).select("set_key", "text")
    # Documents may share a doc_id: the text counts whose own set it is.
    return found.mapInArrow(run, "set_key long, text string").dropDuplicates(["set_key"])


def _similar(part: pa.RecordBatch) -> np.ndarray:
    sides = []
    for column in ("text_a", "text_b"):
        row, token = shingles(part.column(column))
        sides.append((token, np.searchsorted(row, np.arange(len(part) + 1))))
    out = np.zeros(len(part), bool)
    for i in range(len(part)):
        a, b = (np.unique(token[at[i] : at[i + 1]]) for token, at in sides)
        both = len(np.intersect1d(a, b, assume_unique=True))
        out[i] = 100 * both >= PERCENT * (len(a) + len(b) - both)
    return out
