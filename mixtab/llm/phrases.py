"""Phrases whose words stand together far more often than apart, mined level by level from a table of occurrences.

Groups are words first, then pairs, then triples.  The table of occurrences has one row per document: a list, sorted by
place, that names the group starting at each word, with 0 between pieces and where no frequent group starts.  So joining
occurrences by piece and adjacent place merges each list with itself, one place on.  The groups found are counted, and
only occurrences of frequent ones are written for the next level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtab.llm.staging import staged
from mixtab.llm.transducer import Spans, byte_table
from mixtab.llm.words import mixed, sliced

#: Words of the longest phrases, the fewest occurrences of one, and the phrases returned for a language.
LONGEST, LEAST, MOST = 3, 10, 2000
#: A phrase goes if a longer one with its words has this percentage of its occurrences.
COVERED = 50
#: Bits of the filter for frequent groups.  Its size is fixed; rare groups that it lets through are counted and then dropped.
FILTER_BITS = 1 << 25
#: Bytes of text that are cut into words at a time.
TEXT_AT_ONCE = 1_000_000
#: Different groups that a task counts before it passes the counts on, and lists of occurrences that it joins at a time.
GROUPS_AT_ONCE, LISTS_AT_ONCE = 200_000, 200

_BREAK = 4
_TABLE = byte_table(" \t.,;:!?\n\x0b\f\r", {_BREAK: ".,;:!?\n\x0b\f\r"})


def phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, most: int = MOST) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line breaks.  A phrase has 2 to ``longest`` words
    within a piece and ``a`` occurrences, ``least`` or more; overlapping ones count.  Cut in two, its parts have ``l`` and
    ``r`` occurrences; the score is ``floor(1000000 * a * a / (l * r))`` at the cut where that is lowest, the earliest of
    equal ones.  ``n`` counts the language's words.  A phrase inside a longer one that has half of its occurrences or more
    is left out.  Equal scores rank by ``a``, then by phrase.  Null texts are empty and a null language is ``und``.
    Words and groups are told apart by 64-bit hashes.
    """
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    texts = texts.select("lang", F.xxhash64("lang").alias("lang_key"), "text")
    counted = texts.mapInArrow(_counted_words, "lang string, word string, id long, n long")
    words = staged(counted.groupBy("lang", "word", "id").agg(F.sum("n").alias("n")), "words")
    level = words.where(F.col("n") >= least).select(
        "id", "lang", "n", F.col("word").alias("phrase"), F.col("word").alias("last_word"),
        *(F.expr("cast(array() as array<long>)").alias(c) for c in ("heads", "tails")),
    )
    places = texts.mapInArrow(_placed_words(_frequent(level)), _PLACES)
    found = []
    for length in range(2, longest + 1):
        places = staged(places, "occurrences")
        groups = places.mapInArrow(_counted_groups, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))
        named = groups.where(F.col("n") >= least).mapInArrow(_named, "id long, left long, right long, n long")
        level = staged(_described(named, level), "phrases")
        found.append(level)
        if length < longest:
            places = places.mapInArrow(_placed_groups(_frequent(level)), _PLACES)
    best = _best(found, most)
    return best.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _described(groups: DataFrame, parts: DataFrame) -> DataFrame:
    """Groups with their texts and the occurrences of their first and last words.

    A group of k words is its first k - 1 words, ``left``, and its last k - 1 words, ``right``, which overlap.
    ``heads[j]`` counts the occurrences of its first j + 1 words alone, and ``tails[j]`` those of its last j + 1 words.
    """
    side = lambda s, *columns: parts.select(F.col("id").alias(s), *(F.col(c).alias(f"{s}_{c}") for c in columns))
    both = groups.join(side("left", "lang", "phrase", "heads", "n"), "left").join(side("right", "last_word", "tails", "n"), "right")
    return both.select(
        "id", "left", "right", F.col("left_lang").alias("lang"), "n",
        F.concat_ws(" ", "left_phrase", "right_last_word").alias("phrase"), F.col("right_last_word").alias("last_word"),
        F.array_append("left_heads", F.col("left_n")).alias("heads"), F.array_append("right_tails", F.col("right_n")).alias("tails"),
    )


def _best(levels: list[DataFrame], most: int) -> DataFrame:
    """The best phrases of each language among groups of 2, 3 and more words."""
    kept = []
    for level, longer in zip(levels, [*levels[1:], None]):
        if longer is not None:
            # A group with more words has no more occurrences than its parts, so those with one word more decide.
            around = longer.select(F.explode(F.array("left", "right")).alias("id"), "n").groupBy("id").agg(F.max("n").alias("around"))
            level = level.join(around, "id", "left").where(f"around is null or 100 * around < {COVERED} * n")
        kept.append(level.select("lang", "phrase", "n", "heads", "tails"))
    union = kept[0]
    for level in kept[1:]:
        union = union.unionByName(level)
    # Products of counts pass 64 bits; decimals hold them exactly.
    wide = lambda value: f"cast({value} as decimal(15, 0))"
    score = f"(1000000 * {wide('n')} * {wide('n')}) div ({wide('l')} * {wide('tails[size(tails) - 1 - i]')})"
    cuts = f"array_min(transform(heads, (l, i) -> struct({score} as score, i as i, l as l, tails[size(tails) - 1 - i] as r)))"
    scored = union.select("lang", "phrase", F.col("n").alias("a"), F.expr(cuts).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    rank = F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)")
    return scored.withColumn("rank", rank).where(F.col("rank") <= most).withColumn("rank", F.col("rank").cast("long"))


_PLACES = "places array<long>"


def _frequent(groups: DataFrame) -> np.ndarray:
    """A bit for each value of the last bits of an id, set where a group has it."""
    bit = f"1 + (id & {FILTER_BITS - 1})"
    rows = groups.groupBy(F.expr(f"bitmap_bucket_number({bit})").alias("bucket")).agg(F.expr(f"bitmap_construct_agg(bitmap_bit_position({bit}))").alias("bits"))
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows.collect():
        bits = np.frombuffer(row["bits"], np.uint8)
        found[(row["bucket"] - 1) * len(bits) :][: len(bits)] = bits
    return found


def _passing(ids: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The ids, with 0 in place of those that no frequent group has."""
    bit = ids & np.uint64(FILTER_BITS - 1)
    return np.where(frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1, ids, np.uint64(0))


def _spans(batch: pa.RecordBatch) -> tuple[Spans, np.ndarray]:
    """The words of a batch and their ids, which differ between languages."""
    spans = Spans(batch.column("text"), _TABLE, lower=True)
    keys = batch.column("lang_key").to_numpy().astype(np.uint64)
    return spans, np.maximum(mixed(spans.hashes() ^ keys[spans.word_rows]), np.uint64(1))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(mixed(left * np.uint64(0x9E3779B97F4A7C15) + right), np.uint64(1))


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _summed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up ``n`` over parts for rows that are equal otherwise, as far as they fit into memory at once."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= GROUPS_AT_ONCE:
            table = _sum(held)
            held, size = table.to_batches(), len(table)
            if size >= GROUPS_AT_ONCE // 2:
                yield from table.to_batches(max_chunksize=100_000)
                held, size = [], 0
    if held:
        yield from _sum(held).to_batches(max_chunksize=100_000)


def _sum(held: list[pa.RecordBatch]) -> pa.Table:
    names = held[0].schema.names
    table = pa.Table.from_batches(held).group_by(names[:-1], use_threads=False).aggregate([("n", "sum")])
    return table.rename_columns({"n_sum": "n"}).select(names).combine_chunks()


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parts():
        for batch in batches:
            for part in sliced(batch, "text", TEXT_AT_ONCE):
                spans, ids = _spans(part)
                found, at, n = np.unique(ids, return_index=True, return_counts=True)
                langs = part.column("lang").take(pa.array(spans.word_rows[at]))
                yield pa.RecordBatch.from_arrays([langs, spans.words(at), _longs(found), pa.array(n)], ["lang", "word", "id", "n"])

    return _summed(parts())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    """Batches of lists in parts small enough to work on."""
    for batch in batches:
        for at in range(0, len(batch), LISTS_AT_ONCE):
            yield batch.column(0).slice(at, LISTS_AT_ONCE)


def _counted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins occurrences at adjacent places and counts the groups that they make."""

    def parts():
        for lists in _cut(batches):
            places = lists.flatten().to_numpy()
            both = np.flatnonzero((places[:-1] != 0) & (places[1:] != 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(places[both]), pa.array(places[both + 1]), pa.array(np.ones(len(both), np.int64))], ["left", "right", "n"]
            )

    return _summed(parts())


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right, n = batch.columns
        ids = _joined(left.to_numpy().view(np.uint64), right.to_numpy().view(np.uint64))
        yield pa.RecordBatch.from_arrays([_longs(ids), left, right, n], ["id", "left", "right", "n"])


def _lists(places: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Occurrences as one list for each text, given where each text's end.  Each list ends with 0.

    Only neighbours matter from here on, so of several zeros in a row one is enough.
    """
    kept = places != 0
    kept[1:] |= kept[:-1].copy()
    offsets = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])]
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), _longs(places[kept]))
    return pa.RecordBatch.from_arrays([lists], ["places"])


def _placed_words(frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text", TEXT_AT_ONCE):
                spans, ids = _spans(part)
                # The place of a word is its number, with one more for each piece and text before it.
                piece = np.searchsorted(np.flatnonzero(spans.marks & _BREAK), spans.starts)
                cuts = np.cumsum(np.diff(piece, prepend=0) != 0)
                place = np.arange(len(ids)) + cuts + spans.word_rows
                last = np.concatenate([[0], cuts])[spans.row_starts[1:]]
                ends = spans.row_starts[1:] + last + np.arange(1, len(part) + 1)
                places = np.zeros(ends[-1], np.uint64)
                places[place] = _passing(ids, frequent)
                yield _lists(places, ends)

    return run


def _placed_groups(frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lists in _cut(batches):
            places = lists.flatten().to_numpy().view(np.uint64)
            groups = np.zeros(len(places), np.uint64)
            both = np.flatnonzero((places[:-1] != 0) & (places[1:] != 0))
            groups[both] = _passing(_joined(places[both], places[both + 1]), frequent)
            yield _lists(groups, np.cumsum(lists.value_lengths().to_numpy()))

    return run
