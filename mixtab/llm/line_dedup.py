"""Near copies of lines across documents: MinHash candidates, exact comparison, one line kept of each group."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixtab.llm.components import connected
from mixtab.llm.staging import staged

#: Percentage of common character shingles from which two lines are near copies.
SIMILARITY = 80
#: Signatures of 8 bands with 3 minima find 99.7% of pairs at a similarity of 0.8, and more above.
BANDS, ROWS = 8, 3
#: Every 12 characters in a row are a shingle, so an edit changes only those around it; a shorter line is one itself.
#: Shingles are cut from UTF-32, where every character takes 4 bytes, since finding a place in UTF-8 means walking to it.
SHINGLE = 12 * 4
#: Lines in a bucket from which they are first compared with a leader, not with each other.
CROWDED = 10
#: Lines of a bucket that one key of the join holds when all its pairs are made.
BLOCK = 500
#: Numbers of 64 bits that sum up a line's shingles, to rule out pairs before their sets are read.  With fewer, long lines
#: that are merely related pass too.
WORDS = 32
#: A line has at least one other character than these; others are layout and stay.
BLANKS = " \t\n\x0b\f\r"


def near_lines(docs: DataFrame) -> DataFrame:
    """Groups of similar lines: ``line_key`` and ``component`` for each line text that has a near copy.

    Lines are compared in lower case and without outer white space; equal ones share a key and are compared once.
    In each band's bucket a line first meets the bucket's first line and the one before it, in an order that differs
    from bucket to bucket, and then in crowded buckets a leader.  This links most near copies with work that grows with
    the number of lines.  Then all pairs left in a bucket between different components are compared, so that no link
    between lines that share a bucket is missing.
    """
    wide = _lines(docs).select("line_key", _wide(F.col("line")).alias("wide"))
    places = wide.select("line_key", "wide", F.explode(_places(F.col("wide"))).alias("at"))
    hashed = places.select("line_key", F.hash(F.substr("wide", F.col("at"), F.lit(SHINGLE))).alias("h"))
    seeds = random.Random(11)
    # XOR with a constant permutes the hashes, so each minimum is that of another permutation.
    minima = [F.min(F.col("h").bitwiseXOR(F.lit(seeds.randrange(-(2**31), 2**31)))).alias(f"m{i}") for i in range(BANDS * ROWS)]
    signed = hashed.groupBy("line_key").agg(*minima)
    bands = [F.xxhash64(F.lit(b), *(f"m{b * ROWS + r}" for r in range(ROWS))) for b in range(BANDS)]
    buckets = staged(_shared(signed.select("line_key", F.explode(F.array(*bands)).alias("bucket")), "line_key"), "buckets")
    texts = staged(_texts(buckets, docs), "line-texts")

    found = staged(connected(_checked(_pairs_in_turn(buckets), texts)), "components")
    for pairs_of in (_pairs_with_leaders, _pairs_between):
        between = staged(_between(buckets, found), "between")
        if between.isEmpty():
            break
        # Each component stands for its links: few steps are left to join it with others.
        known = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
        found = staged(connected(known.unionByName(_checked(pairs_of(between, texts), texts))), "components")
    return found.withColumnRenamed("node", "line_key")


def without_near_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines that repeat an earlier one, exactly or nearly; other columns are unchanged.

    Of each group the line in the smallest doc_id stays, there the first.  Null and empty texts and lines without
    text stay as they are; a document that loses every line keeps an empty text.  Rows repeated in full count as one
    document and keep the same lines.  ``removed_lines`` says how many lines a document lost.
    """
    groups = near_lines(docs)
    lines = _lines(docs).drop("line").join(groups, "line_key", "left").select(
        "doc_id", "row", "line_no", F.coalesce("component", "line_key").alias("of")
    )
    place = F.struct("doc_id", "row", "line_no")
    first = lines.groupBy("of").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    again = lines.join(first, "of").where(place > F.col("first"))
    removed = staged(again.groupBy(F.col("row").alias("of_row")).agg(F.collect_set("line_no").alias("gone")), "lines-removed")
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("gone", i))
    found = docs.select(F.struct("*").alias("doc"), "text", _row().alias("row")).join(removed, F.expr("row = of_row"), "left")
    others = [f"doc.{c}" for c in docs.columns if c not in ("text", "removed_lines")]
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text")
    count = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("removed_lines")
    return found.select(*others, text, count)


def _row() -> Column:
    """Names a row by what it holds: documents may share a doc_id or lack one."""
    return F.xxhash64("doc_id", "text")


def _lines(docs: DataFrame) -> DataFrame:
    split = docs.select("doc_id", _row().alias("row"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    plain = split.where(F.ltrim("line", F.lit(BLANKS)) != "").withColumn("line", F.lower(F.trim("line")))
    return plain.withColumn("line_key", F.xxhash64("line"))


def _wide(line: Column) -> Column:
    return F.encode(line, "UTF-32")


def _places(wide: Column) -> Column:
    """Where the shingles of a line start."""
    return F.sequence(F.lit(1), F.greatest(F.length(wide) - (SHINGLE - 1), F.lit(1)), F.lit(4))


def _shared(buckets: DataFrame, by: str) -> DataFrame:
    """The rows of buckets that hold two different values of ``by`` or more."""
    ends = {"low": F.expr(f"min({by}) over (partition by bucket)"), "high": F.expr(f"max({by}) over (partition by bucket)")}
    return buckets.withColumns(ends).where("low < high").drop("low", "high")


def _texts(buckets: DataFrame, docs: DataFrame) -> DataFrame:
    """The text of each line in the buckets."""
    # Written first, so that Spark knows the size: a small table of keys is broadcast and no text is shuffled for it.
    wanted = staged(buckets.select("line_key").distinct(), "line-keys")
    return _lines(docs).select("line_key", "line").join(wanted, "line_key", "left_semi").dropDuplicates()


def _sets(texts: DataFrame) -> DataFrame:
    """The hashed shingles of each line, and their number ``n``.  They take far more room than the text."""
    return texts.select("line_key", _set(F.col("line")).alias("set")).withColumn("n", F.size("set"))


def _set(line: Column) -> Column:
    hashes = lambda wide: F.transform(_places(wide), lambda at: F.xxhash64(F.substr(wide, at, F.lit(SHINGLE))))
    # The line is converted once, as the only element of a list, and not anew for each shingle.
    return F.array_distinct(F.transform(F.array(_wide(line)), hashes)[0])


def _pairs(met: DataFrame, a: str, b: str) -> DataFrame:
    return met.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _pairs_in_turn(buckets: DataFrame) -> DataFrame:
    """Each line with the first one of its bucket and the one before it."""
    order = "over (partition by bucket order by line_key ^ bucket)"
    met = buckets.select("line_key", F.expr(f"first(line_key) {order}").alias("first"), F.expr(f"lag(line_key) {order}").alias("before"))
    return _pairs(met.where("before is not null").select("line_key", F.explode(F.array("first", "before")).alias("other")), "line_key", "other")


def _between(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of buckets that different components share, each with its line's component ``own``."""
    own = buckets.join(found, buckets.line_key == found.node, "left")
    return _shared(own.select("bucket", "line_key", F.coalesce("component", "line_key").alias("own")), "own")


def _pairs_with_leaders(between: DataFrame, texts: DataFrame) -> DataFrame:
    """Each line of a crowded bucket with the bucket's leader, if that is of another component.

    The leader is the line most like all others together: the one whose shingles are the most common for their number.
    Among edited copies that is their original, which may be the only line that all of them resemble.
    """
    crowds = between.groupBy("bucket").count().where(F.col("count") >= CROWDED)
    crowded = between.join(crowds, "bucket", "left_semi")
    sets = _sets(texts.join(crowded.select("line_key").distinct(), "line_key", "left_semi"))
    each = sets.select("line_key", "n", F.explode("set").alias("shingle"))
    often = each.groupBy("shingle").agg(F.count("*").alias("often"))
    central = each.join(often, "shingle").groupBy("line_key").agg((F.sum("often") / F.sqrt(F.first("n"))).alias("central"))
    leaders = crowded.join(central, "line_key").groupBy("bucket").agg(F.max(F.struct("central", "line_key", "own")).alias("leader"))
    met = crowded.join(leaders, "bucket").where("own <> leader.own")
    return _pairs(met.select("line_key", F.col("leader.line_key").alias("other")), "line_key", "other")


def _parities(between: DataFrame, texts: DataFrame) -> DataFrame:
    """For each line ``n`` and 2048 bits, each saying whether an odd number of its shingles falls on it.

    Two lines differ in at least as many shingles as in bits.
    """
    sets = _sets(texts.join(between.select("line_key").distinct(), "line_key", "left_semi"))
    each = sets.select("line_key", "n", F.explode("set").alias("h"))
    bit = "bit_xor(if((h & {0}) = {1}, shiftleft(1L, cast(shiftright(h, 8) & 63 as int)), 0L))"
    return each.groupBy("line_key").agg(F.first("n").alias("n"), *(F.expr(bit.format(WORDS - 1, w)).alias(f"w{w}") for w in range(WORDS)))


def _pairs_between(between: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs in a bucket that lie in different components and may be similar by their numbers and bits.

    A large bucket is dealt out in blocks: each line is in one block on the left side and in all on the right.
    """
    blocks = between.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    rows = between.join(staged(_parities(between, texts), "parities"), "line_key").join(blocks, "bucket")
    columns = ["line_key", "own", "n", *(f"w{w}" for w in range(WORDS))]
    side = lambda block, s: rows.select("bucket", F.expr(block).alias("block"), *(F.col(c).alias(c + s) for c in columns))
    left, right = side("pmod(xxhash64(line_key), blocks)", "_a"), side("explode(sequence(0, blocks - 1))", "_b")
    differ = " + ".join(f"bit_count(w{w}_a ^ w{w}_b)" for w in range(WORDS))
    # Sets with n_a + n_b shingles and a similarity s differ in (1 - s) / (1 + s) of them.
    similar = f"own_a < own_b and 100 * least(n_a, n_b) >= {SIMILARITY} * greatest(n_a, n_b)"
    met = left.join(right, ["bucket", "block"]).where(f"{similar} and {100 + SIMILARITY} * ({differ}) <= {100 - SIMILARITY} * (n_a + n_b)")
    return _pairs(met, "line_key_a", "line_key_b")


def _checked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose shingle sets are similar enough."""
    pairs = staged(pairs, "pairs")
    side = lambda s: texts.select(F.col("line_key").alias(s), F.col("line").alias(f"line_{s}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    # common / (n_a + n_b - common) in whole numbers.  As elements of a list, the sets are made once for each pair.
    similar = lambda sets: (100 + SIMILARITY) * F.size(F.array_intersect(sets.a, sets.b)) >= SIMILARITY * (F.size(sets.a) + F.size(sets.b))
    sets = F.array(F.struct(*(_set(F.col(f"line_{s}")).alias(s) for s in "ab")))
    return both.where(F.exists(sets, similar)).select("a", "b")
