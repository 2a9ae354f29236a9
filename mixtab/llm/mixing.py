"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixtab.llm.staging import staged

#: No source is repeated more often than this.
MOST_REPEATS = 3
#: Documents of one source and size class that draw their extra copies together (about).
DRAWN_TOGETHER = 500


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: its size, target and repetition rate.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on, and share the total size.  No target
    exceeds three times its source's size; what is over goes to the others by weight.  In order of the share at
    which a source fills up, the full ones come first, so running sums give every source's target at once.  Only
    this table of one row per source is ordered as a whole.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = per_source.withColumn(
        "weight", F.expr("(row_number() over (order by source asc nulls last) - 1) % 3 + 1")
    ).withColumn("most", F.lit(MOST_REPEATS) * F.col("source_size"))
    order = "order by most / weight, source asc nulls last rows between unbounded preceding and"
    shared = weighed.withColumns(
        {
            "left": F.expr(f"sum(source_size) over () - coalesce(sum(most) over ({order} 1 preceding), 0)"),
            "weights": F.expr(f"sum(weight) over () - coalesce(sum(weight) over ({order} 1 preceding), 0)"),
        }
    )
    # A source's own level is what a unit of weight would get if all before it were full and none after it.
    levels = shared.withColumn("level", F.expr("case when left < most / weight * weights then left / weights end"))
    target = F.expr(f"coalesce(least(most, weight * first(level, true) over ({order} unbounded following)), most)")
    return levels.withColumn("target", target.cast("double")).select(
        "source", "source_size", "target", F.expr("case when source_size > 0 then target / source_size else 0D end").alias("rate")
    )


def mixed_copies(docs: DataFrame) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each.

    A document is taken floor(rate) times, and once more with a probability of the rest.  That draw comes from a
    hash: documents of a source and like size, put in hash order, share one hashed starting point and take their
    turns from it.  So each has exactly its probability, reruns agree, and the sum stays close to the target also
    for small sources.  Null texts have size 0; a null source is a source; rows repeated in full are documents too.
    A column of ``docs`` that has the name of a new one gives way to it.
    """
    new = ["size", "source_size", "target", "copies"]
    return _counted(docs).select(*(own for own, c in zip(_own(docs), docs.columns) if c not in new), *new)


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns unchanged."""
    return _counted(docs).select("*", F.explode(F.expr("array_repeat(0, copies)"))).select(*_own(docs))


def _own(docs: DataFrame) -> list[Column]:
    """The documents' own columns, as ``_counted`` names them, under their own names."""
    return [F.col(f"doc_{i}").alias(c) for i, c in enumerate(docs.columns)]


def _counted(docs: DataFrame) -> DataFrame:
    """``mixed_copies`` with the document's own columns kept apart, as ``doc_0``, ``doc_1`` and so on.

    They aren't one struct, so that columns which the caller doesn't read, such as the text, are not shuffled.
    """
    sized = docs.select(
        *(F.col(f"`{c}`").alias(f"doc_{i}") for i, c in enumerate(docs.columns)),
        "source", word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id").alias("by_id"), F.xxhash64("text").alias("by_text"),
    )
    targets = source_targets(sized.select("source", "size"))
    classes = sized.groupBy("source", _size_class()).agg(F.count("*").alias("in_class"))
    plan = classes.alias("c").join(targets.alias("t"), F.expr("c.source <=> t.source")).select(
        F.col("c.source").alias("of_source"), F.col("size_class").alias("of_class"), "in_class", "source_size", "target", "rate"
    )
    # Written first, so that Spark knows its size and broadcasts it instead of sending each source to one task.
    plan = staged(plan, "mix-plan")
    keyed = sized.join(plan, F.expr("source <=> of_source") & (_size_class() == F.col("of_class")))
    keyed = keyed.withColumn("drawn", F.pmod("by_id", F.ceil(F.col("in_class") / DRAWN_TOGETHER)))
    turn = F.expr("row_number() over (partition by of_source, of_class, drawn order by size, by_id, by_text)")
    start = F.pmod(F.xxhash64("of_source", "of_class", "drawn"), F.lit(1 << 30)) / float(1 << 30)
    part = F.col("rate") - F.floor("rate")
    keyed = keyed.withColumns({"turn": turn, "start": start, "part": part})
    extra = F.expr("floor(start + turn * part) - floor(start + (turn - 1) * part)")
    return keyed.withColumn("copies", (F.floor("rate") + extra).cast("int"))


def _size_class() -> Column:
    return F.floor(F.log2(F.col("size") + 1)).alias("size_class")
