"""What each filter of a chain removes, alone and together with the others, in every order they could run in."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtab.llm.staging import staged
from mixtab.llm.transducer import POINT, Spans, byte_table
from mixtab.llm.words import sliced

_CAPITAL, _SYMBOL = 4, 8
_TABLE = byte_table(" \t\n\x0b\f\r", {_CAPITAL: "ABCDEFGHIJKLMNOPQRSTUVWXYZ", _SYMBOL: "#$%&*|"})
_COUNTS = ("n_words", "n_distinct", "n_capitals", "n_points", "n_symbols")

#: The filters of a text, by letter: each holds for the texts that it removes.
TEXT_FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_points",
    "D": "n_symbols > 0",
}
#: The filter of texts that a document with a smaller doc_id has too.
COPIES = "E"


def text_counts(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``lang``, ``digest`` (SHA-256 of the text) and five counts of the text.

    Counts are of words (runs of characters other than white space), different words, capitals A-Z, code points and
    the symbols ``#$%&*|``.  A null text is empty.
    """
    rows = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", "lang", F.unhex(F.sha2("text", 256)).alias("digest"), "text")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:3])
    return rows.mapInArrow(_counted, f"{schema}, " + ", ".join(f"{c} long" for c in _COUNTS))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in sliced(batch, "text"):
            spans = Spans(part.column("text"), _TABLE)
            counts = [spans.word_counts, spans.distinct_counts(), *(spans.count(m) for m in (_CAPITAL, POINT, _SYMBOL))]
            columns = [part.column(i) for i in range(3)] + [pa.array(c, pa.int64()) for c in counts]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names[:3], *_COUNTS])


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each ``part`` fail the same filters: ``failed`` (letters) with ``n``, ``good`` and ``toxic``.

    A part is a language; documents without one are the part ''.  A text that also a smaller doc_id has fails filter
    E, whether that document stays or not; rows that repeat a doc_id don't count as smaller, and a null doc_id is
    neither smaller nor larger.  A document is good or toxic if any of its labels says so.
    """
    fails = F.concat(*(F.when(F.expr(rule), F.lit(letter)).otherwise("") for letter, rule in TEXT_FILTERS.items()))
    found = staged(text_counts(docs).select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "digest", fails.alias("failed")), "filter-failures")
    first = found.groupBy("digest").agg(F.min("doc_id").alias("first"))
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    # Each join is by a key with doc_id, so copies of one text are never dealt to one task.
    marked = found.join(marks, "doc_id", "left").join(first.withColumn("doc_id", F.col("first")), ["doc_id", "digest"], "left")
    copy = F.expr(f"if(doc_id is null or first is not null, '', '{COPIES}')")
    return marked.groupBy("part", F.concat("failed", copy).alias("failed")).agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )


def interactions(failed: DataFrame, letters: Sequence[str]) -> DataFrame:
    """What every filter does at every step of every order, from the counts that ``failures`` returns.

    One row per ``part``, ``filter_order`` and ``step``, zeros included: documents ``kept`` after the step, ``removed``
    there, ``redundant`` (fail its filter, removed earlier), ``unique_fails`` (fail no other filter), ``good_lost`` and
    ``toxic_lost`` (of those removed), and ``shapley``: what the filter removes, summed over all orders.  The work
    grows with the factorial of the number of filters, and with the parts, not with the documents.
    """
    orders = F.array(*(F.lit("".join(order)) for order in permutations(letters)))
    each = failed.select("*", F.explode(orders).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")
    )
    # The first filter of the order that a document fails removes it.
    first_failed = f"locate(' ', translate(filter_order, failed, repeat(' ', {len(letters)})))"
    at = each.withColumns(
        {
            "fails": F.expr("contains(failed, substr(filter_order, step, 1))"),
            "gone_at": F.expr(f"if(failed = '', {len(letters) + 1}, {first_failed})"),
        }
    )
    total = lambda value, where="true": F.sum(F.expr(f"if({where}, {value}, 0)")).cast("long")
    # Among the filters that a document fails, each is first in the same number of orders.
    share = f"n * {factorial(len(letters))} div greatest(length(failed), 1)"
    return at.groupBy("part", "filter_order", "step").agg(
        total("n", "gone_at > step").alias("kept"),
        total("n", "gone_at = step").alias("removed"),
        total("n", "fails and gone_at < step").alias("redundant"),
        total("n", "fails and length(failed) = 1").alias("unique_fails"),
        total("good", "gone_at = step").alias("good_lost"),
        total("toxic", "gone_at = step").alias("toxic_lost"),
        total(share, "fails").alias("shapley"),
    )


def audited(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``interactions`` of the five text filters over whole documents; no rows without documents."""
    return interactions(failures(docs, labels), [*TEXT_FILTERS, COPIES])
