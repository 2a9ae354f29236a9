"""Mined phrases against counts of every phrase in plain Python."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mixtab.llm import jobs
from mixtab.llm.phrases import phrases
from mixtab.sources.tables import read_table


def plain(docs, longest=3, least=10, most=2000):
    counts, sizes = {}, Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {
            longer[i : i + k]
            for longer, a in candidates.items() for k in range(2, len(longer)) for i in range(len(longer) - k + 1)
            if 100 * a >= 50 * f[longer[i : i + k]]
        }
        rows = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return found


def mined(df):
    rows = [tuple(r) for r in df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_equal_plain_counts(spark, longest):
    draw = random.Random(5)
    words = ["new", "York", "é", "a", "b", "c", "😀x", "city", "x" * 80, "x" * 79 + "y"]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" "] * 12 + ["\t ", ", ", ".", "\n", "\x0b", ";!"]) for _ in range(n))
    docs = [(text(draw.randrange(40)), draw.choice(["en", "en", "de", None, "und", ""])) for _ in range(200)]
    docs += [(None, "en"), ("", "en"), (" ,. ", "fr"), ("new york city " * 3000, "en"), ("one two", "en"), ("one two", "en")]
    table = spark.createDataFrame(docs, "text string, lang string").repartition(5).withColumns({"id": F.lit(1), "n": F.lit(2), "lang_key": F.lit("k")})
    assert mined(phrases(table, longest, 5, 40)) == plain(docs, longest, 5, 40)


def test_no_phrases(spark):
    assert phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert phrases(spark.createDataFrame([(None, None), ("one two", "en")], "text string, lang string")).count() == 0


def test_scores_of_counts_beyond_64_bits(spark):
    """Counts so large that their products pass 64 bits can't be made in a test, so their table is given."""
    from mixtab.llm.phrases import _best

    a, l, r = 3_000_000_000_000, 3_000_000_000_001, 3_000_000_000_007
    level = spark.createDataFrame([("en", "a b", a, [l], [r])], "lang string, phrase string, n long, heads array<long>, tails array<long>")
    row = _best([level], 5).first()
    assert (row["score"], row["l"], row["r"], row["rank"]) == (1000000 * a * a // (l * r), l, r, 1)


def test_phrases_of_a_folder(spark, sf001):
    docs = [(r["text"], r["lang"]) for r in read_table(spark, sf001, "documents").collect()]
    assert mined(jobs.collocations(spark, sf001)) == plain(docs)
