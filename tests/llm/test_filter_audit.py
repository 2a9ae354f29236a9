"""The filter audit against a plain walk through every order."""

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from mixtab.llm import jobs
from mixtab.llm.filter_audit import audited, text_counts
from mixtab.sources.tables import read_table

LABELS = "doc_id long, quality int, toxic int"


def failing(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(
        letter
        for letter, fails in {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
        }.items()
        if fails
    )


def plain(docs, labels):
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    found = {}
    for doc_id, text, lang in docs:
        fails = failing(text or "") + ("E" if doc_id is not None and first[text or ""] < doc_id else "")
        good, toxic = labels.get(doc_id, (0, 0))
        for order in permutations("ABCDE"):
            gone = None
            for step, letter in enumerate(order, 1):
                c = found.setdefault((lang or "", "".join(order), step), Counter())
                if letter in fails:
                    c["redundant" if gone else "removed"] += 1
                    c["unique_fails"] += fails == letter
                    if not gone:
                        c["good_lost"] += good == 1
                        c["toxic_lost"] += toxic == 1
                        gone = step
                c["kept"] += gone is None
    total = Counter()
    for (part, order, step), c in found.items():
        total[part, order[step - 1]] += c["removed"]
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return {k: (*(c[n] for n in names), total[k[0], k[1][k[2] - 1]]) for k, c in found.items()}


def returned(df):
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    rows = df.collect()
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r[n] for n in names) for r in rows}
    assert len(found) == len(rows)
    return found


def test_audit_equals_a_walk_through_all_orders(spark):
    folder_rows = [
        (1, " ".join(f"w{i}" for i in range(120)), "en"),
        (2, " ".join(f"w{i}" for i in range(120)), None),  # a copy in another part
        (3, "one # Two", "en"),
        (4, "word " * 200, "en"),
        (5, None, "en"),
        (6, "", "de"),
        (7, "LOUD " * 150, "de"),
        (7, "LOUD " * 150, "de"),  # the same row again: not a smaller doc_id
        (7, "other text", "de"),
        (None, "", "de"),
        (None, None, None),
        (8, "x" * 300_000 + " y", "en"),
    ]
    docs = spark.createDataFrame(folder_rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 1), (3, 0, 1), (4, 1, None), (None, 1, 1), (99, 1, 1)], LABELS)
    want = plain(folder_rows, {1: (1, 0), 3: (0, 1), 4: (1, 0)})
    extra = docs.withColumns({"first": F.lit(1), "digest": F.lit("x"), "good": F.lit(5), "n": F.lit(7)})
    assert returned(audited(extra, labels)) == want


def test_audit_of_no_documents_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audited(docs, spark.createDataFrame([], LABELS)).count() == 0


def test_audit_of_a_folder(spark, sf0001):
    docs = [(r["doc_id"], r["text"], r["lang"]) for r in read_table(spark, sf0001, "documents").collect()]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in read_table(spark, sf0001, "labels").collect()}
    assert returned(jobs.filter_interactions(spark, sf0001)) == plain(docs, labels)


def test_counts_are_those_of_regular_expressions(spark):
    texts = ["", None, "Ab ab Ab\x0bé€😀 |", "a" * 70 + " " + "a" * 71 + " " + "a" * 69 + "b " + "a" * 70, "\t\n", "x\x00 x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    for r in text_counts(docs).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert (r["n_words"], r["n_distinct"], r["n_points"]) == (len(words), len(set(words)), len(text))
        assert (r["n_capitals"], r["n_symbols"]) == (len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text)))
