import re
from collections import Counter

import numpy as np

from mixtab.llm.outliers import judged
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def compare(df):
    texts = sorted((r.doc_id or 0, *counts(r.text)) for r in df.select("doc_id", "text").collect())
    rows = judged(df).collect()
    assert sorted((r.doc_id or 0, *tuple(r)[1:7]) for r in rows) == texts
    assert not any(r.kept and r.base_failed for r in rows)
    return rows


def test_table_against_labels(spark):
    """Most documents labelled good stay, most labelled bad go."""
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    kept = {r.doc_id: r.kept for r in compare(docs)}
    marked = [(r.quality, r.doc_id) for r in labels.collect()]
    good, bad = (np.mean([kept[d] for q, d in marked if q == quality]) for quality in (1, 0))
    assert good > 0.9 and bad < 0.2


def test_odd_rows(spark):
    line = " ".join(f"w{i}" for i in range(30))
    rows = [(1, None, "en", "a"), (2, "", None, None), (3, line, None, "a"), (4, f"{line}\n{line}\n \n ", "en", None), (5, "é | é 🎉", "en", "a")]
    rows += [(5, "x " * 9, "en", "a"), (None, f"{line} {line[:23]} end", "en", "a"), (7, "a b " * 6000, "en", "a")]
    got = compare(spark.createDataFrame([(*r, "own") for r in rows], SCHEMA))
    assert [r.kept for r in got if r.doc_id == 3] == [True]
    assert judged(spark.createDataFrame([], SCHEMA)).count() == 0
