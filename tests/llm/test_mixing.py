import re
from collections import defaultdict

import pytest

from mixtab.llm.mixing import mixed, mixed_copies
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, source string"


def expected_targets(sizes):
    """Share the total by weight; cap at 3 times the size and share the excess again until none is above."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in list(open_):
            target[s] += left * weight[s] / total
        left = 0.0
        for s in list(open_):
            if target[s] >= 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                open_.remove(s)
    return target


def check(docs, tolerance):
    rows = mixed_copies(docs).collect()
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        longest[r.source] = max(longest[r.source], r["size"])
        assert r.copies <= 3
    want = expected_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= tolerance * want[s] + longest[s]
    return rows


def test_targets_of_a_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = check(docs, 0.05)
    again = mixed_copies(docs.repartition(7)).collect()
    assert {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in again}
    assert mixed(docs).count() == sum(r.copies for r in rows)


def test_small_and_odd_sources(spark):
    text = lambda n: " ".join(["w"] * n)
    rows = [(i, text(10 + i % 7), "big") for i in range(400)] + [(1, text(3), "a"), (2, text(4), None), (3, None, None)]
    rows += [(9, "", "none"), (5, text(30), "é"), (5, text(30), "é"), (None, text(8), "z")]
    check(spark.createDataFrame(rows, SCHEMA), 0.05)


def test_empty_table_and_clashing_names(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixed_copies(empty).count() == 0
    named = spark.createDataFrame([(1, "a b", "a", "own")], SCHEMA + ", copies string")
    assert {tuple(r) for r in mixed(named).collect()} == {(1, "a b", "a", "own")}
    assert mixed_copies(named).first().copies == 1
    blank = spark.createDataFrame([(1, None, "a"), (2, " ", None)], empty.schema)
    assert [r.copies for r in mixed_copies(blank).collect()] == [0, 0]


def test_texts_are_not_shuffled_for_their_sizes(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    plan = mixed_copies(docs).select("doc_id", "size", "copies")._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert len(shuffled) == 1 and "of_source" in shuffled[0]
    below = plan.split("Exchange hashpartitioning", 1)[1].splitlines()[1]
    text = docs.columns.index("text")
    assert "Project" in below and f" AS doc_{text}#" not in below and f" doc_{text}#" not in below
