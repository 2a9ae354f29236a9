import random

import pytest
from pyspark.sql import functions as F

from mixtab.operators import evaluation as ev
from tests.oracle import auc_brute


def _scored(spark, pairs):
    return spark.createDataFrame([(float(s), int(y)) for s, y in pairs], "margin double, label_idx int")


def test_auc_small_with_ties(spark):
    df = _scored(spark, [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)])
    assert ev.roc_auc(df).first()["auc"] == pytest.approx(0.875)


def test_auc_one_class(spark):
    assert ev.roc_auc(_scored(spark, [(0.1, 0), (0.2, 0)])).first()["auc"] == 0.0
    assert ev.roc_auc(_scored(spark, [(0.1, 1), (0.2, 1)])).first()["auc"] == 1.0


def test_auc_no_rows_is_null(spark):
    assert ev.roc_auc(_scored(spark, [])).first()["auc"] is None


def test_auc_matches_brute_force_across_many_partitions(spark):
    rng = random.Random(7)
    pairs = [(round(rng.gauss(0, 1), 2), int(rng.random() < 0.3)) for _ in range(5000)]
    df = _scored(spark, pairs).repartition(13)
    exact = auc_brute([s for s, _ in pairs], [y for _, y in pairs])
    assert ev.roc_auc(df).first()["auc"] == pytest.approx(exact, abs=1e-12)
    assert ev.roc_auc_binned(df).first()["auc"] == pytest.approx(exact, abs=0.002)


def test_grouped_auc_equals_separate(spark):
    rng = random.Random(3)
    rows = [(g, rng.random(), int(rng.random() < 0.5)) for g in ("a", "b", "c") for _ in range(700)]
    df = spark.createDataFrame(rows, "g string, margin double, label_idx int")
    got = {r["g"]: r["auc"] for r in ev.auc_by_group(df, ["g"]).collect()}
    for g in ("a", "b", "c"):
        sub = [(s, y) for gg, s, y in rows if gg == g]
        assert got[g] == pytest.approx(auc_brute([s for s, _ in sub], [y for _, y in sub]), abs=1e-12)


def test_counts_confusion_and_error_rate(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1), (1, 0)], "label_idx int, predict int")
    er = ev.error_rate(df).first()
    assert (er["n_rows"], er["n_wrong"]) == (5, 2) and er["error_rate"] == pytest.approx(0.4)
    cm = {(r["label_idx"], r["predict"]): r["n_rows"] for r in ev.confusion_counts(df).collect()}
    assert cm == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    empty = ev.error_rate(df.where(F.lit(False))).first()
    assert (empty["n_rows"], empty["n_wrong"], empty["error_rate"]) == (0, 0, None)
    cm0 = ev.confusion_counts(df.where(F.lit(False))).collect()
    assert len(cm0) == 4 and all(r["n_rows"] == 0 for r in cm0)


def test_error_rate_by_category(spark):
    df = spark.createDataFrame(
        [("x", "p", 0, 0), ("x", "q", 1, 0), ("y", "p", 1, 1)], "a string, b string, label_idx int, predict int"
    )
    got = {(r["column_name"], r["value"]): (r["n_rows"], r["n_wrong"]) for r in ev.error_rate_by_category(df, ["a", "b"]).collect()}
    assert got == {("a", "x"): (2, 1), ("a", "y"): (1, 0), ("b", "p"): (2, 0), ("b", "q"): (1, 1)}
