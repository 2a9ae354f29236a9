"""Drift, column importance, retraining and strict release against plain pandas and exact fits."""

import numpy as np
import pandas as pd
import pytest

from mixtab.operators.drift import distribution_distances
from mixtab.plans import intake_jobs
from tests.oracle import design


def plain_distance(own, usual, numeric):
    own, usual = own.dropna(), usual.dropna()
    if numeric:
        at = np.union1d(own, usual)
        up_to = lambda v: np.searchsorted(np.sort(v), at, side="right") / max(1, len(v))
        return np.abs(up_to(own) - up_to(usual)).max()
    shares = [v.str.strip(" ").value_counts(normalize=True) for v in (own, usual)]
    return shares[0].sub(shares[1], fill_value=0).abs().sum() / 2


def assert_distances(rows, groups, reference, numeric, text, by):
    want = {}
    for key, part in groups.groupby(by, dropna=False):
        for c in (*numeric, *text):
            if part[c].notna().any():
                want[None if pd.isna(key) else key, c] = (part[c].notna().sum(), plain_distance(part[c], reference[c], c in numeric))
    got = {(r[by], r["column_name"]): (r["n_records"], r["distance"]) for r in rows}
    assert got.keys() == want.keys() and len(got) == len(rows)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-12), k


def test_distances_of_made_up_groups(spark):
    schema = "g string, x int, t string"
    draw = np.random.default_rng(3)
    make = lambda n, spread: [
        (draw.choice(["a", "b", None]), int(draw.normal(0, spread)), draw.choice(["u", " u ", "U", "é", "é", None])) for _ in range(n)
    ]
    rows = make(300, 9000) + [("c", None, "new"), ("d", -5000, None), ("d", None, None), ("e", None, None), ("f", 2**31 - 1, ""), ("f", -(2**31), "")]
    reference = make(400, 6000) + [(None, None, "")]
    frames = [pd.DataFrame(r, columns=["g", "x", "t"]).astype({"x": "Int64"}) for r in (rows, reference)]
    got = distribution_distances(spark.createDataFrame(rows, schema), spark.createDataFrame(reference, schema), "g", ["x"], ["t"]).collect()
    assert_distances(got, *frames, ["x"], ["t"], "g")
    nothing = distribution_distances(spark.createDataFrame(rows, schema), spark.createDataFrame([], schema), "g", ["x"], ["t"])
    assert {r["distance"] for r in nothing.collect()} == {1.0}


def test_released_files_count_predictions(spark, sf0001):
    rows = intake_jobs.release_scored_files(spark, sf0001).collect()
    scored = intake_jobs.batch_score_saved(spark, sf0001).where("predict = 1").groupBy("file_name").count()
    ones = {r["file_name"]: r["count"] for r in scored.collect()}
    assert any(r["released"] for r in rows) and not all(r["released"] for r in rows)
    for r in rows:
        assert r["n_predicted_1"] == (ones.get(r["file_name"], 0) if r["released"] else None)
