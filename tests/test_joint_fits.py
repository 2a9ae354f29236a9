"""Fits that share their passes, against exact ones and by the number of jobs they run."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from mixtab.operators import joint_fits
from mixtab.operators.joint_fits import Variant, evaluate_jointly, fit_jointly, pack
from tests.oracle import auc_brute, fit_l2


def test_fits_and_evaluations_are_exact_and_share_their_passes(spark, monkeypatch):
    monkeypatch.setattr(joint_fits, "SCORES_PER_BUCKET", 50)
    draw = np.random.default_rng(5)
    # Made-up rows: a wide-ranging number, a number with ties, a flag, and a slot that is always 3.
    x = np.column_stack((draw.normal(2e5, 1e5, 600), draw.integers(0, 4, 600), draw.random(600) < 0.1, np.full(600, 3.0)))
    y = (x[:, 0] / 1e5 + x[:, 1] + draw.normal(0, 2, 600) > 4).astype(float)
    fold = np.arange(600) % 3
    rows = [(Vectors.dense(v) if i % 2 else Vectors.sparse(4, {j: a for j, a in enumerate(v) if a}), float(t), int(f)) for i, (v, t, f) in enumerate(zip(x, y, fold))]
    frame = spark.createDataFrame([*rows, (Vectors.dense([9.0] * 4), 2.0, 0)], ["features", "label_idx", "fold"])
    blocks = pack(frame, "fold")
    passes = []
    summed = joint_fits._summed
    monkeypatch.setattr(joint_fits, "_summed", lambda *a: passes.append(1) or summed(*a))
    variants = [Variant(r, f, o) for r in (0.01, 1.0) for f in (None, 0, 2) for o in ((), (0,))]
    models = [path[-1] for path in fit_jointly(blocks, variants)]
    assert len(passes) < 20
    for v, got in zip(variants, models):
        seen, kept = fold != v.without_fold, [j for j in range(4) if j not in v.omitted]
        b, w, sigma = fit_l2(x[seen][:, kept], y[seen], v.reg_param)
        want = np.zeros(4)
        want[kept] = w
        assert got[0] == pytest.approx(b, abs=1e-5)
        assert got[1:] * x.std(axis=0) == pytest.approx(want * x.std(axis=0), abs=1e-6)
    folds = [v.without_fold for v in variants]
    for f, w, (n, wrong, auc) in zip(folds, models, evaluate_jointly(blocks, models, folds)):
        own = fold == f if f is not None else fold >= 0
        margin = w[0] + x[own] @ w[1:]
        assert (n, wrong) == (own.sum(), ((margin > 0) != y[own]).sum())
        assert auc == pytest.approx(auc_brute(np.round(margin, 12), y[own]), rel=1e-9)
    blocks.unpersist()


def test_fits_with_rare_categories_end_after_few_passes(spark, monkeypatch):
    draw = np.random.default_rng(7)
    # Made-up rows: 40 flags, from common ones to rare ones, that nearly settle the class.
    x = (draw.random((3000, 40)) < np.geomspace(0.5, 0.003, 40)).astype(float)
    y = (x @ draw.normal(0, 4, 40) + draw.logistic(0, 0.5, 3000) > 0).astype(float)
    blocks = pack(spark.createDataFrame([(Vectors.dense(v), float(t)) for v, t in zip(x, y)], ["features", "label_idx"]))
    passes = []
    summed = joint_fits._summed
    monkeypatch.setattr(joint_fits, "_summed", lambda *a: passes.append(1) or summed(*a))
    got = fit_jointly(blocks, [Variant(0.0005)])[0][-1]
    b, w, _ = fit_l2(x, y, 0.0005)
    assert got == pytest.approx([b, *w], abs=1e-4)
    assert len(passes) < 30
    blocks.unpersist()


def test_rows_of_one_class_give_that_class(spark):
    frame = spark.createDataFrame([(Vectors.dense([float(i)]), 1.0) for i in range(5)], ["features", "label_idx"])
    blocks = pack(frame)
    model = fit_jointly(blocks, [Variant(0.1)])[0][-1]
    assert evaluate_jointly(blocks, [model]) == [(5, 0, 1.0)]
    blocks.unpersist()


def test_wide_fits_end_in_a_process_that_started_another_one():
    # Made-up moments of 300 slots; the process that starts in between stands for the one of Spark's JVM.
    code = """
import subprocess
import numpy as np
x = np.column_stack((np.ones(900), np.random.default_rng(3).normal(size=(900, 300))))
gram = x.T @ x
subprocess.run(["true"], preexec_fn=lambda: None)
from mixtab.operators.joint_fits import Variant, _Fit, _inverse
fit = _Fit(Variant(0.1), {0: gram}, {0: 300.0})
fit.advance(600.0, np.ones(301), 10)
apart = np.abs((_inverse(gram)[:, :, None] * gram).sum(axis=1) - np.eye(301)).max()
assert apart < 1e-9 and np.isfinite(fit.trial()).all()
"""
    subprocess.run([sys.executable, "-c", code], check=True, timeout=60)
