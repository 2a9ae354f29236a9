import pytest
from pyspark.sql import functions as F

from mixtab.operators.encoding import fit_encoder
from mixtab.operators.evaluation import auc_by_group
from mixtab.operators.logistic import fit_logistic
from mixtab.operators.scoring import score
from mixtab.operators.tuning import Candidate, choose_best, cross_validate, param_grid
from mixtab.plans import census, tuning_jobs
from mixtab.plans.census_spec import PARITY
from tests.oracle import auc_brute, design, fit_l2, vocab


def test_grid_order_and_ties():
    grid = param_grid([0.01, 0.1], [100, 150])
    assert grid == [Candidate(0.01, 100), Candidate(0.01, 150), Candidate(0.1, 100), Candidate(0.1, 150)]
    res = [(grid[0], 0.8), (grid[1], 0.8 + 5e-7), (grid[2], 0.79), (grid[3], 0.7)]
    assert choose_best(res) == grid[0]
    res = [(grid[0], 0.8), (grid[1], 0.8 + 5e-6), (grid[2], 0.79), (grid[3], 0.7)]
    assert choose_best(res) == grid[1]


def test_folds_are_fixed_by_row_key(spark, sf0001):
    train, _ = census.census_tables(spark, sf0001)
    a = {r["row_id"]: r["fold"] for r in train.withColumn("fold", tuning_jobs.fold_of()).collect()}
    b = {r["row_id"]: r["fold"] for r in train.repartition(5).withColumn("fold", tuning_jobs.fold_of()).collect()}
    assert a == b and set(a.values()) <= {0, 1, 2}


def test_cross_validation_equals_direct_fits(spark, sf0001):
    train, _ = census.census_tables(spark, sf0001)
    enc = fit_encoder(train, PARITY)
    encoded = enc.transform(train.withColumn("fold", tuning_jobs.fold_of()))
    grid = param_grid([0.1, 1.0], [100, 150])
    cv = cross_validate(spark, encoded, grid, [0, 1, 2], parallelism=2)
    got = {(r["reg_param"], r["max_iter"], r["fold"]): r for r in cv.fold_auc.collect()}
    for reg in (0.1, 1.0):
        for f in (0, 1, 2):
            model = fit_logistic(encoded.where(F.col("fold") != f), reg, 150)
            held = encoded.where(F.col("fold") == f)
            auc = auc_by_group(score(model, held).withColumn("g", F.lit(1)), ["g"]).first()["auc"]
            for cap in (100, 150):
                row = got[(reg, cap, f)]
                assert row["auc"] == pytest.approx(auc, rel=1e-9)
                assert row["n_eval_rows"] == held.count()
    means = {(r["reg_param"], r["max_iter"]): r["mean_auc"] for r in cv.mean_auc.collect()}
    assert means[(0.1, 100)] == pytest.approx(means[(0.1, 150)], rel=1e-12)


def test_the_winner_its_weights_and_its_test_error_are_those_of_exact_fits(spark, sf0001):
    train, test = (df.toPandas() for df in census.census_tables(spark, sf0001))
    vocabs = {c: vocab(train[c]) for c in (*PARITY.indexed, "label")}
    x, x_test = (design(df, PARITY.numeric, PARITY.encoded, vocabs) for df in (train, test))
    y, y_test = ((df["label"] == vocabs["label"][1]).to_numpy().astype(float) for df in (train, test))
    fold = train["row_id"].to_numpy() % 3

    def mean_auc(reg):
        found = []
        for f in range(3):
            b, w, _ = fit_l2(x[fold != f], y[fold != f], reg)
            found.append(auc_brute(b + x[fold == f] @ w, y[fold == f]))
        return sum(found) / 3

    means = {reg: mean_auc(reg) for reg in tuning_jobs.REG_PARAMS}
    best = next(reg for reg in tuning_jobs.REG_PARAMS if means[reg] >= max(means.values()) - 1e-6)
    b, w, sigma = fit_l2(x, y, best)
    refit = tuning_jobs.best_model_refit(spark, sf0001).collect()
    assert {(r["reg_param"], r["max_iter"]) for r in refit} == {(best, tuning_jobs.MAX_ITERS[0])}
    assert {r["slot"]: r["std_weight"] for r in refit} == pytest.approx({-1: b, **dict(enumerate(w * sigma))}, rel=1e-3, abs=1e-5)

    seen = test[list(PARITY.indexed)].apply(lambda c: c.isin(vocabs[c.name])).all(axis=1).to_numpy()
    margin = b + x_test[seen] @ w
    row = tuning_jobs.tune_evaluate(spark, sf0001).first()
    assert (row["reg_param"], row["max_iter"], row["n_rows"]) == (best, tuning_jobs.MAX_ITERS[0], seen.sum())
    assert abs(row["n_wrong"] - ((margin > 0) != y_test[seen]).sum()) <= (abs(margin) < 1e-4).sum()


def test_summary_describes_the_fits_that_are_saved(spark, sf0001):
    rows = census.training_summary(spark, sf0001).collect()
    assert {r["reg_param"] for r in rows} == {census.L2, 0.0} and all(r["converged"] for r in rows)
    for reg in (census.L2, 0.0):
        steps = [r["objective"] for r in sorted((r for r in rows if r["reg_param"] == reg), key=lambda r: r["iteration"])]
        assert len(steps) > 5 and steps == sorted(steps, reverse=True)
