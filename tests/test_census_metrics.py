import pytest

from mixtab.operators import evaluation as ev
from mixtab.operators.encoding import encoder_vocabularies, fit_encoder
from mixtab.plans import census, tuning_jobs
from mixtab.plans.census_spec import PARITY
from tests.oracle import auc_brute, design, fit_l2


def test_binned_auc_close_to_exact_on_census(spark, sf001):
    scored = census.fit_and_score(*census.census_tables(spark, sf001), PARITY, 0.1).scored
    exact = ev.roc_auc(scored).first()["auc"]
    binned = ev.roc_auc_binned(scored).first()["auc"]
    assert binned == pytest.approx(exact, abs=0.002)
    pdf = scored.select("margin", "label_idx").toPandas()
    assert exact == pytest.approx(auc_brute(pdf["margin"], pdf["label_idx"]), rel=1e-12)


def test_cross_validation_fold_matches_exact_optimum(spark, sf001):
    train, _ = census.census_tables(spark, sf001)
    got = {
        (r["reg_param"], r["max_iter"], r["fold"]): r["auc"]
        for r in tuning_jobs.cross_validate_fold_auc(spark, sf001).collect()
    }
    pdf = train.withColumn("fold", tuning_jobs.fold_of()).toPandas()
    vocabs = encoder_vocabularies(fit_encoder(train, PARITY))
    x = design(pdf, PARITY.numeric, PARITY.encoded, vocabs)
    y = (pdf["label"] == vocabs["label"][1]).astype(float).to_numpy()
    fold = pdf["fold"].to_numpy()
    for reg in (0.01, 1.0):
        b, w, _ = fit_l2(x[fold != 0], y[fold != 0], reg)
        m = b + x[fold == 0] @ w
        want = auc_brute(m, y[fold == 0].astype(int))
        for cap in (100, 150, 200):
            assert got[(reg, cap, 0)] == pytest.approx(want, rel=1e-4)
