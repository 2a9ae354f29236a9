import math

import numpy as np
import pytest

from mixtab.operators.encoding import LABEL_IDX, encoder_vocabularies, fit_encoder
from mixtab.operators.logistic import fit_logistic
from mixtab.operators.scoring import score
from mixtab.plans import census
from mixtab.plans.census_spec import PARITY
from mixtab.spec import FeatureSpec
from tests.oracle import design, fit_l2


def test_unpenalised_fit_on_tiny_table(spark):
    # x=0: labels 0,0,0,1; x=1: labels 0,1,1,1 -> intercept -ln 3, weight 2 ln 3
    rows = [(0, "n"), (0, "n"), (0, "n"), (0, "p"), (1, "n"), (1, "p"), (1, "p"), (1, "p")]
    df = spark.createDataFrame(rows, "x int, label string")
    spec = FeatureSpec(numeric=("x",), encoded=(), indexed=(), label="label")
    enc = fit_encoder(df, spec)
    # 'n' and 'p' tie at 4 rows: 'n' (smaller) gets index 0
    model = fit_logistic(enc.transform(df), 0.0)
    assert model.intercept == pytest.approx(-math.log(3), abs=1e-6)
    assert model.coefficients[0] == pytest.approx(2 * math.log(3), abs=1e-6)


def test_l2_fit_on_tiny_table(spark):
    rows = [(0, "n"), (0, "n"), (0, "n"), (0, "p"), (1, "n"), (1, "p"), (1, "p"), (1, "p")]
    df = spark.createDataFrame(rows, "x int, label string")
    spec = FeatureSpec(numeric=("x",), encoded=(), indexed=(), label="label")
    model = fit_logistic(fit_encoder(df, spec).transform(df), 0.1)
    assert model.intercept == pytest.approx(-0.705397, abs=1e-5)
    assert model.coefficients[0] == pytest.approx(1.410794, abs=1e-5)


def test_margin_zero_predicts_class_zero(spark):
    rows = [(1, "n"), (1, "p")]
    df = spark.createDataFrame(rows, "x int, label string")
    spec = FeatureSpec(numeric=("x",), encoded=(), indexed=(), label="label")
    enc = fit_encoder(df, spec)
    model = fit_logistic(enc.transform(df), 0.0)
    out = score(model, enc.transform(df)).collect()
    assert all(r["probability"] == pytest.approx(0.5) and r["predict"] == 0 for r in out)


def test_parity_l2_weights_match_exact_optimum(spark, sf001):
    got = {r["slot"]: r["std_weight"] for r in census.logistic_fit_l2(spark, sf001).collect()}
    train, _ = census.census_tables(spark, sf001)
    pdf = train.toPandas()
    enc = fit_encoder(train, PARITY)
    vocabs = encoder_vocabularies(enc)
    x = design(pdf, PARITY.numeric, PARITY.encoded, vocabs)
    labels = vocabs["label"]
    y = (pdf["label"] == labels[1]).astype(float).to_numpy()
    b, w, sigma = fit_l2(x, y, 0.1)
    assert got[-1] == pytest.approx(b, rel=1e-3, abs=1e-5)
    for j in range(x.shape[1]):
        assert got[j] == pytest.approx(w[j] * sigma[j], rel=1e-3, abs=1e-5), j
    assert got[2] == pytest.approx(got[3], rel=1e-9, abs=1e-12)


def test_scores_match_exact_optimum(spark, sf001):
    train, test = census.census_tables(spark, sf001)
    fitted = census.fit_and_score(train, test, PARITY, 0.1)
    scored = fitted.scored.select("row_id", LABEL_IDX, "margin", "probability", "predict").toPandas()
    vocabs = encoder_vocabularies(fitted.encoder)
    ptrain = train.toPandas()
    x = design(ptrain, PARITY.numeric, PARITY.encoded, vocabs)
    y = (ptrain["label"] == vocabs["label"][1]).astype(float).to_numpy()
    b, w, _ = fit_l2(x, y, 0.1)
    ptest = test.toPandas()
    known = np.ones(len(ptest), dtype=bool)
    for c in PARITY.indexed:
        known &= ptest[c].isin(vocabs[c]).to_numpy()
    kept = ptest[known]
    margin = b + design(kept, PARITY.numeric, PARITY.encoded, vocabs) @ w
    assert len(scored) == len(kept)
    ref = dict(zip(kept["row_id"], margin))
    for r in scored.itertuples():
        m = ref[r.row_id]
        assert r.margin == pytest.approx(m, rel=1e-3, abs=1e-4)
        assert r.probability == pytest.approx(1 / (1 + math.exp(-m)), rel=1e-3, abs=1e-4)
        if abs(m) > 1e-4:
            assert r.predict == int(m > 0)


def test_three_labels_are_refused(spark):
    df = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "x int, label string")
    with pytest.raises(ValueError):
        fit_encoder(df, FeatureSpec(numeric=("x",), encoded=(), indexed=(), label="label"))


def test_null_numeric_input_fails(spark):
    df = spark.createDataFrame([(None, "a"), (1, "b"), (2, "a")], "x int, label string")
    spec = FeatureSpec(numeric=("x",), encoded=(), indexed=(), label="label")
    with pytest.raises(Exception):
        fit_logistic(fit_encoder(df, spec).transform(df), 0.1)
