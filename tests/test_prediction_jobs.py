"""Calibration, cut-offs, explanations, weighted shares and spelling repairs against exact fits and plain Python."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mixtab.operators.calibration import fit_calibration, reliability
from mixtab.operators.spelling import plain_spelling, repair_spellings, spelling_repairs
from mixtab.operators.thresholds import best_cutoff, outcomes_by_cutoff
from mixtab.plans import census, intake_jobs, prediction_jobs
from mixtab.plans.census_spec import CENSUS_CATEGORICAL, PARITY
from tests.oracle import design, fit_l2, vocab

probability = lambda margin: 1 / (1 + np.exp(-margin))


class Exact:
    """The census classifier, its cross-fitted margins and their calibration, fitted by Newton's method."""

    def __init__(self, spark, folder):
        self.train, self.test = (df.toPandas() for df in census.census_tables(spark, folder))
        self.vocabs = {c: vocab(self.train[c]) for c in (*PARITY.indexed, "label")}
        x, self.y = self.design(self.train), self.labels(self.train)
        self.b, self.w, _ = fit_l2(x, self.y, 0.1)
        self.means = x.mean(axis=0)
        self.margins = np.zeros(len(x))
        fold = self.train["row_id"].to_numpy() % 3
        for f in range(3):
            b, w, _ = fit_l2(x[fold != f], self.y[fold != f], 0.1)
            self.margins[fold == f] = b + x[fold == f] @ w
        self.offset, slope, _ = fit_l2(self.margins[:, None], self.y, 0.0)
        self.slope = slope[0]
        self.test = self.known(self.test)
        self.test_margins = self.margin(self.test)

    def known(self, df):
        return df[np.logical_and.reduce([df[c].isin(self.vocabs[c]) for c in PARITY.indexed])]

    def design(self, df):
        return design(df, PARITY.numeric, PARITY.encoded, self.vocabs)

    def labels(self, df):
        return (df["label"] == self.vocabs["label"][1]).to_numpy().astype(float)

    def margin(self, df):
        return self.b + self.design(df) @ self.w

    def calibrated(self, margin):
        return probability(self.slope * margin + self.offset)


@pytest.fixture(scope="module")
def exact(spark, sf0001):
    return Exact(spark, sf0001)


@pytest.fixture(scope="module")
def records(spark, sf0001):
    return intake_jobs.ingest_intake(spark, sf0001).toPandas()


def test_calibrated_probabilities_equal_the_exact_fit(spark, sf0001, exact):
    got = {(r["kind"], r["band"]): r for r in prediction_jobs.calibrate_probabilities(spark, sf0001).collect()}
    y, seen = exact.labels(exact.test), set()
    for kind, p in (("raw", probability(exact.test_margins)), ("calibrated", exact.calibrated(exact.test_margins))):
        band = np.minimum(np.floor(p * 10), 9).astype(int)
        close = int((np.abs(p * 10 - np.round(p * 10)) < 1e-3).sum())
        assert sum(r["n_rows"] for (k, _), r in got.items() if k == kind) == len(exact.test)
        for b in np.unique(band):
            row = got[kind, b]
            seen.add((kind, b))
            assert abs(row["n_rows"] - (band == b).sum()) <= close
            if not close:
                assert row["mean_probability"] == pytest.approx(p[band == b].mean(), abs=1e-4)
                assert row["share_1"] == pytest.approx(y[band == b].mean())
    assert got.keys() == seen


def test_bands_hold_their_lower_bound_and_one(spark):
    rows = spark.createDataFrame([(0, 0.0), (1, 0.1), (1, 0.5), (0, 0.99), (1, 1.0)], "label_idx int, p double")
    got = {r["band"]: (r["n_rows"], r["share_1"]) for r in reliability(rows, {"raw": F.col("p")}).collect()}
    assert got == {0: (1, 0.0), 1: (1, 1.0), 5: (1, 1.0), 9: (2, 0.5)}


def test_calibration_undoes_a_known_distortion(spark):
    draw = np.random.default_rng(5)
    margins = draw.normal(0, 1, 20_000)
    labels = draw.random(len(margins)) < probability(2 * margins - 0.5)
    found = fit_calibration(spark.createDataFrame(pd.DataFrame({"margin": margins, "label_idx": labels.astype(float)})))
    assert (found.slope, found.offset) == (pytest.approx(2, abs=0.1), pytest.approx(-0.5, abs=0.1))


def test_cutoffs_equal_the_exact_fit(spark, sf0001, exact):
    rows = prediction_jobs.tune_decision_threshold(spark, sf0001).orderBy("cutoff").collect()
    assert [r["cutoff"] for r in rows] == list(range(1, 100))
    p_train, p, y = probability(exact.margins), probability(exact.test_margins), exact.labels(exact.test)
    for r in rows:
        cut = r["cutoff"] / 100
        near = lambda q: (np.abs(q - cut) < 1e-4).sum()
        assert abs(r["n_train_wrong"] - ((p_train > cut) != exact.y).sum()) <= near(p_train)
        want = ((p > cut) & (y == 1)).sum(), ((p > cut) & (y == 0)).sum(), ((p <= cut) & (y == 1)).sum()
        for name, n in zip(("n_true_1", "n_false_1", "n_missed_1"), want):
            assert abs(r[name] - n) <= near(p)
    best = min(rows, key=lambda r: (r["n_train_wrong"], abs(r["cutoff"] - 50), r["cutoff"]))
    assert [r["cutoff"] for r in rows if r["chosen"]] == [best["cutoff"]]
    assert rows[49]["n_false_1"] + rows[49]["n_missed_1"] == census.train_evaluate(spark, sf0001).first()["n_wrong"]


def test_a_row_is_predicted_1_above_the_cutoff_only(spark):
    rows = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.0), (0, 1.0), (1, 0.995)], "label_idx int, probability double")
    got = outcomes_by_cutoff(rows)
    assert (got[49], got[50], got[99]) == ((2, 2, 1), (1, 1, 2), (1, 1, 2))
    assert set(outcomes_by_cutoff(rows.limit(0)).values()) == {(0, 0, 0)}
    assert best_cutoff({10: 3, 49: 1, 51: 1, 60: 1}) == 49


def test_explanations_equal_the_exact_fit(spark, sf0001, exact, records):
    landed = exact.known(records)
    got = prediction_jobs.explain_predictions(spark, sf0001).toPandas()
    columns = list(dict.fromkeys((*PARITY.numeric, *PARITY.encoded)))
    assert list(got.columns) == ["file_name", "line_no", "margin", "base", *columns] and len(got) == len(landed)
    got = landed[["file_name", "line_no"]].merge(got, on=["file_name", "line_no"], validate="1:1")
    added = (exact.design(landed) - exact.means) * exact.w
    names = [*PARITY.numeric, *(c for c in PARITY.encoded for _ in exact.vocabs[c][1:])]
    for c in columns:
        want = added[:, [i for i, n in enumerate(names) if n == c]].sum(axis=1)
        np.testing.assert_allclose(got[c], want, rtol=1e-3, atol=1e-4)
    np.testing.assert_allclose(got["margin"], exact.margin(landed), rtol=1e-3, atol=1e-4)
    np.testing.assert_allclose(got["base"] + got[columns].sum(axis=1), got["margin"], atol=1e-9)


def test_weighted_shares_equal_the_exact_fit(spark, sf0001, exact, records):
    landed = records[records["fnlwgt"] > 0]
    labelled = landed["label"].isin(exact.vocabs["label"])
    guessed = exact.known(landed[~labelled])
    both = pd.concat([
        landed[labelled].assign(y=exact.labels(landed[labelled]), known=1),
        guessed.assign(y=exact.calibrated(exact.margin(guessed)), known=0),
    ])
    got = {r["office_code"]: r for r in prediction_jobs.income_share_by_office(spark, sf0001).collect()}
    groups = {None if pd.isna(k) else k: part for k, part in both.groupby("office_code", dropna=False)}
    assert got.keys() == groups.keys()
    for k, part in groups.items():
        assert (got[k]["n_labelled"], got[k]["n_predicted"]) == (part["known"].sum(), (1 - part["known"]).sum())
        assert got[k]["share"] == pytest.approx((part["fnlwgt"] * part["y"]).sum() / part["fnlwgt"].sum(), rel=1e-3, abs=1e-4)


def test_spellings():
    assert plain_spelling(" Sales,  RETAIL!") == plain_spelling("sales-retail") == "sales retail"
    assert plain_spelling("État") == plain_spelling("ÉTAT") == "état"
    assert plain_spelling("a1b") == "a1b"
    assert plain_spelling("?") is plain_spelling("") is plain_spelling(" - ") is None


def test_repairs_prefer_the_commonest_value_and_leave_others(spark):
    vocabularies = {"a": ["x-y", "X y", "?"], "b": ["x y", "z"]}
    rows = spark.createDataFrame([(1, "x,y", "Z "), (2, "X y", "new"), (3, None, "??"), (4, "??", "X-Y"), (4, "??", "X-Y")], "id int, a string, b string")
    unknown = spark.createDataFrame(
        [("a", "x,y"), ("a", "??"), ("a", None), ("b", "Z "), ("b", "new"), ("b", "??"), ("b", "X-Y"), ("b", "X-Y")], "column_name string, value string"
    )
    repairs = spelling_repairs(unknown, vocabularies)
    assert {tuple(r) for r in repairs.collect()} == {("a", "x,y", "x-y"), ("b", "Z ", "z"), ("b", "X-Y", "x y")}
    got = sorted(map(tuple, repair_spellings(rows, repairs, ["a", "b"]).collect()))
    assert got == [(1, "x-y", "z", 2), (2, "X y", "new", 0), (3, None, "??", 0), (4, "??", "x y", 1), (4, "??", "x y", 1)]


def test_repaired_records_are_scored(spark, sf0001, exact, records):
    out = intake_jobs.score_repaired_intake(spark, sf0001).toPandas()
    got = records[["file_name", "line_no"]].merge(out, on=["file_name", "line_no"], validate="1:1")
    assert len(out) == len(records)
    repaired = 0
    for c in CENSUS_CATEGORICAL:
        first = {}
        for value in exact.vocabs[c]:
            first.setdefault(plain_spelling(value), value)
        first.pop(None, None)
        fix = lambda v: v if v is None or v in exact.vocabs[c] else first.get(plain_spelling(v), v)
        want = [fix(v) for v in records[c]]
        assert got[c].tolist() == want
        repaired = repaired + np.array([a != b for a, b in zip(records[c], want)])
    assert got["n_repaired"].tolist() == repaired.tolist() and repaired.sum() > 0
    complete = np.logical_and.reduce([got[c].isin(exact.vocabs[c]) for c in PARITY.indexed])
    assert (got["predict"].notna() == complete).all()
    before = intake_jobs.batch_score_saved(spark, sf0001).select("file_name", "line_no", "predict").toPandas()
    both = before.merge(out, on=["file_name", "line_no"])
    assert len(both) == len(before) < complete.sum()
    assert (both["predict_x"] == both["predict_y"]).all() and (both["n_repaired"] == 0).all()
