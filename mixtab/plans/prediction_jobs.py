"""Census predictions that people act on: calibrated probabilities, the cut-off, explanations and weighted shares."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixtab.operators.calibration import Calibration, cross_fitted_scores, fit_calibration, reliability
from mixtab.operators.encoding import FEATURES, LABEL_IDX, encoder_labels, fit_encoder
from mixtab.operators.explanation import contributions, slot_means
from mixtab.operators.logistic import fit_logistic
from mixtab.operators.scoring import score
from mixtab.operators.thresholds import best_cutoff, outcomes_by_cutoff
from mixtab.plans.census import L2, census_tables
from mixtab.plans.census_spec import PARITY
from mixtab.plans.intake_jobs import landed_records
from mixtab.plans.tuning_jobs import N_FOLDS, fold_of


@dataclass
class CrossFitted:
    """The classifier fitted on all training rows, and each training row's score by a model that did not see it."""

    encoder: PipelineModel
    model: LogisticRegressionModel
    train_scores: DataFrame

    def score(self, rows: DataFrame) -> DataFrame:
        return score(self.model, self.encoder.transform(rows))

    def calibration(self) -> Calibration:
        return fit_calibration(self.train_scores)


def cross_fitted(train: DataFrame) -> CrossFitted:
    encoder = fit_encoder(train, PARITY)
    encoded = encoder.transform(train.withColumn("fold", fold_of())).select(FEATURES, LABEL_IDX, "fold")
    encoded = encoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return CrossFitted(encoder, fit_logistic(encoded, L2), cross_fitted_scores(encoded, range(N_FOLDS), L2))
    finally:
        encoded.unpersist()


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and calibrated probabilities of the census classifier against the labels of held-out rows, in ten bands."""
    train, test = census_tables(spark, data_dir)
    fitted = cross_fitted(train)
    kinds = {"raw": F.col("probability"), "calibrated": fitted.calibration().probability(F.col("margin"))}
    return reliability(fitted.score(test), kinds)


def tune_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability from which to predict class 1, chosen on training rows, and what each choice does on held-out rows."""
    train, test = census_tables(spark, data_dir)
    fitted = cross_fitted(train)
    wrong = {c: false_1 + missed_1 for c, (_, false_1, missed_1) in outcomes_by_cutoff(fitted.train_scores).items()}
    chosen = best_cutoff(wrong)
    rows = [(c, wrong[c], *held_out, c == chosen) for c, held_out in outcomes_by_cutoff(fitted.score(test)).items()]
    return spark.createDataFrame(
        rows, "cutoff int, n_train_wrong long, n_true_1 long, n_false_1 long, n_missed_1 long, chosen boolean"
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each input column raised or lowered the margin of each landed record, so that offices can question it."""
    train, _ = census_tables(spark, data_dir)
    encoder = fit_encoder(train, PARITY)
    encoded = encoder.transform(train)
    model = fit_logistic(encoded, L2)
    base, parts = contributions(encoder, model, PARITY, slot_means(encoded))
    scored = score(model, encoder.transform(landed_records(spark, data_dir)))
    return scored.select("file_name", "line_no", "margin", F.lit(base).alias("base"), *(p.alias(c) for c, p in parts.items()))


def weighted_shares(fitted: CrossFitted, records: DataFrame, by: str, weight: str) -> DataFrame:
    """``(by, n_labelled, n_predicted, share)``: each group's weighted share of class 1.

    A record counts by its label if that is one of the two known ones, and else by its calibrated probability.  Records
    with neither, since a category is unknown, and those without a positive weight are left out.
    """
    labels = encoder_labels(fitted.encoder)
    weighted = records.where(F.col(weight) > 0)
    has_label = F.coalesce(F.col(PARITY.label).isin(labels), F.lit(False))
    known = weighted.where(has_label).select(by, weight, (F.col(PARITY.label) == labels[1]).cast("double").alias("y"), F.lit(True).alias("labelled"))
    probability = fitted.calibration().probability(F.col("margin"))
    guessed = fitted.score(weighted.where(~has_label)).select(by, weight, probability.alias("y"), F.lit(False).alias("labelled"))
    return known.unionByName(guessed).groupBy(by).agg(
        F.count_if("labelled").alias("n_labelled"),
        F.count_if(~F.col("labelled")).alias("n_predicted"),
        (F.sum(F.col(weight) * F.col("y")) / F.sum(weight)).alias("share"),
    )


def income_share_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each office's weighted share of people with the rarer income label, predicted where records carry no label."""
    train, _ = census_tables(spark, data_dir)
    return weighted_shares(cross_fitted(train), landed_records(spark, data_dir), "office_code", "fnlwgt")
