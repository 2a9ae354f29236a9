"""Probabilities that match how often a class occurs, learnt from scores of rows that the scoring model never saw."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixtab.operators.encoding import FEATURES, LABEL_IDX
from mixtab.operators.logistic import fit_logistic, labelled
from mixtab.operators.scoring import score
from mixtab.operators.tuning import fit_side_by_side
from mixtab.session import fresh_path

#: Two weights are fitted, so a last few digits cost almost nothing.
CALIBRATION_TOL = 1e-12


@dataclass(frozen=True)
class Calibration:
    """Turns a margin m into the probability 1 / (1 + e^-(slope * m + offset))."""

    slope: float
    offset: float

    def probability(self, margin: Column) -> Column:
        return 1 / (1 + F.exp(-(self.slope * margin + self.offset)))


def cross_fitted_scores(encoded: DataFrame, folds: Sequence[int], reg_param: float) -> DataFrame:
    """``(label_idx, margin, probability)`` of each labelled row, from a model fitted on the other folds only.

    ``encoded`` has the columns ``features``, ``label_idx`` and ``fold``; persist it, since every fold's fit reads it.
    The scores are written once under the shared folder and read back, so later steps repeat no fit.
    """
    rows = labelled(encoded)
    models = fit_side_by_side(encoded, lambda fold: fit_logistic(encoded.where(F.col("fold") != fold), reg_param), folds)
    path = fresh_path(encoded.sparkSession, "cross-fitted-scores")
    for fold, model in zip(folds, models):
        part = score(model, rows.where(F.col("fold") == fold)).select(LABEL_IDX, "margin", "probability")
        part.write.mode("append").parquet(path)
    return encoded.sparkSession.read.parquet(path)


def fit_calibration(scores: DataFrame) -> Calibration:
    """The slope and offset that minimise the mean log-loss of the scores' labels."""
    only = scores.select(array_to_vector(F.array("margin")).alias(FEATURES), F.col(LABEL_IDX).cast("double").alias(LABEL_IDX))
    model = fit_logistic(only, 0.0, tol=CALIBRATION_TOL)
    return Calibration(float(model.coefficients[0]), float(model.intercept))


def reliability(scored: DataFrame, kinds: dict[str, Column]) -> DataFrame:
    """How far probabilities can be relied on: ``(kind, band, n_rows, mean_probability, share_1)``.

    ``kinds`` names the probabilities to compare.  Band b holds those from b/10 up to (b+1)/10, and band 9 also holds 1.
    ``share_1`` is the share of a band's rows that are of class 1, which good probabilities come near to.
    """
    each = F.array(*(F.struct(F.lit(kind).alias("kind"), p.alias("p")) for kind, p in kinds.items()))
    rows = scored.select(LABEL_IDX, F.inline(each)).withColumn("band", F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int"))
    share = F.avg((F.col(LABEL_IDX) == 1).cast("double"))
    return rows.groupBy("kind", "band").agg(F.count("*").alias("n_rows"), F.avg("p").alias("mean_probability"), share.alias("share_1"))
