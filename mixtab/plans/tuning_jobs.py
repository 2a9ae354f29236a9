"""Census model selection: a 3-fold cross-validated grid over the penalty and the iteration cap."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixtab.operators import evaluation as ev
from mixtab.operators.encoding import fit_encoder
from mixtab.operators.logistic import fit_logistic
from mixtab.operators.scoring import score
from mixtab.operators.tuning import cross_validate, param_grid
from mixtab.plans.census import census_tables, coefficients
from mixtab.plans.census_spec import PARITY

REG_PARAMS = (0.01, 0.1, 1.0)
MAX_ITERS = (100, 150, 200)
N_FOLDS = 3


def fold_of(row_key: str = "row_id", n_folds: int = N_FOLDS):
    """Fold of a row from its key, so folds are fixed whatever the partitioning or the session."""
    return F.pmod(F.col(row_key), F.lit(n_folds)).cast("int")


def _cross_validation(spark: SparkSession, data_dir: str, encoder: PipelineModel | None = None):
    train, test = census_tables(spark, data_dir)
    encoder = encoder or fit_encoder(train, PARITY)
    encoded = encoder.transform(train.withColumn("fold", fold_of()))
    cv = cross_validate(spark, encoded, param_grid(REG_PARAMS, MAX_ITERS), list(range(N_FOLDS)))
    return train, test, encoder, cv


def grid_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out ROC AUC of each (reg_param, max_iter) candidate over three folds of the training rows."""
    return _cross_validation(spark, data_dir)[3].mean_auc


def cross_validate_fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC AUC of each candidate on each fold, with the fold's row count."""
    return _cross_validation(spark, data_dir)[3].fold_auc


def best_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning candidate refitted on all training rows: its parameters and standardised weights."""
    train, _, encoder, cv = _cross_validation(spark, data_dir)
    best = cv.best
    encoded = encoder.transform(train)
    model = fit_logistic(encoded, best.reg_param, best.max_iter)
    coef = coefficients(spark, encoder, model, encoded, PARITY)
    return coef.select(
        F.lit(best.reg_param).alias("reg_param"),
        F.lit(best.max_iter).cast("int").alias("max_iter"),
        "slot",
        "feature_name",
        "std_weight",
    )


def tuned(spark: SparkSession, data_dir: str, encoder: PipelineModel | None = None):
    """Cross-validate, refit the winner on all train and score test; returns (cv, scored test rows).
    A parity encoder already fitted on census_train may be passed in to save refitting it."""
    train, test, encoder, cv = _cross_validation(spark, data_dir, encoder)
    model = fit_logistic(encoder.transform(train), cv.best.reg_param, cv.best.max_iter)
    return cv, score(model, encoder.transform(test))


def tune_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner of the cross-validated grid, refitted on all train; its test error rate."""
    cv, scored = tuned(spark, data_dir)
    return ev.error_rate(scored).select(
        F.lit(cv.best.reg_param).alias("reg_param"),
        F.lit(cv.best.max_iter).cast("int").alias("max_iter"),
        "n_rows",
        "n_wrong",
        "error_rate",
    )


__all__ = [
    "grid_cross_validate",
    "cross_validate_fold_auc",
    "best_model_refit",
    "tune_evaluate",
    "tuned",
]
