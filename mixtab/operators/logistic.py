"""Binary logistic regression with an L2 penalty on standardised weights.

The stock estimator minimises ``mean(log(1 + e^m) - y*m) + (reg/2) * sum_j (sigma_j * w_j)^2`` with margin
``m = b + w.x``, ``sigma_j`` the sample deviation of slot ``j`` on the training rows and a free intercept.
Gradients are tree-aggregated over the cached, blockified training rows, so a fit is one distributed pass per
L-BFGS iteration and only the weight vector lives on the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixtab.operators.encoding import FEATURES, LABEL_IDX

# Convergence tolerance of the fits: tight enough that reported weights and AUCs are the optimum's to the
# precision they are reported at, where Spark's default of 1e-6 stops a little short.
DEFAULT_TOL = 1e-10
# Without a penalty the last digits of the objective take hundreds of iterations more and change no prediction.
UNPENALISED_TOL = 1e-9
# For fits that only the tolerance may end: without a penalty, rare categories that separate the classes take
# many hundred iterations until the predictions are those of the optimum.
UNTIL_CONVERGED = 2**31 - 1


def logistic_estimator(reg_param: float, max_iter: int = 100, tol: float | None = None) -> LogisticRegression:
    """The estimator; ``tol`` defaults to a value that suits the penalty."""
    if tol is None:
        tol = DEFAULT_TOL if reg_param else UNPENALISED_TOL
    return LogisticRegression(
        featuresCol=FEATURES,
        labelCol=LABEL_IDX,
        family="binomial",
        regParam=reg_param,
        elasticNetParam=0.0,
        maxIter=max_iter,
        tol=tol,
        standardization=True,
        fitIntercept=True,
        predictionCol="prediction",
        rawPredictionCol="rawPrediction",
        probabilityCol="probability",
    )


def labelled(encoded: DataFrame) -> DataFrame:
    """Rows whose label is one of the two training labels (index 0 or 1).

    The label index is rebuilt as a plain double: the indexer's metadata also lists the slot for unknown
    labels, from which the estimator would infer a third class.
    """
    return encoded.where(F.col(LABEL_IDX) < 2).withColumn(LABEL_IDX, F.col(LABEL_IDX) + F.lit(0.0))


def fit_logistic(
    encoded: DataFrame, reg_param: float, max_iter: int = 100, tol: float | None = None
) -> LogisticRegressionModel:
    """Fit on the labelled rows of an encoded table (features and label_idx columns).

    Only the two columns the fit reads are persisted (memory, spilling to disk), once, for the duration of
    the fit, so that its first passes do not re-run the scan and the encoder.  A table that is persisted
    already is read as it is.
    """
    rows = labelled(encoded).select(FEATURES, LABEL_IDX)
    if encoded.storageLevel != StorageLevel.NONE:
        return logistic_estimator(reg_param, max_iter, tol).fit(rows)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return logistic_estimator(reg_param, max_iter, tol).fit(rows)
    finally:
        rows.unpersist()


def feature_std(encoded: DataFrame) -> list[float]:
    """Sample standard deviation of each slot, the scale the penalty acts on (one aggregation job)."""
    row = labelled(encoded).select(Summarizer.std(F.col(FEATURES)).alias("std")).first()
    return [float(x) for x in row["std"]]


def coefficient_rows(
    model: LogisticRegressionModel, layout: list[tuple[int, str]], std: list[float] | None = None
) -> list[tuple[int, str, float]]:
    """``(slot, feature_name, weight)`` with the intercept as slot -1; weights are standardised
    (``sigma_j * w_j``) when ``std`` is given, else on the original scale."""
    weights = model.coefficients.toArray()
    rows = [(-1, "intercept", float(model.intercept))]
    for slot, name in layout:
        w = float(weights[slot])
        rows.append((slot, name, w * std[slot] if std is not None else w))
    return rows


def coefficient_frame(
    spark: SparkSession, rows: list[tuple[int, str, float]], weight_name: str = "std_weight"
) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("slot", T.IntegerType()),
            T.StructField("feature_name", T.StringType()),
            T.StructField(weight_name, T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def training_summary_rows(model: LogisticRegressionModel, max_iter: int) -> list[tuple[int, float, int, bool]]:
    """``(iteration, objective, total_iterations, converged)``; read it before saving, as loading drops it."""
    summary = model.summary
    history = list(summary.objectiveHistory)
    total = int(summary.totalIterations)
    converged = total < max_iter
    return [(i, float(v), total, converged) for i, v in enumerate(history)]
