"""Scoring: margin, probability of class 1 and predicted class for each row."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtab.operators.encoding import LABEL_IDX, encoder_labels


def score(model: LogisticRegressionModel, encoded: DataFrame) -> DataFrame:
    """Add ``margin`` (b + w.x), ``probability`` (1/(1+e^-margin)) and ``predict`` (1 iff margin > 0).

    The stock model computes the raw score ``[-m, m]`` and probability ``[1-p, p]`` in JVM projections;
    the class-1 components are taken out as plain doubles.
    """
    out = model.transform(encoded)
    return (
        out.withColumn("margin", vector_to_array("rawPrediction")[1])
        .withColumn("probability", vector_to_array("probability")[1])
        .withColumn("predict", F.col("prediction").cast("int"))
        .withColumn(LABEL_IDX, F.col(LABEL_IDX).cast("int"))
        .drop("rawPrediction", "prediction")
    )


def score_with_labels(encoder: PipelineModel, model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Encode and score ``rows`` with a fitted or loaded pair, adding ``predicted_label``: the training label
    whose index equals the prediction.  Rows the encoder skips (unseen categories) are left out."""
    labels = encoder_labels(encoder)
    scored = score(model, encoder.transform(rows))
    return scored.withColumn(
        "predicted_label", F.when(F.col("predict") == 0, F.lit(labels[0])).otherwise(F.lit(labels[1]))
    )
