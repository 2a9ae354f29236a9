"""How far each input column raises or lowers a row's margin, compared with an average row."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixtab.operators.encoding import FEATURES, block_offsets, column_slots
from mixtab.spec import FeatureSpec


def slot_means(encoded: DataFrame) -> list[float]:
    """Mean of each slot of the feature vectors (one aggregation job)."""
    return [float(x) for x in encoded.agg(Summarizer.mean(F.col(FEATURES)).alias("mean")).first()["mean"]]


def contributions(
    encoder: PipelineModel, model: LogisticRegressionModel, spec: FeatureSpec, means: list[float]
) -> tuple[float, dict[str, Column]]:
    """The margin of a row with every slot at its mean, and what each input column adds to it.

    A column adds ``sum(w * (x - mean))`` over its slots.  The expressions read the numeric and index columns of an
    encoded table, so the work per row does not grow with the vocabularies.
    """
    weights = [float(w) for w in model.coefficients.toArray()]
    at_mean = [w * m for w, m in zip(weights, means)]
    starts = block_offsets(encoder, spec)
    found = {}
    for column, slots in column_slots(encoder, spec).items():
        own = F.lit(0.0)
        numeric = [weights[i] for i, c in enumerate(spec.numeric) if c == column]
        if numeric:
            own = F.col(f"`{column}`") * sum(numeric)
        if column in starts:
            # The last value of a block sets no slot.
            block = [weights[i] for i in slots if i >= len(spec.numeric)] + [0.0]
            own = own + F.get(F.lit(block), F.col(f"`{FeatureSpec.index_col(column)}`").cast("int"))
        found[column] = own - sum(at_mean[i] for i in slots)
    return float(model.intercept) + sum(at_mean), found
