"""What each input column is worth to a classifier: fits without it, compared on held-out rows."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from mixtab.operators.encoding import column_slots
from mixtab.operators.evaluation import with_error_rate
from mixtab.operators.joint_fits import Variant, evaluate_jointly, fit_jointly, pack
from mixtab.spec import FeatureSpec

#: Names the fit with all columns.
ALL_COLUMNS = "none"


def omission_effects(
    encoder: PipelineModel, spec: FeatureSpec, train: DataFrame, test: DataFrame, reg_param: float
) -> DataFrame:
    """``(omitted_column, n_rows, n_wrong, error_rate, auc)``: one fit with all columns and one without each of them.

    Both tables are encoded once, and every fit scores the same test rows: those the encoder keeps, whichever column the
    fit leaves out.  The fits share their passes over the rows, and so do their evaluations.
    """
    slots = {ALL_COLUMNS: [], **column_slots(encoder, spec)}
    data, held_out = (pack(encoder.transform(df)) for df in (train, test))
    try:
        paths = fit_jointly(data, [Variant(reg_param, omitted=tuple(omitted)) for omitted in slots.values()])
        results = evaluate_jointly(held_out, [path[-1] for path in paths])
    finally:
        data.unpersist()
        held_out.unpersist()
    rows = [(column, *result) for column, result in zip(slots, results)]
    table = train.sparkSession.createDataFrame(rows, "omitted_column string, n_rows long, n_wrong long, auc double")
    return with_error_rate(table).select("omitted_column", "n_rows", "n_wrong", "error_rate", "auc")
