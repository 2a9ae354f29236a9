"""Census income jobs: vocabularies, encodings, fits, scores and test-set evaluations.

Every job fits on ``census_train`` only and scores ``census_test``.  Test rows holding a category value that
the training vocabulary lacks are skipped under the default policy, so they are neither scored nor counted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixtab.functions.cleaning import clean_text_columns
from mixtab.operators import evaluation as ev
from mixtab.operators.encoding import (
    LABEL_IDX,
    feature_layout,
    fit_encoder,
    nonzero_slots,
    one_hot_slots,
)
from mixtab.operators.logistic import (
    UNTIL_CONVERGED,
    coefficient_rows,
    feature_std,
    fit_logistic,
    training_summary_rows,
)
from mixtab.operators.scoring import score as score_rows
from mixtab.operators.vocabulary import label_index_table, value_counts, vocabulary_table
from mixtab.plans.census_spec import ALL_BLOCKS, CENSUS_CATEGORICAL, COMPLETE, PARITY, TEST, TRAIN
from mixtab.sources.tables import read_census
from mixtab.spec import FeatureSpec

L2 = 0.1


def census_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_census(spark, data_dir, TRAIN), read_census(spark, data_dir, TEST)


@dataclass
class Fitted:
    """A fitted encoder and model with the test rows they score."""

    encoder: PipelineModel
    model: LogisticRegressionModel
    scored: DataFrame
    spec: FeatureSpec


def fit_and_score(
    train: DataFrame, test: DataFrame, spec: FeatureSpec, reg_param: float, max_iter: int = 100
) -> Fitted:
    """Fit the encoder and the classifier on ``train``, then score ``test`` with both."""
    encoder = fit_encoder(train, spec)
    model = fit_logistic(encoder.transform(train), reg_param, max_iter)
    return Fitted(encoder, model, score_rows(model, encoder.transform(test)), spec)


def _l2_scored(spark: SparkSession, data_dir: str) -> Fitted:
    train, test = census_tables(spark, data_dir)
    return fit_and_score(train, test, PARITY, L2)


# Vocabularies and encodings ------------------------------------------------------------------------------


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of each categorical column on the training table, with row counts."""
    train, _ = census_tables(spark, data_dir)
    return vocabulary_table(train, CENSUS_CATEGORICAL)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of the income label: the commoner training label is 0; fails unless there are two labels."""
    train, _ = census_tables(spark, data_dir)
    return label_index_table(train, PARITY.label)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set one-hot slots (last index dropped) of all eight categorical columns for every training row."""
    train, _ = census_tables(spark, data_dir)
    encoder = fit_encoder(train, ALL_BLOCKS)
    return one_hot_slots(encoder.transform(train), encoder, ALL_BLOCKS, ["row_id"])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero slots of each training row's parity feature vector."""
    train, _ = census_tables(spark, data_dir)
    encoder = fit_encoder(train, PARITY)
    return nonzero_slots(encoder.transform(train), encoder, PARITY, ["row_id"])


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parity encoder fitted once on train and applied to train and test alike."""
    train, test = census_tables(spark, data_dir)
    encoder = fit_encoder(train, PARITY)
    parts = [
        nonzero_slots(encoder.transform(df).withColumn("source", F.lit(name)), encoder, PARITY, ["source", "row_id"])
        for name, df in (("train", train), ("test", test))
    ]
    return parts[0].unionByName(parts[1])


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test category values that no training row holds, with the number of test rows holding each."""
    train, test = census_tables(spark, data_dir)
    return unseen_values(train, test, CENSUS_CATEGORICAL).withColumnRenamed("n_rows", "n_test_rows")


def unseen_values(reference: DataFrame, incoming: DataFrame, columns) -> DataFrame:
    """``(column_name, value, n_rows)`` for values of ``incoming`` absent from the same column of ``reference``.

    Both sides are first reduced to distinct (column, value) counts by partial aggregation, so the anti-join
    only moves vocabularies, never rows.
    """
    known = value_counts(reference, columns).select("column_name", "value")
    return value_counts(incoming, columns).join(known, ["column_name", "value"], "left_anti")


def clean_census_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both census tables with text trimmed and the '?' unknown marker as null (the label untouched)."""
    train, test = census_tables(spark, data_dir)
    text_cols = [f.name for f in train.schema.fields if isinstance(f.dataType, T.StringType) and f.name != "label"]
    parts = [clean_text_columns(df, text_cols).select(F.lit(name).alias("source"), *df.columns)
             for name, df in (("train", train), ("test", test))]
    return parts[0].unionByName(parts[1])


# Fits ------------------------------------------------------------------------------------------------------


def coefficients(spark: SparkSession, fitted_encoder: PipelineModel, model: LogisticRegressionModel,
                 encoded_train: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``(slot, feature_name, std_weight, weight)``: standardised and original-scale weights."""
    std = feature_std(encoded_train)
    layout = feature_layout(fitted_encoder, spec)
    std_rows = coefficient_rows(model, layout, std)
    raw_rows = coefficient_rows(model, layout, None)
    rows = [(s, n, sw, w) for (s, n, sw), (_, _, w) in zip(std_rows, raw_rows)]
    schema = "slot int, feature_name string, std_weight double, weight double"
    return spark.createDataFrame(rows, schema)


def logistic_fit_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the L2 (0.1) fit on parity features, as sigma_j * w_j; the intercept as is."""
    train, _ = census_tables(spark, data_dir)
    encoder = fit_encoder(train, PARITY)
    encoded = encoder.transform(train)
    model = fit_logistic(encoded, L2)
    return coefficients(spark, encoder, model, encoded, PARITY).select("slot", "feature_name", "std_weight")


def logistic_fit_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the unpenalised fit on parity features (standardised and original scale)."""
    train, _ = census_tables(spark, data_dir)
    encoder = fit_encoder(train, PARITY)
    encoded = encoder.transform(train)
    model = fit_logistic(encoded, 0.0, UNTIL_CONVERGED)
    return coefficients(spark, encoder, model, encoded, PARITY)


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnostics of the L2 fit and of the unpenalised fit that gets saved: objective per iteration, convergence."""
    train, _ = census_tables(spark, data_dir)
    encoder = fit_encoder(train, PARITY)
    encoded = encoder.transform(train)
    rows = []
    for reg, max_iter in ((L2, 100), (0.0, UNTIL_CONVERGED)):
        model = fit_logistic(encoded, reg, max_iter)
        rows += [(reg, max_iter, *r) for r in training_summary_rows(model, max_iter)]
    schema = "reg_param double, max_iter int, iteration int, objective double, total_iterations int, converged boolean"
    return spark.createDataFrame(rows, schema)


# Scores and evaluations ------------------------------------------------------------------------------------


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability and predicted class of each scored test row under the L2 model."""
    fitted = _l2_scored(spark, data_dir)
    return fitted.scored.select("row_id", LABEL_IDX, "margin", "probability", "predict")


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.misclassified(_l2_scored(spark, data_dir).scored, ["row_id"])


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.row_counts(_l2_scored(spark, data_dir).scored)


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_rate(_l2_scored(spark, data_dir).scored)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_counts(_l2_scored(spark, data_dir).scored)


def error_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_rate_by_category(_l2_scored(spark, data_dir).scored, CENSUS_CATEGORICAL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(_l2_scored(spark, data_dir).scored)


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc_binned(_l2_scored(spark, data_dir).scored, n_bins=1000)


# Train-and-evaluate workflows ------------------------------------------------------------------------------


def train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parity encoder and L2 model fitted on train; test error rate."""
    return ev.error_rate(_l2_scored(spark, data_dir).scored)


def train_evaluate_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """As train_evaluate with the complete layout: capital_gain used and sex assembled."""
    train, test = census_tables(spark, data_dir)
    return ev.error_rate(fit_and_score(train, test, COMPLETE, L2).scored)


def train_evaluate_keep_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """As train_evaluate, but unseen test values encode as an all-zero block and every test row is scored."""
    train, test = census_tables(spark, data_dir)
    return ev.error_rate(fit_and_score(train, test, PARITY.with_invalid("keep"), L2).scored)
