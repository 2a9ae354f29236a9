"""Batch jobs over the intake landing table: ingest, quarantine, score with saved artifacts, monitor."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixtab.operators import evaluation as ev
from mixtab.operators.encoding import LABEL_IDX, encoder_vocabularies, unseen_values
from mixtab.operators.scoring import score_with_labels
from mixtab.operators.spelling import repair_spellings, spelling_repairs
from mixtab.plans.census import census_tables
from mixtab.plans.census_spec import CENSUS_CATEGORICAL, PARITY
from mixtab.plans.persistence import save_census_pair
from mixtab.session import fresh_path
from mixtab.operators.vocabulary import stack_values, value_counts
from mixtab.sources import artifacts
from mixtab.sources.intake import parsed_intake, read_quarantine, read_records, write_intake
from mixtab.sources.intake_types import file_type_drift
from mixtab.sources.tables import read_intake

PREDICTION_COLUMNS = ("file_name", "line_no", "predict", "predicted_label", "probability")


def ingest(spark: SparkSession, lines: DataFrame, out_path: str) -> str:
    """Parse landed lines and write records and quarantine to ``out_path`` (refuses an existing path)."""
    return write_intake(parsed_intake(lines), out_path)


def _ingested(spark: SparkSession, data_dir: str) -> str:
    return ingest(spark, read_intake(spark, data_dir), fresh_path(spark, "intake"))


def landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid records of the landing table, written once and read back."""
    return read_records(spark, _ingested(spark, data_dir))


def ingest_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid census records parsed from each landed file's earliest delivery, read back from the table."""
    return read_records(spark, _ingested(spark, data_dir))


def intake_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that cannot become census records, with the reason."""
    return read_quarantine(spark, _ingested(spark, data_dir))


def score_records(encoder_path: str, model_path: str, records: DataFrame, out_path: str) -> str:
    """Batch scoring with saved artifacts (loaded, never refitted); predictions written to ``out_path``."""
    encoder = artifacts.load_encoder(encoder_path)
    model = artifacts.load_model(model_path)
    score_with_labels(encoder, model, records).select(*PREDICTION_COLUMNS).write.mode("errorifexists").parquet(out_path)
    return out_path


def batch_score_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly landed records scored by the saved unpenalised census encoder and model."""
    pair = save_census_pair(spark, data_dir)
    records = landed_records(spark, data_dir)
    out = score_records(pair.encoder_path, pair.model_path, records, fresh_path(spark, "intake-predictions"))
    return spark.read.parquet(out)


@dataclass
class Release:
    """Tables that a strict release wrote: each file's outcome, predictions of released files, and what stopped others."""

    files: str
    predictions: str
    stopped_by: str


def release_files(encoder_path: str, model_path: str, records: DataFrame, out_path: str) -> Release:
    """Score landed files with saved artifacts, all records of a file or none.

    A record with a null category, or one that the saved encoder doesn't know, stops its file.  ``stopped_by`` lists
    those values with their number of records.  No prediction of a stopped file is written.
    """
    spark = records.sparkSession
    encoder, model = artifacts.load_encoder(encoder_path), artifacts.load_model(model_path)
    out = Release(*(f"{out_path}/{name}" for name in ("files", "predictions", "stopped-by")))
    marked = records.select("file_name", unseen_values(encoder, PARITY).alias("unseen"))
    files = marked.groupBy("file_name").agg(F.count("*").alias("n_records"), F.count_if(F.size("unseen") > 0).alias("n_unseen"))
    files.withColumn("released", F.col("n_unseen") == 0).write.parquet(out.files)
    stops = marked.select("file_name", F.inline("unseen")).groupBy("file_name", "column_name", "value")
    stops.agg(F.count("*").alias("n_records")).write.parquet(out.stopped_by)
    # Files are written before they are joined, so Spark knows whether their names are few enough to broadcast.
    released = spark.read.parquet(out.files).where("released").select("file_name")
    complete = records.join(released, "file_name", "left_semi")
    score_with_labels(encoder, model, complete).select(*PREDICTION_COLUMNS).write.parquet(out.predictions)
    return out


def release_scored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file with its records, those that stop it, and how many records of a released one are predicted 1."""
    pair = save_census_pair(spark, data_dir)
    out = release_files(pair.encoder_path, pair.model_path, landed_records(spark, data_dir), fresh_path(spark, "released-files"))
    predicted = spark.read.parquet(out.predictions).groupBy("file_name").agg(F.count_if(F.col("predict") == 1).alias("n_predicted_1"))
    return spark.read.parquet(out.files).join(predicted, "file_name", "left").select(
        "file_name", "n_records", "n_unseen", "released", "n_predicted_1"
    )


def score_repaired(encoder_path: str, model_path: str, records: DataFrame, out_path: str) -> DataFrame:
    """Score records with saved artifacts after repairing the spelling of categories that the encoder doesn't know.

    Repaired records are written to ``out_path``.  ``predict`` is null where a category is still null or unknown.
    """
    encoder, model = artifacts.load_encoder(encoder_path), artifacts.load_model(model_path)
    vocabularies = encoder_vocabularies(encoder)
    unknown = records.select(F.inline(unseen_values(encoder, PARITY)))
    repairs = spelling_repairs(unknown, {c: vocabularies[c] for c in PARITY.indexed})
    repair_spellings(records, repairs, PARITY.indexed).write.parquet(out_path)
    repaired = records.sparkSession.read.parquet(out_path)
    complete = F.size(unseen_values(encoder, PARITY)) == 0
    scored = score_with_labels(encoder, model, repaired.where(complete)).select(*repaired.columns, "predict")
    return scored.unionByName(repaired.where(~complete).withColumn("predict", F.lit(None).cast("int")))


def score_repaired_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records with repaired category spellings, and the saved model's prediction for each complete one."""
    pair = save_census_pair(spark, data_dir)
    out = score_repaired(pair.encoder_path, pair.model_path, landed_records(spark, data_dir), fresh_path(spark, "repaired-intake"))
    return out.select("file_name", "line_no", *CENSUS_CATEGORICAL, "n_repaired", "predict")


def intake_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rate of the saved model on landed records whose label is one of the two training labels."""
    pair = save_census_pair(spark, data_dir)
    records = landed_records(spark, data_dir)
    encoder = artifacts.load_encoder(pair.encoder_path)
    model = artifacts.load_model(pair.model_path)
    scored = score_with_labels(encoder, model, records).where(F.col(LABEL_IDX) < 2)
    return ev.error_rate(scored)


def intake_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values of landed records that no training row holds, with record and file counts."""
    train, _ = census_tables(spark, data_dir)
    records = landed_records(spark, data_dir)
    return unseen_with_files(train, records)


def unseen_with_files(train: DataFrame, records: DataFrame) -> DataFrame:
    """``(column_name, value, n_rows, n_files)`` for record values that no training row holds.

    Records are reduced to (column, value, file) counts before the anti-join with the training values, so only
    distinct values move through the shuffles."""
    known = value_counts(train, CENSUS_CATEGORICAL).select("column_name", "value")
    per_file = (
        stack_values(records, CENSUS_CATEGORICAL, keep=["file_name"])
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value", "file_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(known, ["column_name", "value"], "left_anti")
    )
    return per_file.groupBy("column_name", "value").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_files")
    )


def intake_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file and column: the type its values infer to, the census type, and whether they differ."""
    return file_type_drift(read_intake(spark, data_dir))
