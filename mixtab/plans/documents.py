"""The train-and-evaluate job on a second schema: document quality from language, source and length.

Nothing in the library is tied to the census columns; this job only supplies another feature spec.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixtab.operators import evaluation as ev
from mixtab.plans.census import fit_and_score
from mixtab.sources.tables import read_table
from mixtab.spec import FeatureSpec

# n_chars as the numeric slot; lang and source one-hot blocks with unseen or null values kept as index K.
DOCUMENT_QUALITY = FeatureSpec(numeric=("n_chars",), encoded=("lang", "source"), label="quality", invalid="keep")


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents joined to their labels; only the columns the model needs leave the scan (no text)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "n_chars")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    return docs.join(labels, "doc_id").where(F.col("n_chars").isNotNull() & F.col("quality").isin(0, 1))


def document_quality_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on documents with doc_id mod 4 != 0, evaluate on the rest: test error rate."""
    rows = labelled_documents(spark, data_dir).withColumn("quality", F.col("quality").cast("string"))
    is_test = F.pmod(F.col("doc_id"), F.lit(4)) == 0
    fitted = fit_and_score(rows.where(~is_test), rows.where(is_test), DOCUMENT_QUALITY, 0.1)
    return ev.error_rate(fitted.scored)
