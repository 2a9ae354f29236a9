"""Side-by-side test results of the census training workflows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixtab.operators.encoding import LABEL_IDX
from mixtab.operators.evaluation import auc_by_group
from mixtab.plans.census import L2, census_tables, fit_and_score
from mixtab.plans.census_spec import COMPLETE, PARITY
from mixtab.plans.persistence import reloaded_scores
from mixtab.plans.tuning_jobs import tuned


def compare_scored(scored_by_workflow: dict[str, DataFrame]) -> DataFrame:
    """``(workflow, n_rows, n_wrong, error_rate, n_predicted_1, auc)`` from one union of the scored tables:
    one grouped aggregation for the counts and one grouped AUC job."""
    parts = [
        df.select(F.lit(name).alias("workflow"), LABEL_IDX, "predict", "margin")
        for name, df in scored_by_workflow.items()
    ]
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    counts = scored.groupBy("workflow").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("predict") != F.col(LABEL_IDX)).cast("long")).alias("n_wrong"),
        F.sum((F.col("predict") == 1).cast("long")).alias("n_predicted_1"),
    )
    aucs = auc_by_group(scored, ["workflow"])
    return counts.join(aucs, "workflow", "left").select(
        "workflow",
        "n_rows",
        "n_wrong",
        F.try_divide(F.col("n_wrong").cast("double"), F.col("n_rows")).alias("error_rate"),
        "n_predicted_1",
        "auc",
    )


def workflow_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test results of the parity L2, complete L2, tuned and saved-and-reloaded workflows."""
    train, test = census_tables(spark, data_dir)
    # The three parity workflows share one encoder fitted on census_train (the saved one is reloaded).
    parity = fit_and_score(train, test, PARITY, L2)
    _, tuned_scores = tuned(spark, data_dir, parity.encoder)
    return compare_scored(
        {
            "train_evaluate": parity.scored,
            "train_evaluate_complete": fit_and_score(train, test, COMPLETE, L2).scored,
            "tune_evaluate": tuned_scores,
            "persist_evaluate": reloaded_scores(spark, data_dir, parity.encoder),
        }
    )
