"""Evaluation of scored rows: misclassified rows, counts, error rates, confusion table and ROC AUC.

Every measure is a single aggregation with map-side partial aggregation; the exact AUC is one global sort
of the distinct scores plus a pass that keeps running counts inside each sorted partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixtab.operators.encoding import LABEL_IDX
from mixtab.operators.vocabulary import stack_values


def _wrong():
    return F.col("predict") != F.col(LABEL_IDX)


def misclassified(scored: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Rows whose predicted class differs from the label."""
    return scored.where(_wrong()).select(*keep, LABEL_IDX, "predict")


def row_counts(scored: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_wrong`` (one aggregation, one scan)."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(_wrong().cast("long")), F.lit(0)).cast("long").alias("n_wrong"),
    )


def with_error_rate(counts: DataFrame, n_col: str = "n_rows") -> DataFrame:
    """Add ``error_rate = n_wrong / n``, null where ``n`` is 0."""
    return counts.withColumn("error_rate", F.try_divide(F.col("n_wrong").cast("double"), F.col(n_col)))


def error_rate(scored: DataFrame) -> DataFrame:
    """One row: ``n_rows``, ``n_wrong`` and ``error_rate``."""
    return with_error_rate(row_counts(scored))


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Four rows ``(label_idx, predict, n_rows)`` for classes 0 and 1, zeros included, from one aggregation."""
    cells = [(a, b) for a in (0, 1) for b in (0, 1)]
    sums = scored.agg(
        *[
            F.coalesce(
                F.sum(((F.col(LABEL_IDX) == a) & (F.col("predict") == b)).cast("long")), F.lit(0)
            ).alias(f"c{a}{b}")
            for a, b in cells
        ]
    )
    stacked = F.array(
        *[F.struct(F.lit(a).alias(LABEL_IDX), F.lit(b).alias("predict"), F.col(f"c{a}{b}").alias("n_rows")) for a, b in cells]
    )
    return sums.select(F.explode(stacked).alias("c")).select(
        F.col(f"c.{LABEL_IDX}").cast("int").alias(LABEL_IDX),
        F.col("c.predict").cast("int").alias("predict"),
        F.col("c.n_rows").cast("long").alias("n_rows"),
    )


def error_rate_by_category(scored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, n_rows, n_wrong, error_rate)`` for each value of each categorical column.

    Columns are stacked into ``(column_name, value)`` pairs and grouped once; the partial aggregation keeps a
    hot value from landing its rows in one task.
    """
    stacked = stack_values(scored.withColumn("_wrong", _wrong().cast("long")), columns, keep=["_wrong"])
    counts = stacked.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("_wrong").cast("long").alias("n_wrong")
    )
    return with_error_rate(counts)


_PARTIAL_SCHEMA = "pid int, gkey string, numerator double, n_pos long, n_neg long"


def _partition_partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Running counts inside one sorted partition.

    Rows arrive sorted by (group, score), one row per distinct score with its positive and negative counts.
    For each group the partition yields the pairs it can settle locally (positive above negative, ties half)
    and its totals; pairs across partitions are settled from the totals afterwards.
    """
    acc: dict[str, list[float]] = {}
    pid = None
    for pdf in batches:
        if pdf.empty:
            continue
        pid = int(pdf["pid"].iloc[0])
        for key, part in pdf.groupby("gkey", sort=False):
            neg = part["n_neg"].to_numpy(dtype=np.int64)
            pos = part["n_pos"].to_numpy(dtype=np.int64)
            state = acc.setdefault(key, [0.0, 0, 0])
            below = state[2] + np.concatenate(([0], np.cumsum(neg)[:-1]))
            state[0] += float(np.sum(pos * below.astype(np.float64)) + 0.5 * np.sum(pos * neg.astype(np.float64)))
            state[1] += int(pos.sum())
            state[2] += int(neg.sum())
    if acc:
        yield pd.DataFrame(
            {
                "pid": [pid] * len(acc),
                "gkey": list(acc),
                "numerator": [v[0] for v in acc.values()],
                "n_pos": [v[1] for v in acc.values()],
                "n_neg": [v[2] for v in acc.values()],
            }
        )


def auc_by_group(
    scored: DataFrame, group_cols: Sequence[str] = (), score_col: str = "margin", label_col: str = LABEL_IDX
) -> DataFrame:
    """Exact ROC AUC per group: the chance that a random class-1 row scores above a random class-0 row, ties
    counting half; 1.0 for a group without class-0 rows and 0.0 for one without class-1 rows.

    Plan: aggregate to one row per (group, distinct score) so repeated scores collapse map-side; sort that
    globally (range partitioning balances the partitions, and equal keys share a partition); keep running
    negative counts inside each sorted partition; then combine the per-partition totals, a table of at most
    partitions x groups rows, with a small window.  No task ever holds a whole group.
    """
    group_cols = list(group_cols)
    gkey = F.to_json(F.struct(*[F.col(c) for c in group_cols])) if group_cols else F.lit("{}")
    labelled = scored.where(F.col(label_col).isin(0, 1))
    distinct_scores = labelled.groupBy(gkey.alias("gkey"), F.col(score_col).alias("score")).agg(
        F.sum((F.col(label_col) == 1).cast("long")).alias("n_pos"),
        F.sum((F.col(label_col) == 0).cast("long")).alias("n_neg"),
    )
    ordered = distinct_scores.orderBy("gkey", "score").select(
        F.spark_partition_id().alias("pid"), "gkey", "n_pos", "n_neg"
    )
    partials = ordered.mapInPandas(_partition_partials, _PARTIAL_SCHEMA)
    earlier = Window.partitionBy("gkey").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    combined = partials.withColumn("neg_before", F.coalesce(F.sum("n_neg").over(earlier), F.lit(0)))
    totals = combined.groupBy("gkey").agg(
        F.sum(F.col("numerator") + F.col("n_pos") * F.col("neg_before").cast("double")).alias("num"),
        F.sum("n_pos").alias("n_pos"),
        F.sum("n_neg").alias("n_neg"),
    )
    auc = (
        F.when(F.col("n_neg") == 0, F.lit(1.0))
        .when(F.col("n_pos") == 0, F.lit(0.0))
        .otherwise(F.col("num") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    )
    schema = T.StructType([scored.schema[c] for c in group_cols]) if group_cols else None
    out = totals.select("gkey", auc.alias("auc"))
    if group_cols:
        out = out.select(F.from_json("gkey", schema).alias("_g"), "auc").select("_g.*", "auc")
    else:
        out = out.select("auc")
    return out


def roc_auc(scored: DataFrame, score_col: str = "margin", label_col: str = LABEL_IDX) -> DataFrame:
    """One row ``auc`` over all scored rows (exact; null when there are no labelled rows)."""
    per = auc_by_group(scored, (), score_col, label_col)
    return per.agg(F.first("auc", ignorenulls=True).alias("auc"))


def roc_auc_binned(
    scored: DataFrame, n_bins: int = 1000, score_col: str = "margin", label_col: str = LABEL_IDX,
    relative_error: float = 1e-4,
) -> DataFrame:
    """Approximate ROC AUC from at most ``n_bins`` score bins, without sorting the rows.

    Bin edges are approximate quantiles of the scores (one sketch-merging pass), so each bin holds about
    1/n_bins of the rows; pairs inside one bin count half, which bounds the error by about 1/(2*n_bins).
    Counting rows per bin is one aggregation to at most n_bins rows.
    """
    labelled = scored.where(F.col(label_col).isin(0, 1)).select(
        F.col(score_col).cast("double").alias("score"), F.col(label_col).alias("y")
    )
    probs = [i / n_bins for i in range(1, n_bins)]
    edges = labelled.approxQuantile("score", probs, relative_error) if probs else []
    if probs and not edges:  # no scored rows
        return labelled.agg(F.max("score").alias("auc"))
    splits = [-float("inf"), *sorted(set(e for e in edges if e == e)), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="bin", handleInvalid="keep").transform(labelled)
    bins = bucketed.groupBy("bin").agg(
        F.sum((F.col("y") == 1).cast("long")).alias("n_pos"), F.sum((F.col("y") == 0).cast("long")).alias("n_neg")
    )
    # At most n_bins rows: one ordered window over them is cheap.
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    cum = bins.withColumn("neg_below", F.coalesce(F.sum("n_neg").over(below), F.lit(0)))
    totals = cum.agg(
        F.sum(F.col("n_pos") * F.col("neg_below").cast("double") + 0.5 * F.col("n_pos") * F.col("n_neg")).alias("num"),
        F.sum("n_pos").alias("n_pos"),
        F.sum("n_neg").alias("n_neg"),
    )
    return totals.select(
        F.when(F.col("n_pos").isNull(), F.lit(None).cast("double"))
        .when(F.col("n_neg") == 0, F.lit(1.0))
        .when(F.col("n_pos") == 0, F.lit(0.0))
        .otherwise(F.col("num") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
        .alias("auc")
    )
