"""Model selection: a penalty and iteration-cap grid scored by k-fold cross-validated ROC AUC.

The encoder is fitted once on all training rows, before the folds are cut; folds are a fixed column of the
rows (derived from a row key, so they do not move when the data is repartitioned), and candidates differ
only in the estimator's parameters.

Work saved against a plain loop over candidates x folds:

* the encoded training rows (features, label, fold) are packed and persisted once;
* each pass over them serves the fits of all penalties and folds (:mod:`mixtab.operators.joint_fits`);
* candidates that differ only in the iteration cap share a fit, of which a capped one takes the first steps;
* all held-out AUCs come from one job instead of one sort per candidate and fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from mixtab.operators.joint_fits import Variant, evaluate_jointly, fit_jointly, pack

# Two candidates whose mean AUCs differ by no more than this tie; the earlier one in grid order wins.
TIE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Candidate:
    reg_param: float
    max_iter: int


def param_grid(reg_params: Sequence[float], max_iters: Sequence[int]) -> list[Candidate]:
    """Cartesian product in grid order: reg_param outermost, max_iter innermost."""
    return [Candidate(float(r), int(m)) for r in reg_params for m in max_iters]


@dataclass
class CrossValidation:
    fold_auc: DataFrame  # reg_param, max_iter, fold, n_eval_rows, auc
    mean_auc: DataFrame  # reg_param, max_iter, mean_auc
    best: Candidate
    results: list[tuple[Candidate, float]]


def fit_side_by_side(data: DataFrame, run, tasks: Sequence, parallelism: int | None = None) -> list:
    """``run`` each of the tasks, which all fit on ``data``, and return the results in order.

    ``parallelism`` (concurrent fits) defaults to the number of cores the data leaves idle: a table spread
    over at least as many partitions as the cluster has cores keeps every core busy in each fit, so its fits
    run one after another (and only one fit's cache exists at a time); a table in few partitions would
    leave cores idle, so that many fits run side by side.
    """
    spark = data.sparkSession
    if parallelism is None:
        parallelism = spark.sparkContext.defaultParallelism // max(1, data.rdd.getNumPartitions())
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        return list(pool.map(inheritable_thread_target(spark)(run), tasks))


def cross_validate(
    spark: SparkSession,
    encoded: DataFrame,
    grid: Sequence[Candidate],
    folds: Sequence[int],
    parallelism: int | None = None,
) -> CrossValidation:
    """Score every candidate on every fold of ``encoded`` (columns ``features``, ``label_idx``, ``fold``).

    ``parallelism`` is the least number of partitions that the rows are spread over (by default the cluster's cores).
    """
    n_eval = {r["fold"]: r["count"] for r in encoded.groupBy("fold").count().collect()}
    variants = list(dict.fromkeys(Variant(c.reg_param, f) for c in grid for f in folds))
    data = pack(encoded, "fold", parallelism)
    try:
        paths = dict(zip(variants, fit_jointly(data, variants, max(c.max_iter for c in grid))))
        # Candidates that differ only in an iteration cap that no fit reached share their model.
        iterations = {(c, f): min(c.max_iter, len(paths[Variant(c.reg_param, f)]) - 1) for c in grid for f in folds}
        models = list(dict.fromkeys((Variant(c.reg_param, f), i) for (c, f), i in iterations.items()))
        evaluated = evaluate_jointly(data, [paths[v][i] for v, i in models], [v.without_fold for v, _ in models])
        aucs = {model: auc for model, (_, _, auc) in zip(models, evaluated)}
    finally:
        data.unpersist()

    fold_rows, results = [], []
    for c in grid:
        own = [aucs[Variant(c.reg_param, f), iterations[c, f]] for f in folds]
        fold_rows += [(c.reg_param, c.max_iter, int(f), int(n_eval.get(f, 0)), auc) for f, auc in zip(folds, own)]
        valid = [a for a in own if a is not None]
        results.append((c, sum(valid) / len(valid) if valid else float("nan")))
    best = choose_best(results)
    fold_df = spark.createDataFrame(
        fold_rows, "reg_param double, max_iter int, fold int, n_eval_rows bigint, auc double"
    )
    mean_df = spark.createDataFrame(
        [(c.reg_param, c.max_iter, m) for c, m in results], "reg_param double, max_iter int, mean_auc double"
    )
    return CrossValidation(fold_df, mean_df, best, results)


def choose_best(results: Sequence[tuple[Candidate, float]]) -> Candidate:
    """Highest mean AUC; means within TIE_TOLERANCE of the best go to the earliest candidate in grid order."""
    top = max(m for _, m in results)
    for cand, m in results:
        if m >= top - TIE_TOLERANCE:
            return cand
    return results[0][0]
