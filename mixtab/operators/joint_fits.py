"""Several L2-penalised logistic regressions over one table, fitted and evaluated in shared passes.

Model selection fits the same rows many times, with other penalties, without a fold or without a column.  Here the rows
are encoded and packed into blocks once, and each pass over the blocks serves all fits that have not ended yet.  Every
fit minimises ``mean(log(1 + e^m) - y*m) + (reg/2) * sum_j (sigma_j * w_j)^2`` over its own rows, as
:func:`mixtab.operators.logistic.fit_logistic` does, with a quasi-Newton method that starts from the rows' covariances.
Fits that need many steps get the curvature of their loss near where they are, from one more pass over all rows.

Tasks hold one block at a time as a dense matrix, which suits vectors of up to some thousand slots.  The driver gets one
square matrix of covariances per fold and partition, and one gradient per fit and partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtab.operators.encoding import FEATURES, LABEL_IDX

#: A fit ends when its next step would move no standardised weight by more.
STEP_TOL = 1e-7
#: Steps that the quasi-Newton method remembers.
MEMORY = 10
#: Passes after which the fits that have not ended get the curvature near their present weights.
PASSES_PER_CURVATURE = 8
#: Rows that are summed at a time: few enough for the processor's cache.
ROWS_AT_A_TIME = 1024
#: Scores that are sorted at a time, about, when the area under a ROC curve is computed.
SCORES_PER_BUCKET = 500_000

_BLOCK = "fold int, n int, width int, label binary, ones binary, others binary, vals binary"


@dataclass(frozen=True)
class Variant:
    """One of the fits: its penalty, the fold whose rows it doesn't see, and the slots that it may not use."""

    reg_param: float
    without_fold: int | None = None
    omitted: tuple[int, ...] = ()


def pack(encoded: DataFrame, fold: str | None = None, partitions: int | None = None) -> DataFrame:
    """The labelled rows of an encoded table as blocks, each of rows of one fold; persisted, for the caller to release.

    Tables in fewer than ``partitions`` parts (by default the cluster's cores) are spread out.
    """
    vector = F.unwrap_udt(FEATURES)
    length = F.coalesce(vector["size"], F.size(vector["values"]))
    own_fold = (F.col(fold) if fold else F.lit(0)).cast("int")
    rows = encoded.where((F.col(LABEL_IDX) < 2) & own_fold.isNotNull()).select(
        own_fold.alias("fold"),
        F.col(LABEL_IDX).cast("double").alias("label"),
        vector["type"].cast("int").alias("dense"),
        length.alias("size"),
        vector["indices"].alias("slots"),
        vector["values"].alias("values"),
    )
    blocks = rows.mapInArrow(_pack_blocks, _BLOCK)
    partitions = partitions or encoded.sparkSession.sparkContext.defaultParallelism
    if blocks.rdd.getNumPartitions() < partitions:
        blocks = blocks.repartition(partitions)
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        folds, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        dense, size, slots, values = (batch.column(i) for i in range(2, 6))
        # The first slot of each row is left for the intercept.
        width = max(size.to_numpy(zero_copy_only=False).max(), 0) + 1
        filled = values.value_lengths().to_numpy()
        row = np.repeat(np.arange(batch.num_rows), filled)
        # Dense vectors list no slots: their values are those of slots 0, 1, ...
        slot = np.arange(len(row)) - np.repeat(np.cumsum(filled) - filled, filled)
        listed = np.repeat(dense.to_numpy(zero_copy_only=False) == 0, filled)
        slot[listed] = slots.flatten().to_numpy()
        value = values.flatten().to_numpy()
        out = []
        for fold in np.unique(folds):
            own = folds == fold
            in_fold = own[row] & (value != 0)
            at, val = (np.cumsum(own) - 1)[row[in_fold]] * width + slot[in_fold] + 1, value[in_fold]
            one = val == 1.0
            out.append((fold, own.sum(), width, labels[own].astype("i1"), at[one].astype("u4"), at[~one].astype("u4"), val[~one]))
        columns = list(zip(*out))
        numbers = [pa.array(np.array(c, dtype="i4")) for c in columns[:3]]
        yield pa.RecordBatch.from_arrays(
            [*numbers, *[pa.array([a.tobytes() for a in c], pa.binary()) for c in columns[3:]]],
            names=["fold", "n", "width", "label", "ones", "others", "vals"],
        )


def _blocks(batches: Iterator[pa.RecordBatch], at_a_time: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(fold, labels, rows)`` of each block, or of that many of its rows; the rows' first slot is 1, for the intercept."""
    for batch in batches:
        for b in batch.to_pylist():
            n, width, labels = b["n"], b["width"], np.frombuffer(b["label"], "i1").astype(float)
            ones, others, vals = np.frombuffer(b["ones"], "u4"), np.frombuffer(b["others"], "u4"), np.frombuffer(b["vals"])
            starts = np.arange(0, n, at_a_time or n)
            ends = np.append(starts[1:], n)
            # Places are listed row by row.
            cuts = [np.searchsorted(places, np.append(starts, n) * width) for places in (ones, others)]
            for i, (start, end) in enumerate(zip(starts, ends)):
                one, other = (slice(c[i], c[i + 1]) for c in cuts)
                flat = np.zeros((end - start) * width)
                flat[ones[one] - start * width] = 1.0
                flat[others[other] - start * width] = vals[other]
                x = flat.reshape(-1, width)
                x[:, 0] = 1.0
                yield b["fold"], labels[start:end], x


def _summed(blocks: DataFrame, of_block) -> dict[int, np.ndarray]:
    """Sums over all blocks of what ``of_block(fold, labels, rows)`` gives, by its key."""

    def partial(batches):
        sums: dict[int, np.ndarray] = {}
        for block in _blocks(batches, ROWS_AT_A_TIME):
            key, value = of_block(*block)
            sums[key] = sums[key] + value if key in sums else value
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], names=["key", "value"]
        )

    total: dict[int, np.ndarray] = {}
    for row in blocks.mapInArrow(partial, "key int, value binary").collect():
        total[row["key"]] = total.get(row["key"], 0.0) + np.frombuffer(row["value"])
    return total


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """The inverse of a positive definite matrix, by Gauss-Jordan elimination.

    ``np.linalg.inv``, and products of matrices this large, may wait forever here: they use OpenBLAS's threads, which can
    get lost when a process that has loaded NumPy starts another one, as PySpark does to start its JVM.
    """
    a = matrix.copy()
    for i in range(len(a)):
        pivot, row, column = a[i, i], a[i] / a[i, i], a[:, i].copy()
        column[i] = 0.0
        a -= column[:, None] * row
        a[i], a[:, i] = row, -column / pivot
        a[i, i] = 1.0 / pivot
    return a


class _Fit:
    """The state of one fit on the driver, in standardised and centred weights (the intercept first)."""

    def __init__(self, variant: Variant, moments: dict[int, np.ndarray], positives: dict[int, float]):
        seen = [f for f in moments if f != variant.without_fold]
        gram = sum(moments[f] for f in seen)
        self.variant, self.n = variant, gram[0, 0]
        self.mean = gram[0] / self.n
        variance = np.diag(gram) / self.n - self.mean**2
        used = variance > 1e-13 * self.mean**2
        used[[0, *[i + 1 for i in variant.omitted]]] = False
        self.scale = np.where(used, 1.0 / np.sqrt(np.where(used, variance * self.n / max(self.n - 1, 1), 1.0)), 0.0)
        rate = sum(positives[f] for f in seen) / self.n
        self.start = self._inverse_of(rate * (1 - rate) * gram)
        self.at = np.zeros(len(self.mean))
        self.at[0] = np.log(rate / (1 - rate)) if 0 < rate < 1 else np.inf * (rate - 0.5)
        self.path, self.steps = [], []
        self.value = self.gradient = self.direction = None
        self.length, self.ended = 0.0, False
        if np.isinf(self.at[0]):  # all rows are of one class
            self.path, self.ended = [self.weights(self.at)], True

    def _inverse_of(self, weighted: np.ndarray) -> np.ndarray:
        """The inverse curvature, from the sum of the rows' products with themselves, each times its loss's curvature."""
        mean, scale, m = np.append(0.0, self.mean[1:]), np.append(1.0, self.scale[1:]), weighted / self.n
        shifted = m - np.outer(mean, m[0]) - np.outer(m[0], mean) + m[0, 0] * np.outer(mean, mean)
        curvature = shifted * np.outer(scale, scale)
        curvature[np.diag_indices_from(curvature)] += np.where(scale > 0, self.variant.reg_param, 1.0)
        curvature[0, 0] = m[0, 0] or 1.0
        return _inverse(curvature)

    def renew(self, weighted: np.ndarray) -> None:
        """Go on from the present weights with the curvature near them, in place of what earlier steps showed."""
        self.start, self.steps, self.length = self._inverse_of(weighted), [], 1.0
        self.direction = -self._inverse_curvature(self.gradient)

    def weights(self, at: np.ndarray) -> np.ndarray:
        """Weights on the slots' own scale, the intercept first."""
        own = at[1:] * self.scale[1:]
        return np.concatenate(([at[0] - own @ self.mean[1:]], own))

    def trial(self) -> np.ndarray:
        return self.at if self.direction is None else self.at + self.length * self.direction

    def advance(self, loss: float, raw: np.ndarray, max_iter: int) -> None:
        """Take the trial point with its summed loss and gradient, or halve the step."""
        at = self.trial()
        value = loss / self.n + self.variant.reg_param / 2 * (at[1:] @ at[1:])
        gradient = (raw - self.mean * raw[0]) * self.scale / self.n + self.variant.reg_param * at
        gradient[0] = raw[0] / self.n
        if self.direction is not None:
            slope = self.gradient @ self.direction
            if value > self.value + 1e-4 * self.length * slope + 1e-13:
                self.length /= 2
                return
            step, change = at - self.at, gradient - self.gradient
            if step @ change > 0:
                self.steps = [*self.steps, (step, change)][-MEMORY:]
        self.at, self.value, self.gradient, self.length = at, value, gradient, 1.0
        self.path.append(self.weights(at))
        self.direction = -self._inverse_curvature(gradient)
        self.ended = np.abs(self.direction).max() <= STEP_TOL or len(self.path) > max_iter

    def _inverse_curvature(self, g: np.ndarray) -> np.ndarray:
        """The gradient times the inverse curvature, as far as the last steps show it (L-BFGS)."""
        parts = []
        for step, change in reversed(self.steps):
            a = (step @ g) / (step @ change)
            g = g - a * change
            parts.append(a)
        g = (self.start * g).sum(axis=1)
        for (step, change), a in zip(self.steps, reversed(parts)):
            g = g + step * (a - (change @ g) / (step @ change))
        return g


def _renew_curvatures(blocks: DataFrame, fits: Sequence[_Fit]) -> None:
    """Fits of one penalty are close to each other, so they share the place where the curvature is taken."""
    penalties = sorted({f.variant.reg_param for f in fits})
    places = [np.mean([f.weights(f.at) for f in fits if f.variant.reg_param == p], axis=0) for p in penalties]

    def weighted(fold, y, x):
        small = np.exp(-np.abs(x @ np.column_stack(places)))
        roots = np.sqrt(small) / (1 + small)
        parts = [x * r[:, None] for r in roots.T]
        return fold, np.concatenate([(p.T @ p).ravel() for p in parts])

    sums = {fold: s.reshape(len(places), len(places[0]), -1) for fold, s in _summed(blocks, weighted).items()}
    for f in fits:
        own = penalties.index(f.variant.reg_param)
        f.renew(sum(s[own] for fold, s in sums.items() if fold != f.variant.without_fold))


def fit_jointly(blocks: DataFrame, variants: Sequence[Variant], max_iter: int = 100) -> list[list[np.ndarray]]:
    """For each variant its weights after each iteration, from the start to the optimum (the intercept first)."""

    def moments(fold, y, x):
        return fold, np.concatenate(([y.sum()], (x.T @ x).ravel()))

    sums = _summed(blocks, moments)
    width = round((len(next(iter(sums.values()))) - 1) ** 0.5)
    fits = [_Fit(v, {f: s[1:].reshape(width, width) for f, s in sums.items()}, {f: s[0] for f, s in sums.items()}) for v in variants]
    passes = 0
    while open_fits := [f for f in fits if not f.ended]:
        if passes and passes % PASSES_PER_CURVATURE == 0:
            _renew_curvatures(blocks, open_fits)
        passes += 1
        trials = np.column_stack([f.weights(f.trial()) for f in open_fits])
        hidden = [f.variant.without_fold for f in open_fits]

        def losses(fold, y, x, trials=trials, hidden=hidden):
            seen = np.array([h != fold for h in hidden], dtype=float)
            margin = x @ trials
            small = np.exp(-np.abs(margin))
            loss = np.maximum(margin, 0) + np.log1p(small) - y[:, None] * margin
            error = np.where(margin > 0, 1.0, small) / (1 + small) - y[:, None]
            return 0, np.vstack((loss.sum(axis=0), x.T @ error)).ravel() * np.tile(seen, x.shape[1] + 1)

        found = _summed(blocks, losses)[0].reshape(width + 1, -1)
        for i, f in enumerate(open_fits):
            f.advance(found[0, i], found[1:, i].copy(), max_iter)
    return [f.path for f in fits]


def _margins(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Finite margins: the intercept is infinite after a fit on rows of one class."""
    return np.nan_to_num(x[:, 1:] @ weights[1:] + weights[0])


def evaluate_jointly(
    blocks: DataFrame, models: Sequence[np.ndarray], only_folds: Sequence[int | None] | None = None
) -> list[tuple[int, int, float | None]]:
    """``(rows, wrong predictions, ROC AUC)`` of each model on all rows, or on those of its fold.

    The AUC is exact, with ties counting half: scores are dealt into ranges, equal ones into the same, and each range is
    sorted in one task.  Where the ranges end comes from quantiles and only decides how even they are.
    """
    weights, folds = np.column_stack(models), list(only_folds or [None] * len(models))
    own = {f: [k for k, of in enumerate(folds) if of is None or of == f] for f in {*folds, None}}
    shares = np.linspace(0, 1, 101)

    def outline(batches):
        counts, points = np.zeros((2, len(folds)), dtype="i8"), [[] for _ in folds]
        for fold, y, x in _blocks(batches):
            for k in own.get(fold, own[None]):
                margin = _margins(x, weights[:, k])
                counts[:, k] += len(y), ((margin > 0) != (y == 1)).sum()
                points[k].append(np.quantile(margin, shares))
        for k, p in enumerate(points):
            if p:
                row = pd.DataFrame({"model": [k], "n": counts[0, k], "wrong": counts[1, k], "points": [np.quantile(p, shares)]})
                yield pa.RecordBatch.from_pandas(row.astype({"model": "i4"}), preserve_index=False)

    found = blocks.mapInArrow(outline, "model int, n long, wrong long, points array<double>").toPandas()
    if found.empty:
        return [(0, 0, None)] * len(folds)
    counts = found.groupby("model")[["n", "wrong"]].sum()
    ends = {}
    for k, part in found.groupby("model"):
        n_buckets = -(-int(counts["n"][k]) // SCORES_PER_BUCKET)
        ends[k] = np.unique(np.quantile(np.concatenate(part["points"].tolist()), np.arange(1, n_buckets) / n_buckets))

    def deal(batches):
        for fold, y, x in _blocks(batches):
            out = []
            for k in own.get(fold, own[None]):
                scores, at = np.unique(_margins(x, weights[:, k]), return_inverse=True)
                positive = np.bincount(at, y, len(scores)).astype("i4")
                negative = np.bincount(at, 1 - y, len(scores)).astype("i4")
                cuts = [0, *np.searchsorted(scores, ends[k], side="right"), len(scores)]
                for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if b > a:
                        out.append((k, bucket, *(v[a:b].tobytes() for v in (scores, positive, negative))))
            if out:
                rows = pd.DataFrame(out, columns=["model", "bucket", "score", "pos", "neg"]).astype({"model": "i4", "bucket": "i4"})
                yield pa.RecordBatch.from_pandas(rows, preserve_index=False)

    def count_pairs(key: tuple[Any, ...], part: pd.DataFrame) -> pd.DataFrame:
        scores = np.frombuffer(b"".join(part["score"]))
        order = np.argsort(scores)
        positive, negative = (np.frombuffer(b"".join(part[c]), "i4")[order].astype("i8") for c in ("pos", "neg"))
        starts = np.flatnonzero(np.diff(scores[order], prepend=np.nan) != 0)
        positive, negative = np.add.reduceat(positive, starts), np.add.reduceat(negative, starts)
        above = (positive * (np.cumsum(negative) - negative / 2)).sum()
        return pd.DataFrame([(*key, float(above), positive.sum(), negative.sum())])

    dealt = blocks.mapInArrow(deal, "model int, bucket int, score binary, pos binary, neg binary")
    pairs = dealt.groupBy("model", "bucket").applyInPandas(count_pairs, "model int, bucket int, above double, pos long, neg long")
    pairs = pairs.toPandas().sort_values(["model", "bucket"])
    out = []
    for k in range(len(folds)):
        part = pairs[pairs["model"] == k]
        if part.empty:
            out.append((0, 0, None))
            continue
        pos, neg = part["pos"].to_numpy(dtype=float), part["neg"].to_numpy(dtype=float)
        above = (part["above"] + pos * (np.cumsum(neg) - neg)).sum()
        auc = 1.0 if not neg.sum() else 0.0 if not pos.sum() else float(above / (pos.sum() * neg.sum()))
        out.append((int(counts["n"][k]), int(counts["wrong"][k]), auc))
    return out
