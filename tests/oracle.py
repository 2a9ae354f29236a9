"""Independent references for tests: DuckDB over the Parquet tables, and an exact logistic fit in NumPy."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str, tables=("census_train", "census_test", "intake_lines")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def rows_equal(spark_rows, duck_rows, float_rel=1e-6):
    """Order-insensitive comparison with rounded floats."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=repr)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= float_rel * max(1.0, abs(u), abs(v)), (x, y)
            else:
                assert u == v, (x, y)


def vocab(series: pd.Series) -> list[str]:
    counts = series.dropna().value_counts()
    return [v for v, _ in sorted(counts.items(), key=lambda p: (-p[1], p[0]))]


def design(df: pd.DataFrame, numeric, blocks, vocabs, keep_unseen=False) -> np.ndarray:
    """Dense feature matrix: numeric columns, then one-hot blocks (index k < width sets slot k)."""
    cols = [df[c].astype(float).to_numpy() for c in numeric]
    for c in blocks:
        values = vocabs[c]
        width = len(values) if keep_unseen else len(values) - 1
        pos = {v: i for i, v in enumerate(values)}
        idx = df[c].map(pos)
        for k in range(width):
            cols.append((idx == k).astype(float).to_numpy())
    return np.column_stack(cols)


def fit_l2(x: np.ndarray, y: np.ndarray, reg: float, iters: int = 60):
    """Exact optimum of mean log-loss + reg/2 * sum((sigma_j w_j)^2) by Newton's method in standardised
    coordinates; returns (intercept, weights on the original scale, sigma)."""
    n, d = x.shape
    sigma = x.std(axis=0, ddof=1)
    live = sigma > 0
    mu = x.mean(axis=0)
    z = np.zeros_like(x)
    z[:, live] = (x[:, live] - mu[live]) / sigma[live]
    zz = np.column_stack([np.ones(n), z[:, live]])
    beta = np.zeros(zz.shape[1])
    pen = np.full(zz.shape[1], reg)
    pen[0] = 0.0
    for _ in range(iters):
        m = zz @ beta
        p = 1.0 / (1.0 + np.exp(-m))
        g = zz.T @ (p - y) / n + pen * beta
        h = (zz * (p * (1 - p))[:, None]).T @ zz / n + np.diag(pen) + 1e-12 * np.eye(zz.shape[1])
        step = np.linalg.solve(h, g)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    w_std = np.zeros(d)
    w_std[live] = beta[1:]
    w = np.zeros(d)
    w[live] = w_std[live] / sigma[live]
    b = beta[0] - np.sum(w[live] * mu[live])
    return b, w, sigma


def auc_brute(scores, labels) -> float:
    """Chance a random positive outscores a random negative, ties half, by sorting with average ranks."""
    s = pd.Series(np.asarray(scores, dtype=float))
    y = np.asarray(labels)
    n_pos, n_neg = int((y == 1).sum()), int((y == 0).sum())
    if n_neg == 0:
        return 1.0
    if n_pos == 0:
        return 0.0
    ranks = s.rank(method="average").to_numpy()
    return float((ranks[y == 1].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg))
