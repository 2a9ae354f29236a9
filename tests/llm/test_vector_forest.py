import numpy as np
import pytest

import mixtab.llm.vector_forest as forest
from tests.conftest import data_dir


def by_brute_force(rows):
    """vec position -> (links, smallest reachable vec_id)."""
    usable = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    x = np.array([rows[i][1] for i in usable], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([rows[i][2] for i in usable])
    near = (x @ x.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    root = np.array([rows[i][0] for i in usable])
    while True:
        new = np.minimum(root, np.where(near, root[None, :], 2**62).min(axis=1))
        if (new == root).all():
            break
        root = new
    out = {i: (0, r[0]) for i, r in enumerate(rows)}
    return out | {i: (int(n), int(r)) for i, n, r in zip(usable, near.sum(axis=1), root)}


def compare(df, recall):
    rows = [(r.vec_id, r.embedding, r.label) for r in df.select("vec_id", "embedding", "label").collect()]
    want = by_brute_force(rows)
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in forest.linked_vectors(df).collect())
    expected = sorted((rows[i][0], *v) for i, v in want.items())
    if recall == 1:
        assert got == expected
    assert recall * sum(n for _, n, _ in expected) <= sum(n for _, n, _ in got) <= sum(n for _, n, _ in expected)
    assert len(got) == len(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_finds_the_links_of_brute_force(spark, folder, monkeypatch):
    if folder == "sf0.1":  # several levels and several tiles
        monkeypatch.setattr(forest, "LEAF", 150)
        monkeypatch.setattr(forest, "TILE", 40)
    compare(spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet"), 1 if folder == "sf0.01" else 0.98)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, [1.0, 0.0], None), (6, None, 1)]
    rows += [(7, [0.0, 0.0], 1), (8, [None, 1.0], 1), (9, [float("nan"), 1.0], 1), (10, [float("inf"), 1.0], 1), (11, [], 1), (12, [1.0, 0.1], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    compare(df, 1)
    assert forest.linked_vectors(df.limit(0)).count() == 0
