"""Near copies among embeddings: a forest of random-projection trees with overlap finds who is compared."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtab.llm.components import connected
from mixtab.llm.staging import staged

COSINE = 0.93
#: Vectors nearer than this to a split go down both sides (unit vectors; scaled by the root of the dimensions).
OVERLAP = 0.25
TREES = 6
#: Vectors that a leaf should hold, and that one comparison takes from it at a time.
LEAF, TILE = 2000, 1000
#: Most vectors that the splits are fitted on; all vectors go through the trees.
FITTED_ON = 20_000

_USABLE = """label is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)
             and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept (the vector names its component).

    Vectors with the same label link from a cosine of 0.93.  Null, zero and unusual vectors (null or non-finite
    components) and those without a label link with nothing; vectors of different lengths never link.  Equal
    vectors go through the trees as one and count as links of each other.
    """
    keyed = vectors.select(
        "vec_id", F.when(F.expr(_USABLE), F.xxhash64("label", "embedding")).alias("key"), "label", "embedding"
    )
    groups = keyed.where("key is not null").groupBy("key").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("least")
    )
    groups = staged(groups, "vectors")
    found = staged(_compared(_in_leaves(groups)), "found")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    roots = connected(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    joined = groups.select("key", "copies", "least").join(links, "key", "left").join(roots.toDF("key", "root"), "key", "left")
    joined = staged(joined.withColumn("root", F.coalesce("root", "key")), "roots")
    ids = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    known = joined.join(ids, "root").select("key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = keyed.select("vec_id", "key").join(known, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return out.withColumn("kept", F.expr("vec_id <=> component_id"))


def _unit(vectors, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _trees(sample: np.ndarray, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each tree a random direction for every inner node, and the median of the sample's vectors there."""
    rng = np.random.default_rng(7)
    out = []
    for _ in range(TREES):
        # Below a depth where the sample is spent, a node splits at 0, which halves unit vectors at random.
        directions, medians = rng.standard_normal((depth, sample.shape[1])), np.zeros(2**depth)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        node = np.ones(len(sample), np.int64)
        for direction in directions:
            along = sample @ direction
            for n in np.unique(node):
                if (node == n).sum() >= 10:
                    medians[n] = np.median(along[node == n])
            node = 2 * node + (along > medians[node])
        out.append((directions, medians))
    return out


def _in_leaves(groups: DataFrame) -> DataFrame:
    """Each vector with the numbers of all its leaves."""
    total, width = groups.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = width or 1
    depth = min(20, max(0, int(np.ceil(np.log2(max(total, 1) / LEAF)))))
    drawn = groups.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < FITTED_ON / max(total, 1) * (1 << 30))
    sample = [r.embedding for r in drawn.select("embedding").toLocalIterator()] if depth else []
    trees = _trees(_unit(sample, width) if sample else np.zeros((0, width)), depth)
    overlap = OVERLAP / np.sqrt(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _unit(batch.column("embedding").to_pylist(), width)
            rows, leaves = [], []
            for t, (directions, medians) in enumerate(trees):
                row, node = np.arange(len(x)), np.ones(len(x), np.int64)
                for direction in directions:
                    beyond = (x @ direction)[row] - medians[node]
                    left, right = beyond <= overlap, beyond > -overlap
                    row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
                rows.append(row)
                leaves.append(node + (t << (depth + 1)))
            row, leaf = np.concatenate(rows), np.concatenate(leaves)
            order = np.lexsort((leaf, row))
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(x)))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf[order]))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "leaves"])

    plain = groups.select("key", "label", F.col("embedding").cast("array<double>").alias("embedding"), "copies")
    kind = f"key long, label {groups.schema['label'].dataType.simpleString()}, embedding array<double>, copies long, leaves array<long>"
    return staged(plain.mapInArrow(run, kind), "leaves")


def _compared(routed: DataFrame) -> DataFrame:
    """Links and the smallest linked key of each vector, from every tile of every leaf.

    A leaf is compared tile by tile, so a large one becomes many small tasks; no pair leaves them.
    """
    rows = routed.withColumns({"leaf": F.explode("leaves"), "dims": F.size("embedding")})
    of = ["label", "dims", "leaf"]
    sizes = rows.groupBy(*of).agg(F.ceil(F.count("*") / TILE).alias("parts"))
    parted = rows.join(sizes, of).withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")))
    tiled = parted.withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)"))).withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    )
    return tiled.groupBy(*of, "low", "high").applyInPandas(_tile, "key long, links long, root long")


def _tile(rows: pd.DataFrame) -> pd.DataFrame:
    low, high, leaf = (rows[c].iloc[0] for c in ("low", "high", "leaf"))
    key, copies = rows["key"].to_numpy(), rows["copies"].to_numpy()
    x = _unit(rows["embedding"].to_list(), len(rows["embedding"].iloc[0]))
    near = x @ x.T >= COSINE
    np.fill_diagonal(near, False)
    if low != high:
        part = rows["part"].to_numpy()
        near &= part[:, None] != part[None, :]
    # A pair that also shares an earlier leaf is counted there.
    earlier = [v[v < leaf] for v in rows["leaves"]]
    names, at = np.unique(np.concatenate(earlier), return_inverse=True)
    if len(names):
        inside = np.zeros((len(rows), len(names)), np.float32)
        inside[np.repeat(np.arange(len(rows)), [len(v) for v in earlier]), at] = 1
        near &= inside @ inside.T == 0
    root, before = key.copy(), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1))
    linked = near.any(axis=1)
    return pd.DataFrame({"key": key, "links": near @ copies, "root": root})[linked]
