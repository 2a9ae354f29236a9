"""Distributed union-find over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtab.llm.staging import staged


def connected(links: DataFrame) -> DataFrame:
    """Components of the undirected links (a, b): one row (node, component) for each linked node.

    ``component`` is the smallest node reachable.  Alternating star contractions halve the distance to that
    node in each pass; every pass is joins and minimum aggregations, so no task ever holds a component.
    Links from a node to itself and repeated links are allowed; without links the result is empty.
    """
    edges = staged(_ordered(links.select(F.col("a").alias("u"), F.col("b").alias("v"))), "links")
    seen = None
    while (mark := _fingerprint(edges)) != seen:
        seen = mark
        edges = staged(_small_star(_large_star(edges)), "stars")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _fingerprint(edges: DataFrame):
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one of the node and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    # Only a node's larger neighbours move, and those are the rows that name it as v.
    moved = edges.join(least.withColumnRenamed("u", "v"), "v", "left")
    return moved.select("u", F.coalesce("m", "v").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _ordered(moved.unionByName(least.withColumnRenamed("m", "v")))
