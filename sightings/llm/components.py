"""Connected components, within an array and over a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightings.llm.staging import written


def forest(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The root of each node once the links left-right are added; a root is the lowest member."""
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        left, right = left[apart], right[apart]
        np.minimum.at(roots, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(roots, up := roots[roots]):
            roots = up


def connected(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of `links` (u, v); the root is the lowest node reached.

    Each pass links a node's higher neighbours, then its lower ones, to the lowest of them, until
    every component is a star. Both steps take a minimum per node with partial aggregation and
    join it back, so a node with very many links is split over tasks. The number of passes grows
    with the logarithm of the longest chain.
    """
    edges = written(_oriented(links), "links")
    before = None
    while before != (now := _checksum(edges)):
        before = now
        edges = written(_lower_star(_higher_star(edges)), "links")
    stars = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _oriented(links: DataFrame) -> DataFrame:
    """Each link once, from the higher node to the lower."""
    return (
        links.where("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _higher_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    return _oriented(both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")))


def _lower_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return _oriented(moved.unionByName(lowest.withColumnRenamed("low", "v")))


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
