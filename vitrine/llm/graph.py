"""Connected components of a large edge list, as repeated joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import shared_root


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges (a, b)``: ``(node, component)``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Edges
    only ever shrink towards stars, so no step holds more rows than the input.
    Null ends are ignored; a node without an edge to another is left out.
    """
    shared_root(edges.sparkSession)
    links = _tidy(edges.select(F.col("a").alias("a"), F.col("b").alias("b"))).checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return (
                links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                .union(links.select("b", "b").distinct())
            )
        seen = state
        both = links.union(links.select("b", "a"))
        links = _tidy(_to_smallest(both, F.col("b") > F.col("a")))
        links = _tidy(_to_smallest(links, F.lit(True)).union(_smallest(links))).checkpoint()


def _tidy(edges: DataFrame) -> DataFrame:
    """Distinct edges that run from the larger node ``a`` to the smaller ``b``."""
    return (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("b"))


def _to_smallest(links: DataFrame, which) -> DataFrame:
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return links.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def union(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]`` in place; a set's label is its smallest member."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = labels[labels]
            if (up == labels).all():
                break
            labels[:] = up
