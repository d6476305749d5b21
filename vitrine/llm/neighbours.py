"""Approximate nearest neighbours by inner product, with a forest of hash prefixes.

Each tree gives a vector a long hash string and keeps the strings sorted, so
all vectors that share a prefix with a query stand side by side. The search
starts at the longest prefixes and climbs all trees together, one character at
a time, until it has enough candidates; exact inner products rank them.

A character names the largest of a few random projections and its sign, which
tells near from far better than single sign bits do.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.sources.tables import table_path

TREES = 120
CHARACTERS = 8
# Share of the vectors that become candidates of a query. Found by measuring recall on vectors without structure.
CANDIDATES = 0.45
# Vectors of one forest, and queries that search it in one task.
FOREST_ROWS = 8192
QUERY_ROWS = 4096

_PROJECTIONS = 8


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one."""
    return nearest(spark.read.parquet(table_path(root, "embeddings")), F.col("vec_id") % 20 == 0, 20)


def nearest(vectors: DataFrame, query: Column, k: int, candidates: float = CANDIDATES, trees: int = TREES) -> DataFrame:
    """The ``k`` largest inner products of each row of ``vectors (vec_id, embedding)`` that meets ``query``.

    Returns ``query_id, rank, vec_id, score``; equal scores go by the smaller
    id. Null and zero vectors and those with a null or non-finite component
    take no part, nor do rows without an id; vectors of different length don't
    meet. Of equal vectors only the ``k + 1`` smallest ids can be an answer, so
    a vector that many rows share costs no more than others.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), query.alias("asks")
    )
    rows = rows.where(usable & F.exists("embedding", lambda x: x != 0)).withColumn("length", F.size("embedding"))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    stored = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    asking = rows.where("asks")
    forests = 1 + rows.count() // FOREST_ROWS
    groups = 1 + asking.count() // QUERY_ROWS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    columns = ["length", "forest", "asked", "vec_id", "embedding"]
    stored = stored.withColumn("forest", own(forests)).withColumn("asked", every(groups)).select(columns)
    asking = asking.withColumn("asked", own(groups)).withColumn("forest", every(forests)).select(columns)
    cell = ["length", "forest", "asked"]

    def search(stored: pa.Table, asking: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(stored) and len(asking):
            ids, vectors = _matrix(stored)
            forest = Forest(vectors, trees)
            for query_id, query, near in zip(*_matrix(asking), forest.candidates(_matrix(asking)[1], candidates, k + 1)):
                near = near[ids[near] != query_id]
                score = vectors[near] @ query
                if len(near) > k:
                    best = score >= np.partition(score, len(score) - k)[len(score) - k]
                    near, score = near[best], score[best]
                order = np.lexsort((ids[near], -score))[:k]
                found.append((np.full(len(order), query_id), ids[near[order]], score[order]))
        query_id, vec_id, score = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    found = stored.groupBy(*cell).cogroup(asking.groupBy(*cell)).applyInArrow(search, "query_id LONG, vec_id LONG, score DOUBLE")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["vec_id"].to_numpy(), flat.reshape(len(table), -1)


@lru_cache(maxsize=4)
def _directions(length: int, trees: int) -> np.ndarray:
    """Random directions, the same in every task."""
    return np.random.default_rng(length).standard_normal((trees, length, CHARACTERS * _PROJECTIONS)).astype(np.float32)


class Forest:
    """Sorted hash strings of a set of vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int):
        self.size, self.trees = len(vectors), trees
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of each vector in each tree, four bits a character."""
        out = np.zeros((self.trees, len(vectors)), dtype=np.uint64)
        narrow = vectors.astype(np.float32)
        for tree, directions in enumerate(_directions(vectors.shape[1], self.trees)):
            along = (narrow @ directions).reshape(len(vectors), CHARACTERS, _PROJECTIONS)
            largest = np.abs(along).argmax(axis=2)
            sign = np.take_along_axis(along, largest[:, :, None], axis=2)[:, :, 0] > 0
            for character in (2 * largest + sign).astype(np.uint64).T:
                out[tree] = (out[tree] << np.uint64(4)) | character
        return out

    def candidates(self, queries: np.ndarray, share: float, least: int):
        """For each query the numbers of the vectors found on the way up: at least ``share`` of all and ``least``, if there are so many."""
        wanted, strings = min(self.size, max(int(np.ceil(share * self.size)), least)), self.strings(queries)
        low = np.zeros((CHARACTERS + 1, self.trees, len(queries)), dtype=np.int32)
        high = np.full_like(low, self.size)
        for length in range(1, CHARACTERS + 1):
            rest = np.uint64(4 * (CHARACTERS - length))
            first = (strings >> rest) << rest
            for tree in range(self.trees):
                low[length, tree] = np.searchsorted(self.sorted[tree], first[tree])
                high[length, tree] = np.searchsorted(self.sorted[tree], first[tree] + (np.uint64(1) << rest))
        enough = (high - low).sum(axis=1) >= wanted
        for q in range(len(queries)):
            length = int(np.flatnonzero(enough[:, q])[-1])
            seen = np.zeros(self.size, dtype=bool)
            while True:
                for tree in range(self.trees):
                    seen[self.order[tree, low[length, tree, q] : high[length, tree, q]]] = True
                    if tree % 8 == 7 and np.count_nonzero(seen) >= wanted:
                        break
                if np.count_nonzero(seen) >= wanted:
                    break
                length -= 1
            yield np.flatnonzero(seen)
