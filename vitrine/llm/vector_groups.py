"""Groups of nearly equal embeddings, by cross-polytope hashing.

A vector is rotated at random, by sign flips and fast Hadamard transforms, and
hashed to the axis that it then lies closest to. Vectors at a small angle
mostly share that axis, or the next best one, so each vector goes to the
buckets of its best few axes. Several hashes in a row name a bucket, and
several tables of buckets make it all but certain that two similar vectors
meet. Their exact cosine decides.

Pairs never leave a task, only their number for each vector and the links that
join groups. Equal vectors count as one until the end.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.graph import components, union
from vitrine.llm.words import mix
from vitrine.session import shared_root
from vitrine.sources.tables import table_path

COSINE = 0.98
# Chance that two vectors exactly at the limit share no bucket; for closer ones it is smaller still.
MISS = 1e-5
# Vectors of one bucket that are compared in one task, and copies of vectors per task group.
BLOCK = 2000
PART_ROWS = 50_000

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal vectors of one label in ``embeddings``: links, group and whether a row stays."""
    return similar_vectors(spark.read.parquet(table_path(root, "embeddings")))


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, miss: float = MISS) -> DataFrame:
    """Link rows of ``vectors (vec_id, embedding, label)`` with equal labels and a cosine of ``cosine`` or more.

    Returns one row per input row: ``vec_id``; ``n_links``, how many other
    rows it is linked with; ``component_id``, the smallest id reachable over
    links; ``kept``, whether that is its own. Rows with a null id or label, and
    null, empty and zero vectors and those with a null or non-finite component,
    link with nothing; nor do vectors of different length. A row without an id
    has no group and stays. Rows that repeat an id are vectors of their own.
    Other columns are not read.
    """
    shared_root(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    equal = (
        rows.where(usable)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("ref", F.xxhash64("label", "embedding"))
        .checkpoint()
    )
    n, length = equal.agg(F.count("*"), F.max(F.size("embedding"))).first()
    tables = Tables.planned(n, length or 1, cosine, miss)

    def hashed(batches):
        for batch in batches:
            keys = tables.keys(_matrix(batch["embedding"], tables.width), batch["kind"].to_numpy())
            offsets = np.arange(len(keys) + 1, dtype=np.int32) * keys[:1].size
            lists = pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["ref"], lists], ["ref", "keys"])

    kind = F.xxhash64("label", F.size("embedding")).alias("kind")
    placed = equal.select("ref", "embedding", kind).mapInArrow(hashed, "ref LONG, keys ARRAY<LONG>").select("ref", F.explode("keys").alias("bucket"))
    several = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    cells = _cells(placed.join(several, "bucket"))
    parts = 1 + n * tables.copies // PART_ROWS
    compared = (
        cells.join(equal.select("ref", "first_id", "copies", "embedding", kind), "ref")
        .withColumn("part", F.pmod("cell", F.lit(parts)))
        .groupBy("part")
        .applyInArrow(_comparer(tables, cosine), "ref LONG, links LONG, a LONG, b LONG")
        .checkpoint()
    )
    group = components(compared.select("a", "b"))
    links = compared.groupBy("ref").agg(F.sum("links").alias("links"))
    found = (
        equal.join(links, "ref", "left")
        .join(group.withColumnRenamed("node", "first_id"), "first_id", "left")
        .where("copies > 1 OR links > 0")
        .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first_id").alias("component"))
    )
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    # Only rows that can link look for their group, so that a null is no key.
    return rows.withColumn("usable", F.coalesce(usable, F.lit(False))).join(
        found.withColumn("usable", F.lit(True)), ["usable", "label", "embedding"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def _cells(placed: DataFrame) -> DataFrame:
    """Add the ``cell`` in which rows of a bucket are compared.

    A large bucket is cut into blocks. A row goes to one cell for each block,
    its own one included, so that any two rows meet in exactly one cell.
    """
    blocks = F.when(F.col("members") <= BLOCK, 1).otherwise(F.ceil(F.col("members") / F.lit(BLOCK // 2))).cast("int")
    pair = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    return (
        placed.withColumn("blocks", blocks)
        .withColumn("block", F.pmod("ref", "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("ref", "bucket", "block", (F.col("block") != F.col("other")).alias("mixed"), pair.alias("cell"))
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles, filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    size = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


@lru_cache(maxsize=None)
def _signs(width: int, number: int) -> np.ndarray:
    """Random signs of three flips, the same in every task."""
    return np.random.default_rng((width, number)).choice([-1.0, 1.0], (3, width))


def rotate(x: np.ndarray, number: int) -> np.ndarray:
    """The random rotation of that number, up to a factor: three rounds of sign flips and a Hadamard transform."""
    for signs in _signs(x.shape[1], number):
        x, half = x * signs, 1
        while half < x.shape[1]:
            pair = x.reshape(len(x), -1, 2, half)
            x = np.stack((pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]), axis=2).reshape(len(x), -1)
            half *= 2
    return x


class Tables:
    """Hash tables of a given number; a bucket is named by ``hashes`` axes."""

    # Of a vector's hashes, the least certain ones for which the second best axis is tried too.
    FLIPS = 2

    def __init__(self, width: int, hashes: int, tables: int):
        self.width, self.hashes, self.tables = width, hashes, tables
        self.probes = 1 << min(self.FLIPS, hashes)
        self.copies = tables * self.probes

    @classmethod
    def planned(cls, n: int, length: int, cosine: float, miss: float) -> Tables:
        """About as many buckets as vectors, and tables until a pair at the limit is missed with a chance of ``miss``."""
        width = max(2, 1 << (length - 1).bit_length())
        hashes = max(1, round(np.log(max(n, 2)) / np.log(2 * width)))
        draw = np.random.default_rng(0)
        a, b = draw.standard_normal((2, 4000, length))
        b -= a * ((a * b).sum(axis=1) / (a * a).sum(axis=1))[:, None]
        size = np.sqrt((a * a).sum(axis=1) / np.maximum((b * b).sum(axis=1), 1e-300))[:, None]
        near = np.zeros((2, 4000, width))
        near[:, :, :length] = a, cosine * a + np.sqrt(1 - cosine**2) * size * b
        x, y = (cls(width, hashes, 1).keys(v, np.zeros(4000, dtype=np.int64))[:, 0] for v in near)
        meet = (x[:, :, None] == y[:, None, :]).any(axis=(1, 2)).mean()
        return cls(width, hashes, 1 if meet == 1 else int(np.ceil(np.log(miss) / np.log(1 - max(meet, 0.05)))))

    def keys(self, vectors: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """The buckets of each vector: rows by tables by probes. Vectors of another ``kind`` have other buckets."""
        out = np.empty((len(vectors), self.tables, self.probes), dtype=np.uint64)
        every = np.arange(len(vectors))
        for table in range(self.tables):
            axes, doubt = np.empty((2, self.hashes, len(vectors)), dtype=np.uint64), np.empty((self.hashes, len(vectors)))
            for h in range(self.hashes):
                x = rotate(vectors, table * self.hashes + h)
                size = np.abs(x)
                for choice in range(2):
                    best = size.argmax(axis=1)
                    axes[choice, h] = 2 * best + (x[every, best] > 0)
                    doubt[h] = size[every, best] if not choice else size[every, best] / doubt[h]
                    size[every, best] = -1
            flip = np.argsort(-doubt, axis=0, kind="stable")[: self.FLIPS]
            for probe in range(self.probes):
                chosen = axes[0].copy()
                for bit, h in enumerate(flip):
                    if probe >> bit & 1:
                        chosen[h, every] = axes[1, h, every]
                name = mix(kind.view(np.uint64) + np.uint64(table))
                for axis in chosen:
                    name = mix(name + axis + np.uint64(1))
                out[:, table, probe] = name
        return out


def first_shared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Of the buckets that two vectors share, the one with the smallest name, for each pair of rows."""
    least = np.full(len(x), _NONE)
    for table in range(x.shape[1]):
        for probe in range(x.shape[2]):
            both = (x[:, table, probe, None] == y[:, table]).any(axis=1)
            least[both] = np.minimum(least[both], x[both, table, probe])
    return least


def _comparer(tables: Tables, cosine: float):
    """Count each vector's links in the cells of a part, and join linked vectors to the smallest one.

    A pair that meets in several buckets counts in the first of them only.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("cell")
        cell, ref, copies = (table[c].to_numpy() for c in ("cell", "ref", "copies"))
        bucket, block, mixed = table["bucket"].to_numpy().view(np.uint64), table["block"].to_numpy(), table["mixed"].to_numpy()
        first, kind = table["first_id"].to_numpy(), table["kind"].to_numpy()
        vectors = _matrix(table["embedding"], tables.width)
        # Scaled first, so that no square overflows or vanishes.
        unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
        links, ids = np.zeros(len(ref), dtype=np.int64), np.unique(first)
        node, labels = np.searchsorted(ids, first), np.arange(len(ids))
        cuts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True])))
        for a, b in zip(cuts, cuts[1:]):
            near = np.triu(unit[a:b] @ unit[a:b].T >= cosine, 1)
            if mixed[a]:
                near &= block[a:b, None] != block[a:b]
            i, j = np.nonzero(near)
            if not len(i):
                continue
            keys = tables.keys(vectors[a:b], kind[a:b])
            for at in range(0, len(i), 100_000):
                x, y = i[at : at + 100_000], j[at : at + 100_000]
                here = (first_shared(keys[x], keys[y]) == bucket[a]) & (kind[a + x] == kind[a + y])
                x, y = a + x[here], a + y[here]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
                union(labels, node[x], node[y])
        linked = links > 0
        return pa.table({"ref": ref[linked], "links": links[linked], "a": first[linked], "b": ids[labels[node[linked]]]})

    return run
