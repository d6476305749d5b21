"""Ranked full-text search with exact scores, over ball trees of sparse vectors.

A document's vector holds, for each term that some query asks for, what the
term adds to its score, so the score is the inner product with the query's set
of terms. Documents are kept in trees of balls. A ball's centre and radius
bound the score of everything inside it, and so do the largest values of the
query's terms in it, which say more where documents have few terms in common.
A query walks the most promising balls first and stops once no ball can hold a
better document than it has already. Scores are whole numbers and are computed
exactly at the leaves.

Texts are read once. Trees are built where the vectors lie, so only the best
documents of each task travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vitrine.llm.words import utf8, words
from vitrine.session import shared_root
from vitrine.sources.tables import table_path

TOP = 50
# Query text that is searched for at a time; more takes more passes.
PASS_BYTES = 1 << 18
# Terms of the documents in one tree, numbers that describe its balls, and documents in a leaf, if that allows it.
TREE_TERMS = 1 << 21
TREE_BOUNDS = 1 << 22
LEAF = 64


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 ``documents`` that rank highest for each ``benchmark`` item."""
    return search(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")), TOP)


def search(docs: DataFrame, queries: DataFrame, k: int, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs (doc_id, text)`` for each of ``queries (item_id, text)``.

    Returns ``item_id, rank, doc_id, score``; only scores above 0 count, and
    equal ones go by the smaller id. Terms are runs of letters, digits and
    characters outside ASCII; only A to Z are lower-cased, and each term of a
    query counts once. A null text has no terms. Rows of one ``item_id`` are
    one query; those without an id are ignored. A row of ``docs`` without an
    id counts in the statistics and is never found. Without documents or
    queries there are no rows. Terms are told apart by 64-bit hashes.
    """
    shared_root(docs.sparkSession)
    broadcast = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    item_type = queries.schema["item_id"].dataType
    schema = f"item_id {item_type.simpleString()}, doc_id LONG, score LONG"
    found = None
    for items in _passes(queries, pass_bytes):
        known = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *items.values()]))
        vectors = texts.mapInArrow(_counter(broadcast(known)), "doc_id LONG, n LONG, terms BINARY, counts BINARY").checkpoint()
        n_docs, n_words, having = _statistics(vectors, len(known))
        weights = term_weights(n_docs, having)
        asked = {item: np.searchsorted(known, terms) for item, terms in items.items()}
        best = vectors.where("doc_id IS NOT NULL").mapInArrow(_searcher(broadcast((asked, weights, n_docs, n_words)), k, to_arrow_type(item_type)), schema)
        found = best if found is None else found.union(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _passes(queries: DataFrame, pass_bytes: int) -> Iterator[dict]:
    """The distinct terms of each query, in sets of bounded size; one empty set if there are no queries."""
    items = queries.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", F.col("text").cast("binary").alias("text"))
    passes = 1 + (items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // pass_bytes
    for i in range(passes):
        terms: dict = {}
        for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect():
            own = words(np.frombuffer(r.text, dtype=np.uint8))[0]
            terms[r.item_id] = np.union1d(terms.get(r.item_id, own), own)
        yield terms


def _counter(known):
    """Count the words of each text, and those among the known terms by term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(known.value)
        for batch in batches:
            n, terms, counts = [], [], []
            for text in utf8(batch["text"]):
                hashes = words(text)[0]
                at = np.searchsorted(known.value, hashes)
                at[at == size] = 0
                own, count = np.unique(at[known.value[at] == hashes] if size else at[:0], return_counts=True)
                n.append(len(hashes))
                terms.append(own.astype(np.int32).tobytes())
                counts.append(count.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                ["doc_id", "n", "terms", "counts"],
            )

    return run


def _statistics(vectors: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Documents with words, all their words, and how many documents have each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having = np.zeros(size, dtype=np.int64)
        for batch in batches:
            having += np.bincount(np.concatenate([np.zeros(0, dtype=np.int32), *(np.frombuffer(t.as_py(), dtype=np.int32) for t in batch["terms"])]), minlength=size)
        some = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(having[some])], ["term", "docs"])

    n_docs, n_words = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = np.zeros(size, dtype=np.int64)
    for r in vectors.select("terms").mapInArrow(run, "term LONG, docs LONG").groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        having[r.term] = r.docs
    return n_docs, n_words, having


def term_weights(n_docs: int, having: np.ndarray) -> np.ndarray:
    """What a term is worth: the more, the fewer of the documents have it."""
    return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * having + 1))).astype(np.int64)


def impacts(counts: np.ndarray, n: np.ndarray, n_docs: int, n_words: int) -> np.ndarray:
    """How much of its weight a term adds, by its occurrences and the length ``n`` of the document, in millionths."""
    length = 50 + 50 * n * n_docs // n_words
    return 1_000_000_000 * counts // (1000 * counts + 20 * length)


class Vectors:
    """Sparse rows end to end: terms and what they add; ``ids`` names the rows."""

    def __init__(self, ids: np.ndarray, size: np.ndarray, terms: np.ndarray, adds: np.ndarray):
        self.ids, self.size, self.terms, self.adds = ids, size, terms, adds
        self.start = np.cumsum(size) - size

    def take(self, rows: np.ndarray) -> Vectors:
        size = self.size[rows]
        at = np.repeat(self.start[rows] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return Vectors(self.ids[rows], size, self.terms[at], self.adds[at])

    def dots(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.adds * dense[self.terms], self.start)

    def row(self, i: int, width: int) -> np.ndarray:
        own = slice(self.start[i], self.start[i] + self.size[i])
        return np.bincount(self.terms[own], self.adds[own], width)


class BallTree:
    """Balls over sparse vectors of at least one term each; each is halved towards two distant rows until it is a leaf."""

    # Relative error that sums of doubles stay below by far.
    ROUNDING = 1e-9

    def __init__(self, vectors: Vectors, width: int, leaf: int = LEAF):
        self.width = width
        self.leaf = max(leaf, 4 * len(vectors.ids) * width // TREE_BOUNDS)
        self.centres, self.radii, self.largest, self.below = [], [], [], []
        self._add(vectors)
        # By term, so that a query reads a few whole rows.
        self.centres, self.largest = np.array(self.centres).T.copy(), np.array(self.largest).T.copy()
        self.radii = np.array(self.radii)

    def _add(self, v: Vectors) -> int:
        node = len(self.below)
        centre = np.bincount(v.terms, v.adds, self.width) / len(v.ids)
        squares = np.add.reduceat(v.adds.astype(np.float64) ** 2, v.start)
        apart = squares - 2 * v.dots(centre) + centre @ centre
        # The difference of large squares may have lost its last digits.
        self.radii.append(np.sqrt(np.maximum(apart, 0).max() + self.ROUNDING * (squares.max() + centre @ centre)))
        self.centres.append(centre)
        self.largest.append(np.zeros(self.width, dtype=np.int64))
        self.below.append(None)
        if len(v.ids) <= self.leaf:
            leaf = self.below[node] = Leaf(v)
            self.largest[node][leaf.terms] = np.maximum.reduceat(leaf.adds, leaf.ends[:-1])
            return node
        one = v.row(int(apart.argmax()), self.width)
        other = v.row(int((squares - 2 * v.dots(one)).argmax()), self.width)
        side = 2 * v.dots(other - one) - other @ other + one @ one
        right = side > 0
        if min(right.sum(), (~right).sum()) * 16 < len(side):
            right = np.zeros(len(side), dtype=bool)
            right[np.argsort(side, kind="stable")[len(side) // 2 :]] = True
        self.below[node] = [self._add(v.take(np.flatnonzero(half))) for half in (~right, right)]
        self.largest[node] = np.maximum(*(self.largest[i] for i in self.below[node]))
        return node

    def bounds(self, terms: np.ndarray) -> np.ndarray:
        """What no document of each ball can score more than."""
        round_ball = self.centres[terms].sum(axis=0) + np.sqrt(len(terms)) * self.radii
        return np.minimum(round_ball * (1 + self.ROUNDING) + 1, self.largest[terms].sum(axis=0))

    def search(self, terms: np.ndarray, best: Best) -> int:
        """Offer ``best`` every document that may be among the best for the terms; returns how many were scored."""
        bounds = self.bounds(terms).tolist()
        ahead, scored = [(-bounds[0], 0)], 0
        while ahead and -ahead[0][0] >= best.least:
            below = self.below[heappop(ahead)[1]]
            if isinstance(below, Leaf):
                best.offer(below.ids, below.scores(terms))
                scored += len(below.ids)
            else:
                for node in below:
                    heappush(ahead, (-bounds[node], node))
        return scored


class Leaf:
    """The vectors of a few documents, by term."""

    def __init__(self, v: Vectors):
        order = np.argsort(v.terms, kind="stable")
        self.ids, self.rows, self.adds = v.ids, np.repeat(np.arange(len(v.ids)), v.size)[order], v.adds[order]
        self.terms, start = np.unique(v.terms[order], return_index=True)
        self.ends = np.append(start, len(order))

    def scores(self, terms: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.ids), dtype=np.int64)
        at = np.searchsorted(self.terms, terms)
        at = at[at < len(self.terms)]
        for i in at[self.terms[at] == terms[: len(at)]]:
            own = slice(self.ends[i], self.ends[i + 1])
            total[self.rows[own]] += self.adds[own]
        return total


class Best:
    """The ``k`` best documents so far; ``least`` is the score that another one has to reach."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.ids = self.scores = np.zeros(0, dtype=np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.concatenate((self.ids, ids[good])), np.concatenate((self.scores, scores[good]))
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.k:
                self.least = max(1, int(self.scores[-1]))


def _searcher(plan, k: int, item_type: pa.DataType):
    """Search tree after tree of a task's documents; each starts from the best of those before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights, n_docs, n_words = plan.value
        best = {item: Best(k) for item in asked}
        for ids, n, terms, counts in _trees(batches):
            size = np.array([len(t) for t in terms])
            terms, counts = np.concatenate(terms), np.concatenate(counts).astype(np.int64)
            adds = weights[terms] * impacts(counts, np.repeat(n, size), n_docs, n_words)
            tree = BallTree(Vectors(ids, size, terms, adds), len(weights))
            for item, own in asked.items():
                tree.search(own, best[item])
        for item, b in best.items():
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(b.ids), item_type), pa.array(b.ids), pa.array(b.scores)], ["item_id", "doc_id", "score"])

    return run


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Documents that have known terms, in groups of bounded size."""
    ids, n, terms, counts, held = [], [], [], [], 0
    for batch in batches:
        for i, words, t, c in zip(*(batch[name].to_pylist() for name in ("doc_id", "n", "terms", "counts"))):
            if not t:
                continue
            ids.append(i)
            n.append(words)
            terms.append(np.frombuffer(t, dtype=np.int32))
            counts.append(np.frombuffer(c, dtype=np.int32))
            held += len(terms[-1])
            if held >= TREE_TERMS:
                yield np.array(ids), np.array(n), terms, counts
                ids, n, terms, counts, held = [], [], [], [], 0
    if ids:
        yield np.array(ids), np.array(n), terms, counts
