"""Document quality by pairwise ranking.

Each preference pair holds a good and a bad document. A Bradley-Terry model
gives every document a strength, here a weighted sum of features of its text,
and makes the better one of a pair likely to win: logistic regression on the
difference of the two feature vectors. Documents below a quantile of the
strengths, the share of bad ones among the labelled, are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.training import held_out, labelled_sample
from vitrine.llm.words import NONSPACE, shingles, utf8, words
from vitrine.sources.tables import table_path

# Labelled documents the model is fitted on, and preference pairs drawn from them.
SAMPLE_ROWS = 20_000
PAIRS = 60_000

# Kinds of bytes whose shares describe a text.
_KINDS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:'\"()-?",
    b"!$%&*#@^~+=_",
    b"|<>{}[]\\/`",
    bytes(range(128, 256)),
)
_WIDTH = len(_KINDS) + 5
_KIND = np.zeros((256, len(_KINDS)))
for _i, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes), _i] = 1


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every row of ``documents`` by a model learned from two thirds of ``labels``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    labels = spark.read.parquet(table_path(root, "labels"))
    test = held_out("doc_id", 3, 1)
    model = fit(labelled_sample(docs, labels.where(~test), "quality", SAMPLE_ROWS))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def describe(text: np.ndarray | None) -> np.ndarray:
    """Features of a whole text: shares of kinds of characters, word lengths and repetition. Null counts as empty."""
    data = np.zeros(0, dtype=np.uint8) if text is None else text
    counts = sum((np.bincount(data[i : i + (1 << 20)], minlength=256) for i in range(0, len(data), 1 << 20)), np.zeros(256))
    shares = np.sqrt(counts @ _KIND / max(1, len(data)))
    hashes, starts, ends = words(data, NONSPACE)
    n = len(hashes)
    length = (ends - starts).mean() if n else 0.0
    again = (hashes[1:] == hashes[:-1]).mean() if n > 1 else 0.0
    threes = shingles(hashes, 3)
    repeated = 1 - len(np.unique(threes)) / len(threes) if len(threes) else 0.0
    return np.concatenate((shares, [np.log1p(n), np.log1p(length), np.sqrt(again), np.sqrt(repeated), float(n == 0)]))


class Ranking:
    """Feature weights, the strength below which a document is rejected, and the scale of the scores."""

    def __init__(self, centre: np.ndarray, weights: np.ndarray, threshold: float):
        self.centre, self.weights, self.threshold = centre, weights, threshold

    def strength(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.strength(features) - self.threshold, -30, 30)))


def fit(sample: DataFrame, pairs: int = PAIRS) -> Ranking:
    """Learn a ranking from ``sample (text, label)``; without both labels every document scores one half."""
    rows = sample.mapInArrow(_features("label"), "label INT, features ARRAY<DOUBLE>").collect()
    x = np.array([r.features for r in rows], dtype=np.float64).reshape(len(rows), _WIDTH)
    y = np.array([r.label for r in rows], dtype=int)
    order = np.lexsort((*x.T, y)) if len(y) else []
    x, y = x[order], y[order]
    good, bad = x[y == 1], x[y == 0]
    if not len(good) or not len(bad):
        return Ranking(np.zeros(_WIDTH), np.zeros(_WIDTH), 0.0)
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    draw = np.random.default_rng(0)
    ahead = (good[draw.integers(len(good), size=pairs)] - bad[draw.integers(len(bad), size=pairs)]) / spread
    weights = bradley_terry(ahead) / spread
    strengths = (x - centre) @ weights
    return Ranking(centre, weights, _gap(strengths, (y == 0).mean()))


def bradley_terry(ahead: np.ndarray, ridge: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Weights that make ``ahead``, winner's features less loser's, likely: Newton steps on the logistic loss."""
    w = np.zeros(ahead.shape[1])
    for _ in range(steps):
        lose = 1 / (1 + np.exp(np.clip(ahead @ w, -30, 30)))
        slope = ahead.T @ lose / len(ahead) - ridge * w
        curve = (ahead * (lose * (1 - lose))[:, None]).T @ ahead / len(ahead) + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _gap(strengths: np.ndarray, share: float) -> float:
    """A strength with ``share`` of the documents below it, midway between its neighbours."""
    ranked = np.sort(strengths)
    at = min(max(1, round(share * len(ranked))), len(ranked) - 1)
    return float(ranked[at - 1 : at + 1].mean())


def _features(keep: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [describe(text).tolist() for text in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch[keep].cast(pa.int32()), pa.array(features, pa.list_(pa.float64()))], [keep, "features"])

    return run


def score(docs: DataFrame, model: Ranking) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1; one half and above is kept. An existing ``score`` is replaced."""
    docs = docs.drop("score")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = utf8(batch.column(at).cast(pa.large_binary()))
            scores = model.score(np.array([describe(t) for t in text]).reshape(batch.num_rows, _WIDTH))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)
