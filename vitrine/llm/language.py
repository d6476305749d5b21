"""Language identification in two steps: the family first, then the language within it.

Texts are described by the shares of their three-byte sequences. A linear
support vector machine per family picks the family; within it, one machine
for each pair of languages votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.training import held_out, labelled_sample
from vitrine.llm.words import LOWER, WORD, utf8
from vitrine.sources.tables import table_path

SAMPLE_ROWS = 6000
UNKNOWN = "und"

# Families by language code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "pl", "cs", "sk", "uk", "bg", "sr", "hr", "sl"),
}

_WIDTH = 1024


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every row of ``documents``, by a model learned from three quarters of them."""
    docs = spark.read.parquet(table_path(root, "documents"))
    test = held_out("doc_id", 4, 2)
    known = docs.where(~test)
    model = fit(labelled_sample(known, known.select("doc_id", "lang"), "lang", SAMPLE_ROWS))
    return predict(docs.select("doc_id", "text"), model).select("doc_id", test.alias("held_out"), "lang_pred", "score")


def describe(text: np.ndarray) -> np.ndarray:
    """Shares of hashed three-byte sequences of a whole text, with all that is no letter as a blank; length one."""
    counts = np.zeros(_WIDTH)
    for at in range(0, len(text), 1 << 20):
        low = LOWER[text[at : at + (1 << 20) + 2]]
        low = np.where(WORD[low] & ((low < 48) | (low > 57)), low, 32).astype(np.uint32)
        key = (low[:-2] * 65599 + low[1:-1] * 257 + low[2:]) * np.uint32(2654435761)
        counts += np.bincount((key[low[1:-1] != 32] >> 22).astype(np.int64), minlength=_WIDTH)
    shares = np.sqrt(counts)
    return shares / max(1e-9, np.sqrt((shares**2).sum()))


def separate(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 20) -> np.ndarray:
    """A linear support vector machine with squared hinge loss for labels 1 and -1: weights, then the offset."""
    x = np.hstack((x, np.ones((len(x), 1))))
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    w = np.zeros(x.shape[1])
    active = None
    for _ in range(steps):
        now = y * (x @ w) < 1
        if active is not None and (now == active).all():
            break
        active = now
        own = x[active] * weight[active][:, None]
        w = np.linalg.solve(own.T @ x[active] + ridge * np.eye(len(w)), own.T @ y[active])
    return w


class Languages:
    """Machines between families and between the languages of each."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        family = {code: name for name, codes in FAMILIES.items() for code in codes}
        self.languages = sorted(set(y.tolist()))
        of = np.array([family.get(v, v) for v in y.tolist()])
        self.families = {f: sorted(set(y[of == f].tolist())) for f in sorted(set(of.tolist()))}
        several = len(self.families) > 1
        self.between = {f: separate(x, np.where(of == f, 1.0, -1.0)) for f in self.families if several}
        self.within = {}
        for codes in self.families.values():
            for a, b in combinations(codes, 2):
                rows = (y == a) | (y == b)
                self.within[a, b] = separate(x[rows], np.where(y[rows] == a, 1.0, -1.0))

    def predict(self, features: np.ndarray) -> tuple[str, float]:
        """The language and how clearly it won, from 0 to 1."""
        x, sure = np.append(features, 1.0), 1.0
        family = next(iter(self.families))
        if self.between:
            margin = {f: float(w @ x) for f, w in self.between.items()}
            family = max(margin, key=margin.get)
            sure = _likelihood(margin[family])
        votes = {code: [0, 0.0] for code in self.families[family]}
        for a, b in combinations(votes, 2):
            margin = float(self.within[a, b] @ x)
            for code, own in ((a, margin), (b, -margin)):
                votes[code][0] += own > 0
                votes[code][1] += own
        best = max(votes, key=lambda code: votes[code])
        return best, sure * (_likelihood(votes[best][1] / (len(votes) - 1)) if len(votes) > 1 else 1.0)


def _likelihood(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(3 * margin, -30, 30))))


def fit(sample: DataFrame) -> Languages | None:
    """Learn from ``sample (text, label)``; None if it is empty."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [None if t is None else describe(t).astype(np.float32).tobytes() for t in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(own, pa.binary())], ["label", "features"])

    rows = sample.mapInArrow(features, "label STRING, features BINARY").where("features IS NOT NULL").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.label, bytes(r.features)))
    x = np.stack([np.frombuffer(r.features, dtype=np.float32) for r in rows]).astype(np.float64)
    return Languages(x, np.array([r.label for r in rows]))


def predict(docs: DataFrame, model: Languages | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs (doc_id, text)``.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if nothing was learned.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                model.predict(describe(t)) if model and letters else (UNKNOWN, 0.0)
                for t, letters in zip(utf8(batch["text"]), batch["letters"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return texts.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred STRING, score DOUBLE")
