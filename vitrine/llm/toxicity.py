"""Toxicity by a weighted lexicon, matched in one pass over each text.

Texts are folded first: letters of other alphabets that look Latin, and
digits and signs that stand for letters, become those letters. The lexicon
holds whole words and word beginnings; labelled documents give their weights.
An Aho-Corasick automaton finds them all, hits inside an exception phrase
don't count, and the sum is seen in relation to the length of the text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.quality import bradley_terry
from vitrine.llm.training import held_out, labelled_sample
from vitrine.sources.tables import table_path

SAMPLE_ROWS = 20_000
LEXICON = 400

# Letters that look like Latin ones, then digits and signs written for letters.
HOMOGLYPHS = str.maketrans("аеорсухіјѕԁոᴀαορν", "aeopcyxijsdnaaopv")
SUBSTITUTES = str.maketrans("013457@$", "oieastas")

# Words of abuse that count even if no labelled document has them.
SEEDS = (
    "bastard", "clown", "coward", "creep", "disgusting", "dumb", "fool", "freak", "garbage", "idiot", "imbecile", "jerk",
    "loser", "moron", "pathetic", "scum", "shameful", "stupid", "trash", "ugly", "useless", "vermin", "worthless",
)
SEED_WEIGHT = 2.5
ENDINGS = ("", "s", "es", "ish", "ic", "ity", "ly", "ally", "ness")

# Phrases in which words of abuse are none.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "class clown", "sore loser rule", "stupid simple")

_START = 5
# A word with digits or signs that can stand for letters, and a letter.
_DISGUISED = re.compile(r"(?<![\w@$])[^\W013457]*+[013457@$][\w@$]*+")
_LETTER = re.compile(r"[^\W\d]")
_GAP = re.compile(r"[\W_]+")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every row of ``documents`` with a lexicon learned from four fifths of ``labels``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    test = held_out("doc_id", 5, 0)
    labels = spark.read.parquet(table_path(root, "labels")).where(~test)
    model = fit(labelled_sample(docs, labels, "toxic", SAMPLE_ROWS))
    return score(docs, model).select("doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def fold(text: str | None) -> str:
    """Lower-cased words between single blanks, with look-alikes and substitutes turned to letters; null is empty.

    Numbers without a letter stay as they are.
    """
    low = (text or "").lower().translate(HOMOGLYPHS).replace("_", " ")
    low = _DISGUISED.sub(lambda m: m[0].translate(SUBSTITUTES) if _LETTER.search(m[0]) else m[0], low)
    return f" {_GAP.sub(' ', low)} "


def terms(folded: str) -> set[str]:
    """What a text offers to the lexicon: its whole words, and beginnings of longer ones."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:_START]}" for w in words if len(w) > _START}


def built_in() -> dict[str, float]:
    """The words that need no labelled document, with their common endings."""
    return {f" {word}{ending} ": SEED_WEIGHT for word in SEEDS for ending in ENDINGS}


class Lexicon:
    """Weighted terms and exceptions in one automaton, and the line between toxic and clean."""

    def __init__(self, weights: dict[str, float], line: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0), exceptions: tuple[str, ...] = EXCEPTIONS):
        self.weights, self.line, self.exceptions = weights, np.array(line), exceptions
        self.automaton = ahocorasick.Automaton()
        for term, weight in weights.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in (p + ending for p in exceptions for ending in ("", "s")):
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        self.automaton.make_automaton()

    def __reduce__(self):
        return Lexicon, (self.weights, tuple(self.line), self.exceptions)

    def measure(self, folded: str) -> np.ndarray:
        """Total weight of the hits, the same per root of the length, whether there are any, and a constant."""
        hits, excepted = {}, []
        for end, (size, weight) in self.automaton.iter(folded):
            start = end - size + 1
            if weight is None:
                excepted.append((start, end))
            else:
                hits[start] = max(weight, hits.get(start, 0.0))
        # Exceptions by their start, and how far those up to each reach.
        excepted.sort()
        starts, reach = [a for a, _ in excepted], list(accumulate((b for _, b in excepted), max))
        inside = lambda at: (i := bisect_right(starts, at)) and reach[i - 1] > at
        total = sum(w for at, w in hits.items() if not inside(at))
        words = folded.count(" ")
        return np.array([np.log1p(total), np.log1p(total / np.sqrt(max(1, words))), float(total > 0), 1.0])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.measure(fold(text)) @ self.line, -30, 30))))


def fit(sample: DataFrame, size: int = LEXICON) -> Lexicon:
    """Weigh terms by how much more often toxic documents of ``sample (text, label)`` have them than clean ones.

    Copies count once. Without both labels every document scores one half.
    """
    texts = sample.groupBy(F.sha2("text", 256).alias("digest")).agg(F.max("label").alias("label"), F.first("text").alias("text"))
    texts = texts.select(F.col("label").cast("int").alias("label"), F.col("text").cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
                seen[label == 1].update(terms(fold(text)))
        found = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.string()), pa.array([seen[1][t] for t in found], pa.int64()), pa.array([seen[0][t] for t in found], pa.int64())],
            ["term", "toxic", "clean"],
        )

    sizes = {r.label: r.n for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})
    counts = texts.mapInArrow(count, "term STRING, toxic LONG, clean LONG").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    lift = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    best = (
        counts.withColumn("weight", lift)
        .where((F.col("toxic") >= max(6, toxic // 100)) & (F.col("weight") > 2))
        .orderBy(F.desc(F.col("toxic") * F.col("weight")), "term")
        .limit(size)
    )
    lexicon = Lexicon(built_in() | {r.term: r.weight for r in best.collect()})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [lexicon.measure(fold(t)).tolist() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(own, pa.list_(pa.float64()))], ["label", "features"])

    rows = sorted(texts.mapInArrow(measure, "label INT, features ARRAY<DOUBLE>").collect())
    sign = np.array([1.0 if r.label == 1 else -1.0 for r in rows])
    # The logistic loss of a labelled document is that of a pair: its signed features have to win.
    lexicon.line = bradley_terry(np.array([r.features for r in rows]) * sign[:, None], ridge=1e-4)
    return lexicon


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, for every row of ``docs (doc_id, text)``; empty and null texts too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [lexicon.score(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score DOUBLE")
