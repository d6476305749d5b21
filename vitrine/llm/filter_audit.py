"""What each of several filters removes, in any order, and what it is worth.

A document's failed filters form a small set. How many documents any group of
filters removes together follows from a table of those sets, so one pass over
the texts answers every order at once: a filter's share in one order is the
difference between two groups. Its Shapley value, the mean over all orders,
solves a weighted least squares problem over the groups whose solution has to
add up to what all filters remove. It is solved in fractions, so it is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.tables import table_path

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10

_AUDIT = "part STRING, filter_order STRING, step INT, kept LONG, removed LONG, redundant LONG, unique_fails LONG, good_lost LONG, toxic_lost LONG, shapley LONG"


def document_filters(spark: SparkSession, root: str) -> DataFrame:
    """Audit the five filters over ``documents``, one part for each language."""
    docs = spark.read.parquet(table_path(root, "documents")).withColumn("part", F.coalesce(F.col("lang").cast("string"), F.lit("")))
    return audit(failures(docs), spark.read.parquet(table_path(root, "labels")))


def failures(docs: DataFrame) -> DataFrame:
    """Which filters each row of ``docs (doc_id, text, part)`` fails, as columns ``A`` to ``E``.

    ``A``: fewer than 100 words. ``B``: fewer than 80 % of the words are
    distinct. ``C``: more than 10 % capitals. ``D``: has one of ``#$%&*|``.
    ``E``: a row with a smaller id has the same text. A null text counts as
    empty; a row without an id is never a copy.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(text.cast("binary"), 256)
    rows = docs.select("doc_id", F.col("part").cast("string").alias("part"), text.alias("text"), digest.alias("digest"))
    # The first row of each text is looked up by its id, so a text that many rows share gathers nowhere.
    firsts = docs.where("doc_id IS NOT NULL").groupBy(digest.alias("digest")).agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    measured = rows.withColumn("words", words).select(
        "doc_id",
        "part",
        "digest",
        F.size("words").alias("n_words"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("n_capitals"),
        F.length("text").alias("n_chars"),
        F.col("text").rlike(r"[#$%&*|]").alias("D"),
    )
    return measured.join(firsts, ["doc_id", "digest"], "left").select(
        "doc_id",
        "part",
        (F.col("n_words") < MIN_WORDS).alias("A"),
        (100 * F.col("n_distinct").cast("long") < MIN_DISTINCT_PERCENT * F.col("n_words").cast("long")).alias("B"),
        (100 * F.col("n_capitals").cast("long") > MAX_CAPITAL_PERCENT * F.col("n_chars").cast("long")).alias("C"),
        "D",
        (F.col("doc_id").isNotNull() & F.col("first").isNull()).alias("E"),
    )


def audit(failed: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What each filter removes at each step of every order, for each part of ``failed (doc_id, part, ...)``.

    ``filters`` names boolean columns of one letter; null counts as passed.
    ``labels (doc_id, quality, toxic)`` tells good and toxic documents; of
    several labels any counts, and a null id has none. Returns one row per
    part, ``filter_order`` and ``step``: ``kept`` after it; ``removed`` by it;
    ``redundant``, failing but gone before; ``unique_fails``, failing nothing
    else; ``good_lost`` and ``toxic_lost`` of those removed; ``shapley``, the
    filter's removals summed over all orders. Without rows there are no parts.
    """
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    fails = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    counted = (
        failed.select("doc_id", "part", fails.alias("fails"))
        .join(known, "doc_id", "left")
        .groupBy("part", "fails")
        .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )

    def removed(count: str) -> Column:
        """Documents that each group of filters removes, by the bits of the group."""
        hit = lambda group: F.when(F.col("fails").bitwiseAND(group) != 0, F.col(count)).otherwise(0)
        return F.array(*(F.sum(hit(group)) for group in range(1 << len(filters)))).alias(count)

    groups = counted.groupBy("part").agg(F.sum("n").alias("total"), removed("n"), removed("good"), removed("toxic"))
    return groups.mapInArrow(_orders(filters), _AUDIT)


def shapley(gains: list[int]) -> list[Fraction]:
    """Each player's Shapley value in a game that gives every group of players, by its bits, a gain.

    Finds values whose sums come closest to the gains of all groups, each
    group weighted by the Shapley kernel, and that add up to the whole gain.
    """
    k = len(gains).bit_length() - 1
    if k == 1:
        return [Fraction(gains[1] - gains[0])]
    whole = len(gains) - 1
    # Normal equations of the weighted squares, bordered by the sum that has to come out.
    rows = [[Fraction(0)] * (k + 2) for _ in range(k + 1)]
    for group in range(1, whole):
        size = group.bit_count()
        weight = Fraction(k - 1, comb(k, size) * size * (k - size))
        members = [i for i in range(k) if group >> i & 1]
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][-1] += weight * (gains[group] - gains[0])
    for i in range(k):
        rows[i][k] = rows[k][i] = Fraction(1)
    rows[k][-1] = Fraction(gains[whole] - gains[0])
    return solve(rows)[:k]


def solve(rows: list[list[Fraction]]) -> list[Fraction]:
    """The solution of a regular system of linear equations; the last column holds the right side."""
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[-1] for row in rows]


def _orders(filters: str):
    k = len(filters)
    steps = [(order, step, sum(1 << f for f in order[:step]), order[step]) for order in permutations(range(k)) for step in range(k)]
    before, own = np.array([s[2] for s in steps]), np.array([s[3] for s in steps])
    after, alone, whole = before | 1 << own, 1 << own, (1 << k) - 1
    names, numbers = ["".join(filters[f] for f in s[0]) for s in steps], [s[1] + 1 for s in steps]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                n, good, toxic = (np.array(part[c]) for c in ("n", "good", "toxic"))
                values = np.array([int(v * factorial(k)) for v in shapley(part["n"])])
                gone = n[after] - n[before]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part["part"]] * len(steps), pa.string()),
                    "filter_order": names,
                    "step": pa.array(numbers, pa.int32()),
                    "kept": part["total"] - n[after],
                    "removed": gone,
                    "redundant": n[alone] - gone,
                    "unique_fails": n[whole] - n[whole ^ alone],
                    "good_lost": good[after] - good[before],
                    "toxic_lost": toxic[after] - toxic[before],
                    "shapley": values[own],
                })

    return run
