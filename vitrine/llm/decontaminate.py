"""Find and remove training documents that repeat passages of benchmark texts.

Windows of consecutive words of every benchmark item go to all tasks as a
hash set. Each task slides the same windows over its documents and compares
the words of a hit exactly before it counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.words import LOWER, shingles, utf8, words
from vitrine.session import shared_root
from vitrine.sources.tables import table_path

WINDOW = 10
# Benchmark text whose windows are sent to the tasks at a time; more takes more passes.
PASS_BYTES = 8 << 20


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of every row of ``documents`` with the ``benchmark`` items: word counts and a digest of the item ids."""
    docs = spark.read.parquet(table_path(root, "documents"))
    found = overlaps(docs, spark.read.parquet(table_path(root, "benchmark")))
    ids = F.array_sort("items")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Words of ``docs (doc_id, text)`` that lie in windows of ``benchmark (item_id, text)``.

    Returns per row ``doc_id, n_words, n_hit, spans, items``: the number of
    words and of hit words, the hit runs as ``[start, end)`` word numbers, and
    the ids of the items with an occurring window. An item of fewer words than
    a window is one window. Null, empty and wordless texts hit nothing; items
    without an id are ignored. Other columns are not read.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    none = {"n_words": F.lit(0).cast("long"), "spans": F.expr("CAST(array() AS ARRAY<ARRAY<BIGINT>>)"), "items": F.expr("CAST(array() AS ARRAY<STRING>)")}
    found = texts.withColumns(none)
    for i, windows in enumerate(window_sets(benchmark, window, pass_bytes)):
        if i:
            shared_root(docs.sparkSession)
            found = found.checkpoint()
        found = found.mapInArrow(_marker(docs.sparkSession.sparkContext.broadcast(windows)), found.schema)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), "spans", "items")


def without_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The rows of ``docs`` that share no window with any benchmark item, with all their columns."""

    def keep(windows):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not find(text, windows.value)[1] for text in utf8(batch[at].cast(pa.large_binary()))]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return run

    at = docs.columns.index("text")
    for windows in window_sets(benchmark, window, pass_bytes):
        docs = docs.mapInArrow(keep(docs.sparkSession.sparkContext.broadcast(windows)), docs.schema)
    return docs


class Windows:
    """Windows of benchmark words: their hashes in order, and where each stands in the items' text.

    Takes a few bytes a window beyond the text, so that it is cheap to send to every task.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.names = pa.array([item for item, _ in items], pa.string())
        spelled, found, base = [], defaultdict(list), 0
        for number, (_, text) in enumerate(items):
            data = np.frombuffer(text, dtype=np.uint8)
            hashes, starts, ends = words(data)
            size = min(window, len(hashes))
            if not size:
                continue
            spelled.append(spell(data, starts, ends, 0, len(hashes)))
            stop = base + np.cumsum(ends - starts + 1) - 1
            first = stop - (ends - starts)
            n = len(hashes) - size + 1
            found[size].append((shingles(hashes, size), first[:n].astype(np.int32), stop[size - 1 :].astype(np.int32), np.full(n, number, dtype=np.int32)))
            base += len(spelled[-1]) + 1
        self.text = b" ".join(spelled)
        self.by_size = {}
        for size in sorted(found):
            columns = [np.concatenate(column) for column in zip(*found.pop(size))]
            order = np.argsort(columns[0], kind="stable")
            columns = [column[order] for column in columns]
            bits = np.zeros(1 << max(12, (4 * len(order)).bit_length()), dtype=bool)
            bits[columns[0] & np.uint64(len(bits) - 1)] = True
            self.by_size[size] = (bits, *columns)


def spell(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, i: int, size: int) -> bytes:
    """The lower-cased words of a window, parted by single blanks."""
    return b" ".join(LOWER[data[a:b]].tobytes() for a, b in zip(starts[i : i + size], ends[i : i + size]))


def window_sets(benchmark: DataFrame, window: int, pass_bytes: int) -> Iterator[Windows]:
    """The benchmark's windows in sets of bounded size; one empty set if it has none."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + total // pass_bytes
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        yield Windows([(r.item_id, bytes(r.text)) for r in part.collect()], window)


def find(text: np.ndarray | None, windows: Windows) -> tuple[int, set[str], np.ndarray]:
    """Number of words, ids of the items found, and a mark for every hit word."""
    hashes, starts, ends = words(text)
    hit = np.zeros(len(hashes), dtype=bool)
    items: set[str] = set()
    for size, (bits, known, first, stop, of) in windows.by_size.items():
        here = shingles(hashes, size)
        maybe = np.flatnonzero(bits[here & np.uint64(len(bits) - 1)])
        low, high = (np.searchsorted(known, here[maybe], side) for side in ("left", "right"))
        for i, a, b in zip(*(x[high > low].tolist() for x in (maybe, low, high))):
            own = spell(text, starts, ends, i, size)
            same = [j for j in range(a, b) if windows.text[first[j] : stop[j]] == own]
            if same:
                items.update(windows.names[of[j]].as_py() for j in same)
                hit[i : i + size] = True
    return len(hashes), items, hit


def _marker(windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, spans, items = [], [], []
            known = zip(batch["spans"].to_pylist(), batch["items"].to_pylist())
            for text, (before, ids) in zip(utf8(batch["text"]), known):
                n, found, hit = find(text, windows.value)
                for a, b in before:
                    hit[a:b] = True
                edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
                n_words.append(n)
                spans.append(edges.reshape(-1, 2).tolist())
                items.append(sorted(found.union(ids)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"], pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "text", "n_words", "spans", "items"],
            )

    return run
