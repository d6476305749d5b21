"""Pack documents into training sequences of a fixed number of words.

Best fit by decreasing size: each piece goes to the fullest sequence that has
room and holds neither its source nor a copy of it. Open sequences are ordered
by the room left and carry bitmaps of their sources and of their duplicate
clusters, so the search starts at the tightest one and steps on until one is
compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.words import NONSPACE, mix, utf8, words
from vitrine.sources.tables import table_path

CAPACITY = 2048
# Words that are packed together in one task.
SHARD_WORDS = 1_500_000


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every row of ``documents`` stands in the packed sequences."""
    return pack(spark.read.parquet(table_path(root, "documents"))).drop("text")


def pack(docs: DataFrame, capacity: int = CAPACITY, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Pack ``docs (doc_id, text, source)`` into sequences of up to ``capacity`` words.

    Returns ``sequence_id, slot, doc_id, piece, n_words, text``. A longer text
    is cut between words; its pieces in order are the text itself. A sequence
    holds at most one piece of a source and of texts with the same words. Null
    and wordless texts are pieces of no words. A null source conflicts with
    nothing. Pieces are dealt to shards by a hash, so a large source spreads
    evenly, and each shard is packed by itself.
    """
    pieces = docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), F.col("text").cast("binary").alias("text")
    ).mapInArrow(
        _cut(capacity), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, source STRING, piece INT, n_words INT, cluster LONG, text BINARY"
    )
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = 1 + total // (6 * shard_words)
    placed = (
        pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster", "piece"), F.lit(shards)).cast("int"))
        .groupBy("shard")
        .applyInArrow(
            _packer(capacity),
            f"sequence_id LONG, slot INT, doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece INT, n_words INT, text BINARY",
        )
    )
    return placed.withColumn("text", F.col("text").cast("string"))


def _cut(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, piece, size, cluster, text = [], [], [], [], []
            for i, data in enumerate(utf8(batch["text"])):
                hashes, starts, _ = words(data, NONSPACE)
                same = int(mix(hashes + np.arange(len(hashes), dtype=np.uint64)).sum(dtype=np.uint64).view(np.int64))
                cuts = [0, *starts[capacity::capacity].tolist(), 0 if data is None else len(data)]
                for k in range(len(cuts) - 1):
                    row.append(i)
                    piece.append(k)
                    size.append(min(capacity, len(hashes) - k * capacity))
                    cluster.append(same)
                    text.append(b"" if data is None else data[cuts[k] : cuts[k + 1]].tobytes())
            take = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(take), batch["source"].take(take), pa.array(piece, pa.int32()), pa.array(size, pa.int32()), pa.array(cluster, pa.int64()), pa.array(text, pa.binary())],
                ["doc_id", "source", "piece", "n_words", "cluster", "text"],
            )

    return run


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin of each item, taken in the given order; a bin has no two items of one source or cluster."""
    bit = {}
    for kind, values in (("source", sources), ("cluster", clusters)):
        for value in values:
            if value is not None:
                bit.setdefault((kind, value), 1 << len(bit))
    room: list[tuple[int, int]] = []
    held: list[int] = []
    bins = []
    for size, source, cluster in zip(sizes, sources, clusters):
        own = bit.get(("source", source), 0) | bit.get(("cluster", cluster), 0)
        at = bisect_left(room, (size, -1))
        while at < len(room) and held[room[at][1]] & own:
            at += 1
        if at < len(room):
            left, name = room.pop(at)
        else:
            left, name = capacity, len(held)
            held.append(0)
        held[name] |= own
        insort(room, (left - size, name))
        bins.append(name)
    return bins


def _packer(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n_words", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("cluster", "ascending")])
        # Only clusters with several pieces can conflict.
        clusters = table["cluster"].to_numpy()
        names, of, count = np.unique(clusters, return_inverse=True, return_counts=True)
        several = [c if n > 1 else None for c, n in zip(clusters.tolist(), count[of])]
        bins = np.array(best_fit(table["n_words"].to_pylist(), table["source"].to_pylist(), several, capacity), dtype=np.int64)
        order = np.argsort(bins, kind="stable")
        first = np.searchsorted(bins[order], bins[order])
        slot = np.empty(len(bins), dtype=np.int32)
        slot[order] = np.arange(len(bins)) - first
        return pa.table({
            "sequence_id": bins + (table["shard"][0].as_py() << 32),
            "slot": slot,
            **{c: table[c] for c in ("doc_id", "piece", "n_words", "text")},
        })

    return run
