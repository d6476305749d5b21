"""Documents whose sets of word shingles overlap by a given share, by parity sketches.

Every shingle flips one bit of a wide sketch. Two sketches then differ in at
most as many bits as their sets differ in shingles. Sets that are similar
enough differ in fewer shingles than a sketch of their size has segments, so
at least one segment is the same in both: documents that share a segment are
the candidates, and none is missed. A short dense sketch screens them, and
whole sets decide.

Only the links that join groups travel between tasks, never all pairs of a
group. Documents with equal sets count as one until the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.graph import components, union
from vitrine.llm.words import NONSPACE, mix, shingle_set, utf8, words
from vitrine.session import shared_root
from vitrine.sources.tables import table_path

SHINGLE = 5
PERCENT = 80
# Text per task group, and members of one group that are compared in one task.
GROUP_BYTES = 24 << 20
BLOCK = 2000

_DENSE_BITS = 64


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: one row per document with its group's smallest id."""
    return similar_groups(spark.read.parquet(table_path(root, "documents")))


def similar_groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group the rows of ``docs (doc_id, text)`` whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id`` for every input row;
    ``component_id`` is the smallest id reachable over links. A text of fewer
    than ``size`` words is one shingle. Null, empty and blank texts have no
    shingles and link with nothing. A row without an id is in no group.
    Rows that repeat an id are one document with several texts.
    """
    spark = docs.sparkSession
    shared_root(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketches = texts.mapInArrow(_sketcher(size), _SKETCHES).checkpoint()
    same = (
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("n_shingles", "key")
        .agg(F.min("doc_id").alias("first_id"), F.first("set_id").alias("set_id"), F.first("dense").alias("dense"))
    )

    parts = 1 + int(sketches.agg(F.sum("n_shingles")).first()[0] or 0) * 8 // GROUP_BYTES
    shared = (
        texts.where("doc_id IS NOT NULL")
        .mapInArrow(_segmenter(size, percent, parts), "part INT, keys BINARY, ids BINARY")
        .groupBy("part")
        .applyInArrow(_shared_segments, "segment LONG, set_id LONG, members LONG")
    )
    # Texts that share one segment mostly share many; a group of documents is compared once, not once per segment.
    # A large group is cut into cells only after its members are spread over tasks.
    near = (
        _cells(
            shared.repartition("set_id").distinct().join(same.select("set_id", F.col("first_id").alias("doc_id"), "n_shingles", "dense"), "set_id"),
            "segment",
            "set_id",
        )
        .select(F.col("cell").alias("segment"), "doc_id", "n_shingles", "dense", F.pmod("cell", F.lit(parts) * F.col("blocks")).alias("part"))
        .groupBy("part")
        .applyInArrow(_screener(percent), "a LONG, b LONG")
    )
    clusters = components(near)
    links = _verified(texts, clusters, size, percent)
    groups = components(links.union(_several_texts(sketches, same)))
    of_set = (
        same.join(groups.select(F.col("node").alias("first_id"), "component"), "first_id", "left")
        .select("n_shingles", "key", F.coalesce("component", "first_id").alias("component"))
    )
    return (
        sketches.join(of_set, ["n_shingles", "key"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
    )


_SKETCHES = "doc_id LONG, n_shingles LONG, key BINARY, set_id LONG, dense BINARY"


def _several_texts(sketches: DataFrame, same: DataFrame) -> DataFrame:
    """Links from a document that stands for one of its texts to those that stand for its other texts."""
    firsts = same.select(F.col("first_id").alias("doc_id")).distinct()
    return (
        sketches.select("doc_id", "n_shingles", "key")
        .join(firsts, "doc_id", "left_semi")
        .join(same.select("n_shingles", "key", "first_id"), ["n_shingles", "key"])
        .where("doc_id <> first_id")
        .select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    )


def _cells(rows: DataFrame, group: str, member: str) -> DataFrame:
    """Add the ``cell`` in which members of a group are compared; ``members`` is the group's size.

    A large group is cut into blocks, and a row is repeated for each other
    block, so that any two members meet in a cell of bounded size.
    """
    blocks = F.when(F.col("members") <= BLOCK, 1).otherwise(F.ceil(F.col("members") / F.lit(BLOCK // 2))).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (F.col("blocks") == 1) | (x != F.col("block")))
    pair = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    return (
        rows.withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(member), "blocks").cast("int"))
        .withColumn("other", F.explode(others))
        .withColumn("cell", F.when(F.col("blocks") == 1, F.col(group)).otherwise(pair))
    )


def _sketcher(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, keys, names, dense = [], [], [], []
            for text in utf8(batch["text"]):
                s = shingle_set(words(text, NONSPACE)[0], size)
                n.append(len(s))
                key = set_key(s)
                keys.append(key.tobytes())
                names.append(set_name(key))
                dense.append(parity_bits(s, dense_width(len(s))).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(keys, pa.binary()), pa.array(names, pa.int64()), pa.array(dense, pa.binary())],
                ["doc_id", "n_shingles", "key", "set_id", "dense"],
            )

    return run


def set_key(shingles: np.ndarray) -> np.ndarray:
    """Two hashes of a whole set."""
    return np.array([np.bitwise_xor.reduce(shingles), mix(shingles).sum(dtype=np.uint64)], dtype=np.uint64)


def set_name(key: np.ndarray) -> int:
    """One number for a set, the same for all its copies."""
    return int(mix(key[:1] + mix(key[1:])).view(np.int64)[0])


def dense_width(n: int) -> int:
    """Bits of the dense sketch of ``n`` shingles: a power of two from ``n`` up."""
    return max(_DENSE_BITS, 1 << max(0, n - 1).bit_length())


def parity_bits(shingles: np.ndarray, width: int) -> np.ndarray:
    """A sketch of ``width`` bits as 64-bit words; each shingle flips one bit."""
    odd = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Lower ends of size bands; two sets that can be similar lie in one band or in neighbouring ones."""
    ends = [1]
    while ends[-1] <= largest:
        ends.append(ends[-1] * 100 // percent + 1)
    return np.array(ends + [ends[-1] * 100 // percent + 1], dtype=np.int64)


def segment_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a set's sketch segments, for its own size band and the next one.

    A segment's bits are kept as the XOR of a hash for each set bit, so bits
    flipped twice vanish. Empty segments say little and are left out, unless a
    set has so many of them that they might be all it shares with a similar set.
    """
    if not len(shingles):
        return shingles
    ends = size_bands(len(shingles), percent)
    band = int(np.searchsorted(ends, len(shingles), side="right")) - 1
    differ = len(shingles) * (100 - percent) // percent
    bits = mix(shingles & np.uint64(0xFFFFFFFF))
    found = []
    for label in (band, band + 1):
        largest = int(ends[label + 1]) - 1 if label + 1 < len(ends) else int(ends[label]) * 100 // percent
        segments = largest * (100 - percent) // percent * 11 // 10 + 3
        at = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        name = np.uint64(label << 40)
        found.append(mix(np.bitwise_xor.reduceat(bits, first) + mix(at[first] + name)))
        if segments - len(first) >= segments - differ:
            found.append(mix(mix(np.setdiff1d(np.arange(segments, dtype=np.uint64), at[first]) + name)))
    return np.concatenate(found)


def _segmenter(size: int, percent: int, parts: int):
    """Deal segment keys to parts: one row for each part that a slice of documents has keys of.

    Keys go with the name of their set, and a slice sends those of equal sets once.
    """

    def deal(keys: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        k, i = np.concatenate(keys), np.concatenate(ids)
        part = ((k >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        order = np.argsort(part, kind="stable")
        k, i, part = k[order], i[order], part[order]
        cuts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        ends = np.append(cuts[1:], len(k))
        low = k.astype(np.uint32)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(part[cuts].astype(np.int32)),
                pa.array([low[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                pa.array([i[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
            ],
            ["part", "keys", "ids"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, held, seen = [], [], 0, set()
        for batch in batches:
            for text in utf8(batch["text"]):
                s = shingle_set(words(text, NONSPACE)[0], size)
                name = set_name(set_key(s))
                if not len(s) or name in seen:
                    continue
                seen.add(name)
                k = segment_keys(s, percent)
                keys.append(k)
                ids.append(np.full(len(k), name, dtype=np.int64))
                held += len(k)
                if held >= 2_000_000:
                    yield deal(keys, ids)
                    keys, ids, held, seen = [], [], 0, set()
        if keys:
            yield deal(keys, ids)

    return run


def _shared_segments(table: pa.Table) -> pa.Table:
    """Sets of every segment that several have, and how many have it.

    A segment is named for the sets that have it, so segments of the same sets become one.
    """
    keys = np.concatenate([np.frombuffer(x.as_py(), dtype=np.uint32) for x in table["keys"]])
    ids = np.concatenate([np.frombuffer(x.as_py(), dtype=np.int64) for x in table["ids"]])
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])))
    keys, ids = keys[new], ids[new]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    count = np.diff(np.append(first, len(keys)))
    many = np.repeat(count, count)
    name = np.repeat(mix(np.add.reduceat(mix(ids.view(np.uint64)), first)), count)
    some = many > 1
    segment, ids, many = name[some].view(np.int64), ids[some], many[some]
    order = np.lexsort((ids, segment))
    segment, ids, many = segment[order], ids[order], many[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (segment[1:] != segment[:-1]) | (ids[1:] != ids[:-1])
    return pa.table({"segment": segment[new], "set_id": ids[new], "members": many[new]})


def _screener(percent: int):
    """Links between documents of a segment whose dense sketches are close enough, as stars."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("segment")
        segment, doc = table["segment"].to_numpy(), table["doc_id"].to_numpy()
        n = table["n_shingles"].to_numpy()
        names, node = np.unique(doc, return_inverse=True)
        labels = np.arange(len(names))
        raw = list(utf8(table["dense"].cast(pa.large_binary())))
        width = np.array([len(x) for x in raw])
        # Members of a segment have sizes close together; each is compared at the narrowest width among them.
        first = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        least = np.repeat(np.minimum.reduceat(width, first), np.diff(np.append(first, len(segment))))
        for w in np.unique(least):
            rows = np.flatnonzero(least == w)
            bits = np.stack([fold(raw[r], int(w)) for r in rows])
            group, size, own = segment[rows], n[rows], node[rows]
            step = 1
            while step < len(rows):
                i = np.flatnonzero(group[step:] == group[:-step])
                if not len(i):
                    break
                i = i[labels[own[i]] != labels[own[i + step]]]
                total = size[i] + size[i + step]
                for at in range(0, len(i), 200_000):
                    a = i[at : at + 200_000]
                    apart = np.bitwise_count(bits[a] ^ bits[a + step]).sum(axis=1, dtype=np.int64)
                    close = apart * (100 + percent) <= total[at : at + 200_000] * (100 - percent)
                    union(labels, own[a[close]], own[a[close] + step])
                step += 1
        linked = labels != np.arange(len(names))
        return pa.table({"a": names[linked], "b": names[labels[linked]]})

    return run


def fold(sketch: np.ndarray, size: int) -> np.ndarray:
    """Halve a sketch of bytes until it has ``size`` bytes; parity survives folding."""
    bits = np.frombuffer(sketch.tobytes(), dtype=np.uint64)
    while len(bits) * 8 > size:
        bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
    return bits


def _verified(texts: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that join the documents of a cluster whose whole sets are similar enough.

    In a large cluster, every document is first compared with the one of
    smallest id. Only those that it isn't similar to are compared with all
    others, so a group of near copies sends each text once.
    """
    count = clusters.groupBy("component").agg(F.count("*").alias("members"))
    members = clusters.withColumnRenamed("node", "doc_id").join(count, "component")
    large = members.where(F.col("members") > BLOCK).withColumn("blocks", _blocks(F.col("members"))).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    cell = lambda *names: F.xxhash64("component", *names).alias("cell")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    compare = lambda placed: placed.join(texts, "doc_id").groupBy("cell").applyInArrow(_comparer(size, percent), "a LONG, b LONG")
    no, yes = F.lit(False).alias("rest"), F.lit(True).alias("rest")

    small = members.where(F.col("members") <= BLOCK).select("doc_id", F.col("component").alias("cell"), F.lit(None).cast("long").alias("first"), no)
    first = large.where("doc_id = component").withColumn("block", every("blocks"))
    others = large.where("doc_id <> component")
    near = compare(small.unionByName(others.unionByName(first).select("doc_id", cell("block"), F.col("component").alias("first"), no))).checkpoint()

    rest = others.join(near.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")
    if rest.isEmpty():
        return near
    many = rest.groupBy("component").agg(_blocks(F.count("*")).alias("rests"))
    none = F.lit(None).cast("long").alias("first")
    against = large.join(many, "component").withColumn("part", every("rests")).select("doc_id", cell("block", "part"), none, no)
    rest = rest.join(many, "component").withColumn("part", F.pmod(F.xxhash64("doc_id"), "rests")).withColumn("block", every("blocks"))
    return near.union(compare(against.unionByName(rest.select("doc_id", cell("block", "part"), none, yes))))


def _blocks(members: Column) -> Column:
    return F.ceil(members / F.lit(BLOCK // 2)).cast("long")


def _comparer(size: int, percent: int):
    """Links between the documents of a cell: with ``first``, if it is given, or else those that join all similar ones."""

    def run(table: pa.Table) -> pa.Table:
        ids, first = table["doc_id"].to_numpy(), table["first"][0].as_py()
        sets = [shingle_set(words(t, NONSPACE)[0], size) for t in utf8(table["text"])]
        if first is None:
            return _all_pairs(ids, sets, table["rest"].to_numpy(), percent)
        whole = [s for i, s in zip(ids, sets) if i == first]
        linked = np.array([i != first and any(similar(s, w, percent) for w in whole) for i, s in zip(ids, sets)], dtype=bool)
        return pa.table({"a": ids[linked], "b": np.full(linked.sum(), first)})

    return run


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _all_pairs(ids: np.ndarray, sets: list[np.ndarray], rest: np.ndarray, percent: int) -> pa.Table:
    """Links that join similar documents; where some are marked as ``rest``, only pairs with one of those count."""
    n = np.array([len(s) for s in sets])
    order = np.argsort(n, kind="stable")
    ids, n, rest, sets = ids[order], n[order], rest[order], [sets[i] for i in order]
    rest = rest if rest.any() else ~rest
    names, node = np.unique(ids, return_inverse=True)
    labels = np.arange(len(names))
    width = min(1 << 14, 8 * dense_width(int(n[-1])))
    bits = np.stack([parity_bits(s, width) for s in sets])
    for i in range(1, len(ids)):
        low = int(np.searchsorted(n[:i], -(-n[i] * percent // 100)))
        near = low + np.flatnonzero((labels[node[low:i]] != labels[node[i]]) & (rest[low:i] | rest[i]))
        apart = np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1, dtype=np.int64)
        for j in near[apart * (100 + percent) <= (n[near] + n[i]) * (100 - percent)]:
            if labels[node[i]] != labels[node[j]] and similar(sets[i], sets[j], percent):
                union(labels, node[[i]], node[[j]])
    linked = labels != np.arange(len(names))
    return pa.table({"a": names[linked], "b": names[labels[linked]]})
