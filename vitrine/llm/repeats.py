"""Cut passages that an earlier document already holds, by sorting suffixes.

A passage counts from ``length`` bytes on. Every window of that many bytes has
an anchor: the 24-byte gram with the smallest hash in it, the leftmost one if
it repeats. Equal windows have equal anchors, so only neighbourhoods of grams
that several documents share need their suffixes sorted; most of the text
never leaves its task. Shorter grams would be shared by chance, the more so
the larger the corpus, and such text would be sent for nothing.

Suffixes are merge-sorted. Two of them are compared by hashes of their
prefixes: a binary search finds how far they agree, and the next byte decides.
Neighbours that agree over the whole length are equal once their bytes match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from vitrine.llm.words import mix, powers, utf8
from vitrine.sources.tables import table_path

LENGTH = 50
# Text per task group, and how many of them may share a gram before its windows are dealt out singly.
PART_BYTES = 2 << 20
COMMON_PARTS = 1000

_PIECE = 1 << 17
_LAST = (1 << 63) - 1


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every row of ``documents`` loses to passages of earlier documents, and a digest of the rest."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    cut = without_repeats(docs)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return cut.select(
        F.col("row.doc_id").alias("doc_id"),
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def without_repeats(
    docs: DataFrame,
    length: int = LENGTH,
    part_bytes: int = PART_BYTES,
    common_parts: int = COMMON_PARTS,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove each byte of ``docs (doc_id, text, ...)`` covered by ``length`` bytes that start in a document of smaller id.

    Returns one row per input row: ``row``, a struct of all columns but
    ``text``; ``kept``, the remaining bytes; ``removed``, the cut runs as
    ``[start, end)`` byte positions. Matches are judged on the input texts.
    With ``whole_characters``, a character that a cut would split goes whole,
    so that what is kept is text again.
    A null text counts as empty. A row without an id comes after all others;
    rows of one id don't take from each other.
    """
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        F.struct(*others).alias("row"),
    )
    parts = 1 + int(rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // part_bytes
    rows = rows.withColumn("ref", F.xxhash64("doc", "text")).withColumn("part", F.pmod("ref", F.lit(parts)).cast("int"))
    # Whole copies of an earlier document go at once; only their names join the texts.
    named = rows.select("part", "ref", "doc", F.sha2("text", 256).alias("digest"))
    first = named.groupBy("digest").agg(F.min("doc").alias("first"))
    copies = named.join(first, "digest").where("doc > first").select("part", "ref")
    rows = rows.select("part", "ref", "doc", "text", "row").unionByName(copies, allowMissingColumns=True)

    by_part = rows.groupBy("part")
    grams = by_part.applyInArrow(_deal_grams(length, parts), "bucket INT, part INT, grams BINARY")
    shared = grams.groupBy("bucket").applyInArrow(_find_shared(common_parts), "part INT, bucket INT, shared BINARY, common BINARY")
    blocks = by_part.cogroup(shared.groupBy("part")).applyInArrow(_deal_blocks(length, parts), _BLOCKS)
    spans = blocks.groupBy("bucket").applyInArrow(_sort_blocks(length), "part INT, spans BINARY")
    out = StructType([rows.schema["row"], StructField("kept", BinaryType()), StructField("removed", _SPANS)])
    return by_part.cogroup(spans.groupBy("part")).applyInArrow(_cut(length, out, whole_characters), out)


_BLOCKS = "bucket INT, part INT, blocks BINARY, text BINARY"
_SPANS = ArrayType(ArrayType(LongType()))


def _records(length: int) -> tuple[np.dtype, np.dtype]:
    """How blocks and found spans travel; ``at`` is a place in the part's text. No block is twice as long as a window."""
    short = np.min_scalar_type(2 * length)
    block = [("key", np.uint32), ("at", np.uint32), ("doc", np.int64), ("offset", short), ("size", short)]
    return np.dtype(block), np.dtype([("at", np.uint32), ("size", short)])


class Blocks:
    """Runs of windows with one anchor, for all texts of a part: the anchor's hash and where the run lies."""

    def __init__(self, table: pa.Table, length: int):
        copy = np.array(table["text"].is_null())
        self.copies = set(table["ref"].to_numpy()[copy].tolist())
        self.table = table.filter(pa.array(~copy))
        self.texts = list(utf8(self.table["text"].cast(pa.large_binary())))
        self.refs, docs = self.table["ref"].to_numpy(), self.table["doc"].to_numpy()
        # The texts that are no copies, end to end; no window crosses from one to the next.
        # Rows come in any order, but places in this text must hold from one step to the next.
        own = np.array([i for i in np.argsort(self.refs, kind="stable") if self.refs[i] not in self.copies], dtype=np.int64)
        self.data = np.concatenate([np.zeros(0, dtype=np.uint8), *(self.texts[i] for i in own)])
        edge = np.cumsum([0, *(len(self.texts[i]) for i in own)])
        found = [_blocks(self.data[at : at + _PIECE + length - 1], length, edge - at) for at in range(0, len(self.data) - length + 1, _PIECE)]
        count = [len(x[0]) for x in found]
        join = lambda k, kind: np.concatenate([np.zeros(0, dtype=kind), *(x[k] for x in found)])
        self.key, self.windows, self.offset, self.hash = join(0, np.uint64), join(2, np.int64), join(3, np.int64), join(4, np.uint64)
        self.at = join(1, np.int64) + np.repeat(np.arange(len(found)) * _PIECE, count)
        self.doc = docs[own][np.searchsorted(edge, self.at, side="right") - 1]
        self.begin = np.zeros(len(self.texts), dtype=np.int64)
        self.begin[own] = edge[:-1]

    def first(self) -> tuple[np.ndarray, np.ndarray]:
        """Of equal blocks in the part, those in the earliest document, and those in later ones."""
        order = np.lexsort((self.doc, self.windows, self.key, self.hash))
        same = np.ones(len(order), dtype=bool)
        for values in (self.hash, self.key, self.windows):
            same[1:] &= values[order[1:]] == values[order[:-1]]
        same[:1] = False
        heads = np.flatnonzero(~same)
        least = np.repeat(self.doc[order[heads]], np.diff(np.append(heads, len(order))))
        late = self.doc[order] > least
        return order[~late], order[late]


def _blocks(data: np.ndarray, length: int, edge: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, first window, number of windows, anchor offset and content hash of each block.

    ``edge`` holds the places where texts begin and, at last, end; they may lie outside ``data``.
    """
    n = len(data) - length + 1
    eight = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    gram = 24 if length >= 48 else 16
    count = len(data) - gram + 1
    grams = eight[:count] * np.uint64(0x9FB21C651E98DF25)
    for at in range(8, gram, 8):
        grams ^= grams >> np.uint64(32)
        grams += eight[at : at + count]
        grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    span = length - gram + 1
    least, wide = grams, 1
    while wide < span:
        step = min(wide, span - wide)
        least = np.minimum(least[:-step], least[step:])
        wide += step
    new = np.ones(n, dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (grams[: n - 1] == least[:-1])
    new[edge[(edge >= 0) & (edge < n)]] = True
    start = np.flatnonzero(new)
    end = np.minimum(np.append(start[1:], n), edge[np.searchsorted(edge, start, side="right")] - length + 1)
    start, windows = start[end > start], (end - start)[end > start]
    offset = (grams[start[:, None] + np.arange(span)] == least[start][:, None]).argmax(axis=1)
    up, down = powers(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * up, out=total[1:])
    return mix(least[start]), start, windows, offset, (total[start + windows + length - 1] - total[start]) * down[start]


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``count`` of them, end to end."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _bucket(keys: np.ndarray, parts: int) -> np.ndarray:
    return (((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int32)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of equal values."""
    cuts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, dtype=np.int64)
    return cuts, np.append(cuts[1:], len(values)).astype(np.int64)[: len(cuts)]


def _deal_grams(length: int, parts: int):
    """Send three bytes of each gram's hash; with the bucket, that tells nearly all grams apart."""

    def run(table: pa.Table) -> pa.Table:
        keys = np.unique(Blocks(table, length).key)
        bucket = _bucket(keys, parts)
        a, b = _runs(bucket)
        low = keys.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
        return pa.table({
            "bucket": bucket[a],
            "part": np.full(len(a), table["part"][0].as_py(), dtype=np.int32),
            "grams": pa.array([low[i:j].tobytes() for i, j in zip(a, b)], pa.binary()),
        })

    return run


def _find_shared(common_parts: int):
    """Tell each part which of its grams other parts have too: a bit for each gram, in the order they came."""

    def run(table: pa.Table) -> pa.Table:
        held = [np.frombuffer(x.as_py(), dtype=np.uint8).reshape(-1, 3) for x in table["grams"]]
        grams = np.pad(np.concatenate(held), ((0, 0), (0, 1))).view("<u4").ravel()
        _, inverse, count = np.unique(grams, return_inverse=True, return_counts=True)
        count, ends = count[inverse], np.cumsum([0, *(len(x) for x in held)])
        most = np.maximum.reduceat(count, ends[:-1])
        over = lambda n: pa.array([np.packbits(count[i:j] > n).tobytes() if m > n else b"" for i, j, m in zip(ends, ends[1:], most)], pa.binary())
        found = pa.table({"part": table["part"], "bucket": table["bucket"], "shared": over(1), "common": over(common_parts)})
        return found.filter(pa.array(most > 1))

    return run


def _deal_blocks(length: int, parts: int):
    """Send the blocks around shared grams to the task of their gram, equal ones from one document only."""
    record, _ = _records(length)

    def run(table: pa.Table, shared: pa.Table) -> pa.Table:
        blocks = Blocks(table, length)
        keys, inverse, count = np.unique(blocks.key, return_inverse=True, return_counts=True)
        bucket = _bucket(keys, parts)
        low, high = (np.searchsorted(bucket, shared["bucket"].to_numpy(), side) for side in ("left", "right"))
        listed = {}
        for column in ("shared", "common"):
            listed[column] = np.zeros(len(keys), dtype=bool)
            for i, j, bits in zip(low, high, shared[column]):
                if bits := bits.as_py():
                    listed[column][i:j] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=j - i)
        first, _ = blocks.first()
        pick = first[(listed["shared"] | (count > 1))[inverse[first]]]
        single = listed["common"][inverse[pick]]
        columns = [x[pick] for x in (blocks.key, blocks.offset, blocks.windows, blocks.at, blocks.doc)]
        if single.any():
            # A gram that most parts have would gather in one task; its windows go their own ways instead.
            count = np.where(single, columns[2], 1)
            step = _spread(np.zeros(len(count), dtype=np.int64), count)
            key, offset, windows, at, doc = (np.repeat(x, count) for x in columns)
            single = np.repeat(single, count)
            at, windows, offset = at + step, np.where(single, 1, windows), np.where(single, 0, offset)
            key[single] = mix(Suffixes(blocks.data, length).hash(at[single], length))
            columns = [key, offset, windows, at, doc]
        bucket = _bucket(columns[0], parts)
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        key, offset, windows, at, doc = (x[order] for x in columns)
        size = windows + length - 1
        sent = np.empty(len(order), dtype=record)
        for name, values in (("key", key & np.uint64(0xFFFFFFFF)), ("at", at), ("doc", doc), ("offset", offset), ("size", size)):
            sent[name] = values
        a, b = _runs(bucket)
        return pa.table({
            "bucket": bucket[a],
            "part": np.full(len(a), table["part"][0].as_py(), dtype=np.int32),
            "blocks": pa.array([sent[i:j].tobytes() for i, j in zip(a, b)], pa.binary()),
            "text": pa.array([blocks.data[_spread(at[i:j], size[i:j])].tobytes() for i, j in zip(a, b)], pa.binary()),
        })

    return run


class Suffixes:
    """Suffixes of a text, compared over their first ``length`` bytes by hashes of prefixes."""

    def __init__(self, text: np.ndarray, length: int):
        self.text, self.length = text, length
        up, self.down = powers(len(text) + 1)
        self.total = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum((text + np.uint64(1)) * up[:-1], out=self.total[1:])

    def hash(self, at: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return (self.total[at + size] - self.total[at]) * self.down[at]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many leading bytes two suffixes share, ``length`` at most, by binary search."""
        shared = np.zeros(len(a), dtype=np.int64)
        step = 1 << (self.length.bit_length() - 1)
        while step:
            fits = np.flatnonzero(shared + step <= self.length)
            x, y = a[fits] + shared[fits], b[fits] + shared[fits]
            shared[fits[self.hash(x, step) == self.hash(y, step)]] += step
            step >>= 1
        return shared

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether a suffix comes after another one that differs from it."""
        at = np.minimum(self.common(a, b), self.length - 1)
        return self.text[a + at] > self.text[b + at]

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffixes agree, by hash and then by their bytes."""
        same = self.hash(a, self.length) == self.hash(b, self.length)
        eight = np.ndarray((len(self.text) - 7,), dtype="<u8", buffer=self.text, strides=(1,))
        for at in (*range(0, self.length - 8, 8), self.length - 8):
            same &= eight[a + at] == eight[b + at]
        return same

    def sort(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Positions into ``at`` that sort it within runs of equal ``group``: a merge sort of all runs at once."""
        a, b = _runs(group)
        base, size = np.repeat(a, b - a), np.repeat(b - a, b - a)
        order, place, width = np.arange(len(at)), np.arange(len(at)) - base, 1
        whole = self.hash(at, self.length)
        while width < size.max(initial=0):
            live = np.flatnonzero(size > width)
            run, start, most = place[live] // width, base[live], size[live]
            left = run % 2 == 0
            begin = start + np.minimum((run ^ 1) * width, most)
            low, high = begin.copy(), start + np.minimum(((run ^ 1) + 1) * width, most)
            while len(todo := np.flatnonzero(low < high)):
                middle = (low[todo] + high[todo]) // 2
                one, other = order[live[todo]], order[middle]
                # Of equal suffixes, the one in the left run stays first.
                after = ~left[todo]
                apart = np.flatnonzero(whole[one] != whole[other])
                after[apart] = self.after(at[one[apart]], at[other[apart]])
                low[todo] = np.where(after, middle + 1, low[todo])
                high[todo] = np.where(after, high[todo], middle)
            merged = order.copy()
            merged[start + run // 2 * 2 * width + place[live] % width + low - begin] = order[live]
            order, width = merged, width * 2
        return order


def _sort_blocks(length: int):
    """Find the windows of a bucket's blocks that an earlier document has, and report them to the documents' parts."""
    record, span = _records(length)

    def run(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), dtype=kind) for x in table[name]])
        blocks = read("blocks", record)
        key, doc = blocks["key"].astype(np.uint64), blocks["doc"].copy()
        offset, size, start = (blocks[name].astype(np.int64) for name in ("offset", "size", "at"))
        part = np.repeat(table["part"].to_numpy(), [len(x.as_py()) // record.itemsize for x in table["blocks"]])
        suffixes = Suffixes(read("text", np.uint8), length)
        windows, place = size - length + 1, np.cumsum(size) - size
        # Equal blocks are sorted as one, and not at all if their anchor has no other.
        content = mix(suffixes.hash(place, size)) + size.astype(np.uint64)
        order = np.lexsort((doc, content, key))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (content[order[1:]] != content[order[:-1]]) | (key[order[1:]] != key[order[:-1]])
        kind = np.empty(len(order), dtype=np.int64)
        kind[order] = np.cumsum(new) - 1
        model = order[new]
        a, b = _runs(key[model])
        several = np.repeat(b - a > 1, b - a)
        late = np.zeros(windows[model].sum(), dtype=bool)
        base = np.cumsum(windows[model]) - windows[model]
        pick = model[several]
        block = np.repeat(pick, windows[pick])
        step = _spread(np.zeros(len(pick), dtype=np.int64), windows[pick])
        at = place[block] + step
        # Equal windows have their anchor at the same place, so each such group is sorted by itself.
        group = mix(key[block] + (offset[block] - step).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(group, kind="stable")
        order = order[suffixes.sort(at[order], group[order])]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (group[order[1:]] != group[order[:-1]]) | ~suffixes.equal(at[order[1:]], at[order[:-1]])
        owner = doc[block[order]]
        heads, ends = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(order))[: new.sum()]
        least = np.repeat(np.minimum.reduceat(owner, heads), ends - heads) if len(heads) else owner
        behind = order[owner > least]
        late[base[kind[block[behind]]] + step[behind]] = True
        # Back to all blocks: those of later documents than their model's go whole.
        block = np.repeat(np.arange(len(key)), windows)
        step = _spread(np.zeros(len(key), dtype=np.int64), windows)
        hit = np.flatnonzero(late[base[kind[block]] + step] | (doc > doc[model][kind])[block])
        joined = np.zeros(len(hit), dtype=bool)
        joined[1:] = (hit[1:] == hit[:-1] + 1) & (block[hit[1:]] == block[hit[:-1]])
        begin = np.flatnonzero(~joined)
        end = np.append(begin[1:], len(hit))[: len(begin)] - 1
        b = block[hit[begin]]
        found = np.empty(len(b), dtype=span)
        found["at"], found["size"] = start[b] + step[hit[begin]], step[hit[end]] - step[hit[begin]] + length
        order = np.argsort(part[b], kind="stable")
        found, part = found[order], part[b][order]
        i, j = _runs(part)
        return pa.table({"part": part[i], "spans": pa.array([found[m:n].tobytes() for m, n in zip(i, j)], pa.binary())})

    return run


def widen(gone: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Spread a cut over the UTF-8 characters that it splits; they have four bytes at most."""
    inside = (text[1:] & 0xC0) == 0x80
    for _ in range(3):
        gone[1:] |= gone[:-1] & inside
        gone[:-1] |= gone[1:] & inside
    return gone


def _cut(length: int, schema: StructType, whole_characters: bool):
    """Cut from each text what earlier documents have, in the same part or in others."""

    _, span = _records(length)

    def run(table: pa.Table, spans: pa.Table) -> pa.Table:
        blocks = Blocks(table, length)
        found = np.concatenate([np.zeros(0, dtype=span), *(np.frombuffer(x.as_py(), dtype=span) for x in spans["spans"])])
        _, here = blocks.first()
        cover = np.zeros(len(blocks.data) + 1, dtype=np.int32)
        for at, size in ((found["at"].astype(np.int64), found["size"]), (blocks.at[here], blocks.windows[here] + length - 1)):
            np.add.at(cover, at, 1)
            np.add.at(cover, at + size, -1)
        covered = np.cumsum(cover, dtype=np.int32) > 0
        kept, removed = [], []
        for text, own, at in zip(blocks.texts, blocks.refs.tolist(), blocks.begin.tolist()):
            copy = own in blocks.copies
            if copy and len(text) >= length:
                kept.append(b"")
                removed.append([[0, len(text)]])
                continue
            gone = np.zeros(len(text), dtype=bool) if copy else covered[at : at + len(text)]
            if whole_characters and gone.any():
                gone = widen(gone, text)
            edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
            kept.append(text[~gone].tobytes())
            removed.append(edges.reshape(-1, 2).tolist())
        return pa.table({
            "row": blocks.table["row"],
            "kept": pa.array(kept, pa.binary()),
            "removed": pa.array(removed, pa.list_(pa.list_(pa.int64()))),
        })

    return run
