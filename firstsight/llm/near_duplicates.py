"""Near-duplicate documents by MinHash bands, verified with odd sketches.

1. Every text becomes its set of word shingles, and the set becomes MinHash
   samples. The first samples form band keys; all of them are folded into a
   parity bitmap (an odd sketch): each sample flips one bit, so two bitmaps
   differ in few bits exactly if most samples agree.
2. Texts with equal sets are one node from here on. Nodes that share a band key
   meet in a bucket. There the bitmaps are XORed and counted, and nodes whose
   estimated similarity may reach the threshold are joined to one group.
3. Only the texts of such groups are read again, once each. Their full sets are
   compared exactly, and the confirmed links give the components.

Neither step writes out pairs: a bucket or group yields at most one link per
member (a spanning forest). Large ones are dealt out in blocks. Nodes that are joined
already are not compared again; every other pair is.

With 24 bands of 3 samples, two texts at similarity 0.8 share no band once in
30 million times; the bitmap estimate is cut six standard deviations below the
threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.llm.components import components
from firstsight.llm.lineage import if_small, saved
from firstsight.llm.words import LOWER, Texts, mix, shingles, slices, span_hashes


@dataclass(frozen=True)
class NearDuplicates:
    """Settings: shingle size in words, similarity in percent, MinHash bands and
    rows, samples and bits of the parity bitmap, and nodes per block."""

    shingle: int = 5
    percent: int = 80
    bands: int = 24
    rows: int = 3
    samples: int = 192
    bits: int = 512
    block: int = 2048
    #: Up to so many document ids are broadcast; more are joined by shuffling.
    broadcast_ids: int = 1_000_000

    @property
    def most_flips(self) -> int:
        """Differing bits at the threshold similarity, plus six standard deviations."""
        miss = 1 - self.percent / 100
        changed = self.samples * miss + 6 * math.sqrt(self.samples * miss * (1 - miss))
        return math.ceil(self.bits / 2 * (1 - (1 - 2 / self.bits) ** (2 * changed))) + 8


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text: runs of ``size`` words,
    A-Z lower-cased; a shorter text is one shingle; no words, no shingle."""
    texts = Texts(column)
    starts, ends, bounds = texts.words()
    words = span_hashes(texts.data, starts, ends, LOWER)
    runs = shingles(words, size)
    out = []
    for i in range(len(texts)):
        low, high = int(bounds[i]), int(bounds[i + 1])
        if high - low >= size:
            out.append(np.unique(runs[low:high - size + 1]))
        elif high > low:
            out.append(mix(shingles(words[low:high], high - low) + np.uint64(high - low)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _digest(s: np.ndarray) -> tuple[int, int]:
    return int(s.sum(dtype=np.uint64).view(np.int64)), int(mix(s).sum(dtype=np.uint64).view(np.int64))


def _signatures(how: NearDuplicates):
    factors = mix(np.arange(1, how.samples + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    numbers = np.arange(how.samples, dtype=np.uint64) << np.uint64(32)

    def minima(s: np.ndarray) -> np.ndarray:
        low = s.astype(np.uint32)
        least = np.full(how.samples, 0xFFFFFFFF, np.uint32)
        for i in range(0, len(low), 512):
            np.minimum(least, (factors[:, None] * low[None, i:i + 512]).min(axis=1), out=least)
        return least

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), how.shingle)
            samples = np.array([minima(s) for s in sets], np.uint32).reshape(-1, how.samples)
            keys = np.zeros((len(sets), how.bands), np.uint64)
            for r in range(how.rows):
                keys = mix(keys + samples[:, r:how.bands * how.rows:how.rows] + np.uint64(r + 1))
            keys = mix(keys + np.arange(how.bands, dtype=np.uint64))
            at = (mix(samples.astype(np.uint64) + numbers) % np.uint64(how.bits)).astype(np.int64)
            flips = np.zeros((len(sets), how.bits), np.uint8)
            np.add.at(flips, (np.arange(len(sets))[:, None], at), 1)
            bitmaps = np.packbits(flips & 1, axis=1)
            digests = [_digest(s) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([d[0] for d in digests], pa.int64()),
                pa.array([d[1] for d in digests], pa.int64()),
                pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                pa.array([b.tobytes() for b in bitmaps], pa.binary()),
            ], ["doc_id", "n_shingles", "d1", "d2", "keys", "bitmap"])

    return run


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same nodes as a symmetric boolean matrix does: each
    node with the first node of its component."""
    n, seen, out = len(linked), np.zeros(len(linked), bool), []
    for root in range(n):
        if seen[root]:
            continue
        seen[root] = True
        front = np.array([root])
        while len(front):
            new = linked[front].any(axis=0) & ~seen
            seen |= new
            front = np.flatnonzero(new)
            out.extend((int(x), root) for x in front)
    return out


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of equal ``keys`` out of batches sorted by them."""
    rest: list[pa.RecordBatch] = []

    def cut(table: pa.Table, last: bool) -> tuple[list[pa.Table], pa.Table]:
        change = np.zeros(table.num_rows, bool)
        for k in keys:
            v = table.column(k).to_numpy()
            change[1:] |= v[1:] != v[:-1]
        at = [0, *np.flatnonzero(change).tolist(), table.num_rows]
        parts = [table.slice(i, j - i) for i, j in zip(at, at[1:], strict=False)]
        return (parts, table.slice(0, 0)) if last else (parts[:-1], parts[-1])

    def key(batch: pa.RecordBatch, i: int) -> list:
        return [batch.column(k)[i].as_py() for k in keys]

    for batch in batches:
        if not batch.num_rows:
            continue
        if rest and key(batch, batch.num_rows - 1) == key(rest[0], 0):
            rest.append(batch)
            continue
        whole, left = cut(pa.Table.from_batches([*rest, batch]).combine_chunks(), False)
        yield from whole
        rest = left.combine_chunks().to_batches()
    if rest:
        yield from cut(pa.Table.from_batches(rest).combine_chunks(), True)[0]


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _linked(decide):
    """Per group, the spanning forest of the pairs that ``decide(table)`` links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for table in groups_of(batches, ["bucket", "part"]):
            if table.num_rows < 2:
                continue
            ids = table.column("node").to_numpy()
            for x, y in forest(decide(table)):
                a.append(ids[x])
                b.append(ids[y])
            if len(a) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=_LINKS)
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=_LINKS)

    return run


def _by_bitmap(most: int):
    def decide(table: pa.Table) -> np.ndarray:
        width = len(table.column("bitmap")[0].as_py()) // 8
        maps = np.frombuffer(b"".join(table.column("bitmap").to_pylist()), np.uint64).reshape(-1, width)
        out = np.zeros((len(maps), len(maps)), bool)
        for i in range(0, len(maps), 64):
            flips = np.zeros((len(maps[i:i + 64]), len(maps)), np.uint16)
            for w in range(width):
                flips += np.bitwise_count(maps[i:i + 64, w, None] ^ maps[None, :, w])
            out[i:i + 64] = flips <= most
        return out

    return decide


def common_counts(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Size of the intersection of every two sets, as products of 0/1 columns."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    last = int(column[-1]) + 1 if len(column) else 0
    for low in range(0, last, width):
        i, j = np.searchsorted(column, (low, low + width))
        block = np.zeros((len(sets), min(width, last - low)), np.float32)
        block[owner[i:j], column[i:j] - low] = 1
        out += block @ block.T
    return out.round().astype(np.int64)


def _by_sets(percent: int):
    def decide(table: pa.Table) -> np.ndarray:
        sets = [np.frombuffer(x, np.uint64) for x in table.column("members").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        both = common_counts(sets)
        return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)

    return decide


def _links(rows: DataFrame, columns: list[str], decide) -> DataFrame:
    sorted_rows = rows.select("bucket", "part", "node", *columns).repartition("bucket", "part").sortWithinPartitions("bucket", "part")
    return sorted_rows.mapInArrow(_linked(decide), "a long, b long")


def _all_links(rows: DataFrame, members: DataFrame, column: str, decide, block: int) -> DataFrame:
    """Links that join the nodes of each bucket as all its pairs that ``decide`` links do.
    ``rows`` has ``bucket, node`` and the compared ``column``; ``members`` has the former
    two and is cheap to read.

    A bucket of up to ``block`` nodes is compared at once. A larger one is cut into parts
    that share a few representatives, so most of a group of copies is joined with each node
    copied hardly ever. Nodes joined by then need no further comparison. Only those outside
    the bucket's largest component are compared with all others.
    """
    sizes = saved(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"))
    n = F.ceil(F.col("size") / block).cast("long")
    shared = (n > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), F.ceil(32 * F.col("size") / block).cast("long")) == 0)
    parts = F.when(shared, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(F.array(F.pmod(F.xxhash64("node"), n)))
    links = _links(rows.join(sizes, "bucket").withColumn("part", F.explode(parts)), [column], decide)
    large = sizes.where(F.col("size") > block)
    if large.isEmpty():
        return links
    links = saved(links)
    held = members.join(large, "bucket", "left_semi").distinct().join(components(links), "node", "left")
    held = saved(held.select("bucket", "node", F.coalesce("component", "node").alias("component")))
    most = held.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("size"))
    left = saved(most.where("size > most.n"))
    if left.isEmpty():
        return links
    # Blocks of nodes outside the largest component come first, those inside it after them.
    half = max(block // 2, 1)
    outer, inner = (F.ceil(c / half).cast("long") for c in (F.col("size") - F.col("most.n"), F.col("most.n")))
    inside = F.col("component") == F.col("most.component")
    mine = F.when(inside, outer + F.pmod(F.xxhash64("node"), inner)).otherwise(F.pmod(F.xxhash64("node"), outer))
    others = F.sequence(F.lit(0).cast("long"), F.when(inside, outer).otherwise(outer + inner) - 1)
    pairs = F.transform(others, lambda other: F.least(other, mine) * (outer + inner) + F.greatest(other, mine))
    dealt = held.join(left, "bucket").select("bucket", "node", F.explode(pairs).alias("part"))
    return links.union(_links(rows.join(dealt, ["bucket", "node"]), [column], decide))


def near_duplicates(docs: DataFrame, how: NearDuplicates = NearDuplicates()) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between texts
    of at least ``how.percent`` percent common shingles; ``kept`` marks it. A null
    text or one without words has no shingles and is linked with nothing. Rows that
    repeat a ``doc_id`` count as one document and each get its component; those
    without one are linked with nothing. Other columns of ``docs`` are ignored. An
    empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = saved(docs.mapInArrow(_signatures(how), "doc_id long, n_shingles long, d1 long, d2 long, keys array<long>, bitmap binary"))
    some = features.where("n_shingles > 0")
    classes = some.groupBy("n_shingles", "d1", "d2").agg(F.min("doc_id").alias("node"))
    nodes = some.join(classes, ["n_shingles", "d1", "d2"]).where("doc_id = node")
    buckets = nodes.select("node", "bitmap", F.explode("keys").alias("bucket"))
    groups = saved(components(_all_links(buckets, buckets.select("bucket", "node"), "bitmap", _by_bitmap(how.most_flips), how.block)))
    links = _confirmed(docs, groups, how)
    found = components(links.union(some.join(classes, ["n_shingles", "d1", "d2"]).where("doc_id != node").select("doc_id", "node")))
    return (
        features.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _confirmed(docs: DataFrame, groups: DataFrame, how: NearDuplicates) -> DataFrame:
    """Links between the members of ``groups`` whose full sets are similar enough."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), how.shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column("bucket"), batch.column("node"), pa.array([s.tobytes() for s in sets], pa.binary())], ["bucket", "node", "members"])

    wanted = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("bucket"))
    texts = docs.join(if_small(wanted, how.broadcast_ids), "doc_id").select("bucket", F.col("doc_id").alias("node"), "text")
    sets = texts.mapInArrow(members, "bucket long, node long, members binary")
    return _all_links(sets, wanted.select("bucket", F.col("doc_id").alias("node")), "members", _by_sets(how.percent), how.block)


def documents_near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{data}/documents.parquet"), NearDuplicates(shingle=4))
