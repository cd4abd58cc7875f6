"""Phrases whose words occur together more often than chance explains.

Most runs of words are rare, and spelling all of them out would shuffle many times what the
corpus holds. So runs are told apart by 64-bit hashes. Every task counts the hashes of a few
megabytes of text at a time and deals them, packed, into partitions. Misra-Gries summaries
of a partition find what may be frequent in little memory, and those counts are then added up
exactly. Single words and pairs come first; longer runs are counted only where all their
pairs are frequent, which a bitmap of fixed size tells, never missing one.

With each run goes the text with the lowest hash that holds it. A frequent run is in many
texts, so few texts are the lowest of any, and only those are read again to spell the runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstsight.llm.lineage import if_small, saved
from firstsight.llm.words import Texts, bytes_in, mix, shingles, slices, span_hashes, spelled, within

#: Bytes that end a piece of text: [.,;:!?\x0A-\x0D]
_ENDS = bytes_in((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
_WORD = ~(_ENDS | bytes_in((0x20, 0x20), (0x09, 0x09)))
_WORDS = r"[^ \t\n-\r.,;:!?]+"
#: Text handled at once by a task, in bytes.
_CHUNK = 4 << 20
#: Words of text per partition of hashes, at most; larger corpora get more partitions.
_PART = 8 << 20
#: Hashes added to a summary at once, at least.
_BLOCK = 1 << 16
#: Texts to spell from, by hash, that every executor may hold; more are joined by shuffling.
_HELD = 4_000_000


@dataclass(frozen=True)
class Phrases:
    """``least``: occurrences that a phrase needs. ``longest``: its most words. ``share``:
    a phrase inside a longer one that has this percentage of its occurrences is dropped.
    ``best``: phrases listed per language. ``parts`` (a power of two) are the fewest
    partitions of the hashes, ``bits`` the logarithm of the bitmap's size."""

    least: int = 100
    longest: int = 5
    share: int = 100
    best: int = 2000
    parts: int = 256
    bits: int = 27


@dataclass
class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters, each at most ``lost`` below
    the true count of its item; an item without one occurred ``lost`` times at most."""

    capacity: int
    items: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    lost: int = 0

    def merge(self, items: np.ndarray, counts: np.ndarray) -> None:
        """Take in another summary, or items with their counts."""
        self.items, which = np.unique(np.concatenate([self.items, items]), return_inverse=True)
        self.counts = np.bincount(which, np.concatenate([self.counts, counts])).astype(np.int64)
        over = len(self.items) - self.capacity
        if over > 0:
            cut = int(np.partition(self.counts, over - 1)[over - 1])
            kept = self.counts > cut
            self.items, self.counts, self.lost = self.items[kept], self.counts[kept] - cut, self.lost + cut

    def frequent(self, least: int) -> np.ndarray:
        """Every item that may have occurred ``least`` times."""
        return self.items[self.counts + self.lost >= least]


class Runs:
    """The runs of words of one batch, hashed together with the language of their text."""

    def __init__(self, batch: pa.RecordBatch):
        texts = Texts(batch.column("text"))
        self.langs = batch.column("lang").fill_null("und")
        names = Texts(self.langs)
        self.data, self.starts, self.ends, self.bounds = spelled(texts, _WORD)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.lang = span_hashes(names.data, names.bounds[:-1], names.bounds[1:])[self.text]
        self.words = span_hashes(self.data, self.starts, self.ends)
        # Ends of pieces before each word; a run may not cross one, nor leave its text.
        passed = np.cumsum(_ENDS[texts.data])[texts.words(_WORD)[0]] if len(self.words) else self.text
        self.piece = np.cumsum((np.diff(passed, prepend=-1) != 0) | (np.diff(self.text, prepend=-1) != 0))

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of ``size`` words, and the number of each one's first word."""
        n = max(len(self.words) - size + 1, 0)
        first = np.flatnonzero(self.piece[size - 1:] == self.piece[:n])
        return mix(shingles(self.words, size)[first] ^ self.lang[first]), first

    def within(self, sizes: range, pairs: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(size, hashes, first words)`` of the runs all of whose pairs are in ``pairs``."""
        if pairs is not None:
            hashes, first = self.of(2)
            good = np.zeros(len(self.words) + 1, np.int64)
            good[first[marked(pairs, hashes)] + 1] = 1
            good = np.cumsum(good)
        for size in sizes:
            hashes, first = self.of(size)
            if pairs is not None and size > 2:
                kept = good[first + size - 1] - good[first] == size - 1
                hashes, first = hashes[kept], first[kept]
            yield size, hashes, first


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (hashes >> np.uint64(64 - int(len(bitmap) * 8).bit_length() + 1)).astype(np.int64)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def exact(rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The items that occur ``least`` times in all ``rows`` of ``(items, counts, sources)``,
    with their counts and lowest sources. A row has each item once."""
    summary = Summary(sum(int(counts.sum()) for _, counts, _ in rows) // least + 1)
    start = held = 0
    # A summary is sorted whenever it takes items in, so it takes in at least as many as it holds.
    for end, (items, _, _) in enumerate(rows, 1):
        held += len(items)
        if held >= max(_BLOCK, summary.capacity) or end == len(rows):
            summary.merge(*(np.concatenate([row[i] for row in rows[start:end]]) for i in (0, 1)))
            start, held = end, 0
    found = summary.frequent(least)
    total, lowest = np.zeros(len(found), np.int64), np.full(len(found), np.iinfo(np.int32).max, np.int32)
    for items, counts, sources in rows:
        at, which = places(found, items)
        total[at] += counts[which]
        lowest[at] = np.minimum(lowest[at], sources[which])
    kept = total >= least
    return found[kept], total[kept], lowest[kept]


def places(known: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``known`` (ascending) items are found, and which items those are."""
    at = np.searchsorted(known, items)
    which = np.flatnonzero(at < len(known))
    which = which[known[at[which]] == items[which]]
    return at[which], which


def frequent_runs(texts: DataFrame, sizes: range, how: Phrases, parts: int, pairs=None) -> DataFrame:
    """All frequent runs of ``sizes`` words, one row per partition of their hashes: packed
    hashes, counts and lowest sources, and the partition's stretch of the bitmap. ``pairs``
    (broadcast) is the bitmap of frequent pairs; without one, all runs are counted."""
    shift, width = np.uint64(64 - parts.bit_length() + 1), max(1 << how.bits, 8 * parts) // parts
    kinds = {"items": np.uint64, "counts": np.int32, "sources": np.int32}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _CHUNK):
            runs = Runs(batch)
            found = [(hashes, first) for _, hashes, first in runs.within(sizes, None if pairs is None else pairs.value)]
            hashes, first = (np.concatenate(x) for x in zip(*found, strict=True))
            if not len(hashes):
                continue
            order = np.argsort(hashes)
            hashes = hashes[order]
            new = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            sources = batch.column("source").to_numpy()[runs.text[first[order]]]
            columns = hashes[new], np.diff(new, append=len(hashes)).astype(np.int32), np.minimum.reduceat(sources, new)
            cuts = np.searchsorted(columns[0] >> shift, np.arange(parts + 1))
            used = np.flatnonzero(np.diff(cuts))
            packed = [pa.array([c[cuts[p]:cuts[p + 1]].tobytes() for p in used], pa.binary()) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array(used), *packed], ["part", *kinds])

    def frequent(part: int, rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        items, counts, sources = exact(rows, how.least)
        flags = np.zeros(width, bool)
        flags[(items >> np.uint64(64 - (width * parts).bit_length() + 1)).astype(np.int64) - part * width] = True
        values = np.packbits(flags, bitorder="little"), items, counts, sources
        return pa.RecordBatch.from_arrays([pa.array([part]), *(pa.array([v.tobytes()], pa.binary()) for v in values)], ["part", "bits", *kinds])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows = None, []
        for batch in batches:
            for at, *row in zip(*(batch.column(c).to_pylist() for c in ("part", *kinds)), strict=True):
                if at != part and rows:
                    yield frequent(part, rows)
                    rows = []
                part = at
                rows.append(tuple(np.frombuffer(x, kind) for x, kind in zip(row, kinds.values(), strict=True)))
        if rows:
            yield frequent(part, rows)

    dealt = texts.mapInArrow(count, "part long, items binary, counts binary, sources binary").repartition("part").sortWithinPartitions("part")
    return saved(dealt.mapInArrow(merge, "part long, bits binary, items binary, counts binary, sources binary"))


def bitmap(runs: DataFrame, how: Phrases, parts: int) -> np.ndarray:
    """The bitmap of the hashes of ``runs``; its size is fixed."""
    out = np.zeros((parts, max(1 << how.bits, 8 * parts) // parts // 8), np.uint8)
    for row in runs.select("part", "bits").collect():
        out[row.part] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run from the packed rows of ``frequent_runs``."""
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("items", "counts", "sources")), strict=True):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x, kind)) for x, kind in zip(row, (np.int64, np.int64, np.int32), strict=True)], ["item", "n", "source"])


def spell(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """``(lang, phrase, n)`` of the ``runs`` (hashes and counts) listed beside their texts."""
    for batch in slices(batches, "text", _CHUNK):
        runs, listed = Runs(batch), batch.column("runs").flatten()
        items, one = np.unique(listed.field("item").to_numpy().view(np.uint64), return_index=True)
        counts = listed.field("n").to_numpy()[one]
        for size in range(1, longest + 1):
            hashes, first = runs.of(size)
            at, which = places(items, hashes)
            at, one = np.unique(at, return_index=True)
            first = first[which[one]]
            starts = runs.starts[first]
            lengths = runs.ends[first + size - 1] - starts
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            phrases = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(runs.data[within(starts, lengths)]))
            yield pa.RecordBatch.from_arrays([pc.take(runs.langs, pa.array(runs.text[first])), phrases, pa.array(counts[at])], ["lang", "phrase", "n"])


def counted(texts: DataFrame, how: Phrases) -> DataFrame:
    """``(lang, phrase, n)``: the exact count of every frequent run of words, and of all
    words of a language where ``phrase`` is null."""
    texts = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    totals = saved(texts.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(_WORDS))).alias("n")))
    parts = how.parts << ((totals.agg(F.sum("n")).first()[0] or 0) // how.parts // _PART).bit_length()
    texts = texts.withColumn("source", F.hash("lang", "text"))
    runs = frequent_runs(texts, range(1, 3), how, parts)
    if how.longest > 2:
        pairs = texts.sparkSession.sparkContext.broadcast(bitmap(runs, how, parts))
        runs = runs.union(frequent_runs(texts, range(3, how.longest + 1), how, parts, pairs))
    runs = runs.mapInArrow(unpacked, "item long, n long, source int")
    runs = saved(runs.groupBy("source").agg(F.collect_list(F.struct("item", "n")).alias("runs")))
    # Copies of a text spell the same runs, so one is enough.
    spelling = texts.join(if_small(runs.select("source"), _HELD), "source", "left_semi").distinct().join(runs, "source")
    phrases = spelling.mapInArrow(lambda batches: spell(batches, how.longest), "lang string, phrase string, n long").distinct()
    return saved(phrases.union(totals.select("lang", F.lit(None).cast("string"), "n")))


def collocations(docs: DataFrame, how: Phrases = Phrases()) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's best phrases.

    ``a`` is the phrase's count, ``n`` that of all words. Cut in two, its parts occur ``l``
    and ``r`` times, and ``score`` is how many thousand times as often as by chance they
    stand together, at the cut where that is least.

    A null ``lang`` is ``und``, a null or empty text has no words, and repeated rows count
    each time. An empty table has no phrases. Other columns are ignored.
    """
    counts = counted(docs.select("lang", "text"), how)
    phrases = counts.where("phrase is not null").withColumn("words", F.split("phrase", " "))
    # One row per language.
    whole = F.broadcast(counts.where("phrase is null").select("lang", F.col("n").alias("total")))
    long = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = long.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Whole numbers of up to 38 digits.
    score = F.expr("(cast(1000 as decimal(38, 0)) * a * total) div (cast(l as decimal(38, 0)) * r)")
    scored = cuts.join(whole, "lang").withColumn("score", score).groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.filter(F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: joined(start, size)))), lambda p: p != F.col("phrase"))
    covered = long.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < how.share * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= how.best).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def documents_collocations(spark: SparkSession, data: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{data}/documents.parquet"))
