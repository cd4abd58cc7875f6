"""Benchmark passages in documents, found with one FM-index per shard.

The words of a batch of documents become one sequence of word numbers and get an
FM-index. Every phrase of the benchmark is searched backwards in it, its
occurrences are located, and overlapping ones merge into spans to remove. Words
that no benchmark item has cannot be in an occurrence; they end a sequence.

Documents stay where they are read: nothing is shuffled. The phrases travel to
the shards in blocks. One pass over the documents takes at most ``PER_PASS`` bytes
of benchmark text; a larger benchmark takes more passes, each adding to the spans
of the last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firstsight.llm.lineage import saved
from firstsight.llm.phrase_index import PhraseIndex
from firstsight.llm.words import ALNUM, LOWER, Texts, slices, span_hashes

#: Words per shard index; bounds its memory.
SHARD = 1 << 20
#: Bytes of benchmark text per block, and per pass over the documents.
BLOCK, PER_PASS = 1 << 23, 1 << 27


@dataclass
class Phrases:
    """Windows of benchmark items as rows of word numbers, padded on the left, and
    the items (indices into ``items``) of each."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    owners: list[np.ndarray]
    items: list[str]


def phrases(items: list[tuple[str, str]], size: int) -> Phrases:
    """The windows of ``size`` words of ``(id, text)`` items; a shorter item is one."""
    texts = Texts(pa.array([t for _, t in items], pa.string()))
    starts, ends, bounds = texts.words(ALNUM)
    vocabulary, numbers = np.unique(span_hashes(texts.data, starts, ends, LOWER), return_inverse=True)
    owners: dict[bytes, set[int]] = {}
    for i in range(len(items)):
        mine = numbers[bounds[i]:bounds[i + 1]].astype(np.int32) + 1
        for k in range(max(1, len(mine) - size + 1) if len(mine) else 0):
            window = np.zeros(size, np.int32)
            part = mine[k:k + size]
            window[size - len(part):] = part
            owners.setdefault(window.tobytes(), set()).add(i)
    windows = np.frombuffer(b"".join(owners), np.int32).reshape(-1, size)
    return Phrases(vocabulary, windows, (windows > 0).sum(axis=1), [np.fromiter(x, np.int64) for x in owners.values()], [i for i, _ in items])


def _numbers(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    if not len(vocabulary):
        return np.zeros(len(hashes), np.int32)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + 1, 0).astype(np.int32)


def find(hashes: np.ndarray, bounds: np.ndarray, what: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the words inside an occurrence of a phrase, and the distinct
    ``(text, item)`` pairs, for texts given as word hashes and their bounds."""
    hit, pairs = np.zeros(len(hashes), bool), [np.zeros((0, 2), np.int64)]
    if not len(what.windows):
        return hit, pairs[0]
    numbers, size, least = _numbers(hashes, what.vocabulary), what.windows.shape[1], int(what.lengths.min())
    for low in range(0, len(numbers), SHARD):
        part = numbers[low:low + SHARD + size - 1]
        # Sequences end at words outside the vocabulary and at the ends of texts.
        inside = bounds[(bounds > low) & (bounds < low + len(part))] - low
        breaks = np.zeros(len(part) + 1, bool)
        breaks[0] = breaks[inside] = True
        known = np.append(part > 0, False)
        opening = known & (breaks | ~np.concatenate([[False], known[:-1]]))
        run = np.cumsum(opening) - 1
        at = np.flatnonzero(known)
        at = at[np.bincount(run[at], minlength=1)[run[at]] >= least] if len(at) else at
        if not len(at):
            continue
        # One 0 before every sequence and one at the end.
        place = np.arange(len(at)) + np.cumsum(opening[at])
        symbols, origin = np.zeros(place[-1] + 2, np.int32), np.zeros(place[-1] + 2, np.int64)
        symbols[place], origin[place] = part[at], at + low
        index = PhraseIndex(symbols, len(what.vocabulary))
        first, last = index.search(what.windows)
        found = np.flatnonzero(last > first)
        times = (last - first)[found]
        window = np.repeat(found, times)
        rows = np.repeat(first[found], times) + np.arange(len(window)) - np.repeat(np.cumsum(times) - times, times)
        start = origin[index.locate(rows)]
        edges = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(edges, start, 1)
        np.subtract.at(edges, start + what.lengths[window], 1)
        hit |= np.cumsum(edges)[:-1] > 0
        text = np.searchsorted(bounds, start, "right") - 1
        both = np.unique(text * len(what.windows) + window)
        text, window = both // len(what.windows), both % len(what.windows)
        counts = np.array([len(what.owners[w]) for w in window], np.int64)
        if len(window):
            items = np.concatenate([what.owners[w] for w in window])
            pairs.append(np.unique(np.stack([np.repeat(text, counts), items], axis=1), axis=0))
    return hit, np.unique(np.concatenate(pairs), axis=0)


def _blocks(benchmark: DataFrame, size: int, block: int) -> Iterator[Phrases]:
    """The benchmark in blocks of about ``block`` bytes of text."""
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("string").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // block) or 1
    for k in range(n):
        mine = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k) if n > 1 else items
        yield phrases([(r.id, r.text) for r in mine.distinct().collect()], size)


FOUND = ["n_words", "n_hit", "spans", "item_ids"]
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def with_hits(docs: DataFrame, benchmark: DataFrame, size: int = 10, keep: list[str] | None = None, clean: bool = False, block: int = BLOCK, per_pass: int = PER_PASS) -> DataFrame:
    """The columns ``keep`` of ``docs`` (by default all) with ``n_words``, ``n_hit``,
    ``spans`` (byte ranges covered by benchmark phrases, merged) and ``item_ids``
    (the items they come from, sorted as strings).

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z
    lower-cased. A phrase is ``size`` consecutive words of an item, or all of a
    shorter one. With ``clean``, the text loses its spans. Null texts have no words.
    An item without an id marks words but is not listed. Repeated rows are treated
    alike, and columns named like the results are replaced.
    """
    keep = [c for c in keep or docs.columns if c not in FOUND]
    docs = docs.select(*dict.fromkeys([*keep, "text"]))
    blocks, at_once, carried = _blocks(benchmark, size, block), max(1, per_pass // block), docs.columns
    part, more = list(islice(blocks, at_once)), False
    while following := list(islice(blocks, at_once)):
        docs = saved(_searched(docs, part, carried, more, False))
        part, more = following, True
    return _searched(docs, part, keep, more, clean)


def _searched(docs: DataFrame, what: list[Phrases], keep: list[str], more: bool, clean: bool) -> DataFrame:
    """One pass; with ``more``, ``docs`` has what earlier passes found."""
    shared = [docs.sparkSession.sparkContext.broadcast(b) for b in what]
    added = StructType.fromDDL("n_words long, n_hit long, spans array<struct<start:long,end:long>>, item_ids array<string>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 22):
            texts = Texts(batch.column("text"))
            starts, ends, bounds = texts.words(ALNUM)
            hashes = span_hashes(texts.data, starts, ends, LOWER)
            hit, items = np.zeros(len(hashes), bool), [set() for _ in range(len(texts))]
            if more:
                items = [set(x) for x in batch.column("item_ids").to_pylist()]
                for i, old in enumerate(batch.column("spans").to_pylist()):
                    for span in old:
                        low, high = np.searchsorted(starts, (texts.bounds[i] + span["start"], texts.bounds[i] + span["end"]))
                        hit[low:high] = True
            for part in shared:
                found, pairs = find(hashes, bounds, part.value)
                hit |= found
                for text, item in pairs.tolist():
                    items[text].add(part.value.items[item])
            n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[bounds])
            spans: list[list] = [[] for _ in items]
            for i in np.flatnonzero(n_hit):
                flags = np.concatenate([[False], hit[bounds[i]:bounds[i + 1]], [False]])
                turns = np.flatnonzero(flags[1:] != flags[:-1]) + bounds[i]
                zero = texts.bounds[i]
                spans[i] = [{"start": int(starts[a] - zero), "end": int(ends[b - 1] - zero)} for a, b in zip(turns[::2], turns[1::2], strict=True)]
            columns = {k: batch.column(k) for k in keep}
            if clean and "text" in columns:
                columns["text"] = without(batch.column("text"), spans)
            yield pa.RecordBatch.from_pydict(columns | {
                "n_words": pa.array(np.diff(bounds), pa.int64()), "n_hit": pa.array(n_hit, pa.int64()),
                "spans": pa.array(spans, _SPANS), "item_ids": pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string())),
            })

    return docs.mapInArrow(run, StructType([docs.schema[k] for k in keep] + added.fields))


def without(column: pa.Array, spans: list[list]) -> pa.Array:
    """The texts without their spans (byte ranges)."""
    out = column.to_pylist()
    for i, cuts in enumerate(spans):
        if cuts:
            data, at, rest = out[i].encode(), 0, []
            for cut in cuts:
                rest.append(data[at:cut["start"]])
                at = cut["end"]
            out[i] = b"".join([*rest, data[at:]]).decode()
    return pa.array(out, pa.string())


def documents_contamination(spark: SparkSession, data: str) -> DataFrame:
    """How much of every document is passages of benchmark items, and of which."""
    found = with_hits(spark.read.parquet(f"{data}/documents.parquet"), spark.read.parquet(f"{data}/benchmark.parquet"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")
