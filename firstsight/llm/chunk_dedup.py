"""Repeated passages, found by content-defined chunks.

A gear hash rolls over every text: each byte shifts the hash and adds its own random
number, so it depends on the last 8 bytes only. A chunk ends where the hash is the
lowest of its neighbourhood. Equal passages thus fall into equal chunks wherever they
stand, apart from the first and last, and long chunks are rare. Chunks are compared by
an 80-bit digest; the first document that has a chunk keeps it, all later copies go.
Texts too short to hold a passage are also compared as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.llm.lineage import saved
from firstsight.llm.words import Texts, mix, slices

# Chunks are shuffled by the billion, so digests are no wider than they need to be: among
# 10^12 chunks, fewer than one pair of different ones is expected to share 80 bits.
_GEAR = mix(np.arange(1000, 1256, dtype=np.uint64)).astype(np.uint32)


@dataclass(frozen=True)
class Chunks:
    """``reach``: a chunk ends at the lowest hash among so many bytes on each side, so
    chunks have twice as many bytes on average. ``passage``: repeated chunks in a row
    count only if they have so many bytes together; shorter ones are phrases, unless
    they are a whole text that occurs again as a whole."""

    reach: int = 12
    passage: int = 64


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The hash after each byte, over the 8 bytes up to it: sums over 1, 2 and 4
    bytes are joined to sums over twice as many."""
    out = _GEAR[data]
    for width in (1, 2, 4):
        out[width:] = out[width:] + (out[:-width] << np.uint32(4 * width))
    return out


def chunk_ends(data: np.ndarray, how: Chunks) -> np.ndarray:
    """Ends of the chunks of one text; the last is its length."""
    hashes, n = gear_hashes(data), len(data)
    lowest, width = np.pad(hashes, how.reach, constant_values=0xFFFFFFFF), 1
    while width < how.reach:
        step = min(width, how.reach - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    ends = np.flatnonzero((hashes < lowest[:n]) & (hashes <= lowest[how.reach + 1:how.reach + 1 + n])) + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def _cut(how: Chunks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            texts = Texts(batch.column("text"))
            data, digests, rows, places = texts.data.tobytes(), [], [], []
            for i in range(len(texts)):
                low, high = int(texts.bounds[i]), int(texts.bounds[i + 1])
                if low == high:
                    continue
                ends = chunk_ends(texts.data[low:high], how)
                begin = np.concatenate([[0], ends[:-1]])
                digests += [hashlib.blake2b(data[a:b], digest_size=10).digest() for a, b in zip((begin + low).tolist(), (ends + low).tolist(), strict=True)]
                place = begin << 32 | ends - begin
                if high - low < how.passage:
                    # A whole text has its own digests, and its negative length as place.
                    digests.append(hashlib.blake2b(data[low:high], digest_size=10, person=b"whole").digest())
                    place = np.append(place, low - high)
                rows.append(np.full(len(place), i))
                places.append(place)
            each = np.concatenate(rows) if rows else np.zeros(0, np.int64)
            both = np.frombuffer(b"".join(digests), [("d1", np.int64), ("d2", np.int16)])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(each)), pa.array(both["d1"]), pa.array(both["d2"]),
                pa.array(np.concatenate(places) if rows else [], pa.int64())], ["doc_id", "d1", "d2", "place"])

    return run


def repeated_passages(docs: DataFrame, how: Chunks = Chunks()) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_repeated, removed``.

    ``n_repeated`` counts the bytes in passages whose chunks occur more than once in
    the corpus, and in short texts that do; ``removed`` lists the byte ranges among them that are not the first
    occurrence (by ``doc_id``, then position). Null texts are empty. Rows that repeat
    a ``doc_id`` count as one document with both texts' ranges. Other columns are
    ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chunks = docs.where("text != ''").mapInArrow(_cut(how), "doc_id long, d1 long, d2 short, place long")
    # Minima of plain numbers aggregate by hashing before the shuffle.
    copies = chunks.groupBy("d1", "d2").agg(F.count("*").alias("times"), F.min("doc_id").alias("first_doc")).where("times > 1")
    met = chunks.join(copies, ["d1", "d2"]).select("doc_id", "place", "d1", "d2", (F.col("doc_id") == F.col("first_doc")).alias("home"))
    met = saved(met)
    home = met.where("home").groupBy("d1", "d2").agg(F.min("place").alias("place"), F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marked = met.where("home").join(home, ["d1", "d2", "doc_id", "place"], "left").select("doc_id", "place", F.coalesce("first", F.lit(False)).alias("first")).union(met.where("not home").select("doc_id", "place", F.lit(False)))
    ranges = marked.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("place", "first"))).alias("found")).mapInArrow(_passages(how.passage), "doc_id long, n_repeated long, removed array<struct<start:long,end:long>>")
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sizes.join(ranges, "doc_id", "left").select("doc_id", "n_bytes", F.coalesce("n_repeated", F.lit(0)).alias("n_repeated"), F.coalesce("removed", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("removed"))


def _passages(least: int):
    """Joins repeated chunks that follow each other, and drops short passages that are
    not whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated, removed = [], []
            for found in batch.column("found"):
                flat = found.values
                place, first = flat.field("place").to_numpy(), flat.field("first").to_numpy(zero_copy_only=False)
                whole = place < 0
                start = np.where(whole, 0, place >> 32)
                end = start + np.where(whole, -place, place & 0xFFFFFFFF)
                run_of = np.cumsum(np.concatenate([[True], start[1:] != end[:-1]])) - 1
                kept = whole | (np.bincount(run_of, np.where(whole, 0, end - start))[run_of] >= least)
                repeated.append(int((end - start)[kept].sum()))
                start, end = start[kept & ~first], end[kept & ~first]
                opens = np.concatenate([[True], start[1:] != end[:-1]]) if len(start) else np.zeros(0, bool)
                closes = np.append(opens[1:], True) if len(start) else opens
                removed.append([{"start": a, "end": b} for a, b in zip(start[opens].tolist(), end[closes].tolist(), strict=True)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(repeated, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "n_repeated", "removed"])

    return run


def documents_chunk_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Repeated passages of every document and the byte ranges to remove."""
    found = repeated_passages(spark.read.parquet(f"{data}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", "n_repeated", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "removed")
