"""Documents that resemble a target collection, by importance resampling.

Features are runs of up to three words, hashed into buckets by CRC-32. A bucket's gain
compares how often the target uses it with how often the documents do; a document's
weight is the sum of gains over its features. Random noise of the Gumbel kind is added,
so taking the highest scores draws without replacement, in proportion to exp(weight).

The CRCs of a batch are computed together: the distinct features are grouped by their
length in bytes into matrices of one row each, and every column of a matrix updates the
CRCs of all its rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from firstsight.llm.lineage import saved
from firstsight.llm.words import ALNUM, Texts, shingle_starts, shingles, slices, span_hashes, spelled


@dataclass(frozen=True)
class Resampling:
    """``runs``: most words in a feature. ``least_words``: shorter documents are never
    drawn. ``percent`` of the others are. ``seed`` goes into the noise."""

    buckets: int = 10_000
    runs: int = 3
    least_words: int = 20
    percent: int = 5
    seed: int = 42


def _crc_table() -> np.ndarray:
    """CRC-32 of every single byte value, by its reflected polynomial."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, crc >> 1 ^ np.uint32(0xEDB88320), crc >> 1)
    return crc.astype(np.uint32)


_TABLE = _crc_table()


def crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte span of ``data``. Lengths that are long or rare go one by one:
    a matrix of few rows would take more steps than it saves."""
    out, lengths = np.empty(len(starts), np.uint32), ends - starts
    by_length = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[by_length], prepend=-1))
    for rows in np.split(by_length, cuts[1:]) if len(starts) else []:
        length = int(lengths[rows[0]])
        if length > 256 or len(rows) < 16:
            out[rows] = [zlib.crc32(data[starts[r]:ends[r]]) for r in rows]
            continue
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in sliding_window_view(data, length)[starts[rows]].T:
            crc = _TABLE[(crc ^ column) & np.uint32(255)] ^ crc >> np.uint32(8)
        out[rows] = ~crc
    return out


def features(texts: Texts, how: Resampling) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the number of its text, and each text's words."""
    data, starts, ends, bounds = spelled(texts, ALNUM)
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    words = span_hashes(data, starts, ends)
    keys, first, last = [], [], []
    for size in range(1, min(how.runs, len(words)) + 1):
        inside = np.flatnonzero(shingle_starts(bounds, size))
        keys.append(shingles(words, size)[inside])
        first.append(inside)
        last.append(inside + size - 1)
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.diff(bounds)
    first, last = np.concatenate(first), np.concatenate(last)
    _, one, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    buckets = crcs(data, starts[first[one]], ends[last[one]]) % np.uint32(how.buckets)
    return buckets[which].astype(np.int64), text_of[first], np.diff(bounds)


def bucket_counts(texts: DataFrame, how: Resampling = Resampling()) -> np.ndarray:
    """How many features of all texts fall in each bucket. A task adds up its own; one
    number per bucket comes to the Spark driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(how.buckets, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(features(Texts(batch.column("text")), how)[0], minlength=how.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(how.buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm of how much likelier the target uses each bucket, rounded
    down; every bucket counts once more than it was seen."""
    s, t = raw.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def weighted(docs: DataFrame, gain: np.ndarray, how: Resampling = Resampling()) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` for each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            buckets, text, words = features(Texts(batch.column("text")), how)
            # Sums of whole numbers far below 2 ** 53 are exact in doubles.
            sums = np.bincount(text, gain[buckets], minlength=len(batch)).astype(np.int64)
            counts = np.bincount(text, minlength=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (words, counts, sums))], ["doc_id", "n_words", "n_features", "weight"])

    schema = StructType([docs.schema["doc_id"], *(StructField(c, LongType()) for c in ("n_words", "n_features", "weight"))])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def drawn(rows: DataFrame, how: Resampling = Resampling()) -> DataFrame:
    """``rows`` of ``weighted`` with ``score`` and, for those drawn, ``rank`` from 1.

    All rows are sorted over many tasks; a row's rank is its place in its own sorted
    part after the sizes of the earlier parts, so no task ever sees all rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{how.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    odd = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    rows = rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(odd)))).withColumn("open", F.col("n_words") >= how.least_words)
    order = [F.desc("open"), F.desc("score"), F.asc_nulls_last("doc_id")]
    rows = saved(rows.orderBy(*order).withColumn("part", F.spark_partition_id()))
    # One row per sorted part: as many as there are shuffle partitions.
    parts = rows.groupBy("part").agg(F.count("*").alias("rows"), F.count_if("open").alias("able"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("able").over(Window.partitionBy()).alias("able"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    rows = rows.join(F.broadcast(parts), "part").withColumn("place", place)
    taken = F.col("open") & (F.col("place") <= F.floor(F.col("able") * how.percent / 100))
    return rows.withColumn("rank", F.when(taken, F.col("place"))).drop("part", "open", "before", "able", "place")


def resampled(docs: DataFrame, target: DataFrame, how: Resampling = Resampling()) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)``, one row for each row of
    ``docs`` (``doc_id``, ``text``); ``rank`` is null for those not drawn.

    A null text has no words and weight 0. Repeated rows are drawn one by one. Rows
    without an id share their noise and come last among equal scores. An empty table
    gives none, and an empty ``target`` favours rare features. Other columns are ignored.
    """
    return drawn(weighted(docs, gains(bucket_counts(docs, how), bucket_counts(target, how)), how), how)


def documents_importance(spark: SparkSession, data: str) -> DataFrame:
    """All documents scored by their likeness to the benchmark texts; the best twentieth
    by score is drawn and ranked."""
    docs, target = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("documents", "benchmark"))
    return resampled(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
