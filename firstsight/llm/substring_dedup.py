"""Exact repeated strings of bytes across a corpus, by column-wise suffix sorting.

Every string of ``length`` bytes that starts at two places is repeated. To find them
without sorting every suffix against every other:

1. In each string the 32-byte piece with the least hash is its anchor. Equal strings
   have equal anchors at equal offsets, so only strings with the same anchor need to
   meet. Strings that follow each other mostly share their anchor; they form one
   stretch, and about every 85th byte starts a new one.
2. A stretch whose anchor is unique repeats nothing. One that occurs whole elsewhere
   is repeated whole. Counting hashes settles both, for nearly all of a corpus.
3. The others, where a repeated passage begins or ends, are laid side by side, aligned
   at their anchor. Their suffixes are sorted column by column from the right: each
   round puts one more byte before every suffix, and updates the order (the
   Burrows-Wheeler transform of the collection) and the length of the prefix that
   neighbours share. A string is repeated if it shares all of it with a neighbour.

A round is one pass over sequential arrays, and all rounds of a group of stretches
happen where the group is. Anchors with very many different stretches are not
gathered: their strings are counted one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.llm.lineage import if_small, saved
from firstsight.llm.words import Texts, mix, slices, span_hashes

LENGTH, PIECE = 200, 32
_REACH = LENGTH - PIECE
_VALUES = mix(np.arange(5000, 5256, dtype=np.uint64))
#: Stretches sorted together; and per anchor, before their strings are counted instead.
TOGETHER, MOST = 8_000, 20_000
#: Up to so many stretches or ranges are broadcast to the texts; more are joined by shuffling.
BROADCAST = 1_000_000
_SPAN = "array<struct<start:long,end:long>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def stretches(texts: Texts) -> dict[str, np.ndarray]:
    """The stretches of all texts: ``text``, ``low`` (first byte, within the text),
    ``more`` (strings after the first), ``at`` (offset of the anchor), and the hashes
    ``anchor`` and ``whole``."""
    data, bounds = texts.data, texts.bounds
    if len(data) < LENGTH:
        return {k: np.zeros(0, np.int64) for k in ("text", "low", "more", "at", "anchor", "whole")}
    pieces = _VALUES[data]
    for width in (1, 2, 4, 8, 16):
        pieces[width:] = pieces[width:] + (pieces[:-width] << np.uint64(width))
    pieces = mix(pieces[PIECE - 1:])
    least = (pieces & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(pieces), dtype=np.uint64)
    width = 1
    while 2 * width <= _REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(data) - LENGTH + 1], least[_REACH + 1 - width:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lengths = np.diff(bounds)
    inside = np.zeros(len(data) + 1, np.int8)
    long = lengths >= LENGTH
    np.add.at(inside, bounds[:-1][long], 1)
    np.subtract.at(inside, bounds[1:][long] - LENGTH + 1, 1)
    starts = np.flatnonzero(np.cumsum(inside)[:len(anchor)] > 0)
    if not len(starts):
        return {k: np.zeros(0, np.int64) for k in ("text", "low", "more", "at", "anchor", "whole")}
    text = np.searchsorted(bounds, starts, "right") - 1
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor[starts]) != 0) | (np.diff(text) != 0)]))
    low, high = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    at, more = anchor[low] - low, high - low
    whole = mix(span_hashes(data, low, high + LENGTH) + (at << 8 | more).astype(np.uint64))
    return {"text": text[new], "low": low - bounds[text[new]], "more": more, "at": at, "anchor": pieces[anchor[low]].view(np.int64), "whole": whole.view(np.int64)}


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 1 << 20):
        s = stretches(Texts(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(s["text"])), pa.array(s["anchor"]), pa.array(s["whole"]), pa.array(s["low"] << 16 | s["more"] << 8 | s["at"])], ["doc_id", "anchor", "whole", "place"])


def repeated_starts(group: np.ndarray, at: np.ndarray, more: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which strings of the stretches ``data[bounds[i]:bounds[i + 1]]`` occur in another
    stretch of the same ``group`` (ascending numbers). Row: stretch; column: start of
    the string, counted so that all anchors stand in column ``_REACH``."""
    n, width = len(group), _REACH + LENGTH
    symbols = np.zeros((width, n), np.int16)
    for low in range(0, n, 1024):
        part, high = bounds[low:low + 1025], min(low + 1024, n)
        row = np.repeat(np.arange(low, high), np.diff(part))
        column = np.arange(part[0], part[-1]) - np.repeat(part[:-1] + at[low:high] - _REACH, np.diff(part))
        symbols[column, row] = data[part[0]:part[-1]].astype(np.int16) + 1
    first = _REACH - at
    order, shared, out = np.arange(n), np.zeros(n + 1, np.int64), np.zeros((n, _REACH + 1), bool)
    base = group.astype(np.int64) * 257
    for c in range(width - 1, -1, -1):
        key = (base + symbols[c])[order]
        by = np.argsort(key, kind="stable")
        sorted_key = key[by]
        same = np.flatnonzero((sorted_key[1:] == sorted_key[:-1]) & (sorted_key[1:] % 257 > 0)) + 1
        left, right = by[same - 1], by[same]
        common = shared[right]
        apart = np.flatnonzero(right > left + 1)
        if len(apart):
            ends = np.stack([left[apart] + 1, right[apart] + 1], axis=1).ravel()
            common[apart] = np.minimum.reduceat(shared, ends)[::2]
        order, shared = order[by], np.zeros(n + 1, np.int64)
        shared[same] = common + 1
        if c <= _REACH:
            found = order[(shared[:-1] >= LENGTH) | (shared[1:] >= LENGTH)]
            out[found, c] = (first[found] <= c) & (c <= first[found] + more[found])
    return out


def _sorted_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of repeated strings, for stretches that come sorted by anchor."""
    held: list[pa.RecordBatch] = []

    def ranges(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        place, anchor = table.column("place").to_numpy(), table.column("anchor").to_numpy()
        texts = table.column("piece").to_pylist()
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
        low, more, at = place >> 16, place >> 8 & 255, place & 255
        group = np.cumsum(np.diff(anchor, prepend=anchor[:1]) != 0)
        found = repeated_starts(group, at, more, np.frombuffer(b"".join(texts), np.uint8), bounds)
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, begin), (_, end) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        zero = low[row] + at[row] - _REACH
        return pa.RecordBatch.from_arrays([table.column("doc_id").combine_chunks().take(pa.array(row)), pa.array(zero + begin), pa.array(zero + end - 1 + LENGTH)], ["doc_id", "start", "end"])

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= TOGETHER:
            table = pa.Table.from_batches(held)
            anchor = table.column("anchor").to_numpy()
            cuts = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            done = 0
            while len(cuts) and cuts[-1] > done:
                until = int(cuts[max(0, int(np.searchsorted(cuts, done + TOGETHER, "right")) - 1)])
                until = until if until > done else int(cuts[np.searchsorted(cuts, done, "right")])
                yield ranges(table.slice(done, until - done))
                done = until
            held = table.slice(done).to_batches()
    if held:
        yield ranges(pa.Table.from_batches(held))


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the stretches with its hash."""
    for batch in batches:
        for low in range(0, batch.num_rows, 4096):
            part = batch.slice(low, 4096)
            texts, place = part.column("piece").to_pylist(), part.column("place").to_numpy()
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
            times = (place >> 8 & 255) + 1
            row = np.repeat(np.arange(len(texts)), times)
            step = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
            hashes = span_hashes(np.frombuffer(b"".join(texts), np.uint8), bounds[row] + step, bounds[row] + step + LENGTH)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row)), pa.array((place >> 16)[row] + step), pa.array(hashes.view(np.int64))], ["doc_id", "start", "string"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the wanted stretches out of the texts."""
    for batch in batches:
        for i in range(batch.num_rows):
            text = (batch.column("text")[i].as_py() or "").encode()
            wanted = batch.column("wanted")[i].values
            place = wanted.field("place").to_numpy()
            parts = [text[p >> 16:(p >> 16) + (p >> 8 & 255) + LENGTH] for p in place.tolist()]
            whole = np.array([len(x) for x in parts]) == (place >> 8 & 255) + LENGTH  # rows that repeat an id may be shorter
            out = pa.RecordBatch.from_arrays([pa.array([batch.column("doc_id")[i].as_py()] * len(parts), pa.int64()), wanted.field("anchor"), wanted.field("place"), pa.array(parts, pa.binary())], ["doc_id", "anchor", "place", "piece"])
            yield out.filter(pa.array(whole))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping and touching ranges of each row."""
    for batch in batches:
        out = []
        for ranges in batch.column("ranges"):
            start, end = ranges.values.field("start").to_numpy(), np.maximum.accumulate(ranges.values.field("end").to_numpy())
            opens = np.concatenate([[True], start[1:] > end[:-1]])
            out.append([{"start": a, "end": b} for a, b in zip(start[opens].tolist(), end[np.append(opens[1:], True)].tolist(), strict=True)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, _SPANS)], ["doc_id", "removed"])


def repeated_ranges(docs: DataFrame, most: int = MOST) -> DataFrame:
    """``(doc_id, removed)`` for the documents with repeated strings: the byte ranges
    that such strings cover, merged.

    Matches never cross documents; overlapping occurrences count. Null and short
    texts repeat nothing. Rows that repeat a ``doc_id`` are documents of their own
    that share the ranges found in any of them.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    cut = docs.where(F.octet_length("text") >= LENGTH).mapInArrow(_stretches, "doc_id long, anchor long, whole long, place long")
    common = cut.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b")).where("n > 1").select("anchor", (F.col("a") == F.col("b")).alias("alike"))
    met = saved(cut.join(common, "anchor"))
    kinds = met.where("not alike").groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "place")).alias("one"))
    kinds = saved(kinds)
    again = met.where("alike").select("doc_id", "place").union(met.where("not alike").join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select("doc_id", "place"))
    low = F.shiftright("place", 16)
    ranges = again.select("doc_id", low.alias("start"), (low + F.shiftright("place", 8).bitwiseAND(F.lit(255)) + LENGTH).alias("end"))
    # One text of each different stretch is compared.
    wanted = kinds.groupBy("one.doc_id").agg(F.collect_list(F.struct("anchor", "one.place")).alias("wanted"))
    pieces = docs.join(if_small(wanted, BROADCAST, "wanted"), "doc_id").mapInArrow(_pieces, "doc_id long, anchor long, place long, piece binary")
    crowded = saved(kinds.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > most).select("anchor"))
    if not crowded.isEmpty():
        strings = pieces.join(crowded, "anchor").mapInArrow(_strings, "doc_id long, start long, string long")
        twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
        ranges = ranges.union(strings.join(twice, "string").select("doc_id", "start", F.col("start") + LENGTH))
        pieces = pieces.join(crowded, "anchor", "left_anti")
    ranges = ranges.union(pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_stretches, "doc_id long, start long, end long"))
    return ranges.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("ranges")).mapInArrow(_merged, f"doc_id long, removed {_SPAN}")


def deduplicated(docs: DataFrame, digest: bool = False) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)``: each document's size, the ranges of repeated
    strings, and the bytes that are left (with ``digest``, their SHA-256 instead)."""
    ranges = saved(repeated_ranges(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, kept, removed = [], [], []
            for text, cuts in zip(batch.column("text"), batch.column("removed").to_pylist(), strict=True):
                data, at, parts = (text.as_py() or "").encode(), 0, []
                cuts = [c for c in cuts or [] if c["start"] < len(data)]
                for c in cuts:
                    parts.append(data[at:c["start"]])
                    at = c["end"]
                rest = b"".join([*parts, data[at:]])
                sizes.append(len(data))
                removed.append(cuts)
                kept.append(hashlib.sha256(rest).digest() if digest else rest)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, _SPANS), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(if_small(ranges, BROADCAST, "removed"), "doc_id", "left").mapInArrow(run, f"doc_id long, n_bytes long, removed {_SPAN}, kept binary")


def documents_substring_dedup(spark: SparkSession, data: str) -> DataFrame:
    """How much of every document repeated strings of 200 bytes cover, and what is left."""
    found = deduplicated(spark.read.parquet(f"{data}/documents.parquet"), digest=True)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.lower(F.hex("kept")).alias("kept_sha256"))
