"""Fingerprints of whole texts from the terms that tell texts apart.

A corpus-wide lexicon keeps the terms within a band of inverse document frequency:
neither those that most texts share nor those that hardly any has. The lexicon is dealt
into random parts, and each part has nested random subsets of half the size each. For
every part, the terms of a text in the smallest subset that holds any are sorted and
hashed together. Texts that share most of their terms share most of these hashes, however
long they are; equal texts share all.

All steps are column expressions, and no text is shuffled: a task needs only the lexicon,
which is a bitmap of fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a term's hash that place it in the bitmap, choose its part and nest it there.
SLOT, PART, NEST = 22, 6, 34
_PIECE = "array<string>"


@dataclass(frozen=True)
class Band:
    """``common`` and ``rare``: least and greatest inverse document frequency (natural
    logarithm) of terms in the lexicon: from one text in 20 to one in 8100. ``seen``: texts
    that a term must occur in, which matters in small corpora."""

    common: float = 3.0
    rare: float = 9.0
    seen: int = 2


def _terms(text: Column) -> Column:
    """Hashes of the distinct words of a text, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.transform(F.array_distinct(words), lambda w: F.xxhash64(w))


def _low(x: Column, bits: int) -> Column:
    return x.bitwiseAND(F.lit((1 << bits) - 1))


def lexicon(docs: DataFrame, band: Band = Band()) -> Column:
    """The terms of ``docs`` in the band, as a constant array of bits.

    A term is a bit at the place its hash names. In the few cases where another term has
    the same place, that one counts as part of the lexicon too, in every text alike. There
    are at most e^rare times as many terms as a text has on average, however many texts.
    """
    number = docs.count()
    counts = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count()
    kept = counts.where(F.col("count").between(max(band.seen, number * exp(-band.rare)), number * exp(-band.common)) | F.lit(number < exp(band.common)))
    slot = _low(F.col("term"), SLOT)
    marked = kept.groupBy(F.shiftright(slot, 6).alias("id")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _low(slot, 6).cast("int"))).alias("bits"))
    # A row per 64 bits, so a fixed number at most comes to the Spark driver.
    bits = [0] * (1 << SLOT - 6)
    for row in marked.collect():
        bits[row.id] = row.bits
    # Spark folds this into one array before the job starts.
    return F.split(F.lit(",".join(map(str, bits))), ",").cast("array<bigint>")


def _subset_hashes(places: Column) -> Column:
    """One piece of text per part: its number and the hash of the terms (sorted places in
    ``places``, part first) in its smallest nested subset that holds any."""

    def closed(seen: Column) -> Column:
        piece = F.lpad(F.hex(F.shiftright(seen["limit"] - 1, NEST) * 65536 + _low(seen["hash"], 16)), 6, "0")
        return F.when(seen["limit"] > 0, F.concat(seen["out"], F.array(piece))).otherwise(seen["out"])

    def add(seen: Column, place: Column) -> Column:
        nest = _low(place, NEST)
        limit = place - nest + F.when(nest == 0, 1).otherwise(F.pow(F.lit(2.0), F.length(F.bin(nest))).cast("long"))
        return (F.when(place < seen["limit"], F.struct(seen["limit"].alias("limit"), F.xxhash64(seen["hash"], place).alias("hash"), seen["out"].alias("out")))
                .when(F.shiftright(place, NEST) == F.shiftright(seen["limit"] - 1, NEST), seen)
                .otherwise(F.struct(limit.alias("limit"), F.xxhash64(place).alias("hash"), closed(seen).alias("out"))))

    zero = F.lit(0).cast("long")
    return F.aggregate(places, F.struct(zero.alias("limit"), zero.alias("hash"), F.array().cast(_PIECE).alias("out")), add, closed)


def fingerprint(text: Column, bits: Column) -> Column:
    """The fingerprint of a text as a string of six hex digits per part. ``bits`` is the
    array of ``lexicon``. A text with no term of the lexicon, a null or empty one included,
    gets a hash of itself, so it is like its exact copies only."""

    def known(term: Column) -> Column:
        slot = _low(term, SLOT)
        return F.call_function("shiftright", F.get(bits, F.shiftright(slot, 6)), _low(slot, 6).cast("int")).bitwiseAND(F.lit(1).cast("long")) == 1

    places = F.transform(F.filter(_terms(text), known), lambda t: _low(F.shiftright(t, SLOT), PART + NEST))
    pieces = F.array_join(_subset_hashes(F.array_sort(places)), "")
    itself = F.concat(F.lit("FF"), F.lpad(F.hex(_low(F.xxhash64(F.coalesce(text, F.lit(""))), 16)), 4, "0"))
    return F.when(pieces == "", itself).otherwise(pieces)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes, from 0 to 1, among the parts that either fingerprint has."""
    one, other = (F.regexp_extract_all(x, F.lit("(.{6})"), F.lit(1)) for x in (a, b))
    parts = F.size(F.array_union(*(F.transform(x, lambda p: F.substring(p, 1, 2)) for x in (one, other))))
    return F.when(a == b, 1.0).otherwise(F.size(F.array_intersect(one, other)) / parts)


def fingerprinted(rows: DataFrame, bits: Column, **texts: str) -> DataFrame:
    """``rows`` with a fingerprint for each of ``texts`` (new column: column of text), by the
    lexicon ``bits``. Every row gets its own, repeated ones too; an empty table stays empty."""
    return rows.withColumns({name: fingerprint(F.col(column), bits) for name, column in texts.items()})
