"""Personal data, and the words that give it away.

Patterns find direct identifiers. Other words of a text may reveal one even when
it is masked: a word that occurs almost only in texts with one person's address names
that person, be it next to the address, in a greeting or in a signature. How much a word t reveals of an identifier e is their pointwise
mutual information over the corpus as a share of all the information in e:

    log(P(t, e) / (P(t) * P(e))) / -log(P(e))

It is 1 if t occurs only with e, and 0 if they are independent. Words over a
threshold are generalised to their kind, those over a higher one removed, wherever
they stand in a text that has the identifier. Only identifiers that recur are paired
with words, and only with words rare enough to reveal them. Identifiers are compared
by their hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.llm.lineage import if_small, saved
from firstsight.llm.spans import count, listed, matches, replaced

KINDS = ["email", "ip", "card", "phone"]
WORD = r"\p{L}++"


@dataclass(frozen=True)
class Disclosure:
    """``generalise`` and ``remove``: shares of an identifier's information from which
    on a word is replaced or dropped. ``mentions``: different surroundings of an
    identifier with which a word must meet, each in a text of its own or beside the
    word. ``reach``: characters on each side that are surroundings."""

    generalise: float = 0.6
    remove: float = 0.9
    mentions: int = 3
    reach: int = 60
    #: Up to so many words are broadcast; more are joined by shuffling.
    broadcast_words: int = 500_000


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)


def identifiers(text: Column) -> Column:
    """Spans of e-mail addresses, IPv4 addresses, card and phone numbers, by start."""
    text = F.coalesce(text, F.lit(""))
    small = "0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"
    return F.array_sort(F.concat(
        matches(text, r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "email", 0, lambda v: F.lit(True)),
        matches(text, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "ip", 1, lambda v: v.rlike(rf"^{small}(\.{small}){{3}}$")),
        matches(text, r"[0-9](?:[\x20-]?[0-9])++", "card", 2, _luhn),
        matches(text, r"\+[0-9][\x20().0-9-]+[0-9]", "phone", 3, lambda v: F.length(F.regexp_replace(v, "[^0-9]", "")).between(9, 15)),
    ))


def _outside(found: Column, spans: Column) -> Column:
    """Those of ``found`` that overlap none of ``spans``."""
    return F.filter(found, lambda w: ~F.exists(spans, lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))


def _words(text: Column) -> Column:
    """The different words of a text in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def _around(text: Column, spans: Column, reach: int) -> Column:
    """For each span: the hash of its value and of its surroundings, and the different
    whole words there that are in no span."""

    def words(span: Column) -> Column:
        low = F.greatest(span["start"] - reach, F.lit(0))
        before, after = F.substr(text, low + 1, span["start"] - low), F.substr(text, span["end"] + 1, F.lit(reach))
        left = F.transform(F.filter(matches(before, WORD, "term", 4, lambda v: F.lit(True)), lambda w: (w["start"] > 0) | (low == 0)), lambda w: F.struct((w["start"] + low).alias("start"), (w["end"] + low).alias("end"), F.lower(w["value"]).alias("word")))
        right = F.transform(F.filter(matches(after, WORD, "term", 4, lambda v: F.lit(True)), lambda w: (w["start"] > 0) & (w["end"] < reach)), lambda w: F.struct((w["start"] + span["end"]).alias("start"), (w["end"] + span["end"]).alias("end"), F.lower(w["value"]).alias("word")))
        free = F.array_distinct(F.transform(_outside(F.concat(left, right), spans), lambda w: w["word"]))
        return F.struct(F.xxhash64(F.sha2(F.lower(span["value"]), 256)).alias("entity"), F.xxhash64(before, after).alias("place"), free.alias("words"))

    return F.transform(spans, words)


def _recurring(found: DataFrame, how: Disclosure) -> DataFrame:
    """The mentions (``entity, row, place, words``) of identifiers in enough surroundings."""
    mentions = found.select("row", F.inline("around"))
    often = mentions.select("entity", "place").distinct().groupBy("entity").agg(F.count("*").alias("places")).where(F.col("places") >= how.mentions)
    return saved(mentions.join(often.select("entity"), "entity"))


def _disclosing(docs: DataFrame, found: DataFrame, mentions: DataFrame, how: Disclosure) -> DataFrame:
    """``(entity, word, share)`` of the words that reveal an identifier."""
    total = found.count()
    holders = mentions.groupBy("row", "entity").agg(F.min("place").alias("place"))
    with_entity = holders.groupBy("entity").agg(F.count("*").alias("with_entity"))
    blank = F.transform("base", lambda s: F.struct(s["start"], s["end"], F.lit(" ").alias("by")))
    texts = found.join(holders.select("row").distinct(), "row", "left_semi")
    words = saved(texts.select("row", F.explode(_words(replaced(F.col("__text"), blank))).alias("word")))
    # A word is in at least the documents with recurring identifiers that have it. That
    # bounds its share from above, and leaves few words to pair and to count everywhere.
    here = words.groupBy("word").agg(F.count("*").alias("here"))
    # Null for an identifier in every document: it carries no information.
    share = lambda both, with_word: F.try_divide(F.log(both * total / (F.col(with_word) * F.col("with_entity"))), F.log(total / F.col("with_entity")))
    most = with_entity.agg(F.max("with_entity")).first()[0] or 0
    rare = here.where((F.col("here") > 1) & (F.col("here") <= total ** (1 - how.generalise) * most ** how.generalise + 1))
    far = words.join(if_small(saved(rare), how.broadcast_words), "word").join(holders.join(with_entity, "entity"), "row").where(share(F.least("here", "with_entity"), "here") >= how.generalise)
    near = mentions.select("row", "entity", "place", F.explode("words").alias("word"))
    pairs = near.union(far.select("row", "entity", "place", "word"))
    both = pairs.groupBy("entity", "word").agg(F.count_distinct("place").alias("places"), F.count_distinct("row").alias("both")).where(F.col("places") >= how.mentions)
    met = saved(both.join(with_entity, "entity").join(here, "word").where(share(F.col("both"), "here") >= how.generalise))
    asked = if_small(met.select("word").distinct(), how.broadcast_words)
    # Counted before the join: a frequent word is one row per task there.
    with_word = docs.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("with_word")).join(asked, "word")
    return met.join(with_word, "word").select("entity", "word", share(F.col("both"), "with_word").alias("share")).where(F.col("share") >= how.generalise)


def _terms(docs: DataFrame, found: DataFrame, how: Disclosure) -> DataFrame:
    """``row`` and its ``terms``: spans of disclosing words with their highest share."""
    mentions = _recurring(found, how)
    each = mentions.select("row", "entity").distinct().join(_disclosing(docs, found, mentions, how), "entity").groupBy("row", "word").agg(F.max("share").alias("share"))
    shares = each.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("word", "share"))).alias("shares"))
    spans = _outside(matches(F.col("__text"), WORD, "term", 4, lambda v: F.map_contains_key("shares", F.lower(v))), F.col("base"))
    terms = F.transform(spans, lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end"), F.col("shares")[F.lower(w["value"])].alias("share")))
    return found.join(shares, "row").select("row", terms.alias("terms"))


def find_personal_data(docs: DataFrame, how: Disclosure = Disclosure(), keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row with ``base`` (spans of identifiers) and ``terms``
    (spans of words in the same text that reveal them, with ``share``).

    A null text is empty. Repeated rows count as documents of their own, but words
    met in equal surroundings count once. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(*keep, F.monotonically_increasing_id().alias("row"), text.alias("__text"), identifiers(text).alias("base"))
    plain = F.transform("base", lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"]))
    found = saved(found.select(*keep, "row", plain.alias("base"), F.when(F.size("base") > 0, F.col("__text")).alias("__text"), F.when(F.size("base") > 0, _around(F.col("__text"), F.col("base"), how.reach)).otherwise(F.array()).alias("around")))
    terms = F.coalesce("terms", F.array().cast("array<struct<start:int,end:int,share:double>>")).alias("terms")
    return found.join(_terms(docs, found, how), "row", "left").select(*keep, "base", terms)


def sanitised(docs: DataFrame, how: Disclosure = Disclosure()) -> DataFrame:
    """``docs`` with identifiers in ``text`` replaced by their kind, disclosing words by
    ``[WORD]`` or, above ``how.remove``, by nothing. Null texts become empty."""
    found = find_personal_data(docs, how, tuple(docs.columns))
    direct = F.transform("base", lambda s: F.struct(s["start"], s["end"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("by")))
    near = F.transform("terms", lambda s: F.struct(s["start"], s["end"], F.when(s["share"] >= how.remove, "").otherwise("[WORD]").alias("by")))
    text = replaced(F.coalesce("text", F.lit("")), F.array_sort(F.concat(direct, near)))
    return found.select(*(text.alias(c) if c == "text" else c for c in docs.columns))


def documents_personal_data(spark: SparkSession, data: str) -> DataFrame:
    """Identifiers in every document, and the words of its text that reveal them."""
    found = find_personal_data(spark.read.parquet(f"{data}/documents.parquet"))
    terms = F.transform("terms", lambda s: F.struct(s["start"], F.lit(4).alias("rank"), s["end"], F.lit("term").alias("kind")))
    return found.select(
        "doc_id", *(count(F.col("base"), k).alias(f"n_{k}") for k in KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.array_sort(F.concat("base", terms))).alias("spans"),
        F.size("terms").cast("long").alias("n_terms"))
