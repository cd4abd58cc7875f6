"""Credentials in documents, judged by who owns copies of them.

Patterns find candidates. The corpus then tells what they are: a key that many
owners have in many repositories was copied from an example; one that a single
owner has looks live. Candidates are compared by their hashes only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.llm.lineage import saved
from firstsight.llm.spans import count, listed, matches, replaced

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
KINDS = ["assign", "access", "hex"]
#: Owners from which on a candidate counts as a copied example.
EXAMPLE_OWNERS = 3


def candidates(text: Column) -> Column:
    """Spans of assignments, access keys, long hexadecimal numbers and, as ``opaque``,
    other long words of mixed letters and digits; sorted by start, then kind."""
    text = F.coalesce(text, F.lit(""))
    varied = lambda v: v.rlike("[0-9].*[0-9]") & v.rlike("[a-z]") & v.rlike("[A-Z]") & (F.size(F.array_distinct(F.split(v, ""))) >= 12)
    return F.array_sort(F.concat(
        matches(text, ASSIGN, "assign", 0, lambda v: F.length(F.regexp_extract(v, ASSIGN, 1)) >= 8),
        matches(text, "AKIA[A-Z0-9]{12,}+", "access", 1, lambda v: F.lit(True)),
        matches(text, "[0-9a-f]{32,}+", "hex", 2, lambda v: F.lit(True)),
        matches(text, "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+", "opaque", 3, varied),
    ))


def _judged(found: DataFrame) -> DataFrame:
    """``row`` and its ``judged`` spans, with the owners and repositories of each value."""
    each = found.select("row", "owner", "repository", F.inline("found")).withColumn(
        "hash", F.xxhash64(F.sha2(F.when(F.col("kind") == "assign", F.regexp_extract("value", ASSIGN, 1)).otherwise(F.col("value")), 256))).drop("value")
    holders = each.select("hash", F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repository", F.lit("")).alias("repository")).distinct()
    spread = holders.groupBy("hash", "owner").agg(F.count("*").alias("n")).groupBy("hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    judged = F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind", "owners", "repositories")))
    return each.join(spread, "hash").groupBy("row").agg(judged.alias("judged"))


def live(span: Column) -> Column:
    return span["owners"] < EXAMPLE_OWNERS


def _reported(spans: Column) -> Column:
    """All pattern spans, and the opaque ones that look live and stand alone."""
    inside = lambda s: F.exists(spans, lambda o: (o["kind"] != "opaque") & (o["start"] < s["end"]) & (s["start"] < o["end"]))
    return F.filter(spans, lambda s: (s["kind"] != "opaque") | (live(s) & ~inside(s)))


def find_secrets(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``base`` (pattern spans), ``spans`` (with
    opaque live-looking ones), each with its ``owners`` and ``repositories``.

    A null text is empty, a null owner or repository is an owner or repository of
    its own. Repeated rows are judged one by one. Other columns are ignored.
    """
    found = saved(docs.select("doc_id", owner.cast("string").alias("owner"), repository.cast("string").alias("repository"), F.monotonically_increasing_id().alias("row"), candidates(F.col("text")).alias("found")))
    out = found.select("doc_id", "row").join(_judged(found), "row", "left")
    spans = F.coalesce("judged", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,owners:bigint,repositories:bigint>>"))
    return out.select("doc_id", spans.alias("judged")).select("doc_id", F.filter("judged", lambda s: s["kind"] != "opaque").alias("base"), _reported(F.col("judged")).alias("spans"))


def redacted(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """``docs`` with every live-looking secret in ``text`` replaced by ``[SECRET]``.
    Copied examples stay. Only documents with candidates are set aside and joined."""
    columns = docs.columns
    found = docs.withColumn("__found", candidates(F.col("text")))
    some = saved(found.where(F.size("__found") > 0).select(F.struct(*columns).alias("doc"), owner.cast("string").alias("owner"), repository.cast("string").alias("repository"), F.monotonically_increasing_id().alias("row"), F.col("__found").alias("found")))
    cuts = F.transform(F.filter(_reported(F.col("judged")), live), lambda s: F.struct(s["start"], s["end"], F.lit("[SECRET]").alias("by")))
    changed = some.join(_judged(some), "row").select("doc", cuts.alias("cuts")).select("doc.*", replaced(F.col("doc.text"), F.col("cuts")).alias("__text"))
    return found.where(F.size("__found") == 0).select(*columns).unionByName(changed.drop("text").withColumnRenamed("__text", "text").select(*columns))


def documents_secrets(spark: SparkSession, data: str) -> DataFrame:
    """Secrets in every document. A source is an owner, its languages its repositories."""
    docs = spark.read.parquet(f"{data}/documents.parquet")
    found = find_secrets(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
    return found.select(
        "doc_id", *(count(F.col("base"), k).alias(f"n_{k}") for k in KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", live)).cast("long").alias("n_live"), F.size(F.filter("spans", lambda s: ~live(s))).cast("long").alias("n_examples"))
