"""From raw documents to a training mix: five stages, each one job.

Every stage takes the documents that the one before wrote and returns those to go on
with. ``run`` applies all of them; a scheduler may run them one by one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.llm.decontamination import with_hits
from firstsight.llm.lineage import if_small, saved, shared_folder
from firstsight.llm.mixing import mixed, with_size
from firstsight.llm.near_duplicates import near_duplicates
from firstsight.llm.quality_rules import judged, with_counts
from firstsight.llm.secrets import redacted

#: Up to so many document ids are broadcast to the documents; more are shuffled.
BROADCAST_IDS = 1_000_000
#: The columns that stages read or change.
READ = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def others_aside(stage: Stage) -> Stage:
    """``stage`` with all columns that no stage reads set aside while it runs, so they keep
    their values whatever they are called. A column that the stage adds gets ``_new`` after
    its name if the documents have one of that name."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
        names, others = docs.columns, [c for c in docs.columns if c not in READ]
        if not others:
            return stage(spark, docs, data)
        packed = docs.select(*(c for c in names if c in READ), F.struct(*(F.col(f"`{c}`") for c in others)).alias("__others"))
        out = stage(spark, packed, data)
        added = [c for c in out.columns if c not in packed.columns]
        return out.select(*(F.col("__others")[c].alias(c) if c in others else c for c in names),
                          *(F.col(c).alias(f"{c}_new" if c in names else c) for c in added))

    return run


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text that a stage has changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


@others_aside
def quality(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = spark.read.parquet(f"{data}/labels.parquet")
    counted = saved(with_counts(docs, ["doc_id", "lang"]))
    return judged(with_counts(docs), labels, fitted_on=counted).where("kept").select(*docs.columns)


@others_aside
def deduplication(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of equal rows."""
    each = near_duplicates(docs).groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    found = saved(each.where("not kept or rows > 1"))
    rest = docs.join(if_small(found.select("doc_id"), BROADCAST_IDS), "doc_id", "left_anti").select(*docs.columns)
    repeated = found.where("kept").select("doc_id")
    if repeated.isEmpty():
        return rest
    once = docs.join(if_small(repeated, BROADCAST_IDS), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return rest.union(once.select(*docs.columns))


@others_aside
def decontamination(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return _measured(with_hits(docs, spark.read.parquet(f"{data}/benchmark.parquet"), clean=True).select(*docs.columns))


@others_aside
def secrets(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Mask credentials that look live."""
    return _measured(redacted(docs, F.col("source"), F.concat_ws("/", "source", "lang")))


@others_aside
def mixing(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Take each document as often as its source's weight asks; ``copy`` numbers them.
    Documents without an id are told apart by source and text."""
    nameless = F.when(F.col("doc_id").isNull(), F.struct("source", F.sha2("text", 256).alias("text")))
    key = F.struct("doc_id", nameless.alias("nameless"))
    sized = with_size(docs.select(key.alias("doc_id"), "source", "text"), ["doc_id", "source"])
    taken = saved(mixed(sized).where("copies > 0").groupBy(F.col("doc_id").alias("__key")).agg(F.max("copies").alias("__copies")))
    rows = docs.withColumn("__key", key).join(if_small(taken, BROADCAST_IDS), "__key")
    return rows.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))).alias("copy"))


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", deduplication),
    ("benchmark decontamination", decontamination),
    ("secret scan", secrets),
    ("source mix", mixing),
]


def run(spark: SparkSession, data: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written and read again."""
    docs, folder = spark.read.parquet(f"{data}/documents.parquet"), shared_folder(spark)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
