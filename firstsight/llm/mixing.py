"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words from the sources' weights. A document
is taken whole as often as the target holds its source's size; these copies are
certain. What is left of the target is filled by sampling each document at most
once more: it draws random odds, divides them by its odds of inclusion, and the
lowest quotients are taken until the words suffice. The quotients depend on the
document's id alone, so reruns agree.

A source is never gathered in one task. Quotients are dealt into buckets, sums per
bucket find the one in which the target is reached, and only that one is ordered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from firstsight.llm.lineage import saved
from firstsight.llm.words import Texts, slices


@dataclass(frozen=True)
class Mix:
    """``weights`` of the sources in the order of their names, repeated as needed.
    ``most``: times that a source's words may be taken. ``favour``: power of a
    document's length in its inclusion odds; over 0 favours longer ones. ``fills``:
    rounds that fill the gap left by the last document that was too long."""

    weights: tuple[float, ...] = (1, 2, 3)
    most: int = 3
    favour: float = 0.25
    seed: int = 7
    buckets: int = 1024
    fills: int = 4


def with_size(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``size``, the number of words (null text: 0)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), pa.array(np.diff(Texts(batch.column("text")).words()[2]), pa.int64())], [*keep, "size"])

    docs = docs.select(*dict.fromkeys([*keep, "text"]))
    return docs.mapInArrow(run, StructType([docs.schema[k] for k in keep] + [StructField("size", LongType())]))


def targets(sizes: DataFrame, how: Mix = Mix()) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)`` rows.

    The targets share all words by weight, but stop at ``how.most`` times their
    source's size; the excess is shared by weight among the rest. In the order of
    size per weight, the sources that stop are the first ones, so running sums
    find them without repetition. There is one row per source in these windows.
    """
    every = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, how.weights))), ((F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(how.weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", (how.most * F.col("source_size")).cast("double"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    share = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("share", share).withColumn("stops", F.col("share") * F.col("weight") >= F.col("limit"))
    free = F.min(F.when(~F.col("stops"), F.struct(F.col("limit") / F.col("weight"), "source", "share"))).over(every)["share"]
    return rows.select("source", "source_size", F.when(F.col("stops"), F.col("limit")).otherwise(F.least("limit", free * F.col("weight"))).alias("target"))


def _drawn(rows: DataFrame, how: Mix) -> DataFrame:
    """Of each source, the rows with the lowest ``draw`` whose words fit in ``need``."""
    sums = rows.groupBy("source", "need", F.floor(F.col("draw") * how.buckets).alias("bucket")).agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0))).where("before <= need").drop("need")
    rows = rows.withColumn("bucket", F.floor(F.col("draw") * how.buckets)).withColumnRenamed("source", "of")
    rows = rows.join(sums, F.col("of").eqNullSafe(F.col("source")) & (rows["bucket"] == sums["bucket"])).drop(sums["bucket"], "source").withColumnRenamed("of", "source")
    whole = F.col("before") + F.col("words") <= F.col("need")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("draw", "size", "row").rowsBetween(Window.unboundedPreceding, 0))
    return rows.where(whole).select("row").union(rows.where(~whole).withColumn("upto", F.col("before") + running).where("upto <= need").select("row"))


def mixed(sized: DataFrame, how: Mix = Mix()) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)``, one row for each row of
    ``sized`` (``doc_id, source, size``): how often the mix takes the document.

    A null source is a source. Rows without words are taken as often as their
    source is taken whole. Repeated rows count one by one. Other columns of
    ``sized`` are ignored.
    """
    sized = saved(sized.select("doc_id", "source", "size", F.monotonically_increasing_id().alias("row")))
    wanted = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), how)
    wanted = saved(wanted.withColumn("certain", F.least(F.lit(how.most), F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1) + 1e-9))))
    rows = sized.withColumnRenamed("source", "of").join(wanted, F.col("of").eqNullSafe(F.col("source"))).drop("of")
    need = F.col("target") - F.col("certain") * F.col("source_size")
    odd = (F.pmod(F.xxhash64("doc_id", F.lit(how.seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    part = F.least(F.lit(0.999), F.greatest(F.lit(0.001), need / F.col("source_size")))
    chance = F.least(F.lit(0.999), part * F.pow(F.col("size") / 500, F.lit(how.favour)))
    # Times its source's odds, which keeps the order and spreads the draws evenly from 0 to 1.
    quotient = (odd / (1 - odd)) / (chance / (1 - chance)) * (part / (1 - part))
    open_ = rows.where((F.col("certain") < how.most) & (F.col("size") > 0)).select("source", "row", "size", need.alias("need"), (quotient / (1 + quotient)).alias("draw"))
    extra = None
    for _ in range(how.fills):
        rest = open_ if extra is None else _left(open_, extra)
        new = _drawn(rest.where("size <= need"), how)
        extra = saved(new if extra is None else extra.union(new))
    extra = extra.withColumn("extra", F.lit(1))
    return rows.join(extra, "row", "left").select("doc_id", "source", "size", "source_size", "target", (F.col("certain") + F.coalesce("extra", F.lit(0))).cast("long").alias("copies"))


def _left(rows: DataFrame, taken: DataFrame) -> DataFrame:
    """The rows not yet taken, with what their source still needs."""
    marked = rows.join(taken.withColumn("taken", F.lit(True)), "row", "left")
    got = marked.where("taken").groupBy("source").agg(F.sum("size").alias("got")).withColumnRenamed("source", "of")
    return marked.where("taken is null").join(got, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "row", "size", (F.col("need") - F.coalesce("got", F.lit(0))).alias("need"), "draw")


def documents_mix(spark: SparkSession, data: str) -> DataFrame:
    """The mix of all documents: how many words of each it takes, repeats counted."""
    sized = with_size(spark.read.parquet(f"{data}/documents.parquet"), ["doc_id", "source"])
    return mixed(sized).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
