"""Quality rules whose cutoffs have a guaranteed false-rejection rate.

Every document gets a few statistics that rise with typical defects (symbols,
repeated lines and passages, odd word lengths). A rule rejects a document whose
statistic lies beyond a cutoff. Cutoffs are not set by hand: labelled documents
decide them, for each stratum (by default each language) on its own.

One half of the labelled documents proposes a cutoff per rule: the one that
rejects most bad documents after a price for each good one. The other half, the
holdout, tests it. It is admitted if so few of the n good holdout documents lie
beyond it that, were the rule's true false-rejection rate above its share of
``risk``, seeing so few would have a probability below the error level. That is an
exact binomial test at the level ``error`` divided by the number of proposed
cutoffs (Bonferroni). So with probability ``1 - error``, in no stratum more than
``risk`` of the good documents are rejected. A stratum with too few labels
rejects nothing here.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from firstsight.llm.lineage import if_small, saved
from firstsight.llm.words import SPACED, Texts, mix, shingle_starts, shingles, slices, span_hashes

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def rules() -> dict[str, Column]:
    """The statistics by name, scaled so that whole numbers form the cutoff grid."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": 400 * F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeated_lines": 100 * F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_words": 200 * F.col("n_repeat_words") / words,
        "long_words": 4 * F.col("word_chars") / words,
        "short_words": 400 / F.greatest(F.col("word_chars") / words, F.lit(1.0)),
    }


@dataclass(frozen=True)
class Risk:
    """``risk``: largest share of good documents rejected per stratum. ``error``:
    probability that this fails in any stratum. ``worth``: a proposed cutoff must
    reject so many bad labelled documents for each good one."""

    risk: float = 0.02
    error: float = 0.05
    worth: int = 10
    #: Up to so many strata the cutoffs are broadcast; more are joined by shuffling.
    broadcast_strata: int = 10_000


def counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text. Words lie between ASCII whitespace.
    Lines end at line feeds; only lines with a word count. A repeated line equals
    an earlier one; a repeated word lies in a run of five that occurs again."""
    texts = Texts(column)
    n = len(texts)
    starts, ends, bounds = texts.words()
    first_bytes = (texts.data & 0xC0) != 0x80
    out = {
        "n_words": np.diff(bounds),
        "word_chars": texts.per_text(SPACED[texts.data] & first_bytes),
        "n_symbols": texts.per_text(SYMBOLS[texts.data]),
    }
    of_text = np.repeat(np.arange(n), np.diff(bounds))
    # Lines: pieces between line feeds that hold at least one word.
    line_of = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(texts.data == 10, out=line_of[1:])
    line_key = line_of[starts] + of_text
    opening = np.flatnonzero(np.diff(line_key, prepend=-1))
    line_text = of_text[opening]
    feeds = np.flatnonzero(texts.data == 10)
    if len(opening):
        before = np.searchsorted(feeds, starts[opening]) - 1
        low = np.maximum(np.where(before >= 0, feeds[before] + 1 if len(feeds) else 0, 0), texts.bounds[line_text])
        after = before + 1
        high = np.minimum(np.where(after < len(feeds), feeds[np.minimum(after, len(feeds) - 1)] if len(feeds) else 0, len(texts.data)), texts.bounds[line_text + 1])
        lines = mix(span_hashes(texts.data, low, high) + line_text.astype(np.uint64))
        _, kept = np.unique(lines, return_index=True)
        out["n_lines"] = np.bincount(line_text, minlength=n)
        out["n_dup_lines"] = out["n_lines"] - np.bincount(line_text[kept], minlength=n)
    else:
        out["n_lines"] = out["n_dup_lines"] = np.zeros(n, np.int64)
    # Runs of five words within a text that occur in it at least twice.
    hit = np.zeros(len(starts), bool)
    at = np.flatnonzero(shingle_starts(bounds, 5))
    if len(at):
        runs = mix(shingles(span_hashes(texts.data, starts, ends), 5)[at] + of_text[at].astype(np.uint64))
        order = np.argsort(runs)
        same = runs[order[1:]] == runs[order[:-1]]
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        for k in range(5):
            hit[at[again] + k] = True
    out["n_repeat_words"] = np.bincount(of_text[hit], minlength=n)
    return out


def with_counts(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (by default all) with those of ``COUNTS`` for
    its ``text`` (null: none). Columns that have their names are replaced."""
    keep = [c for c in keep or docs.columns if c not in COUNTS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), *(pa.array(found[k], pa.int64()) for k in COUNTS)], [*keep, *COUNTS])

    docs = docs.select(*dict.fromkeys([*keep, "text"]))
    return docs.mapInArrow(run, StructType([docs.schema[k] for k in keep] + [StructField(k, LongType()) for k in COUNTS]))


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of them in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def allowed_rejections(n: int, risk: float, level: float) -> int:
    """The largest k with P(Binomial(n, risk) <= k) <= level; -1 if there is none."""
    if n * math.log1p(-risk) > math.log(level):
        return -1
    k = np.arange(1, int(n * risk) + 2)
    steps = np.log((n - k + 1) / k) + math.log(risk) - math.log1p(-risk)
    logs = n * math.log1p(-risk) + np.concatenate([[0.0], np.cumsum(steps)])
    return int(np.searchsorted(np.cumsum(np.exp(logs)), level, "right")) - 1


def cutoffs(counted: DataFrame, labels: DataFrame, stratum: str = "lang", how: Risk = Risk()) -> DataFrame:
    """``(stratum, rule, cutoff, n_good, rejected_good)``: the admitted cutoffs, with
    the good documents of the holdout and how many of them each rejects.

    ``labels`` holds ``doc_id`` and ``quality`` (1: good, 0: bad; others are left
    out). Only documents that pass the base rule count, as only they are judged.
    """
    each = F.explode(F.array(*(F.struct(F.lit(k).alias("rule"), F.floor(v).cast("long").alias("level")) for k, v in rules().items())))
    good, held = F.col("quality") == 1, F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    levels = (
        counted.where(~base_failed())
        .join(labels.where("quality in (0, 1)").select("doc_id", "quality").distinct(), "doc_id")
        .select(F.col(stratum).alias("stratum"), good.alias("good"), held.alias("held"), each.alias("r"))
        .groupBy("stratum", "r.rule", "r.level")
        .agg(F.count_if(F.col("good") & F.col("held")).alias("n_good"), F.count_if(F.col("good") & ~F.col("held")).alias("good"), F.count_if(~F.col("good") & ~F.col("held")).alias("bad"))
    )
    rule = Window.partitionBy("stratum", "rule")
    beyond = rule.orderBy(F.desc("level"))
    gain = F.sum("bad").over(beyond) - how.worth * F.sum("good").over(beyond)
    proposed = saved(
        levels.select("stratum", "rule", "level", gain.alias("gain"), F.sum("n_good").over(beyond).alias("rejected_good"), F.sum("n_good").over(rule).alias("n_good"))
        .where("gain > 0").groupBy("stratum", "rule")
        .agg(F.max_by(F.struct(F.col("level").alias("cutoff"), "n_good", "rejected_good"), F.struct("gain", "level")).alias("best"))
        .select("stratum", "rule", "best.*")
    )
    level = how.error / max(1, proposed.count())
    allowed = F.udf(lambda n, rules_here: allowed_rejections(n, how.risk / rules_here, level), "long")
    return (
        proposed.withColumn("shares", F.count("*").over(Window.partitionBy("stratum")))
        .where(F.col("rejected_good") <= allowed("n_good", "shares")).drop("shares")
    )


def judged(counted: DataFrame, labels: DataFrame, stratum: str = "lang", how: Risk = Risk(), fitted_on: DataFrame | None = None) -> DataFrame:
    """``counted`` (from ``with_counts``) with ``base_failed``, ``broken_rules`` (names
    of the rules whose cutoff the document reaches) and ``kept``.

    Cutoffs come from the labelled rows of ``fitted_on``, by default ``counted``.
    Null strata are a stratum; without labels only the base rule rejects. Repeated
    rows are judged alike.
    """
    limits = saved(
        cutoffs(counted if fitted_on is None else fitted_on, labels, stratum, how)
        .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits"))
    )
    broken = F.array_compact(F.array(*(F.when(F.floor(v) >= F.col("limits")[k], F.lit(k)) for k, v in rules().items())))
    clean = counted.drop("base_failed", "broken_rules", "kept", "limits", "stratum") if stratum != "stratum" else counted
    return (
        clean.join(if_small(limits.withColumnRenamed("stratum", "limits_of"), how.broadcast_strata), F.col(stratum).eqNullSafe(F.col("limits_of")), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("broken_rules", F.coalesce(broken, F.array().cast("array<string>")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .drop("limits", "limits_of")
    )


def documents_quality(spark: SparkSession, data: str) -> DataFrame:
    """The quality verdict on every document, with its counts and broken rules."""
    docs = spark.read.parquet(f"{data}/documents.parquet")
    rows = saved(with_counts(docs, ["doc_id", "lang"]))
    out = judged(rows, spark.read.parquet(f"{data}/labels.parquet"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules")
