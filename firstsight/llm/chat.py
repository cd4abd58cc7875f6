"""Conversations out of reply trees, formatted for chat training.

Messages name the message they answer, so a discussion is a tree and each path from
its first message to an unanswered one is a conversation. Paths are found by joining
the table of ancestors with itself: after round k it reaches 2^k messages up, so a
thread of a thousand messages takes ten rounds. Only ids move until the best
branches are known; then the texts are joined once.

The template marks turns with control strings. Where a text contains one (or one of
other common templates), a backslash is put inside, and taken out again when the
text is read back; backslashes already there are counted along, so this is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstsight.llm.lineage import saved

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: What follows "<" or "[" in control strings.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([<\[]\\*+){_CONTROL}", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\{_CONTROL}", "$1")


def threaded(turns: DataFrame) -> DataFrame:
    """Messages of linear transcripts (``conv_id, turn, role, text``): each answers the
    one before. Equal or missing turn numbers are ordered by role, then text."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), F.asc_nulls_last("role"), F.asc_nulls_last("text"))
    number = F.row_number().over(order).cast("long")
    return turns.select(F.col("conv_id").alias("tree_id"), number.alias("message_id"), F.when(number > 1, number - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def branches(messages: DataFrame) -> DataFrame:
    """``(tree_id, leaf, message_id, above)`` for every message of every path from a
    first message to an unanswered one; ``above`` counts the steps up from ``leaf``.

    A message whose parent is missing, null or itself is a first message. Paths
    that run into a circle of replies have no first message and are left out.
    """
    nodes = messages.select("tree_id", "message_id", "parent_id").where("message_id is not null").distinct()
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id")).distinct()
    up = saved(nodes.where("parent_id != message_id").join(known, ["tree_id", "parent_id"]).select("tree_id", "message_id", F.col("parent_id").alias("to")))
    leaves = nodes.select("tree_id", "message_id").distinct().join(up.select("tree_id", F.col("to").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    paths = [saved(leaves.select("tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("above")))]
    reach, most = 1, up.count()
    while reach <= most:
        so_far = paths[0]
        for p in paths[1:]:
            so_far = so_far.union(p)
        new = saved(so_far.join(up, ["tree_id", "message_id"]).select("tree_id", "leaf", F.col("to").alias("message_id"), (F.col("above") + reach).alias("above")))
        if new.isEmpty():
            return so_far
        paths.append(new)
        up = saved(up.join(up.select("tree_id", F.col("message_id").alias("to"), F.col("to").alias("further")), ["tree_id", "to"]).select("tree_id", "message_id", F.col("further").alias("to")))
        reach *= 2
    so_far = paths[0]
    for p in paths[1:]:
        so_far = so_far.union(p)
    endless = so_far.join(up, ["tree_id", "message_id"]).select("tree_id", "leaf").distinct()
    return so_far.join(endless, ["tree_id", "leaf"], "left_anti")


def conversations(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One row per chosen branch: ``tree_id, leaf, rank, score, segments``.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``; an id belongs
    to one message of its tree. Branches rank by their messages' mean score (missing
    scores are left out), then by ``leaf``; ``best`` keeps that many per tree, by default
    all. ``segments`` are pieces of the formatted conversation in order, each with
    ``loss``: true for what the assistant said. Null roles and texts are empty;
    messages without a tree or an id are left out.
    """
    paths = branches(messages)
    scores = paths.join(messages.select("tree_id", "message_id", "score"), ["tree_id", "message_id"]).groupBy("tree_id", "leaf").agg(F.avg("score").alias("branch_score"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc_nulls_last("branch_score"), "leaf"))
    chosen = scores.withColumn("rank", rank)
    if best is not None:
        chosen = chosen.where(F.col("rank") <= best)
    turns = paths.join(chosen, ["tree_id", "leaf"]).join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
    turn = F.struct((-F.col("above")).alias("at"), "role", "text")
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(START), escaped(t["role"]), F.lit(MESSAGE)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escaped(t["text"]).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    return (
        turns.groupBy("tree_id", "leaf", "rank", F.col("branch_score").alias("score")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select("tree_id", "leaf", "rank", "score", pieces.alias("segments"))
    )


def formatted(segments: Column) -> Column:
    """The conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def under_loss(segments: Column) -> Column:
    """What the assistant said, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_back(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    parts = F.filter(F.split(text, r"<\|end\|>", -1), lambda p: p != "")
    role = lambda p: F.substring_index(p, MESSAGE, 1)
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substr(role(p), F.lit(len(START) + 1))).alias("role"),
        unescaped(F.substr(p, F.length(role(p)) + len(MESSAGE) + 1)).alias("text")))
