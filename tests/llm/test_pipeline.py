"""The whole pipeline on a few made-up documents, odd ones among them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["stratum", "limits", "n_words", "kept", "spans", "copy", "row", "found", "bucket", "a.b"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, copies string"


def test_every_stage_takes_effect(spark, tmp_path):
    draw = random.Random(3)
    some = lambda n: " ".join("".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    item, copied = some(20), some(60)
    key = "token=Pr1vateKey77x"  # made up for the test
    texts = {
        **{i: some(50) for i in range(20)}, 20: None, 21: "", 22: "too short", 23: "again and again it says " * 20,
        30: copied, 31: copied, 32: copied + " end", 40: f"{some(30)} {item} {some(30)}", 50: f"{some(30)} {key} {some(5)}",
    }
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 2}" if i % 3 else None, len(t or ""), "x") for i, t in texts.items()]
    nameless = [(None, some(40), None, None, None, None), (None, some(40), None, None, None, None)]
    data = str(tmp_path)
    table = spark.createDataFrame([*rows, rows[0], rows[0], *nameless], DOCS)
    # Columns named like those that stages compute keep their values.
    table.withColumns({c: F.concat(F.lit(f"{c} of "), F.coalesce("source", F.lit("none"))) for c in CLASHING}).write.parquet(f"{data}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{data}/benchmark.parquet")
    spark.createDataFrame([(0, 1), (None, None)], "doc_id long, quality int").write.parquet(f"{data}/labels.parquet")

    docs, kept = spark.read.parquet(f"{data}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, data).write.parquet(f"{data}/{number}")
        after = spark.read.parquet(f"{data}/{number}")
        assert after.columns[:len(docs.columns)] == docs.columns
        assert after.where(" or ".join(f"`{c}` is distinct from concat('{c} of ', coalesce(source, 'none'))" for c in CLASHING)).isEmpty()
        docs, kept[name] = after, sorted((r.doc_id if r.doc_id is not None else -1, r.text) for r in after.collect())

    clean = [*range(20), 30, 40, 50]
    assert [i for i, _ in kept["quality rules"]] == sorted([-1, -1, 0, 0, *clean, 31, 32])
    assert [i for i, _ in kept["near-duplicates"]] == [-1, -1, *clean]
    assert item not in dict(kept["benchmark decontamination"])[40]
    assert key not in dict(kept["secret scan"])[50] and dict(kept["secret scan"])[19] == texts[19]
    assert kept["source mix"] and {i for i, _ in kept["source mix"]} <= {-1, *clean}
    # Their source is taken whole.
    assert {t for _, t, *_ in nameless} <= {t for i, t in kept["source mix"] if i == -1}


def test_empty_tables_pass_through(spark, tmp_path):
    for name, columns in (("documents", DOCS), ("benchmark", "item_id long, text string"), ("labels", "doc_id long, quality int")):
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
