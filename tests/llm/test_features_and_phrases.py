"""Importance scores, collocations, fingerprints and chunks against plain versions.

All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from firstsight.llm import chunk_dedup, collocations, importance, lexicon_fingerprints
from tests.llm import plain

R = random.Random(11)
VOCABULARY = ["".join(R.choice("abcdefgé") for _ in range(R.randrange(1, 9))) for _ in range(400)]


def prose(n: int) -> str:
    return "".join(R.choice(VOCABULARY).title() + R.choice(("  ", " ", " ", " ", ", ", ".\n", "\t")) for _ in range(n))


COPIED = prose(90)
TEXTS = [*plain.ODD, *(prose(R.randrange(5, 200)) for _ in range(50)), *[COPIED] * 5, *[f"{prose(15)} new york city {prose(5)}" for _ in range(12)], "a a a a a a. a a! a"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(plain.rows(TEXTS), plain.SCHEMA).repartition(3).persist()


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(plain.LOWER))
    return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_importance_scores_and_ranks(spark, docs):
    target = [t for t in TEXTS[8:20]]
    how = importance.Resampling(percent=30)
    got = {r.doc_id: r for r in importance.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), how).collect()}
    each = [features(t) for t in TEXTS]
    s, t = Counter(b for _, found in each for b in found), Counter(b for text in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    scores = []
    for i, (_, found) in enumerate(each):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        scores.append(sum(gain[b] for b in found) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((-scores[i], i) for i, (n, _) in enumerate(each) if n >= 20)
    ranks = {i: place for place, (_, i) in enumerate(able[:30 * len(able) // 100], 1)}
    assert len(got) == len(TEXTS) and ranks
    for i, (n, found) in enumerate(each):
        assert (got[i].n_words, got[i].n_features, got[i].score, got[i]["rank"]) == (n, len(found), scores[i], ranks.get(i))


def test_crcs_of_all_lengths():
    data = np.frombuffer(random.Random(2).randbytes(3000), np.uint8)
    starts = np.array([i for n in (0, 1, 5, 300) for i in range(20)])
    ends = starts + np.repeat([0, 1, 5, 300], 20)
    assert importance.crcs(data, starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends, strict=True)]


def best_phrases(texts: list[tuple], least: int, best: int) -> list[tuple]:
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(plain.LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        kept = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in kept.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= found[p[i:i + k]]}
        rows = []
        for p in kept.keys() - inner:
            score, k = min((1000 * kept[p] * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -kept[p], " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:best], 1)]
    return out


@pytest.mark.parametrize("bits", [10, 27])
def test_collocations_count_exactly(docs, bits):
    # A bitmap that is far too small lets rare runs through, which the count then drops.
    how = collocations.Phrases(least=4, best=40, parts=4, bits=bits)
    expected = best_phrases([(r[2] or "und", r[1]) for r in plain.rows(TEXTS)], 4, 40)
    assert sorted(map(tuple, collocations.collocations(docs, how).collect())) == sorted(expected)
    assert any("new york city" in row[2] for row in expected)


def test_a_full_summary_keeps_every_frequent_item():
    stream = [7] * 120 + [9] * 100 + [R.randrange(100, 5000) for _ in range(3000)]
    R.shuffle(stream)
    summary = collocations.Summary(len(stream) // 100 + 1)
    for start in range(0, len(stream), 50):
        items, counts = np.unique(np.array(stream[start:start + 50], np.uint64), return_counts=True)
        summary.merge(items, counts)
    assert {7, 9} <= set(summary.frequent(100).tolist())
    assert 0 < summary.lost < 100 and len(summary.items) <= summary.capacity


def test_packed_counts_add_up_exactly_with_little_sorting(monkeypatch):
    taken = []
    merge = collocations.Summary.merge
    monkeypatch.setattr(collocations.Summary, "merge", lambda self, items, counts: (taken.append(len(self.items) + len(items)), merge(self, items, counts)))
    monkeypatch.setattr(collocations, "_BLOCK", 100)
    rows, total, lowest = [], Counter(), {}
    for _ in range(400):
        found = Counter([3, *(min(int(R.paretovariate(0.5)), 10**9) for _ in range(50))])
        source = R.randrange(-1000, 1000)
        total.update(found)
        lowest.update({item: min(source, lowest.get(item, source)) for item in found})
        items = np.array(sorted(found), np.uint64)
        rows.append((items, np.array([found[int(i)] for i in items], np.int32), np.full(len(items), source, np.int32)))
    got = list(zip(*(x.tolist() for x in collocations.exact(rows, 30)), strict=True))
    assert got == [(item, n, lowest[item]) for item, n in sorted(total.items()) if n >= 30]
    # Taking in one row at a time would sort the summary anew for each.
    assert sum(taken) <= 3 * sum(len(items) for items, _, _ in rows)


def test_fingerprints_follow_texts(spark, docs):
    bits = lexicon_fingerprints.lexicon(docs, lexicon_fingerprints.Band(common=0.5))
    changed = docs.withColumn("edited", F.concat("text", F.lit(" another end")))
    got = lexicon_fingerprints.fingerprinted(changed, bits, mine="text", other="edited")
    near = lexicon_fingerprints.likeness(F.col("mine"), F.col("other")).alias("near")
    rows = {r.doc_id: r for r in got.select("doc_id", "text", "mine", near).collect()}
    by_text = defaultdict(set)
    for r in rows.values():
        by_text[r.text or ""].add(r.mine)
    assert len(rows) == len(TEXTS) and all(len(found) == 1 for found in by_text.values())
    assert min(rows[i].near for i in range(20, 58) if len(TEXTS[i]) > 300) > 0.8
    assert all(0 <= r.near <= 1 for r in rows.values())
    pairs = got.select("doc_id", "mine").where("doc_id between 10 and 50")
    unlike = pairs.join(pairs.select((F.col("doc_id") - 1).alias("doc_id"), F.col("mine").alias("next")), "doc_id")
    assert unlike.agg(F.avg(lexicon_fingerprints.likeness(F.col("mine"), F.col("next")))).first()[0] < 0.4


def test_repeated_chunks_are_all_found(docs):
    how = chunk_dedup.Chunks(passage=1)
    seen, pieces = Counter(), {}
    for i, text in enumerate(TEXTS):
        raw = (text or "").encode()
        ends = chunk_dedup.chunk_ends(np.frombuffer(raw, np.uint8), how).tolist() if raw else []
        pieces[i] = [raw[a:b] for a, b in zip([0, *ends], ends)]
        seen.update(pieces[i])
    got = {r.doc_id: r for r in chunk_dedup.repeated_passages(docs, how).collect()}
    first = set()
    for i, found in pieces.items():
        assert got[i].n_repeated == sum(len(p) for p in found if seen[p] > 1)
        removed = 0
        for p in found:
            removed += len(p) if p in first else 0
            first.add(p)
        assert sum(s.end - s.start for s in got[i].removed) == removed


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    assert importance.resampled(none, none).isEmpty()
    assert collocations.collocations(none).isEmpty()
    bits = lexicon_fingerprints.lexicon(none)
    assert lexicon_fingerprints.fingerprinted(none, bits, mine="text").isEmpty()
