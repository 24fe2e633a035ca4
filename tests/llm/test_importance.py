"""Importance resampling against a plain version over made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from ratecraft.llm import importance


def plain(docs, target, share):
    def parts(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(x.encode()) % 10_000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    s, t = (Counter(x for text in texts for x in parts(text)[1]) for texts in ([d[1] for d in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    found = []
    for doc_id, text in docs:
        n_words, buckets = parts(text)
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found.append((doc_id, len(buckets), weight, score, n_words >= 20))
    able = sorted((-f[3], 1 << 63 if f[0] is None else f[0]) for f in found if f[4])
    drawn = able[:share * len(able) // 100]
    ranks = {}
    for rank, key in enumerate(drawn, 1):
        ranks.setdefault(key, []).append(rank)
    result = []
    for doc_id, n, weight, score, enough in found:
        left = ranks.get((-score, 1 << 63 if doc_id is None else doc_id)) if enough else None
        result.append((doc_id, n, weight, score, left.pop() if left else None))
    return result


@pytest.mark.parametrize("share", [25, 60, 100])
def test_draw_equals_the_plain_version(spark, share):
    rng = random.Random(share)
    words = ["Alpha", "beta", "ÉTÉ", "gamma7", "delta", "omega", "x", "漢字"]
    docs = [(i, " ".join(rng.choices(words[i % 4:], k=rng.randint(0, 60)))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, " .!"), (None, "beta " * 30), *[(1003, "alpha beta " * 20)] * 30]
    target = ["alpha BETA gamma7", None, "été x"]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, SCORE string").repartition(5)
    found = importance.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), share=share)
    key = lambda r: [(x is None, x) for x in r]
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain(docs, target, share), key=key)


def test_ties_are_drawn_by_id(spark, monkeypatch):
    """Without noise all equal texts tie."""
    from pyspark.sql import functions as F

    monkeypatch.setattr(importance, "noise", lambda seed: F.lit(0))
    docs = spark.createDataFrame([(i * 7 - 50, "one two " * 10) for i in range(100)], "doc_id long, text string")
    found = importance.resample(docs, docs.limit(1))
    assert sorted((r.rank, r.id) for r in found.where("rank IS NOT NULL").collect()) == [(i + 1, i * 7 - 50) for i in range(25)]


def test_nothing_to_draw(spark):
    docs = spark.createDataFrame([(1, "too short"), (2, None)], "doc_id long, text string")
    assert {r.rank for r in importance.resample(docs, docs).collect()} == {None}
    assert importance.resample(docs.limit(0), docs.limit(0)).count() == 0
