"""Importance resampling against a plain version of each step."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from strata.llm.resampling import resample

SCHEMA = "doc_id long, text string, buckets string, score string, rank string"


def features_of(text: str | None) -> list[int]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [crc32(run.encode()) % 10_000 for run in runs]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    vocabulary = ["".join(draw.choices("abcdeé", k=3)) for _ in range(200)]
    odd = [None, "", "one", "Two, words", "\x00--\x7f", "ÉTÉ  Été x 中文 9a_9", "la " * 20_000, "a b c " * 6, "a b c " * 7]
    prose = [" ".join(draw.choices(vocabulary[: draw.choice([20, 200])], k=draw.randrange(5, 90))) for _ in range(400)]
    return odd + prose + prose[:5]


def test_draw_equals_brute_force(spark, texts):
    target = ["a b c", None, "", texts[20], texts[20]]
    rows = [(i, t, "own", "own", "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r["doc_id"]: r for r in resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    own = {i: features_of(t) for i, t in enumerate(texts)}
    s = Counter(b for f in own.values() for b in f)
    t = Counter(b for text in target for b in features_of(text))
    s_all, t_all = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000)))) for b in s}
    scores = {}
    for i, f in own.items():
        row, weight = found[i], sum(gain[b] for b in f)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (row["n_features"], row["weight"], row["score"]) == (len(f), weight, scores[i])
    # Three features a word but for the last two: 20 words have 57.
    fit = [i for i, f in own.items() if len(f) >= 57]
    best = sorted(fit, key=lambda i: (-scores[i], i))[: len(fit) * 5 // 100]
    assert {i: r["rank"] for i, r in found.items() if r["rank"]} == {i: k + 1 for k, i in enumerate(best)}


def test_ids_and_empty_tables(spark, texts):
    long = texts[30] + " " + "more " * 30
    docs = spark.createDataFrame([(None, long), (1, long), (1, long)] + [(i, long) for i in range(2, 39)], "doc_id long, text string")
    empty = spark.createDataFrame([], "text string")
    found = resample(docs, empty).collect()
    assert len(found) == 40 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
    assert resample(docs.limit(0), empty).count() == 0
