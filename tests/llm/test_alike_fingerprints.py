"""The join of similar fingerprints against all pairs."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from strata.llm.fingerprints import alike, encode, fingerprint, length_partition


@pytest.mark.parametrize("percent", [80, 50, 95])
def test_join_equals_all_pairs(spark, percent):
    draw = random.Random(percent)
    base = draw.sample(range(2**32), 150)
    sets = [set(), set()]
    for i in range(150):
        kept = draw.sample(base, draw.choice([20, 75, 120, 140, 147, 150]))
        sets.append({*kept, *(draw.randrange(2**32) for _ in range(draw.choice([0, 1, 5, 30])))})
    sets += [{*draw.sample(range(7), draw.randrange(1, 7))} for _ in range(60)]
    prints = [encode(np.array(sorted(s), np.uint32)) for s in sets]
    rows = [(i, p) for i, p in enumerate(prints)] + [(None, prints[5]), (7, prints[5]), (8, None)]
    found = {frozenset((r.class_a, r.class_b)): r.likeness for r in alike(spark.createDataFrame(rows, "doc_id long, fingerprint string").repartition(4), percent).collect()}
    distinct = {hashlib.md5(p.encode()).hexdigest(): s for p, s in zip(prints, sets) if s}
    names = sorted(distinct)
    expected = {}
    for i, a in enumerate(names):
        for b in names[:i]:
            shared, union = len(distinct[a] & distinct[b]), len(distinct[a] | distinct[b])
            if 100 * shared >= percent * union:
                expected[frozenset((a, b))] = shared / union
    assert found == expected and expected


@pytest.mark.parametrize("percent", [50, 60, 80, 95])
def test_similar_lengths_are_one_partition_apart(percent):
    for n in range(1, 3000):
        longest = 100 * n // percent
        near, far = length_partition(np.array([n, longest]), percent)
        assert near <= far <= near + 1


def test_texts_without_words_are_alike_to_none(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "one")], "doc_id long, text string")
    assert alike(fingerprint(docs)).isEmpty() and alike(fingerprint(docs.limit(0))).isEmpty()
