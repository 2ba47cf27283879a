"""The prefix-filter join against all pairs of small sets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from strata.llm import near_dup


@pytest.fixture(scope="module")
def sets():
    """A text in many copies with edits of their own, some of them close to
    each other, and sets of one to five shingles."""
    draw = random.Random(4)
    base = draw.sample(range(10**6), 100)
    out = []
    for i in range(120):
        kept = draw.sample(base, draw.choice([60, 80, 88, 92, 97, 100]))
        out.append({*kept, *(10**7 + 100 * i + k for k in range(draw.randrange(0, 25)))})
        if i % 5 == 0:
            out.append({*out[-1], 10**9 + i})
    return out + [{*draw.sample(range(6), draw.randrange(1, 6))} for _ in range(60)]


@pytest.mark.parametrize("percent", [80, 60])
@pytest.mark.parametrize("components", [1, 3, 1000])
def test_no_similar_pair_of_components_is_missed(spark, sets, percent, components):
    rows = [(i, i % components, np.array(sorted(s), np.uint64).tobytes()) for i, s in enumerate(sets)]
    table = spark.createDataFrame([(a, b, bytearray(c)) for a, b, c in rows], "doc_id long, component_id long, shingles binary").repartition(3)
    found = [(r.doc_id, r.other) for r in near_dup.prefix_pairs(table, percent).collect()]
    similar = {
        (i, j)
        for i in range(len(sets))
        for j in range(i + 1, len(sets))
        if i % components != j % components and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    }
    assert len(found) == len(set(found)) and similar <= set(found)
    assert all(i < j and i % components != j % components for i, j in found)


def test_crowded_keys_give_the_same_groups(spark, monkeypatch):
    """With CROWD at 3 nearly all groups go through the prefix filter."""
    draw = random.Random(9)
    texts = []
    for _ in range(12):
        words = [str(draw.randrange(10**6)) for _ in range(80)]
        for _ in range(draw.choice([1, 5, 20])):
            copy = list(words)
            for k in draw.sample(range(80), draw.randrange(0, 14)):
                copy[k] = str(draw.randrange(10**6))
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(near_dup, "CROWD", 3)
    got = {r.doc_id: r.component_id for r in near_dup.near_duplicates(docs, shingle_words=2).collect()}
    pairs = [{(a, b) for a, b in zip(t.split(), t.split()[1:])} for t in texts]
    component = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(pairs[i] & pairs[j]) >= 80 * len(pairs[i] | pairs[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    assert got == dict(enumerate(component))


def test_unlike_texts_of_one_form_are_not_all_compared(spark, monkeypatch):
    """Invented short texts that share half their words with all others."""
    form = [f"form{k}" for k in range(35)]
    texts = [" ".join([*form, *(f"own{i}x{k}" for k in range(20))]) for i in range(400)]
    compared, confirmed = [], near_dup._confirmed

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return confirmed(pairs, sets, percent)

    monkeypatch.setattr(near_dup, "_confirmed", counted)
    found = near_dup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found.filter("kept").count() == len(texts)
    assert sum(compared) < 35 * len(texts)
