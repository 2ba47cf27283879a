"""Large, repeated and null ids, and input columns named like working ones."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from strata.llm import fingerprints, line_dedup, mixing, quality_rules, toxicity


@pytest.fixture(scope="module")
def prose():
    draw = random.Random(21)
    vocabulary = ["the", "of", "and", "to", *("".join(draw.choices("abcdefghij", k=draw.randrange(3, 8))) for _ in range(300))]
    return [" ".join(draw.choices(vocabulary, k=draw.randrange(40, 90))) for _ in range(600)]


def test_next_document_of_large_ids(spark, prose):
    texts = {2**60 + i: t for i, t in enumerate(prose[:40])}
    found = fingerprints.edit_resistance(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    ids = sorted(texts, reverse=True)
    expected = {}
    for i, after in zip(ids, [*ids[1:], ids[0]]):
        cut = len(texts[i]) // 3
        edited = texts[i][: len(texts[i]) - cut] + texts[after][:cut]
        expected[i] = hashlib.sha256(edited.encode()).hexdigest()
    assert {r.doc_id: r.edited_sha256 for r in found} == expected


def test_each_row_has_its_own_quality_verdict(spark, prose):
    junk = "# $ % | " * 200 + "x " * 30
    rows = [(i, t) for i, t in enumerate(prose)] + [(0, junk), (None, prose[5]), (None, junk)]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id long, text string, lang string, source string")
    found = quality_rules.judge(docs).filter("doc_id = 0 or doc_id is null").collect()
    assert sorted((r.doc_id or -1, r.n_symbols > 0, r.kept) for r in found) == [(-1, False, True)] * 2 + [(-1, True, False)] * 2


@pytest.mark.parametrize("name", ["bucket", "place", "of_source", "bucket_start", "words", "pass", "finish", "in_bucket", "row", "size"])
def test_mix_keeps_columns_of_any_name(spark, prose, name):
    docs = spark.createDataFrame([(i, t, "s", "own") for i, t in enumerate(prose[:20])], f"doc_id long, text string, source string, {name} string")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and {r[name] for r in mixed.collect()} == {"own"}


def test_line_dedup_keeps_columns_of_any_name(spark, prose):
    names = ["runs", "text_key", "run_id", "run_key", "left", "row"]
    text = "\n".join(prose[:3])
    docs = spark.createDataFrame([(i, text, *names) for i in range(3)], "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    out = line_dedup.remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r.text, r.removed_lines) for r in out] == [(text, 0), ("", 3), ("", 3)]
    assert all([r[n] for n in names] == names for r in out)


def test_toxicity_from_confirmed_examples_only(spark, prose):
    """Invented slurs; no document is labelled clean."""
    draw = random.Random(1)
    slurs = [f"zz{w}" for w in ("grob", "flonk", "marp", "quib")]
    toxic = {i for i in range(600) if i % 8 == 0}
    texts = [" ".join([*t.split(), *draw.choices(slurs, k=6)]) if i in toxic else t for i, t in enumerate(prose)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in toxic], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.fit(docs, labels, F.col("doc_id") % 3 != 1)).filter("doc_id % 3 = 1").collect()
    assert sum((r.toxicity >= 0.7) == (r.doc_id in toxic) for r in scored) >= 0.97 * len(scored)
