"""Toxicity scores from a non-negative positive-unlabelled classifier.

Confirmed toxic documents are few, and text without a label is not known to
be clean. The classifier therefore learns from toxic examples and unlabelled
text, with a risk estimate that subtracts the share of toxic text expected
among the unlabelled (the class prior) and never lets the clean part of the
risk fall below zero.

Features are character n-grams and whole words, as present or absent. The
ones that stand out among toxic examples are picked from counts first.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from strata.llm.batches import Words, frees_memory, ngram_slots, slices, sums, text_hashes, words_of
from strata.llm.storage import stored, widened
from strata.session import ship_package

BITS = 18
NGRAM = 5
FEATURES = 512
#: Documents of either kind that the classifier is fitted on, at most about.
SAMPLE = 12_000
SAMPLE_TASKS = 12
#: Bytes of text whose features a task of the fit holds at once. It counts all
#: n-grams, each at some 60 bytes.
LEARN_BYTES = 1_500_000


#: The slot after all features counts the documents.
TOTAL = 1 << BITS


class Model(NamedTuple):
    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _features(vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of each distinct word, with the word's index."""
    grams, owner = ngram_slots(vocabulary, NGRAM, BITS)
    whole = (text_hashes([w.lower() for w in vocabulary]) >> np.uint64(64 - BITS)).astype(np.int64)
    return np.concatenate([grams, whole]), np.concatenate([owner, np.arange(len(vocabulary))])


def _present(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs, each once; ``chosen`` maps a slot to a feature
    or to -1."""
    slots, owner = _features(words.vocabulary)
    feature = chosen[slots]
    owner, feature = owner[feature >= 0], feature[feature >= 0]
    order = np.argsort(owner, kind="stable")
    owner, feature = owner[order], feature[order]
    first = np.searchsorted(owner, np.arange(len(words.vocabulary) + 1))
    counts = np.diff(first)[words.codes]
    text = np.repeat(np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts)), counts)
    at = np.repeat(first[words.codes] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    pairs = np.unique(text * (1 << BITS) + feature[at])
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


class Examples(NamedTuple):
    """Distinct feature rows and the share of documents that each stands for."""

    rows: np.ndarray
    share: np.ndarray


def examples(found: list[tuple[int, ...]], features: int) -> Examples:
    """One row of zeros and ones for each distinct set of features."""
    counts = Counter(found)
    rows = np.zeros((len(counts), features))
    for row, present in zip(rows, counts):
        row[list(present)] = 1
    return Examples(rows, np.array(list(counts.values())) / max(len(found), 1))


def nonnegative_fit(
    toxic: Examples, unlabelled: Examples, prior: float, steps: int = 2000, rate: float = 0.05, decay: float = 1e-5
) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier under the non-negative risk
    prior * R(toxic as 1) + max(0, R(unlabelled as 0) - prior * R(toxic as 0)),
    with logistic loss and Adam steps."""
    positive, mixed = (np.hstack([x.rows, np.ones((len(x.rows), 1))]) for x in (toxic, unlabelled))
    w = np.zeros(positive.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        at_p, at_u = np.clip(positive @ w, -30, 30), np.clip(mixed @ w, -30, 30)
        p, u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        as_one = positive.T @ ((p - 1) * toxic.share)
        as_zero = mixed.T @ (u * unlabelled.share) - prior * (positive.T @ (p * toxic.share))
        clean_risk = unlabelled.share @ np.logaddexp(0, at_u) - prior * (toxic.share @ np.logaddexp(0, at_p))
        # Below zero the clean part is overfitted: step back on it alone.
        grad = (prior * as_one + as_zero if clean_risk >= 0 else -as_zero) + decay * w
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _drawn(count: int) -> Column:
    """True for about SAMPLE of ``count`` documents, the same on every run."""
    return F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * min(1, SAMPLE / max(count, 1)))


def toxic_share(share: np.ndarray, seen: np.ndarray) -> float:
    """The share of toxic text among the unlabelled, from feature shares of
    the unlabelled (row 0) and the toxic (row 1).

    Unlabelled text holds every feature at least as often as its toxic part
    does, so no share can be larger than the smallest ratio of the two. Only
    features of many toxic examples have a ratio that is not mostly chance.
    """
    common = (share[1] >= 0.2 * share[1].max()) & (seen[1] >= 10)
    return float((share[0][common] / share[1][common]).min()) if common.any() else 0.5


def fit(docs: DataFrame, labels: DataFrame, learn: Column, prior: float | None = None) -> Model:
    """Fit on documents where ``learn`` holds, a condition on doc_id.

    Documents labelled toxic are the confirmed examples; the unlabelled ones
    are drawn from all documents, whatever their label. ``prior`` is the share
    of toxic text among these. Without it, it is estimated from the texts; if
    the labels hold clean documents too, it is the middle between this estimate
    and their share of toxic ones, which may have been sought out. Null labels
    and labels of unknown documents are ignored. Without any toxic example
    every text scores 0.
    """
    ship_package(docs.sparkSession)
    marked = labels.select("doc_id", "toxic").filter("toxic is not null and doc_id is not null").filter(learn)
    marked = marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    n_toxic, n_labelled = counts.get(1, 0), sum(counts.values())
    if not n_toxic:
        return Model(np.empty(0, np.int64), np.empty(0), -30.0)
    pool = docs.select("doc_id", "text").filter(learn)
    # About SAMPLE ids at most, so they are sent to the texts.
    known = marked.filter("toxic = 1").filter(_drawn(n_toxic)).select("doc_id", F.lit(1).alias("known"))
    kinds = F.array_compact(F.array(F.when(_drawn(pool.count()), 0), F.col("known")))
    sample = pool.join(F.broadcast(known), "doc_id", "left").select(F.explode(kinds).alias("kind"), "text")
    sample = stored(sample.repartition(SAMPLE_TASKS), "sample")

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros((2, 1 << BITS), np.int32), [0, 0]
        every = np.arange(1 << BITS)
        for part in slices(batches, limit=LEARN_BYTES):
            kind = part.column("kind").to_numpy()
            text, slot = _present(words_of(part.column("text")), every)
            for k in (0, 1):
                seen[k] += np.bincount(slot[kind[text] == k], minlength=1 << BITS).astype(np.int32)
                rows[k] += int((kind == k).sum())
        used = np.flatnonzero(seen.any(axis=0))
        slots = np.append(used, TOTAL)
        yield pa.record_batch(
            [pa.array(slots), *(pa.array(np.append(seen[k, used], rows[k]).astype(np.int64)) for k in (0, 1))],
            names=["slot", "unlabelled", "toxic"],
        )

    # Summed before they reach the driver: one row per slot, whatever the tasks.
    counted = sample.mapInArrow(count, "slot long, unlabelled long, toxic long")
    counted = counted.groupBy("slot").agg(F.sum("unlabelled").alias("unlabelled"), F.sum("toxic").alias("toxic")).toPandas()
    seen = np.zeros((2, TOTAL + 1))
    seen[:, counted["slot"].to_numpy(np.int64)] = counted[["unlabelled", "toxic"]].to_numpy(np.float64).T
    seen, total = seen[:, :TOTAL], np.maximum(seen[:, TOTAL], 1)
    share = seen / total[:, None]
    if prior is None:
        prior = toxic_share(share, seen)
        if n_toxic < n_labelled:
            prior = (prior + n_toxic / n_labelled) / 2
    prior = min(max(prior, 1e-4), 0.9)
    spread = np.sqrt(np.maximum(seen.sum(axis=0), 1) / total.sum() * (1 / total).sum())
    standing = np.where((seen[1] >= 3) & (share[1] > 2 * share[0]), (share[1] - share[0]) / spread, 0)
    slots = np.argsort(-standing, kind="stable")[:FEATURES]
    slots = slots[standing[slots] > 3]
    chosen = np.full(1 << BITS, -1, np.int64)
    chosen[slots] = np.arange(len(slots))

    @frees_memory
    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=LEARN_BYTES):
            text, feature = _present(words_of(part.column("text")), chosen)
            ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int16)))
            yield pa.record_batch([part.column("kind"), found], names=["kind", "found"])

    rows = sample.mapInArrow(hits, "kind int, found array<short>").toPandas()
    rows["found"] = rows["found"].map(tuple)
    toxic, unlabelled = (examples(rows.loc[rows["kind"] == k, "found"].tolist(), len(slots)) for k in (1, 0))
    weights, bias = nonnegative_fit(toxic, unlabelled, prior)
    return Model(slots, weights, bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` and toxicity, from 0 to 1. Null and empty texts
    score as text without any feature. An input column named toxicity is
    replaced."""
    ship_package(docs.sparkSession)
    docs = docs.drop("toxicity")
    names = docs.columns
    chosen = np.full(1 << BITS, -1, np.int64)
    chosen[model.slots] = np.arange(len(model.slots))

    @frees_memory
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, feature = _present(words_of(part.column("text")), chosen)
            ends = np.searchsorted(text, np.arange(part.num_rows + 1))
            total = sums(model.weights[feature], ends) + model.bias if len(feature) else np.full(part.num_rows, model.bias)
            yield pa.record_batch([*part.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], names=[*names, "toxicity"])

    return docs.mapInArrow(scored, widened(docs, toxicity=DoubleType()))
