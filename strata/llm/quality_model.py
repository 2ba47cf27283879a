"""Graded text quality from an ordinal cumulative-link regression.

All grades share one set of weights on hashed text features; ordered
thresholds cut the score into grades. The model gives the expected grade and
the probability of reaching a given grade, which selects documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from strata.llm.batches import Words, mix, slices, sums, text_hashes, words_of
from strata.llm.storage import widened
from strata.session import ship_package

BITS = 10
#: Rated documents that the model is fitted on, at most about.
SAMPLE = 10_000
SAMPLE_TASKS = 12
#: Hashed features count by their share in a text, times this.
SCALE = 30.0


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def _shape(word: str) -> str:
    """How a word is written, not what it says: letters by case, digits, and
    all marks as they are, runs shortened."""
    out = []
    for c in word:
        kind = "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c
        if not out or out[-1] != kind:
            out.append(kind)
    return "".join(out[:8])


def _occurrences(words: Words) -> list[np.ndarray]:
    """Feature slots of each word occurrence: its shape, whether it repeats
    the word before it, and its shape with that of the word before it."""
    shapes = text_hashes([_shape(w) for w in words.vocabulary])[words.codes]
    before = np.roll(shapes, 1)
    repeats = (np.roll(words.codes, 1) == words.codes).astype(np.uint64)
    first = words.starts[:-1][np.diff(words.starts) > 0]
    before[first], repeats[first] = 0, 0
    shift = np.uint64(64 - BITS)
    return [(mix(h) >> shift).astype(np.int64) for h in (shapes, repeats + np.uint64(17), shapes ^ before * np.uint64(5))]


def _fit_ordinal(x: np.ndarray, grade: np.ndarray, levels: int, steps: int = 800, rate: float = 0.05, decay: float = 1e-4) -> Model:
    """Weights and ordered thresholds by maximum likelihood (Adam steps)."""
    share = np.array([(grade > k).mean() for k in range(levels - 1)]).clip(1e-3, 1 - 1e-3)
    start = -np.log(share / (1 - share))
    # Thresholds are the first one and positive gaps, so that they stay ordered.
    params = np.concatenate([np.zeros(x.shape[1]), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    m, v = np.zeros_like(params), np.zeros_like(params)
    n = x.shape[1]
    for step in range(1, steps + 1):
        cuts = np.cumsum(np.concatenate([params[n : n + 1], np.exp(params[n + 1 :])]))
        above = 1 / (1 + np.exp(-np.clip((x @ params[:n])[:, None] - cuts, -30, 30)))
        edge = np.hstack([np.ones((len(x), 1)), above, np.zeros((len(x), 1))])
        slope = edge * (1 - edge)
        rows = np.arange(len(x))
        p = np.maximum(edge[rows, grade] - edge[rows, grade + 1], 1e-9)
        by_score = -(slope[rows, grade] - slope[rows, grade + 1]) / p
        by_cut = np.zeros_like(above)
        for k in range(levels - 1):
            by_cut[:, k] = (slope[:, k + 1] / p) * ((grade == k + 1).astype(float) - (grade == k))
        cut_grad = by_cut.mean(axis=0)
        tail = np.cumsum(cut_grad[::-1])[::-1]
        grad = np.concatenate([x.T @ by_score / len(x) + decay * params[:n], tail[:1], tail[1:] * np.exp(params[n + 1 :])])
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        params -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Model(params[:n], np.cumsum(np.concatenate([params[n : n + 1], np.exp(params[n + 1 :])])))


def fit(docs: DataFrame, ratings: DataFrame, learn: Column) -> Model:
    """Fit on ``ratings`` (doc_id, grade from 0) where ``learn`` holds. Null
    grades and ratings of unknown documents are ignored."""
    ship_package(docs.sparkSession)
    rated = ratings.filter("grade is not null and doc_id is not null").filter(learn).groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
    count = rated.count()
    if count > SAMPLE:
        rated = rated.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * SAMPLE / count))
    sample = docs.select("doc_id", "text").join(rated, "doc_id").repartition(SAMPLE_TASKS, "doc_id").select("grade", "text")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = words_of(part.column("text"))
            lengths = np.diff(words.starts)
            text = np.repeat(np.arange(part.num_rows), lengths)
            x = np.zeros(part.num_rows << BITS)
            for slots in _occurrences(words):
                x += np.bincount((text << BITS) + slots, minlength=len(x))
            x = (SCALE * x.reshape(part.num_rows, -1) / np.maximum(lengths, 1)[:, None]).astype(np.float32)
            yield pa.record_batch([part.column("grade"), pa.array([row.tobytes() for row in x], pa.binary())], names=["grade", "x"])

    rows = sample.mapInArrow(vectors, "grade int, x binary").toPandas()
    grade = rows["grade"].to_numpy(dtype=np.int64)
    levels = int(grade.max()) + 1 if len(grade) else 1
    if levels < 2:
        return Model(np.zeros(1 << BITS), np.zeros(1))
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), -1)
    return _fit_ordinal(x, grade, levels)


def rate(docs: DataFrame, model: Model, reach: int = 1) -> DataFrame:
    """All columns of ``docs`` with expected_grade and tail_probability, the
    probability of a grade of at least ``reach``. A text without words scores
    as one without features. Input columns of these names are replaced."""
    ship_package(docs.sparkSession)
    docs = docs.drop("expected_grade", "tail_probability")
    names = docs.columns

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = words_of(part.column("text"))
            each = sum(model.weights[slots] for slots in _occurrences(words)) if len(words.codes) else np.zeros(0)
            score = SCALE * sums(each, words.starts) / np.maximum(np.diff(words.starts), 1) if len(each) else np.zeros(part.num_rows)
            above = 1 / (1 + np.exp(-np.clip(score[:, None] - model.thresholds, -30, 30)))
            new = [pa.array(above.sum(axis=1)), pa.array(above[:, reach - 1])]
            yield pa.record_batch([*part.columns, *new], names=[*names, "expected_grade", "tail_probability"])

    return docs.mapInArrow(rated, widened(docs, expected_grade=DoubleType(), tail_probability=DoubleType()))
