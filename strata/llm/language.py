"""Languages of a document as a mixture, found by expectation maximisation.

Every language has a model of character n-grams. A document's words are
draws from a mixture of languages; expectation maximisation finds the share
of each language. The set of languages is chosen by penalised likelihood: a
language stays only if it explains the words better by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from strata.llm.batches import ngram_slots, slices, sums, words_of
from strata.llm.storage import widened
from strata.session import ship_package

NGRAM = 3
BITS = 16
#: Documents per language that the models are fitted on, at most about.
SAMPLE = 3_000
SAMPLE_TASKS = 12
STEPS = 6
#: Log-likelihood that each further language must add, times log of the words.
PENALTY = 2.0
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    #: Log-likelihood of each n-gram slot (rows) under each language.
    grams: np.ndarray


def fit(docs: DataFrame, learn: Column) -> Model:
    """n-gram models of all languages named in ``lang`` where ``learn`` holds.
    Rows with a null text or language are ignored."""
    ship_package(docs.sparkSession)
    known = docs.filter(learn).filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    bucket = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    crowded = {lang: int(1_000_000 * SAMPLE / n) for lang, n in counts.items() if n > SAMPLE}
    limit = F.lit(1_000_000)
    for lang, most in crowded.items():
        limit = F.when(F.col("lang") == lang, most).otherwise(limit)
    sample = known.filter(bucket < limit).select("lang", "text").repartition(SAMPLE_TASKS, F.xxhash64("text"))
    languages = sorted(counts)
    index = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(languages), 1 << BITS), np.float32)
        for part in slices(batches):
            words = words_of(part.column("text"))
            slots, owner = ngram_slots(words.vocabulary, NGRAM, BITS)
            row = np.array([index[v] for v in part.column("lang").to_pylist()])
            of_word = np.repeat(row, np.diff(words.starts))
            for k in range(len(languages)):
                uses = np.bincount(words.codes[of_word == k], minlength=len(words.vocabulary))
                seen[k] += np.bincount(slots, uses[owner], minlength=1 << BITS)
        lang, slot = np.nonzero(seen)
        yield pa.record_batch([pa.array(lang), pa.array(slot), pa.array(seen[lang, slot].astype(np.float64))], names=["lang", "slot", "uses"])

    seen = np.zeros((len(languages), 1 << BITS))
    # Summed before they reach the driver: one row per language and slot.
    counted = sample.mapInArrow(count, "lang long, slot long, uses double").groupBy("lang", "slot").agg(F.sum("uses").alias("uses")).toPandas()
    seen[counted["lang"].to_numpy(np.int64), counted["slot"].to_numpy(np.int64)] = counted["uses"].to_numpy(np.float64)
    smooth = seen + 0.5
    return Model(languages, np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32))


def mixtures(likelihood: np.ndarray, starts: np.ndarray, allowed: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Shares of each language in each text and the log-likelihood.
    ``likelihood`` has a row per word; ``allowed`` marks usable languages."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    lengths = np.diff(starts)
    for _ in range(steps):
        part = likelihood * np.repeat(shares.astype(np.float32), lengths, axis=0)
        total = np.maximum(part.sum(axis=1), 1e-30)
        part /= total[:, None]
        shares = sums(part, starts) / np.maximum(lengths, 1)[:, None]
        shares = np.where(lengths[:, None] > 0, shares, allowed / allowed.sum(axis=1, keepdims=True))
    return shares, sums(np.log(total), starts) if steps else np.zeros(len(lengths))


def _choose(logs: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Shares under the language set with the best penalised likelihood."""
    peak = logs.max(axis=1)
    likelihood = np.exp(logs - peak[:, None])[codes]
    lengths = np.diff(starts)
    n = logs.shape[1]
    shares, _ = mixtures(likelihood, starts, np.ones((len(lengths), n)))
    order = np.argsort(-shares, axis=1, kind="stable")
    alone = sums((logs - peak[:, None])[codes], starts)
    best = np.eye(n)[alone.argmax(axis=1)]
    value = alone.max(axis=1)
    penalty = PENALTY * np.log(np.maximum(lengths, 2))
    # Only texts with a second language of some share can gain from a larger set.
    open_texts = np.flatnonzero(np.take_along_axis(shares, order[:, 1:2], 1)[:, 0] * lengths > penalty) if n > 1 else np.empty(0, int)
    for size in range(2, n + 1):
        if not len(open_texts):
            break
        allowed = np.zeros((len(open_texts), n))
        np.put_along_axis(allowed, order[open_texts, :size], 1.0, axis=1)
        own = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in open_texts])
        ends = np.concatenate([[0], np.cumsum(lengths[open_texts])])
        mixed, fit_value = mixtures(likelihood[own], ends, allowed)
        fit_value = fit_value - (size - 1) * penalty[open_texts]
        better = fit_value > value[open_texts]
        best[open_texts[better]] = mixed[better]
        value[open_texts[better]] = fit_value[better]
        open_texts = open_texts[better]
    return best


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` with lang_pred (the language of the largest
    share), score (that share) and languages (the chosen set as code:share).
    Texts that are null or hold no letter are ``und`` with score 0, as is all
    text if no language was learned. Input columns of these names are replaced."""
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score", "languages")
    names, added = docs.columns, ["lang_pred", "score", "languages"]
    codes = np.array([*model.languages, UNKNOWN], dtype=object)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = words_of(part.column("text"))
            if len(words.codes) and model.languages:
                slots, owner = ngram_slots(words.vocabulary, NGRAM, BITS)
                edges = np.searchsorted(owner, np.arange(len(words.vocabulary) + 1))
                logs = sums(model.grams[slots], edges).astype(np.float32)
                shares = _choose(logs, words.codes, words.starts)
            else:
                shares = np.zeros((part.num_rows, max(len(model.languages), 1)))
            lettered = np.array([any(map(str.isalpha, t or "")) for t in part.column("text").to_pylist()], bool)
            lettered &= bool(model.languages)
            top = np.where(lettered, shares.argmax(axis=1), len(model.languages))
            score = np.where(lettered, shares.max(axis=1), 0.0)
            sets = [
                ",".join(f"{model.languages[k]}:{s[k]:.2f}" for k in np.argsort(-s, kind="stable") if s[k] >= 0.005) if ok else ""
                for s, ok in zip(shares, lettered)
            ]
            new = [pa.array(codes[top], pa.string()), pa.array(score), pa.array(sets, pa.string())]
            yield pa.record_batch([*part.columns, *new], names=[*names, *added])

    return docs.mapInArrow(found, widened(docs, lang_pred=StringType(), score=DoubleType(), languages=StringType()))
