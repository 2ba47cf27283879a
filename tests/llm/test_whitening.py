"""Whitened embeddings against numpy on whole matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest

from strata.llm.whitening import identity_error, whiten

SCHEMA = "vec_id long, embedding array<float>, row string, x string"


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(2)
    values = (draw.normal(size=(3000, 6)) @ draw.normal(size=(6, 6)) * 0.3 + 1).astype(np.float32)
    values[500:900] = values[7]
    bad = [None, [None] * 6, [float("nan")] + [0.0] * 5, [0.0] * 5 + [float("-inf")], [1.0, 2.0], []]
    rows = [(i, v.tolist(), "own", "own") for i, v in enumerate(values)] + [(None, values[3].tolist(), "own", "own")]
    rows += [(-1 - i, v, "own", "own") for i, v in enumerate(bad)]
    result = whiten(spark.createDataFrame(rows, SCHEMA).repartition(7), components=4)
    x = np.array([[math.floor(256 * float(c)) for c in v] for v in values])
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    variances, directions = variances[::-1], directions[:, ::-1]
    assert result.n == len(fit)
    assert np.allclose(result.variances, variances[:4], rtol=1e-10)
    assert result.total_variance == pytest.approx(variances.sum(), rel=1e-12)
    found = {r["vec_id"]: r for r in result.rows.collect()}
    assert set(found) == {None, *range(3000)}
    expected = (x - fit.mean(axis=0)) @ directions[:, :4] / np.sqrt(variances[:4])
    given = np.array([found[i]["whitened"] for i in range(3000)])
    signs = np.sign((expected * given).sum(axis=0))
    assert np.abs(given - signs * expected).max() < 1e-9
    assert found[None]["whitened"] == found[3]["whitened"]
    n, sums = len(fit), fit.sum(axis=0)
    assert all(found[i]["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums)) for i in range(3000))
    assert sum(r["fitted"] for r in found.values()) == n
    assert identity_error(result) < 1e-9


def test_flat_and_empty_vectors(spark):
    flat = spark.createDataFrame([(i, [float(i), 1.0, float(i)]) for i in range(50)], "vec_id long, embedding array<double>")
    result = whiten(flat, components=4)
    assert len(result.variances) == 1 and {len(r["whitened"]) for r in result.rows.collect()} == {1}
    assert whiten(flat.filter("vec_id = 1"), components=4) is None
    assert whiten(flat.limit(0), components=4) is None
    huge = spark.createDataFrame([(0, [1e30, 1.0]), (1, [2.0, 3.0]), (2, [5.0, 1.0])], "vec_id long, embedding array<double>")
    assert {r["deviation"] for r in whiten(huge, components=2).rows.collect()} == {None}
