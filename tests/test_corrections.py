"""Corrected layers against full runs over sources that were right from the start."""

from __future__ import annotations

import gzip
from collections import Counter

import pytest

from strata.operators.compare import changed_keys, changed_rows
from strata.operators.lineage import LINEAGE_COLUMNS
from strata.plans import marketplace as m
from strata.plans import run as r
from strata.plans.contracts import CONTRACTS, GOLD_TABLES
from strata.sources.tables import ORD, read_parquet


def rows_of(df):
    df = df.drop(ORD, *LINEAGE_COLUMNS)
    return Counter(repr(tuple(round(v, 6) if isinstance(v, float) else v for v in row)) for row in df.collect())


def full_run(spark, origin, root):
    layout = r.Layout(str(root))
    r.run_etl(spark, str(origin), layout, "run", "p", load_warehouse=False)
    return layout


def same_tables(spark, found, expected):
    for part, names in (("silver", CONTRACTS), ("gold", GOLD_TABLES)):
        a, b = (r.read_layer(spark, getattr(layout, part), names) for layout in (found, expected))
        for name in names:
            assert rows_of(a[name]) == rows_of(b[name]), (part, name)


def write_sources(spark, folder, changed, target):
    """The exports of ``folder``, some of them changed, in unchanged row order."""
    for contract in CONTRACTS.values():
        df = read_parquet(spark, f"{folder}/{contract.source}.parquet")
        df = changed(contract.name, df) if changed else df
        df.coalesce(1).sortWithinPartitions(ORD).drop(ORD).write.parquet(f"{target}/{contract.source}.parquet")


def test_changed_rows_count_repeats(spark):
    old = [("a", 1), ("a", 1), ("a", 1), (None, 2), ("b", None), ("c", 3)]
    new = [("a", 1), (None, 2), (None, 2), ("b", 4), ("c", 3), ("d", 5)]
    a, b = (spark.createDataFrame(rows, "k string, v int") for rows in (old, new))
    changes = changed_rows(a, b)
    assert {tuple(x) for x in changes.collect()} == {("a", 1, "removed", 2), (None, 2, "added", 1), ("b", None, "removed", 1), ("b", 4, "added", 1), ("d", 5, "added", 1)}
    assert [x.k for x in changed_keys(changes, "k").collect()] == ["b"]
    assert changed_rows(a, a).isEmpty() and changed_rows(a.limit(0), a.limit(0)).isEmpty()
