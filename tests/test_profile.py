"""Column profiles against plain Python over the same rows."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from strata.functions.text import WHITESPACE
from strata.operators.profile import profile_columns
from strata.plans import marketplace as m
from strata.plans.contracts import CONTRACTS
from strata.sources.tables import ORD


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_of_all_sources(spark, data_root, folder):
    raw = m.extract_sources(spark, f"{data_root}/{folder}")
    found = {(r.table_name, r.column_name): r for r in m.profile_sources(raw).collect()}
    assert len(found) == sum(len(df.columns) - 1 for df in raw.values())
    for name, df in raw.items():
        clean = m.clean_table(m.coerce_timestamps(df, CONTRACTS[name]), CONTRACTS[name])
        rows = {repr(r[ORD]): r for r in clean.collect()}
        before = df.collect()
        for column in (c for c in df.columns if c != ORD):
            pairs = [(r[column], rows[repr(r[ORD])][column]) for r in before]
            pairs = [(a, b) for a, b in pairs if a is not None and not (isinstance(a, float) and math.isnan(a))]
            counts = Counter(a for a, _ in pairs)
            r = found[name, column]
            assert r.row_count == len(before), (name, column)
            assert r.null_rows == len(before) - len(pairs), (name, column)
            assert (r.distinct_values, r.top_rows) == (len(counts), max(counts.values(), default=0)), (name, column)
            assert r.padded_rows == sum(isinstance(a, str) and a != a.strip(WHITESPACE) for a, _ in pairs), (name, column)
            assert r.lost_rows == sum(b is None for _, b in pairs), (name, column)


def test_odd_columns_and_empty_tables(spark):
    # Made-up values, some of them broken on purpose.
    df = spark.createDataFrame([(" a", 1.0), ("a", float("nan")), ("a", None), (None, 1.0), ("", 2.0)], "`t.x` string, n double")
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile_columns({"full": df, "empty": df.limit(0)}, {}).collect()}
    assert got == {
        ("full", "t.x"): (5, 1, 3, 2, 1, 0),
        ("full", "n"): (5, 2, 2, 2, 0, 0),
        ("empty", "t.x"): (0, 0, 0, 0, 0, 0),
        ("empty", "n"): (0, 0, 0, 0, 0, 0),
    }
