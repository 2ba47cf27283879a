"""Round trips through the sinks with awkward values."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from strata.plans.run import DERBY_DRIVER
from strata.sinks.writers import read_jdbc, read_rejects, write_jdbc, write_parquet, write_rejects

# Made-up rows: padding, tabs, quotes, commas, line breaks, accents, emoji, NULLs.
AWKWARD = [
    ("a1", "  padded  ", "duplicates"),
    ("a2", "tab\tinside\t", "duplicates"),
    ("a3", 'say "hi", then\r\nleave', "nulls"),
    ("a4", "Ação 😀", "nulls"),
    ("a5", None, "duplicate_pk"),
]


def test_rejects_round_trip_keeps_values(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, "id string, text string, reject_reason string").withColumn(
        "_ord", F.struct(F.lit(0).alias("f"), F.lit(0).alias("r"))
    )
    path = str(tmp_path / "rejects")
    assert write_rejects(df, path) == len(AWKWARD)
    back = read_rejects(spark, path, df.columns)
    assert "_ord" not in back.columns
    got = sorted((r.id, r.text, r.reject_reason) for r in back.collect())
    assert got == sorted(AWKWARD)
    # A second write with fewer reasons replaces the earlier sets entirely.
    write_rejects(df.where("reject_reason = 'nulls'"), path)
    assert sorted(r.reject_reason for r in read_rejects(spark, path, df.columns).collect()) == ["nulls", "nulls"]


def test_parquet_overwrite_replaces(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(10)
    assert write_parquet(df, path) == 10
    assert write_parquet(df, path) == 10
    assert spark.read.parquet(path).count() == 10


def test_jdbc_round_trip_keeps_types_and_nulls(spark):
    url = f"jdbc:derby:memory:sinks_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": DERBY_DRIVER}
    rows = [
        ("x", Decimal("12.34"), dt.datetime(2021, 3, 1, 10, 0, 0, 123456), True, 1.5),
        (None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "s string, m decimal(18,2), t timestamp_ntz, b boolean, d double")
    assert write_jdbc(df, url, "round_trip", props) == 2
    assert write_jdbc(df, url, "round_trip", props) == 2
    back = read_jdbc(spark, url, "round_trip", props)
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_rejects_of_a_clean_table_read_as_no_rows(spark, tmp_path):
    none = spark.createDataFrame([], "a string, reject_reason string")
    write_rejects(none, str(tmp_path / "clean"))
    back = read_rejects(spark, str(tmp_path / "clean"), none.columns)
    assert back.columns == ["a", "reject_reason"] and back.count() == 0


def test_written_tables_are_packed_tightly(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("concat('customer ', id % 100) name", "'nulls' reject_reason")
    write_rejects(rows, str(tmp_path / "rejects"))
    assert sum(f.stat().st_size for f in (tmp_path / "rejects").rglob("*.csv*")) < 50_000
    write_parquet(rows, str(tmp_path / "table"))
    assert list((tmp_path / "table").glob("*.zstd.parquet"))
