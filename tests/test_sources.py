"""A run from source files and database tables."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from strata.plans import jobs
from strata.plans import marketplace as m
from strata.plans import run
from strata.plans.contracts import CONTRACTS, GOLD_TABLES
from strata.sinks.writers import write_jdbc
from strata.sources.jdbc import count_in_database, read_by_text_key, text_key_predicates
from strata.sources.spec import DatabaseSource, FileSource, with_source_order
from strata.sources.tables import ORD

DERBY = {"driver": run.DERBY_DRIVER}


def database(name: str) -> str:
    return f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:8]};create=true"


@pytest.fixture(scope="module")
def sources(spark, data_root, tmp_path_factory):
    """The smallest tables, each in the format it is exported in."""
    root, url, found = tmp_path_factory.mktemp("sources"), database("source"), {}
    for name, contract in CONTRACTS.items():
        path = f"{root}/{name}"
        df = spark.read.parquet(f"{data_root}/sf0.001/{contract.source}.parquet").coalesce(1)
        if contract.fmt == "csv":
            df.write.options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(path)
            found[name] = FileSource("csv", path)
        elif contract.fmt == "json":
            df.write.option("ignoreNullFields", "false").json(path)
            found[name] = FileSource("json_lines", path)
        elif contract.fmt == "xml":
            df.write.format("xml").options(rootTag="rows", rowTag="entry").save(path)
            found[name] = FileSource("xml", path, "entry")
        else:
            write_jdbc(df, url, name, DERBY)
            found[name] = DatabaseSource(url, name, DERBY, split_key="order_id", parts=3)
    return found


def rows_of(df):
    """Rows without sign of order; sums of doubles may differ in the last bits."""
    return sorted(repr(tuple(round(v, 6) if isinstance(v, float) else v for v in row)) for row in df.collect())


def test_run_from_sources_equals_run_from_exports(spark, data_root, sources, tmp_path):
    layout = run.Layout(str(tmp_path / "layers"), database("warehouse"), DERBY, audit_in_warehouse=True)
    report = jobs.etl_from_sources(spark, sources, layout, "first").collect()
    # Database rows count as ordered by their columns; give the exports that order.
    raw = m.extract_sources(spark, f"{data_root}/sf0.001")
    for name in ("payments", "reviews"):
        raw[name] = with_source_order(raw[name].drop(ORD))
    silver = m.silver_from_raw(raw)
    expected = m.gold_tables(silver, m.business_rows(m.sales_dataset(silver), windows=False))
    for name in GOLD_TABLES:
        stored = spark.read.parquet(f"{layout.gold}/{name}")
        assert rows_of(stored.select(*expected[name].columns)) == rows_of(expected[name]), name
        filled = stored.agg(F.count(F.lit(1)), *(F.count(c) for c in stored.columns)).first()
        assert [(r.row_count, r.non_null) for r in report if r.table_name == name] == [(filled[0], n) for n in filled[1:]]
    again = jobs.etl_from_sources(spark, sources, layout, "second").collect()
    assert sorted(again) == sorted(report)
    records = run.run_records(spark, layout).collect()
    assert sorted((r.run_id, r.status) for r in records) == [("first", "SUCCESS"), ("second", "SUCCESS")]


def test_missing_source_fails_the_run_and_is_recorded(spark, sources, tmp_path):
    layout = run.Layout(str(tmp_path / "layers"), database("warehouse"), DERBY, audit_in_warehouse=True)
    gone = {**sources, "sellers": FileSource("csv", str(tmp_path / "nowhere"))}
    with pytest.raises(Exception, match="nowhere"):
        run.run_etl(spark, gone, layout, "no file", "p", clock=dt.datetime.now)
    with pytest.raises(ValueError, match="orders"):
        run.run_etl(spark, {n: s for n, s in sources.items() if n != "orders"}, layout, "no source", "p")
    with pytest.raises(ValueError, match="format"):
        run.run_etl(spark, {**sources, "orders": FileSource("toml", "x")}, layout, "no reader", "p")
    records = run.run_records(spark, layout).collect()
    assert {(r.run_id, r.status, r.records_processed) for r in records} == {("no file", "FAILED", 0), ("no source", "FAILED", 0), ("no reader", "FAILED", 0)}


def test_database_reads_split_by_text_key(spark):
    url = database("keys")
    keys = [None, "", "a", "A", "ab", "abc", "b'c", "%x", *(f"{i:03x}" for i in range(500))]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i long")
    write_jdbc(df, url, "t", DERBY)
    read = read_by_text_key(spark, url, "t", "k", parts=6, properties=DERBY)
    assert 4 <= read.rdd.getNumPartitions() <= 9
    assert sorted(r.i for r in read.collect()) == list(range(len(keys)))
    assert count_in_database(spark, url, "t", DERBY) == (len(keys), {"k": len(keys) - 1, "i": len(keys)})


def test_pieces_of_a_database_read_are_even():
    heads = [(None, 5), *((f"{i:02x}", 100) for i in range(256))]
    pieces = text_key_predicates(heads, "k", "h", 8)
    assert pieces.count("k IS NULL") == 1 and len(pieces) == 9
    sizes = [p.count("'") // 2 for p in pieces if p != "k IS NULL"]
    assert sum(sizes) == 256 and max(sizes) <= 33


def test_source_order_of_text_and_database_rows(spark, tmp_path):
    spark.range(0, 900, 1, 3).selectExpr("cast(id as string) id").write.option("header", "true").csv(str(tmp_path / "csv"))
    plain = run.m.extract_sources(spark, {"sellers": FileSource("csv_plain", str(tmp_path / "csv"))}, ("sellers",))["sellers"]
    plain.write.parquet(str(tmp_path / "stored"))
    stored = with_source_order(spark.read.parquet(str(tmp_path / "stored")))
    assert [int(r.id) for r in stored.orderBy(ORD).collect()] == list(range(900))
    rows = [("b", None, "x"), ("a", 2, "y"), (None, 1, "x"), ("a", None, "a"), ("Z", 1, "b")]
    database_rows = with_source_order(spark.createDataFrame(rows, "k string, n int, source_file string"), ["source_file"])
    assert [(r.k, r.n) for r in database_rows.orderBy(ORD).collect()] == [("Z", 1), ("a", 2), ("a", None), ("b", None), (None, 1)]
