"""Operators against brute-force pandas versions on small hand-made rows.

Bucket sizes are set tiny so the bucketed scans must carry state across
buckets, which is the path a hot group takes at scale.
"""

from __future__ import annotations

import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join, salted_join
from strata.operators.quality import validate
from strata.operators.rows import dedupe_by_key, file_positions, with_positions
from strata.operators.scd import change_history, scd_type2
from strata.operators.sequence import Lag, Lead, RunningSum, grouped_scan, source_bucket, time_bucket
from strata.sources.tables import ORD


def events(spark, n=400, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = rng.choice(["hot"] * 6 + ["a", "b", "c", None])
        v = None if rng.random() < 0.15 else Decimal(rng.randint(0, 9999)) / 100
        rows.append((g, v, ("f0", i)))
    return spark.createDataFrame(rows, "g string, v decimal(18,2), _ord struct<f:string,r:bigint>")


def test_grouped_scan_matches_single_window(spark):
    df = events(spark)
    out = grouped_scan(
        df,
        ["g"],
        [F.col(ORD)],
        source_bucket(ORD, rows_per_bucket=7),
        rank="rank",
        running_sum=RunningSum("v", "running"),
        lead=Lead("v", "next_v"),
        lag=Lag(("v",), "prev"),
    )
    got = out.select("g", F.col(f"{ORD}.r").alias("i"), "rank", "running", "next_v", F.col("prev.v").alias("prev_v"), F.col("prev").isNull().alias("first")).toPandas()
    pdf = df.select("g", F.col(f"{ORD}.r").alias("i"), "v").toPandas().sort_values("i")
    pdf["key"] = pdf["g"].fillna("\0null")
    exp = {}
    for _, grp in pdf.groupby("key", sort=False):
        total = Decimal(0)
        vals = list(grp["v"])
        for pos, (i, v) in enumerate(zip(grp["i"], vals)):
            total += v if v is not None else Decimal(0)
            exp[i] = (
                pos + 1,
                None if v is None else total,
                vals[pos + 1] if pos + 1 < len(vals) else None,
                vals[pos - 1] if pos > 0 else None,
                pos == 0,
            )
    assert len(got) == len(pdf)
    for r in got.itertuples():
        assert (r.rank, r.running, r.next_v, r.prev_v, r.first) == exp[r.i], r


def test_validation_matches_pandas(spark, odd):
    raw = spark.read.parquet(f"{odd}/shop_customers.parquet")
    raw = raw.select("*", F.struct(F.lit("x").alias("f"), F.col("_metadata.row_index").alias("r")).alias(ORD))
    res = validate(raw, "customers", key=("customer_id",), critical=tuple(c for c in raw.columns if c != ORD))
    pdf = raw.drop(ORD).toPandas()
    cols = list(pdf.columns)
    dup = pdf.astype(object).where(pdf.notna(), "\0").duplicated(keep="first")
    first = pdf[~dup]
    nulls = first.isna().any(axis=1)
    surv = first[~nulls]
    keydup = surv.duplicated(subset=["customer_id"], keep=False)
    valid = surv.drop_duplicates(subset=["customer_id"], keep="first")
    counts = res.counts.first()
    assert (counts.duplicates, counts.nulls, counts.duplicate_pk, counts.valid_rows) == (
        int(dup.sum()), int(nulls.sum()), int(keydup.sum()), len(valid)
    )
    got = sorted(tuple(r) for r in res.valid.select(*cols).collect())
    assert got == sorted(tuple(None if pd.isna(x) else x for x in row) for row in valid.itertuples(index=False))
    reasons = {r[0]: r[1] for r in res.rejects.groupBy("reject_reason").count().collect()}
    assert reasons.get("duplicates", 0) == dup.sum() and reasons.get("nulls", 0) == nulls.sum()
    assert reasons.get("duplicate_pk", 0) == keydup.sum()


def test_scd2_versions_and_ranges(spark):
    import datetime as dt

    t = dt.datetime(2021, 1, 1)
    rows = [
        ("c1", t + dt.timedelta(days=2), ("f", 0)),
        ("c1", t, ("f", 1)),
        ("c1", None, ("f", 2)),
        ("c1", t + dt.timedelta(days=2), ("f", 3)),
        ("c2", t, ("f", 4)),
    ]
    df = spark.createDataFrame(rows, "c string, ts timestamp_ntz, _ord struct<f:string,r:bigint>")
    out = scd_type2(df, "c", "ts", [F.col(ORD)], time_bucket("ts")).orderBy("c", "version").collect()
    got = [(r.c, r.version, r.effective_start_date, r.effective_end_date, r.is_current) for r in out]
    assert got == [
        ("c1", 1, t, t + dt.timedelta(days=2), False),
        ("c1", 2, t + dt.timedelta(days=2), t + dt.timedelta(days=2), False),
        ("c1", 3, t + dt.timedelta(days=2), None, True),
        ("c1", 4, None, None, True),
        ("c2", 1, t, None, True),
    ]


def test_change_history_ignores_unchanged(spark):
    rows = [
        ("c1", "a", ("f", 0)),
        ("c1", "a", ("f", 1)),
        ("c1", "b", ("f", 2)),
        ("c1", None, ("f", 3)),
        ("c1", None, ("f", 4)),
        ("c1", "a", ("f", 5)),
        ("c2", "x", ("f", 6)),
    ]
    df = spark.createDataFrame(rows, "c string, city string, _ord struct<f:string,r:bigint>")
    out = change_history(df, "c", ["city"], [F.col(ORD)], source_bucket(ORD, rows_per_bucket=2))
    got = sorted((r.c, r.version, r.city, r.is_current) for r in out.collect())
    assert got == [
        ("c1", 1, "a", False),
        ("c1", 2, "b", False),
        ("c1", 3, None, False),
        ("c1", 4, "a", True),
        ("c2", 1, "x", True),
    ]


def test_dedupe_keeps_last_in_file_order(spark):
    rows = [("o1", "shipped", ("f", 0)), ("o2", "x", ("f", 1)), ("o1", "delivered", ("f", 2))]
    df = spark.createDataFrame(rows, "id string, s string, _ord struct<f:string,r:bigint>")
    assert sorted(tuple(r[:2]) for r in dedupe_by_key(df, ("id",), "last").collect()) == [
        ("o1", "delivered"),
        ("o2", "x"),
    ]
    assert sorted(tuple(r[:2]) for r in dedupe_by_key(df, ("id",), "first").collect())[0] == ("o1", "shipped")


def test_positions_are_dense_and_ordered(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["SP", "RJ", None]), rng.choice(["x", "y", None]), f"s{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "state string, city string, id string").repartition(5)
    out = with_positions(df, [F.col(c).asc_nulls_last() for c in ("state", "city", "id")]).toPandas()
    exp = sorted(rows, key=lambda r: tuple((v is None, v or "") for v in r))
    got = out.sort_values("position")
    assert list(got["position"]) == list(range(1, 201))
    assert [tuple(x) for x in got[["state", "city", "id"]].itertuples(index=False)] == [
        tuple(r) for r in exp
    ]


def test_file_positions_across_files(spark):
    rows = [(("b", 0),), (("a", 1),), (("a", 0),), (("b", 1),)]
    df = spark.createDataFrame(rows, "_ord struct<f:string,r:bigint>")
    got = sorted((r[ORD].f, r[ORD].r, r._pos) for r in file_positions(df).collect())
    assert got == [("a", 0, 0), ("a", 1, 1), ("b", 0, 2), ("b", 1, 3)]


def test_salted_join_equals_plain_join(spark):
    facts = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(999, None)], "id long, key string"
    )
    dims = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(7)], "key string, name string")
    plain = sorted(tuple(r) for r in facts.join(dims, "key", "left").select("id", "name").collect())
    salted = salted_join(facts, dims, "key", ["hot"], ["id"], salts=8)
    assert sorted(tuple(r) for r in salted.select("id", "name").collect()) == plain
    looked = lookup_join(facts, dims, "key", max_broadcast_rows=2, hot_keys=lambda: ["hot"], salt_from=["id"])
    assert sorted(tuple(r) for r in looked.select("id", "name").collect()) == plain


def test_multi_file_ordinal_follows_file_order(spark, tmp_path):
    from strata.sources.tables import read_parquet

    # Made-up rows spread over several files, numbered in write order.
    folder = str(tmp_path / "multi")
    spark.range(0, 1000, 1, 4).withColumn("v", F.col("id") * 2).write.parquet(folder)
    df = read_parquet(spark, folder)
    pos = file_positions(df).select("id", "_pos").toPandas()
    files = sorted(spark.read.parquet(folder).select(F.col("_metadata.file_path")).distinct().toPandas()["file_path"])
    by_file = spark.read.parquet(folder).select("id", F.col("_metadata.file_path").alias("p"), F.col("_metadata.row_index").alias("r")).toPandas()
    by_file["rank"] = by_file["p"].map({p: i for i, p in enumerate(files)})
    expected = by_file.sort_values(["rank", "r"]).reset_index(drop=True)
    got = pos.sort_values("_pos").reset_index(drop=True)
    assert list(got["id"]) == list(expected["id"])
    assert list(got["_pos"]) == list(range(1000))


def test_stored_validation_gives_same_results(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/zip_geo.parquet")
    raw = raw.select("*", F.struct(F.lit(0).alias("f"), F.col("_metadata.row_index").alias("r")).alias(ORD))
    crit = ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")
    plain = validate(raw, "geo", critical=crit)
    stored = validate(raw, "geo", critical=crit).store(str(tmp_path / "groups"))
    assert stored.counts.first() == plain.counts.first()
    assert stored.rejects.exceptAll(plain.rejects).isEmpty() and plain.rejects.exceptAll(stored.rejects).isEmpty()
    assert stored.valid.exceptAll(plain.valid).isEmpty() and plain.valid.exceptAll(stored.valid).isEmpty()


def test_first_copies_carry_one_value_per_group(spark):
    """Every aggregate is shuffled with its group, so there is one for the
    first copy, whatever it carries."""
    from strata.operators.quality import first_copies

    rows = [("a", 2, "late", None), ("a", 1, None, "x"), (None, 3, "only", "y")]
    df = spark.createDataFrame(rows, "v string, r int, one string, two string").selectExpr("v", "one", "two", "struct(0 as f, r) as _ord")
    found = first_copies(df, ("one", "two"))
    got = sorted(((r.v, r._ord.r, r._copies, r.one, r.two) for r in found.collect()), key=repr)
    # The first copy's own values, NULL or not.
    assert got == [("a", 1, 2, None, "x"), (None, 3, 1, "only", "y")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("min(") == 1 and "min_by(" not in plan


def test_stored_validation_shuffles_no_whole_row_again(spark, tmp_path):
    """With few repeated keys and copies, only the grouping moves whole rows."""
    rows = [("a", "x"), ("a", "x"), ("b", "y"), ("b", "z"), ("b", "z"), (None, "n"), (None, "m"), ("c", None), ("d", "w")]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "k string, v string, r long").selectExpr("k", "v", "struct(0 as f, r) as _ord")
    plain = validate(df, "t", key=("k",), critical=("v",))
    stored = validate(df, "t", key=("k",), critical=("v",)).store(str(tmp_path / "t"))
    for a, b in ((stored.valid, plain.valid), (stored.rejects, plain.rejects)):
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert sorted(r._ord.r for r in stored.valid.collect()) == [0, 2, 5, 8]
    assert "hashpartitioning" not in stored.valid._jdf.queryExecution().executedPlan().toString()


def test_valid_rows_of_a_keyed_table_are_shuffled_once(spark):
    rows = [("a", "x"), ("a", "x"), ("b", None), ("b", "z"), ("b", "y"), (None, "n"), (None, "m")]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "k string, v string, r long").selectExpr("k", "v", "struct(0 as f, r) as _ord")
    valid = validate(df, "t", key=("k",), critical=("v",)).valid
    assert sorted(r._ord.r for r in valid.collect()) == [0, 3, 5]
    assert valid._jdf.queryExecution().sparkPlan().toString().count("partial_min_by") == 1
    assert "count(1)" not in valid._jdf.queryExecution().optimizedPlan().toString()
