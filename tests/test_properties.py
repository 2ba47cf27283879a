"""Properties of validation and the per-customer scans on generated tables.

The generated rows are made up for the test: small alphabets so repeats,
key conflicts and NULLs are frequent.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import strip
from strata.operators.quality import validate
from strata.operators.sequence import RunningSum, grouped_scan, source_bucket
from strata.sources.tables import ORD

rows = st.lists(
    st.tuples(
        st.sampled_from(["k1", "k2", "k3", None]),
        st.sampled_from(["a", " a", "b", None]),
        st.sampled_from(["x", "y"]),
    ),
    min_size=1,
    max_size=40,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, data, partitions=1):
    df = spark.createDataFrame(
        [(k, v, w, ("f", i)) for i, (k, v, w) in enumerate(data)],
        "k string, v string, w string, _ord struct<f:string,r:bigint>",
    )
    return df.repartition(partitions) if partitions > 1 else df


@SETTINGS
@given(data=rows)
def test_validation_balance_and_unique_keys(spark, data):
    res = validate(frame(spark, data), "t", key=("k",), critical=("k", "v"))
    c = res.counts.first()
    rejects = {r[0]: r[1] for r in res.rejects.groupBy("reject_reason").count().collect()}
    valid = res.valid.collect()
    conflict_groups = res.rejects.where("reject_reason = 'duplicate_pk'").select("k").distinct().count()
    assert len(valid) == c.valid_rows
    assert len(data) == len(valid) + sum(rejects.values()) - conflict_groups
    assert len({r.k for r in valid}) == len(valid)
    assert rejects.get("duplicates", 0) == c.duplicates and rejects.get("nulls", 0) == c.nulls
    assert rejects.get("duplicate_pk", 0) == c.duplicate_pk


@SETTINGS
@given(data=rows)
def test_validation_ignores_partitioning(spark, data):
    one = validate(frame(spark, data), "t", key=("k",), critical=("k",))
    many = validate(frame(spark, data, partitions=5), "t", key=("k",), critical=("k",))
    assert sorted(map(tuple, one.valid.collect()), key=repr) == sorted(map(tuple, many.valid.collect()), key=repr)
    assert one.counts.first() == many.counts.first()


@SETTINGS
@given(data=rows)
def test_ranks_are_contiguous(spark, data):
    df = frame(spark, data).withColumn("n", F.length("w").cast("decimal(18,2)"))
    out = grouped_scan(df, ["k"], [F.col(ORD)], source_bucket(ORD, rows_per_bucket=3), rank="rank",
                       running_sum=RunningSum("n", "total"))
    by_key: dict = {}
    for r in out.collect():
        by_key.setdefault(r.k, []).append((r[ORD].r, r.rank, r.total))
    for items in by_key.values():
        items.sort()
        assert [rank for _, rank, _ in items] == list(range(1, len(items) + 1))
        assert [total for _, _, total in items] == list(range(1, len(items) + 1))


@SETTINGS
@given(data=rows)
def test_strip_is_idempotent(spark, data):
    df = frame(spark, data).select(strip("v").alias("v"))
    once = df.collect()
    twice = df.select(strip("v").alias("v")).collect()
    assert once == twice
