"""Ordered scans within groups that stay parallel when one group is huge.

A plain ``Window.partitionBy(group).orderBy(...)`` sends a whole group to one
task. When a single customer (or the NULL group) holds a large share of the
rows, that task becomes the job. ``grouped_scan`` instead cuts every group
into *buckets*: a caller-supplied expression that never decreases along the
ordering (for source order, a range of source row positions; for time order,
an hour of the timestamp). It then

1. runs the window per (group, bucket), each bounded in size;
2. aggregates one summary row per (group, bucket): row count, value sum, the
   first row's lead value and the last row's lag values. It is a map-side
   combined aggregation of the input rows, so its shuffle carries one row
   per (group, bucket) per task;
3. turns the summaries into carries with a second window per group; a hot
   group has one summary row per bucket, so this window is small;
4. joins the carries back on (group, bucket), a unique key on the right.

Results equal a single window over the whole group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunningSum:
    """Sum of non-NULL ``source`` values up to and including each row.

    On a row whose own value is NULL the result is NULL; later rows carry on
    as if that value were 0.
    """

    source: str
    output: str


@dataclass(frozen=True)
class Lead:
    """Value of ``source`` on the next row of the group (NULL on the last)."""

    source: str
    output: str


@dataclass(frozen=True)
class Lag:
    """Values of ``sources`` on the previous row, as a struct (NULL on the first)."""

    sources: tuple[str, ...]
    output: str


def grouped_scan(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    bucket: Column,
    rank: str | None = None,
    running_sum: RunningSum | None = None,
    lead: Lead | None = None,
    lag: Lag | None = None,
) -> DataFrame:
    """Add rank / running sum / lead / lag columns computed per group.

    ``order_cols`` are plain expressions sorted ascending with NULLs first
    (as struct comparison does) and must make the order total within a
    group. ``bucket`` must be non-decreasing along that order
    inside each group. NULL group values form one group.
    """
    keys: list[str] = []
    base = df
    for i, g in enumerate(group_cols):
        base = base.withColumns(
            {f"_gn{i}": F.col(g).isNull(), f"_gv{i}": F.coalesce(F.col(g).cast("string"), F.lit(""))}
        )
        keys += [f"_gn{i}", f"_gv{i}"]
    group_keys = list(keys)
    keys.append("_b")
    base = base.withColumn("_b", bucket)

    w = Window.partitionBy(*keys).orderBy(*[c.asc_nulls_first() for c in order_cols])
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    order_key = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    local = base.withColumn("_lr", F.row_number().over(w))
    aggs = [F.count(F.lit(1)).alias("_n")]
    if running_sum is not None:
        value = F.coalesce(F.col(running_sum.source), F.lit(0))
        local = local.withColumn("_ls", F.sum(value).over(upto))
        aggs.append(F.sum(value).alias("_s"))
    if lead is not None:
        lead_value = F.struct(F.col(lead.source).alias("v"))
        local = local.withColumn("_ld", F.lead(lead_value).over(w))
        aggs.append(F.min_by(lead_value, order_key).alias("_first"))
    if lag is not None:
        lag_struct = F.struct(*[F.col(c) for c in lag.sources])
        local = local.withColumn("_lg", F.lag(lag_struct).over(w))
        aggs.append(F.max_by(lag_struct, order_key).alias("_last"))

    # Summaries come from the rows before the window, as a partial (map-side)
    # aggregation: the only row-level shuffle is the window's own.
    stats = base.groupBy(*keys).agg(*aggs)
    ws = Window.partitionBy(*group_keys).orderBy("_b")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    carries = {"_cn": F.coalesce(F.sum("_n").over(before), F.lit(0))}
    if running_sum is not None:
        carries["_cs"] = F.coalesce(F.sum("_s").over(before), F.lit(0))
    if lead is not None:
        carries["_nf"] = F.lead("_first").over(ws)
    if lag is not None:
        carries["_pl"] = F.lag("_last").over(ws)
    stats = stats.withColumns(carries).select(*keys, *carries.keys())

    out = local.join(stats, keys, "inner")
    result = {}
    if rank is not None:
        result[rank] = (F.col("_cn") + F.col("_lr")).cast("int")
    if running_sum is not None:
        src_type = dict(df.dtypes)[running_sum.source]
        total = F.col("_cs") + F.col("_ls")
        if src_type.startswith("decimal"):
            total = total.cast("decimal(28,2)")
        result[running_sum.output] = F.when(F.col(running_sum.source).isNull(), F.lit(None)).otherwise(total)
    if lead is not None:
        result[lead.output] = F.coalesce(F.col("_ld"), F.col("_nf")).getField("v")
    if lag is not None:
        result[lag.output] = F.coalesce(F.col("_lg"), F.col("_pl"))
    out = out.withColumns(result)
    outputs = set(result)
    helpers = [c for c in out.columns if c.startswith("_") and c not in df.columns and c not in outputs]
    return out.drop(*helpers)


def source_bucket(ordinal: str, rows_per_bucket: int = 1 << 20) -> Column:
    """Bucket for source order: the file and a range of row positions."""
    return F.struct(
        F.col(f"{ordinal}.f").alias("f"),
        F.floor(F.col(f"{ordinal}.r") / F.lit(rows_per_bucket)).alias("r"),
    )


def time_bucket(ts: str, unit: str = "hour") -> Column:
    """Bucket for ascending time order with NULLs last: the time truncated."""
    return F.struct(F.col(ts).isNull().alias("n"), F.date_trunc(unit, F.col(ts)).alias("t"))
