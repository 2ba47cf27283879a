"""Approximate aggregates, heavy hitters and reproducible sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.005
# Accuracy of percentile_approx: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row of HyperLogLog++ distinct counts of non-NULL values."""
    return df.agg(
        *[F.approx_count_distinct(c, rsd=DISTINCT_RSD).cast("bigint").alias(n) for c, n in zip(cols, names)]
    )


def approx_quantiles(
    df: DataFrame, group: str, value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per group: exact count ``n`` and approximate quantiles of ``value``.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches, so no group is ever sorted in one task.
    """
    q = F.percentile_approx(value, list(probs), QUANTILE_ACCURACY)
    out = df.where(F.col(value).isNotNull()).groupBy(group).agg(F.count(value).alias("n"), q.alias("_q"))
    return out.select(group, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, min_share: float, count_name: str = "approx_lines") -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with their counts.

    Counts are exact: a two-phase aggregation combines each key map-side,
    so even the hottest key costs one row per task in the shuffle. The
    threshold comes from the total row count (one small job).
    """
    total = df.count()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) >= F.lit(min_share * total))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, row_id: Sequence[Column | str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of ``row_id`` (columns unique per row) and ``seed``,
    so the sample is the same for the same seed however the data is
    partitioned or retried.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in row_id]
    u = (F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))
