"""Join helpers: broadcast only behind a size check, salt hot keys otherwise.

``lookup_join`` attaches a dimension to a fact-like table. The dimension is
broadcast only after a bounded count proves it small (``limit(n+1).count()``
stops reading once the bound is passed). Beyond the bound it falls back to a
shuffle join; if hot keys are known, their rows are spread over ``salts``
tasks by salting the fact side and replicating only the hot dimension rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension that is ever broadcast: at most this many rows, and at
# most this many bytes by a per-row width estimate from the schema.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

# Assumed bytes per value of variable-length types when estimating widths.
TEXT_BYTES = 48


def row_width(schema: T.DataType) -> int:
    """Estimated bytes of one row (text and binary values at ``TEXT_BYTES``)."""
    if isinstance(schema, T.StructType):
        return sum(row_width(f.dataType) for f in schema.fields) + 8
    if isinstance(schema, (T.StringType, T.BinaryType)):
        return TEXT_BYTES
    if isinstance(schema, T.DecimalType):
        return 16
    if isinstance(schema, (T.ArrayType, T.MapType)):
        return 4 * TEXT_BYTES
    return 8


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and its estimated size
    is within ``BROADCAST_MAX_BYTES``; reads at most that many rows."""
    rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    rows = min(rows, BROADCAST_MAX_BYTES // max(1, row_width(df.schema)))
    return df.limit(rows + 1).count() <= rows


def frequent_keys(df: DataFrame, key: str, min_share: float) -> list:
    """Keys holding at least ``min_share`` of the non-NULL rows of ``df``.

    At most ``1 / min_share`` keys can qualify, so the list is bounded no
    matter the data size. Counting is a map-side combined aggregation.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    n = df.where(F.col(key).isNotNull()).count()
    if n == 0:
        return []
    threshold = max(1, int(min_share * n))
    hot = counts.where(F.col("_n") >= threshold).limit(int(1 / min_share) + 1).collect()
    return [r[key] for r in hot]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_keys: Sequence,
    salt_from: Sequence[str | Column],
    salts: int = 32,
    how: str = "left",
) -> DataFrame:
    """Equi-join on ``key`` with hot keys spread over ``salts`` partitions.

    Fact rows with a hot key get a salt from a hash of ``salt_from`` (columns
    unique per row, so retries give the same salt); the dimension rows of hot
    keys are replicated once per salt. Other keys join with salt 0. The right
    side grows by at most ``len(hot_keys) * (salts - 1)`` rows.
    """
    if not hot_keys:
        return left.join(right, key, how)
    hot = F.col(key).isin(list(hot_keys))
    salt_cols = [F.col(c) if isinstance(c, str) else c for c in salt_from]
    lsalted = left.withColumn("_salt", F.when(hot, F.pmod(F.xxhash64(*salt_cols), F.lit(salts))).otherwise(0))
    replicas = F.when(hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    rsalted = right.withColumn("_salt", F.explode(replicas))
    return lsalted.join(rsalted, [key, "_salt"], how).drop("_salt")


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    max_broadcast_rows: int | None = None,
    hot_keys: Callable[[], Sequence] | None = None,
    salt_from: Sequence[str | Column] = (),
    small: bool | None = None,
) -> DataFrame:
    """Join a dimension on ``key``: broadcast if provably small, else shuffle.

    When the dimension is too large to broadcast and ``hot_keys`` is given
    (a function, only called in that case), the shuffle join is salted on
    the keys it returns (see ``salted_join``). Adaptive execution's
    skew-join handling covers hot keys nobody listed. ``small`` passes a
    size check already made (see ``check_sizes``).
    """
    if small is None:
        small = fits_broadcast(right, max_broadcast_rows)
    if small:
        return left.join(F.broadcast(right), key, how)
    if hot_keys is not None and salt_from:
        keys = hot_keys()
        if keys:
            return salted_join(left, right, key, keys, salt_from, how=how)
    return left.join(right, key, how)


def check_sizes(dims: dict[str, DataFrame], max_rows: int | None = None) -> dict[str, bool]:
    """``fits_broadcast`` for several dimensions, run as concurrent jobs."""
    from strata.sinks.writers import run_concurrently

    return run_concurrently({name: (lambda df=df: fits_broadcast(df, max_rows)) for name, df in dims.items()})
