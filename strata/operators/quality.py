"""Row-level data quality: repeated rows, critical NULLs and key conflicts.

The three checks run in sequence, each on the survivors of the previous one:

1. duplicates   - of identical rows (NULL equals NULL) keep the first in
                  file order, reject the other copies;
2. nulls        - reject rows with a NULL in a critical column;
3. duplicate_pk - report every row of a repeated key, keep its first row.

Everything is expressed as aggregations, which Spark pre-combines on the map
side, so a hot group (even one holding a third of a table) collapses to one
row per task before the shuffle instead of landing in a single task. The
reject sets are recovered with joins on the unique row ordinal or on the
(already aggregated) conflicting keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import sql_name
from strata.operators.joins import fits_broadcast
from strata.sources.tables import ORD

REASON = "reject_reason"
DUPLICATES = "duplicates"
NULLS = "nulls"
DUPLICATE_PK = "duplicate_pk"

_COPIES = "_copies"


def _compare_columns(df: DataFrame, ignore: tuple[str, ...] = ()) -> list[str]:
    return [c for c in df.columns if c != ORD and c != _COPIES and c not in ignore]


def check_schema(
    spark: SparkSession, tables: dict[str, DataFrame], expected: dict[str, tuple[str, ...]]
) -> DataFrame:
    """Expected columns missing from each table, as (table_name, missing_column).

    Only column names are compared (case-sensitive); extra columns are never
    reported and no rows are read.
    """
    rows = [
        (name, col)
        for name, cols in expected.items()
        if name in tables
        for col in cols
        if col not in tables[name].columns
    ]
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("missing_column", T.StringType())]
    )
    return spark.createDataFrame(rows, schema)


def first_copies(df: DataFrame, ignore: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct combination of data columns, with the smallest
    ordinal of its copies and the number of copies (``_copies``).

    ``ignore`` names columns left out of the comparison (such as lineage);
    they are carried from the first copy.
    """
    cols = _compare_columns(df, ignore)
    carried = [c for c in ignore if c in df.columns]
    # One value per group holds all that the first copy brings: each further
    # one would shuffle an ordinal of its own.
    first = F.expr(f"min(struct({', '.join(sql_name(c) for c in (ORD, *carried))})) AS _first")
    groups = df.groupBy(*cols).agg(first, F.expr(f"count(1) AS {_COPIES}"))
    kept = [F.col("_first").getField(c).alias(c) for c in (ORD, *carried)]
    return groups.select(*cols, kept[0], _COPIES, *kept[1:])


def duplicate_copies(df: DataFrame, ignore: tuple[str, ...] = ()) -> DataFrame:
    """The extra copies of identical rows (all but the first of each set).

    The split is a join on the row ordinal, which is unique, so it is never
    skewed however many copies one row has.
    """
    firsts = first_copies(df, ignore).select(ORD)
    return df.join(firsts, ORD, "left_anti")


def critical_null(df: DataFrame, critical: tuple[str, ...]) -> Column:
    """True when any critical column present in ``df`` is NULL (or NaN)."""
    types = dict(df.dtypes)
    conds = []
    for c in critical:
        if c not in types:
            continue
        name = sql_name(c)
        conds.append(f"{name} IS NULL" + (f" OR isnan({name})" if types[c] in ("double", "float") else ""))
    if not conds:
        return F.lit(False)
    return F.expr(" OR ".join(f"({c})" for c in conds))


def reject_critical_nulls(df: DataFrame, critical: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Split into (rows without NULL critical values, rejected rows)."""
    mask = critical_null(df, critical)
    return df.where(~mask), df.where(mask)


def _require_key(df: DataFrame, key: tuple[str, ...]) -> None:
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"key column(s) missing: {', '.join(missing)}")


def first_per_key(df: DataFrame, key: tuple[str, ...], keep: str = "first", order: str = ORD) -> DataFrame:
    """One whole row per key: the first (or last) by ``order``.

    An aggregation with ``min_by``/``max_by`` over the row, which Spark
    combines map-side; ``dropDuplicates`` would keep an arbitrary row.
    """
    _require_key(df, key)
    pick = "min_by" if keep == "first" else "max_by"
    row = F.expr(f"{pick}(struct({', '.join(sql_name(c) for c in df.columns)}), {sql_name(order)}) AS _row")
    return df.groupBy(*key).agg(row).select("_row.*")


def key_conflicts(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Every row whose key occurs more than once, with ``kept`` = first row.

    Per-key counts are aggregated first (map-side combined); rows are then
    joined with the conflicting keys only. That join has one row per key on
    the right, so adaptive execution can split a hot key on the left.
    """
    _require_key(df, key)
    stats = (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(ORD).alias("_first"))
        .where(F.col("_n") > 1)
    )
    joined = df.join(stats, list(key), "inner")
    return joined.withColumn("kept", F.col(ORD) == F.col("_first")).drop("_n", "_first").select(
        *df.columns, "kept"
    )


class Validated:
    """Outcome of validating one table.

    ``valid`` is built at once; ``rejects`` and ``counts`` are planned only
    when asked for, so jobs that need just the valid rows stay small.
    """

    def __init__(
        self,
        df: DataFrame,
        table_name: str,
        key: tuple[str, ...],
        critical: tuple[str, ...],
        ignore: tuple[str, ...],
        finish: Callable[[DataFrame], DataFrame],
    ):
        if key:
            _require_key(df, key)
        self._df = df
        self._stored = False
        self._table_name = table_name
        self._key = key
        self._finish = finish
        self._groups = first_copies(df, ignore)
        self._critical = critical
        self._compared = _compare_columns(df, ignore)
        #: Keys of several surviving rows and hashes of rows with copies, once
        #: these are known to be few enough for every task.
        self._repeated_keys: DataFrame | None = None
        self._copied: DataFrame | None = None
        self._choose()

    def _choose(self) -> None:
        survivors = self._groups.where(~critical_null(self._groups, self._critical))
        self._survivors = survivors.select(*self._df.columns)
        valid = self._survivors
        if self._repeated_keys is not None:
            firsts = self._with_repeated_key(Column.eqNullSafe, "left")
            valid = firsts.where(F.col("_first").isNull() | (F.col(ORD) == F.col("_first"))).drop("_first")
        elif self._key:
            # Copies share their key, so a key's first row is also the first
            # of its copies: whole rows need not be grouped before.
            rows = self._survivors if self._stored else self._df.where(~critical_null(self._df, self._critical))
            valid = first_per_key(rows, self._key)
        self.valid = self._finish(valid)

    def _with_repeated_key(self, equal: Callable[[Column, Column], Column], how: str) -> DataFrame:
        """Surviving rows with the first ordinal (``_first``) of their key, if
        it is a repeated one."""
        same = [equal(F.col(sql_name(k)), F.col(f"_key{i}")) for i, k in enumerate(self._key)]
        rows = self._survivors.join(F.broadcast(self._repeated_keys), same, how)
        return rows.select(*[F.col(sql_name(c)) for c in self._df.columns], "_first")

    def store(self, path: str) -> Validated:
        """Write the grouped rows (the costliest shuffle of validation) once;
        valid rows, rejects and counts then all read them from ``path``.

        Repeated keys are written beside them. As long as these and the rows
        with copies are few, they go to all tasks, and no whole row is
        shuffled again to find the valid and the rejected ones.
        """
        self._groups = self._written(self._groups, path)
        self._stored = True
        self._choose()
        if self._key:
            keys = [F.col(sql_name(k)).alias(f"_key{i}") for i, k in enumerate(self._key)]
            stats = self._survivors.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(ORD).alias("_first"))
            repeated = self._written(stats.where("_n > 1").drop("_n"), f"{path}_repeated_keys")
            self._repeated_keys = repeated if fits_broadcast(repeated) else None
            self._choose()
        copied = self._hashed(self._groups.where(F.col(_COPIES) > 1)).select("_hash")
        self._copied = copied if fits_broadcast(copied) else None
        return self

    def _written(self, df: DataFrame, path: str) -> DataFrame:
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self._df.sparkSession.read.schema(df.schema).parquet(path)

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", F.xxhash64(*[F.col(sql_name(c)) for c in self._compared]))

    def _maybe_copied(self, df: DataFrame) -> DataFrame:
        """``df`` without most of the rows that have no copy."""
        if self._copied is None:
            return df
        return self._hashed(df).join(F.broadcast(self._copied), "_hash", "left_semi").drop("_hash")

    @property
    def _tagged(self) -> DataFrame:
        return self._groups.withColumn("_null", critical_null(self._groups, self._critical))

    @property
    def rejects(self) -> DataFrame:
        """Rejected rows: all input columns plus ``reject_reason``."""
        firsts = self._maybe_copied(self._groups).select(ORD)
        dup = self._maybe_copied(self._df).join(firsts, ORD, "left_anti").withColumn(REASON, F.lit(DUPLICATES))
        nulls = self._tagged.where(F.col("_null")).drop("_null", _COPIES).withColumn(REASON, F.lit(NULLS))
        out = dup.unionByName(nulls)
        if self._key:
            if self._repeated_keys is not None:
                pk = self._with_repeated_key(Column.__eq__, "inner").drop("_first")
            else:
                pk = key_conflicts(self._survivors, self._key).drop("kept")
            out = out.unionByName(pk.withColumn(REASON, F.lit(DUPLICATE_PK)))
        return out

    @property
    def counts(self) -> DataFrame:
        """One row: table_name, valid_rows, duplicates, nulls, duplicate_pk.

        Needs no joins: duplicates are the surplus copies per group of
        identical rows, and key conflicts come from per-key counts of the
        surviving groups, all in one chain of map-side combined aggregations.
        """
        null = critical_null(self._groups, self._critical)
        per_group = self._groups.select(
            *[F.col(k) for k in self._key],
            (F.col(_COPIES) - 1).alias("_extra"),
            null.cast("bigint").alias("_null"),
        )
        if self._key:
            per_key = per_group.groupBy(*self._key).agg(
                F.sum("_extra").alias("_extra"),
                F.sum("_null").alias("_null"),
                F.count(F.lit(1)).alias("_groups"),
            ).withColumn("_surv", F.col("_groups") - F.col("_null"))
            valid = F.count(F.when(F.col("_surv") > 0, F.lit(1)))
            dup_pk = F.coalesce(F.sum(F.when(F.col("_surv") > 1, F.col("_surv"))), F.lit(0))
            base = per_key
        else:
            valid = F.count(F.when(F.col("_null") == 0, F.lit(1)))
            dup_pk = F.lit(0)
            base = per_group
        return base.agg(
            F.lit(self._table_name).alias("table_name"),
            valid.cast("bigint").alias("valid_rows"),
            F.coalesce(F.sum("_extra"), F.lit(0)).cast("bigint").alias(DUPLICATES),
            F.coalesce(F.sum("_null"), F.lit(0)).cast("bigint").alias(NULLS),
            dup_pk.cast("bigint").alias(DUPLICATE_PK),
        )


def validate(
    df: DataFrame,
    table_name: str,
    key: tuple[str, ...] = (),
    critical: tuple[str, ...] = (),
    ignore: tuple[str, ...] = (),
    finish: Callable[[DataFrame], DataFrame] = lambda valid: valid,
) -> Validated:
    """Run the three checks on ``df`` (see ``Validated``); ``finish`` is
    applied to the valid rows."""
    return Validated(df, table_name, key, critical, ignore, finish)
