"""The whole job on storage: sources to warehouse, with an audit record.

Every layer is written and read back before the next one starts. That cuts
the lineage (a lost executor recomputes from the last written layer, not
from the sources) and makes each layer a restart point. Every write replaces
its target, so a rerun after a failure leaves the same tables as one clean
run.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.lineage import LINEAGE_COLUMNS
from strata.operators.quality import check_schema
from strata.plans import marketplace as m
from strata.plans.contracts import CONTRACTS, GOLD_TABLES
from strata.sinks.writers import (
    append_jdbc,
    append_run_record,
    run_concurrently,
    read_jdbc,
    run_record,
    write_jdbc,
    write_layer,
    write_parquet,
    write_rejects,
)
from strata.sources.jdbc import count_in_database
from strata.sources.spec import Source, with_source_order

log = logging.getLogger(__name__)

DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"

# The table of run records in a warehouse.
AUDIT_TABLE = "pipeline_metadata"


def work_root(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` under the cluster's shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; the job needs a shared folder")
    return f"{base.rstrip('/')}/strata/{name}"


@dataclass
class Layout:
    """Where a run keeps its layers. Run records go to a Parquet table, or to
    the warehouse if ``audit_in_warehouse``."""

    root: str
    warehouse_url: str | None = None
    warehouse_properties: dict = field(default_factory=dict)
    audit_in_warehouse: bool = False

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def rejects(self) -> str:
        return self.path("rejects")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def business(self) -> str:
        return self.path("business")

    @property
    def gold(self) -> str:
        return self.path("gold")

    @property
    def audit(self) -> str:
        return self.path("audit", "pipeline_metadata")


def read_layer(spark: SparkSession, root: str, names) -> m.Tables:
    return {n: spark.read.parquet(f"{root.rstrip('/')}/{n}") for n in names}


def warn_missing_columns(spark: SparkSession, raw: m.Tables) -> list[tuple[str, str]]:
    expected = {n: c.expected for n, c in CONTRACTS.items() if c.expected}
    missing = [tuple(r) for r in check_schema(spark, raw, expected).collect()]
    for table, col in missing:
        log.warning("table %s lacks expected column %s", table, col)
    return missing


def bronze_layer(
    spark: SparkSession, origin: str | dict[str, Source], layout: Layout, pipeline_name: str, load_timestamp
) -> dict[str, int]:
    raw = m.extract_sources(spark, origin)
    return write_layer(m.bronze(raw, pipeline_name, load_timestamp), layout.bronze)


def validation_layer(spark: SparkSession, layout: Layout, tables: m.Tables | None = None) -> tuple[dict[str, m.Validated], int]:
    """Validate Bronze (or the given tables of it), write each table's reject
    sets (replacing earlier ones), and return the results and the number of
    rejected rows."""
    tables = tables or read_layer(spark, layout.bronze, CONTRACTS)
    bronze = {n: with_source_order(df, LINEAGE_COLUMNS) for n, df in tables.items()}
    warn_missing_columns(spark, bronze)
    results = m.validate_all(bronze)

    def quarantine(name: str) -> int:
        rejects = results[name].store(layout.path("distinct", name)).rejects
        return write_rejects(rejects, layout.path("rejects", name))

    written = run_concurrently({name: (lambda name=name: quarantine(name)) for name in results})
    return results, sum(written.values())


def silver_layer(results: dict[str, m.Validated], layout: Layout) -> dict[str, int]:
    """Write Silver from the validated rows."""
    return write_layer(m.silver({n: r.valid for n, r in results.items()}), layout.silver)


def stored_rows(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing what is there, and read it back."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def business_layer(spark: SparkSession, layout: Layout) -> DataFrame:
    """Write the business sales rows once; every Gold fact and SCD reads them.
    The joined rows are written first, since the per-customer scan reads them
    twice."""
    s = read_layer(spark, layout.silver, CONTRACTS)
    joined = stored_rows(m.sales_dataset(s), layout.path("business", "joined"))
    return stored_rows(m.business_rows(joined), layout.path("business", "sales"))


def business_tables(spark: SparkSession, layout: Layout) -> m.Tables:
    """All tables that reports start from, as stored: Silver as it is, the
    business sales rows, and both marts built from these rows."""
    rows = business_layer(spark, layout)
    marts = {"revenue_mart": m.revenue_mart(rows), "kpi_summary": m.kpi_summary(rows)}
    write_layer(marts, layout.business)
    return {**read_layer(spark, layout.silver, CONTRACTS), "sales": rows, **read_layer(spark, layout.business, marts)}


def gold_layer(spark: SparkSession, layout: Layout) -> dict[str, int]:
    s = read_layer(spark, layout.silver, CONTRACTS)
    rows = business_layer(spark, layout)
    return write_layer(m.gold_tables(s, rows), layout.gold)


def warehouse_load(spark: SparkSession, layout: Layout) -> dict[str, int]:
    """Replace each warehouse table with its Gold table."""
    if not layout.warehouse_url:
        raise ValueError("no warehouse URL configured")
    gold = read_layer(spark, layout.gold, GOLD_TABLES)
    return run_concurrently(
        {
            n: (lambda df=df, n=n: write_jdbc(df, layout.warehouse_url, n, layout.warehouse_properties))
            for n, df in gold.items()
        }
    )


def warehouse_counts(spark: SparkSession, layout: Layout) -> dict[str, tuple[int, dict[str, int]]]:
    """Rows of each warehouse table and its non-NULL values by column, counted
    by the database."""
    count = {
        n: (lambda n=n: count_in_database(spark, layout.warehouse_url, n, layout.warehouse_properties)) for n in GOLD_TABLES
    }
    return run_concurrently(count)


def refresh_layers(spark: SparkSession, layout: Layout, changed: m.Tables) -> None:
    """Bring rejects, Silver, Gold and the warehouse up to date after a change
    to some Bronze tables; other tables keep their Silver rows and rejects."""
    results, _ = validation_layer(spark, layout, changed)
    silver_layer(results, layout)
    gold_layer(spark, layout)
    if layout.warehouse_url:
        warehouse_load(spark, layout)


def record_run(record: DataFrame, layout: Layout) -> None:
    if layout.audit_in_warehouse:
        append_jdbc(record, layout.warehouse_url, AUDIT_TABLE, layout.warehouse_properties)
    else:
        append_run_record(record, layout.audit)


def run_records(spark: SparkSession, layout: Layout) -> DataFrame:
    if layout.audit_in_warehouse:
        return read_jdbc(spark, layout.warehouse_url, AUDIT_TABLE, layout.warehouse_properties)
    return spark.read.parquet(layout.audit)


def run_etl(
    spark: SparkSession,
    origin: str | dict[str, Source],
    layout: Layout,
    run_id: str,
    pipeline_name: str,
    clock=dt.datetime.now,
    load_warehouse: bool = True,
) -> DataFrame:
    """Sources to warehouse in one job; appends and returns the run record.

    ``origin`` is a folder of Parquet exports or the source of each table.

    On failure the record says FAILED with the counts known so far and the
    error is raised again; a failure while recording is logged, never
    allowed to hide the original error.
    """
    start = clock()
    processed = 0
    rejected = 0
    gold_names: list[str] = []
    try:
        bronze_layer(spark, origin, layout, pipeline_name, start)
        results, rejected = validation_layer(spark, layout)
        silver_layer(results, layout)
        counts = gold_layer(spark, layout)
        processed = sum(counts.values())
        gold_names = list(GOLD_TABLES)
        if load_warehouse:
            warehouse_load(spark, layout)
    except Exception:
        try:
            record = run_record(spark, run_id, pipeline_name, start, clock(), "FAILED", processed, rejected, gold_names)
            record_run(record, layout)
        except Exception:
            log.exception("could not record the failed run %s", run_id)
        raise
    record = run_record(spark, run_id, pipeline_name, start, clock(), "SUCCESS", processed, rejected, gold_names)
    record_run(record, layout)
    return run_records(spark, layout).where(F.col("run_id") == run_id)
