"""Runnable jobs over a folder of raw Parquet exports.

Each job takes a SparkSession and the folder holding the nine marketplace
exports, and returns a DataFrame (lazy where the job writes nothing). Jobs
that write layers keep them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import calendar_attributes as calendar_parts
from strata.functions import elapsed_days, parse_number, strip
from strata.operators.lineage import add_lineage, drop_lineage
from strata.operators.merge import BATCH, batch_number, merge_batch, merged_table
from strata.operators.quality import (
    DUPLICATE_PK,
    DUPLICATES,
    NULLS,
    REASON,
    critical_null,
    duplicate_copies,
    first_copies,
    key_conflicts,
)
from strata.operators.rows import dedupe_by_key, distinct_rows, file_positions, with_positions
from strata.operators.scd import change_history, new_versions, rows_of_keys, with_current
from strata.operators.sequence import source_bucket
from strata.plans import analytics as a
from strata.plans import cities
from strata.plans import corrections
from strata.plans import insights
from strata.plans import marketplace as m
from strata.plans import run as r
from strata.plans import forecast
from strata.plans.contracts import CONTRACTS, GOLD_TABLES
from strata.operators.joins import lookup_join
from strata.sinks.writers import read_rejects, write_layer, write_parquet, write_rejects
from strata.sources.spec import Source
from strata.sources.tables import ORD, data_columns

PIPELINE_NAME = "marketplace_etl"
# The load time stamped by jobs that need a fixed one.
LOAD_TIMESTAMP = dt.datetime(2024, 1, 1, 0, 0, 0)
WAREHOUSE_URL = "jdbc:derby:memory:strata_warehouse;create=true"
WAREHOUSE_PROPERTIES = {"driver": r.DERBY_DRIVER}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _silver(spark: SparkSession, data_dir: str, *names: str) -> m.Tables:
    return m.silver_tables(spark, data_dir, names or None)


def _business(spark: SparkSession, data_dir: str, windows: bool = True) -> DataFrame:
    if windows:
        return m.business_rows(_joined_once(spark, data_dir))
    return m.business_rows(m.sales_from_raw(m.extract_sources(spark, data_dir)), windows=False)


def _joined_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows from storage, for jobs that read them more than once."""
    path = f"{r.work_root(spark, 'sales')}/{uuid.uuid4().hex}"
    return r.stored_rows(m.sales_from_raw(m.extract_sources(spark, data_dir)), path)


def _gold(spark: SparkSession, data_dir: str) -> m.Tables:
    """The ten Gold tables over stored sales rows."""
    rows = m.business_rows(_joined_once(spark, data_dir), windows=False)
    return m.gold_tables(m.silver_from_raw(m.extract_sources(spark, data_dir), m.GOLD_SOURCES), rows)


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.customer_versions(m.business_rows(_joined_once(spark, data_dir), windows=False))


def _layout(spark: SparkSession, name: str) -> r.Layout:
    return r.Layout(r.work_root(spark, name), WAREHOUSE_URL, WAREHOUSE_PROPERTIES)


# ------------------------------------------------------------ layer jobs


def extract_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and source column names of each raw table."""
    raw = m.extract_sources(spark, data_dir)
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("table_name"),
                "row_count",
                F.lit(",".join(data_columns(df))).alias("column_names"),
            )
            for n, df in raw.items()
        ]
    )


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every source column, to judge a delivery before it is loaded."""
    return m.profile_sources(m.extract_sources(spark, data_dir))


def bronze_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Bronze layer (replacing the last one); report what it holds."""
    layout = _layout(spark, "bronze_layer")
    r.bronze_layer(spark, data_dir, layout, PIPELINE_NAME, LOAD_TIMESTAMP)
    stored = r.read_layer(spark, layout.bronze, CONTRACTS)
    return _union(
        [
            df.groupBy("source_file", "pipeline_name", "load_timestamp")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(n).alias("table_name"), "row_count", "source_file", "pipeline_name", "load_timestamp")
            for n, df in stored.items()
        ]
    )


def validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejects of every table and report per-table counts."""
    layout = _layout(spark, "validate_tables")
    r.bronze_layer(spark, data_dir, layout, PIPELINE_NAME, LOAD_TIMESTAMP)
    results, _ = r.validation_layer(spark, layout)
    counts = m.validation_counts(results).collect()
    schema = "table_name string, valid_rows bigint, duplicates bigint, nulls bigint, duplicate_pk bigint"
    return spark.createDataFrame(counts, schema)


def silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Silver layer; report each column's type and non-NULL count."""
    layout = _layout(spark, "silver_layer")
    r.bronze_layer(spark, data_dir, layout, PIPELINE_NAME, LOAD_TIMESTAMP)
    results, _ = r.validation_layer(spark, layout)
    r.silver_layer(results, layout)
    stored = r.read_layer(spark, layout.silver, CONTRACTS)
    frames = []
    for n, df in stored.items():
        cols = data_columns(df)
        types = dict(df.dtypes)
        counts = df.agg(*[F.count(F.col(c)).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', '{types[c]}', `{c}`" for c in cols)
        frames.append(
            counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, spark_type, non_null)").select(
                F.lit(n).alias("table_name"), "column_name", "spark_type", F.col("non_null").cast("bigint")
            )
        )
    return _union(frames)


def sales_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.sales_from_raw(m.extract_sources(spark, data_dir)).select(*m.SALES_COLUMNS)


BUSINESS_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "payment_type",
    "review_id",
    "total_sale",
    "order_year",
    "order_month",
    "delivery_days",
    "customer_order_rank",
    "running_customer_sales",
)


def business_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the Silver tables, the sales rows with their derived columns, and
    both marts built from these rows; return the sales rows as stored."""
    layout = _layout(spark, "business_layer")
    write_layer(m.silver_tables(spark, data_dir), layout.silver)
    rows = r.business_tables(spark, layout)["sales"]
    running = F.col("running_customer_sales").cast("decimal(18,2)").alias("running_customer_sales")
    return rows.select(*(running if c == "running_customer_sales" else c for c in BUSINESS_COLUMNS))


def scd_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension and the customer history, built from one
    set of sales rows; report the rows of each."""
    root = r.work_root(spark, "scd_layer")
    write_parquet(_business(spark, data_dir, windows=False), f"{root}/sales")
    rows = spark.read.parquet(f"{root}/sales")
    counts = []
    for name, table in (("dim_customer", m.dim_customer(rows)), ("dim_customer_history", m.dim_customer_history(rows))):
        write_parquet(table, f"{root}/{name}")
        written = spark.read.parquet(f"{root}/{name}")
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return _union(counts)


def gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the ten Gold tables; report their row counts."""
    layout = _layout(spark, "gold_layer")
    r.bronze_layer(spark, data_dir, layout, PIPELINE_NAME, LOAD_TIMESTAMP)
    results, _ = r.validation_layer(spark, layout)
    r.silver_layer(results, layout)
    counts = r.gold_layer(spark, layout)
    return spark.createDataFrame([(n, counts[n]) for n in GOLD_TABLES], "table_name string, row_count bigint")


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job, with a run record appended to the audit table."""
    layout = _layout(spark, "run_etl")
    run_id = f"run-{dt.datetime.now():%Y%m%d%H%M%S%f}"
    return r.run_etl(spark, data_dir, layout, run_id, PIPELINE_NAME)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each warehouse table with its Gold table; report the tables as read back."""
    layout = _layout(spark, "warehouse_load")
    r.bronze_layer(spark, data_dir, layout, PIPELINE_NAME, LOAD_TIMESTAMP)
    results, _ = r.validation_layer(spark, layout)
    r.silver_layer(results, layout)
    r.gold_layer(spark, layout)
    r.warehouse_load(spark, layout)
    rows = [(n, count, len(columns)) for n, (count, columns) in r.warehouse_counts(spark, layout).items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def etl_from_sources(spark: SparkSession, sources: dict[str, Source], layout: r.Layout, run_id: str) -> DataFrame:
    """The whole job from source files and database tables to the warehouse,
    which also keeps the run record; reports how far each warehouse column is
    filled."""
    r.run_etl(spark, sources, layout, run_id, PIPELINE_NAME)
    counts = r.warehouse_counts(spark, layout)
    rows = [(n, c, total, filled) for n, (total, columns) in counts.items() for c, filled in columns.items()]
    return spark.createDataFrame(rows, "table_name string, column_name string, row_count bigint, non_null bigint")


def repair_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """A whole run, then the rejected addresses that their zip prefixes can fill in."""
    root = f"{r.work_root(spark, 'repair_addresses')}/{uuid.uuid4().hex}"
    layout = r.Layout(root)
    r.run_etl(spark, data_dir, layout, "run-1", PIPELINE_NAME, load_warehouse=False)
    return corrections.repair_addresses(spark, layout)


def unify_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store customers, sellers and geolocation with one spelling per city;
    report the cities."""
    root = f"{r.work_root(spark, 'unify_cities')}/{uuid.uuid4().hex}"
    write_layer(m.silver_tables(spark, data_dir, tuple(cities.PLACES)), f"{root}/silver")
    silver = r.read_layer(spark, f"{root}/silver", cities.PLACES)
    spellings = r.stored_rows(cities.city_spellings(silver), f"{root}/spellings")
    write_layer(cities.with_one_spelling(silver, spellings), f"{root}/unified")
    return cities.unified_cities(spellings).drop("name")


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five raw tables with lineage twice; the second write replaces the first."""
    root = r.work_root(spark, "sink_parquet")
    names = ("customers", "orders", "order_items", "payments", "reviews")
    raw = m.extract_sources(spark, data_dir, names)
    frames = []
    for n in names:
        df = add_lineage(raw[n], PIPELINE_NAME, n, LOAD_TIMESTAMP).drop(ORD)
        path = f"{root}/{CONTRACTS[n].source}"
        write_parquet(df, path)
        write_parquet(df, path)
        frames.append(
            spark.read.parquet(path)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(CONTRACTS[n].source).alias("table_name"), "row_count")
        )
    return _union(frames)


def sink_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reject sets of four tables as CSV and count them as read back."""
    root = r.work_root(spark, "sink_rejects")
    names = ("customers", "order_items", "reviews", "geolocation")
    raw = m.bronze(m.extract_sources(spark, data_dir, names), PIPELINE_NAME, LOAD_TIMESTAMP)
    frames = []
    for n in names:
        path = f"{root}/{CONTRACTS[n].source}"
        rejects = m.validate_table(raw[n], CONTRACTS[n]).rejects
        write_rejects(rejects, path)
        frames.append(
            read_rejects(spark, path, rejects.columns)
            .groupBy(REASON)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(CONTRACTS[n].source).alias("table_name"), REASON, "row_count")
        )
    return _union(frames)


# -------------------------------------------------------- row operators


def add_lineage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = m.extract_sources(spark, data_dir, ("orders",))["orders"]
    return add_lineage(orders, PIPELINE_NAME, "orders", LOAD_TIMESTAMP).drop(ORD)


def drop_lineage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = m.extract_sources(spark, data_dir, ("orders",))["orders"]
    return drop_lineage(add_lineage(orders, PIPELINE_NAME, "orders", LOAD_TIMESTAMP)).drop(ORD)


def reject_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    geo = m.extract_sources(spark, data_dir, ("geolocation",))["geolocation"]
    return duplicate_copies(geo).drop(ORD).withColumn(REASON, F.lit(DUPLICATES))


def reject_critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = m.extract_sources(spark, data_dir, ("customers",))["customers"]
    return (
        customers.where(critical_null(customers, CONTRACTS["customers"].critical))
        .drop(ORD)
        .withColumn(REASON, F.lit(NULLS))
    )


def reject_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    c = CONTRACTS["customers"]
    customers = m.extract_sources(spark, data_dir, ("customers",))["customers"]
    survivors = first_copies(customers).drop("_copies")
    survivors = survivors.where(~critical_null(survivors, c.critical))
    return key_conflicts(survivors, c.key).drop(ORD)


def strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = m.extract_sources(spark, data_dir, ("customers",))["customers"]
    return customers.select([strip(col).alias(col) for col in data_columns(customers)])


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = m.extract_sources(spark, data_dir, ("orders",))["orders"]
    typed = m.coerce_timestamps(orders, CONTRACTS["orders"])
    return typed.select(
        "order_id",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    items = m.extract_sources(spark, data_dir, ("order_items",))["order_items"]
    return items.select(
        "order_id",
        "order_item_id",
        parse_number("price", "decimal(18,2)").alias("price"),
        parse_number("freight_value", "decimal(18,2)").alias("freight_value"),
    )


def records_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = m.extract_sources(spark, data_dir)
    counts = m.validation_counts(m.validate_all(raw))
    return counts.agg(
        F.coalesce(F.sum(F.col(DUPLICATES) + F.col(NULLS) + F.col(DUPLICATE_PK)), F.lit(0))
        .cast("bigint")
        .alias("records_rejected")
    )


def total_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _business(spark, data_dir, windows=False)
    return rows.select(
        "order_id", "order_item_id", "payment_sequential", "review_id", "price", "freight_value", "total_sale"
    )


def order_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = drop_lineage(_silver(spark, data_dir, "orders")["orders"])
    return orders.select(
        "order_id",
        F.year("order_purchase_timestamp").alias("order_year"),
        F.month("order_purchase_timestamp").alias("order_month"),
    )


def delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = drop_lineage(_silver(spark, data_dir, "orders")["orders"])
    return orders.select(
        "order_id", elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days")
    )


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = drop_lineage(_silver(spark, data_dir, "orders")["orders"])
    dates = orders.select(F.col("order_purchase_timestamp").alias("date")).distinct()
    attrs = calendar_parts("date")
    return dates.select("date", *[attrs[k].alias(k) for k in ("day", "month_name", "quarter", "year", "weekday")])


# ------------------------------------------------------------------ joins


def _orders_items(s: m.Tables) -> DataFrame:
    orders = drop_lineage(s["orders"]).select("order_id")
    items = drop_lineage(s["order_items"]).select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"
    )
    return orders.join(items, "order_id", "left")


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _silver(spark, data_dir, "orders", "customers")
    orders = drop_lineage(s["orders"]).select("order_id", "customer_id")
    customers = drop_lineage(s["customers"]).select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state"
    )
    return orders.join(customers, "customer_id", "left").select(
        "order_id", "customer_id", "customer_unique_id", "customer_city", "customer_state"
    )


def join_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _orders_items(_silver(spark, data_dir, "orders", "order_items"))


def _items_payments(s: m.Tables) -> DataFrame:
    payments = drop_lineage(s["payments"]).select("order_id", "payment_sequential", "payment_type", "payment_value")
    return _orders_items(s).join(payments, "order_id", "left")


def join_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _silver(spark, data_dir, "orders", "order_items", "payments")
    return _items_payments(s).select(
        "order_id", "order_item_id", "payment_sequential", "payment_type", "payment_value"
    )


def join_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _silver(spark, data_dir, "orders", "order_items", "payments", "reviews")
    reviews = drop_lineage(s["reviews"]).select("order_id", "review_id", "review_score")
    return (
        _items_payments(s)
        .join(reviews, "order_id", "left")
        .select("order_id", "order_item_id", "payment_sequential", "review_id", "review_score")
    )


def _items_products(s: m.Tables) -> DataFrame:
    products = drop_lineage(s["products"]).select("product_id", "product_category_name", "product_weight_g")
    return lookup_join(_orders_items(s), products, "product_id")


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _silver(spark, data_dir, "orders", "order_items", "products")
    return _items_products(s).select(
        "order_id", "order_item_id", "product_id", "product_category_name", "product_weight_g"
    )


def join_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _silver(spark, data_dir, "orders", "order_items", "sellers")
    sellers = drop_lineage(s["sellers"]).select("seller_id", "seller_city", "seller_state")
    return lookup_join(_orders_items(s), sellers, "seller_id").select(
        "order_id", "order_item_id", "seller_id", "seller_city", "seller_state"
    )


def join_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _silver(spark, data_dir, "orders", "order_items", "products", "translation")
    translation = drop_lineage(s["translation"]).select("product_category_name", "product_category_name_english")
    return lookup_join(_items_products(s), translation, "product_category_name").select(
        "order_id", "order_item_id", "product_category_name", "product_category_name_english"
    )


def join_product_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _silver(spark, data_dir, "products", "translation")
    products = drop_lineage(s["products"]).select("product_id", "product_category_name")
    translation = drop_lineage(s["translation"]).select("product_category_name", "product_category_name_english")
    return lookup_join(products, translation, "product_category_name").select(
        "product_id", "product_category_name", "product_category_name_english"
    )


# ------------------------------------------------------ marts and dims


def revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.revenue_mart(_business(spark, data_dir, windows=False))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.kpi_summary(_business(spark, data_dir, windows=False))


def distinct_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = _silver(spark, data_dir, "customers")["customers"]
    return distinct_rows(customers.select("customer_zip_code_prefix", "customer_city", "customer_state"))


def dedupe_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = m.extract_sources(spark, data_dir, ("orders",))["orders"]
    return dedupe_by_key(orders, ("order_id",), keep="last").drop(ORD)


def records_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all Gold tables, counted while they are written."""
    written = write_layer(_gold(spark, data_dir), f"{r.work_root(spark, 'records_processed')}/{uuid.uuid4().hex}")
    return spark.createDataFrame([(sum(written.values()),)], "records_processed bigint")


SALES_KEYS = ("order_id", "order_item_id", "payment_sequential", "review_id")


def customer_order_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return _business(spark, data_dir).select(*SALES_KEYS, "customer_id", "customer_order_rank")


def running_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _business(spark, data_dir).select(
        *SALES_KEYS, "customer_id", "customer_order_rank", "running_customer_sales"
    )


def version_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return _versions(spark, data_dir).select(*SALES_KEYS, "customer_id", "order_purchase_timestamp", "version")


def effective_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return _versions(spark, data_dir).select(
        *SALES_KEYS, "customer_id", "version", "effective_start_date", "effective_end_date", "is_current"
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    sellers = drop_lineage(_silver(spark, data_dir, "sellers")["sellers"]).select(
        "seller_id", "seller_city", "seller_state"
    )
    order = [F.col(c).asc_nulls_last() for c in ("seller_state", "seller_city", "seller_id")]
    return with_positions(sellers, order)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.dim_customer(_business(spark, data_dir, windows=False))


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.dim_customer_history(m.business_rows(_joined_once(spark, data_dir), windows=False))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.dim_product(_silver(spark, data_dir, "products", "translation"))


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.dim_seller(_silver(spark, data_dir, "sellers"))


def dim_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.dim_geolocation(_silver(spark, data_dir, "geolocation"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.dim_date(_business(spark, data_dir, windows=False))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.fact_sales(_business(spark, data_dir, windows=False))


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.fact_reviews(_silver(spark, data_dir, "reviews"))


# ------------------------------------------------- incremental and history


def order_totals(fact_sales: DataFrame) -> DataFrame:
    """Sales rows, revenue and mean review score of every order."""
    return fact_sales.groupBy("order_id").agg(
        F.first("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("sales_rows"),
        F.coalesce(F.sum("total_sale"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        m.mean("review_score").alias("avg_review_score"),
    )


#: Consecutive rows of an export that are merged as one batch.
BATCH_ROWS = 50_000


def _batches(rows: DataFrame, path: str, batch_rows: int) -> list[tuple[int, DataFrame]]:
    """The rows in batches of consecutive ones. They are cut in one pass and
    stored by batch, so that each merge reads its own rows only."""
    cut = file_positions(rows).withColumn(BATCH, batch_number(F.col("_pos"), batch_rows))
    cut.write.partitionBy(BATCH).parquet(path)
    stored = rows.sparkSession.read.schema(cut.schema).parquet(path)
    numbers = sorted(row[0] for row in stored.select(BATCH).distinct().collect())
    return [(n, stored.where(F.col(BATCH) == n)) for n in numbers]


def incremental_order_upsert(spark: SparkSession, data_dir: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Orders merged batch by batch (consecutive rows in file order) into a
    stored table keyed by order_id; the latest record of each order wins."""
    orders = m.extract_sources(spark, data_dir, ("orders",))["orders"]
    root = f"{r.work_root(spark, 'order_upsert')}/{uuid.uuid4().hex}"
    batches = _batches(orders, f"{root}/batches", batch_rows)
    if not batches:
        return orders.select(*data_columns(orders))
    for number, batch in batches:
        merge_batch(f"{root}/orders", batch, number, ("order_id",), "_pos")
    return merged_table(spark, f"{root}/orders", ("order_id",)).select(*data_columns(orders))


def customer_address_history(spark: SparkSession, data_dir: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Type 2 address history per customer_id with change detection. Batches
    of consecutive rows are merged into the stored history one after another,
    each adding the versions that are new."""
    customers = m.extract_sources(spark, data_dir, ("customers",))["customers"]
    cleaned = customers.select(*[strip(c).alias(c) for c in data_columns(customers)], ORD)
    attrs = ["customer_zip_code_prefix", "customer_city", "customer_state"]
    root = f"{r.work_root(spark, 'address_history')}/{uuid.uuid4().hex}"
    history = None
    for number, batch in _batches(cleaned, f"{root}/batches", batch_rows):
        changes = change_history(batch, "customer_id", attrs, [F.col(ORD)], source_bucket(ORD))
        known = None if history is None else rows_of_keys(history, batch, "customer_id")
        added = new_versions(known, changes, "customer_id", attrs)
        added.write.parquet(f"{root}/history/{BATCH}={number}")
        history = spark.read.schema(added.schema).parquet(f"{root}/history")
    if history is None:
        history = change_history(cleaned, "customer_id", attrs, [F.col(ORD)], source_bucket(ORD))
    return with_current(history, "customer_id").select("customer_id", "version", *attrs, "is_current")


# ------------------------------------------------------------ reports


def seller_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.seller_revenue_mart(_silver(spark, data_dir, "order_items", "sellers"))


def category_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.category_revenue_by_month(_silver(spark, data_dir, "order_items", "orders", "products"))


def delivery_performance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.delivery_performance_by_state(_silver(spark, data_dir, "orders", "customers"))


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.payment_type_mix(_silver(spark, data_dir, "payments"))


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.zip_centroids(m.dim_geolocation(_silver(spark, data_dir, "geolocation")))


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.repeat_customers(_silver(spark, data_dir, "orders", "customers"))


def top_sellers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.top_sellers_by_state(_silver(spark, data_dir, "order_items", "sellers"))


def review_score_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.review_score_by_category(
        _silver(spark, data_dir, "reviews", "order_items", "products", "translation")
    )



# --------------------------------------------------------- warehouse schema


def warehouse_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the Gold tables in their declared warehouse schemas; report the
    column names, positions and types as stored."""
    from strata.plans.warehouse import conform_gold

    root = f"{r.work_root(spark, 'warehouse_schema')}/{uuid.uuid4().hex}"
    write_layer(conform_gold(_gold(spark, data_dir)), root)
    out = [
        (name, field.name, i + 1, field.dataType.simpleString())
        for name, df in r.read_layer(spark, root, GOLD_TABLES).items()
        for i, field in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(out, "table_name string, column_name string, position int, spark_type string")


# ------------------------------------------------- approximate and sampled

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_kpi_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    from strata.operators.approx import approx_distinct

    rows = _business(spark, data_dir, windows=False)
    return approx_distinct(
        rows,
        ["customer_id", "order_id", "product_id", "seller_id"],
        ["approx_customers", "approx_orders", "approx_products", "approx_sellers"],
    )


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from strata.operators.approx import approx_quantiles

    delivered = a.delivered_orders(_silver(spark, data_dir, "orders", "customers"))
    return approx_quantiles(delivered, "customer_state", "delivery_days", [0.5, 0.9], ["p50", "p90"])


def sample_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    from strata.operators.approx import bernoulli_sample

    rows = _business(spark, data_dir, windows=False)
    row_id = [*m.SALES_ORDINALS, "product_category_name_english"]
    return bernoulli_sample(rows, SAMPLE_FRACTION, SAMPLE_SEED, row_id).select(*m.FACT_SALES_COLUMNS)


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    from strata.operators.approx import heavy_hitters

    items = drop_lineage(_silver(spark, data_dir, "order_items")["order_items"])
    return heavy_hitters(items.select("product_id"), "product_id", 0.01)


ZIP_CLUSTERS = 20


def zip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from strata.operators.cluster import kmeans_fixed_point

    centroids = a.zip_centroids(m.dim_geolocation(_silver(spark, data_dir, "geolocation")))
    out = kmeans_fixed_point(centroids, "zip_code_prefix", "lat", "lng", ZIP_CLUSTERS)
    return out.select("zip_code_prefix", "cluster", "center_lat", "center_lng")


def _features_once(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Model features from storage; training reads them again and again."""
    return r.stored_rows(rows, f"{r.work_root(spark, 'features')}/{uuid.uuid4().hex}")


def review_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from strata.models.predict import review_score_model as fit

    s = _silver(spark, data_dir, "reviews", "orders", "order_items", "payments", "sellers", "customers")
    return fit(s, keep=lambda rows: _features_once(spark, rows)).predictions


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from strata.models.predict import late_delivery_model as fit

    s = _silver(spark, data_dir, "orders", "order_items", "payments", "sellers", "customers")
    return fit(s, keep=lambda rows: _features_once(spark, rows)).predictions


def seller_delivery_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.seller_delivery_sla(_silver(spark, data_dir, "orders", "order_items"))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return a.customer_cohorts(_silver(spark, data_dir, "orders", "customers"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.bought_together(_silver(spark, data_dir, "order_items"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.customer_segments(_silver(spark, data_dir, "customers", "orders", "order_items"))


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.review_terms(_silver(spark, data_dir, "reviews"))


def gold_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the star schema, then check its keys and references."""
    root = f"{r.work_root(spark, 'gold_integrity')}/{uuid.uuid4().hex}"
    gold = _gold(spark, data_dir)
    checked = [n for n in GOLD_TABLES if n.startswith(("dim_", "fact_")) and n != "dim_geolocation"]
    write_layer({n: gold[n] for n in checked}, root)
    return insights.gold_integrity(r.read_layer(spark, root, checked))


def reject_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the run records (``run_audit``) and the rejected rows kept over
    runs (``reject_log``)."""
    return insights.reject_trend(*(spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("run_audit", "reject_log")))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.payment_reconciliation(_silver(spark, data_dir, "orders", "order_items", "payments"))


def shipping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.shipping_distance(_silver(spark, data_dir, "order_items", "orders", "customers", "sellers", "geolocation"))


#: First day of the weeks that ``demand_forecast`` covers.
FORECAST_FROM = dt.date(2023, 7, 3)


def demand_forecast(spark: SparkSession, data_dir: str, first_day: dt.date = FORECAST_FROM) -> DataFrame:
    return forecast.demand_forecast(_silver(spark, data_dir, "order_items", "orders", "products"), first_day)
