"""The marketplace model: raw sources to a star schema, as lazy DataFrames.

Each function takes and returns DataFrames (or dicts of them, keyed by the
canonical table names) and triggers no Spark job unless noted; ``run`` wires
them to storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import calendar_attributes, elapsed_days, null_if_missing, parse_number, parse_timestamp, strip
from strata.functions.text import sql_name
from strata.operators.columns import standard_name, standardize_columns
from strata.operators.joins import check_sizes, frequent_keys, lookup_join
from strata.operators.lineage import LINEAGE_COLUMNS, add_lineage, drop_lineage
from strata.operators.profile import profile_columns
from strata.operators.quality import Validated, validate
from strata.operators.scd import scd_type1, scd_type2
from strata.operators.sequence import RunningSum, grouped_scan, source_bucket, time_bucket
from strata.plans.contracts import CONTRACTS, TableContract, is_timestamp_column
from strata.sources.spec import Source, read_source
from strata.sources.tables import ORD, read_parquet

Tables = dict[str, DataFrame]

# Sales rows are ordered by the positions of their order, item, payment and
# review rows in their source files; a missing partner sorts first.
SALES_ORDINALS = ("_ord_o", "_ord_i", "_ord_p", "_ord_r")

# A key holding at least this share of order lines is salted in shuffle joins.
HOT_KEY_SHARE = 0.01


def sales_order() -> list[Column]:
    """Source order of sales rows (ascending, a missing partner first)."""
    return [F.col(c) for c in SALES_ORDINALS]


# ---------------------------------------------------------------- extract


def landing_table(spark: SparkSession, data_dir: str, contract: TableContract) -> DataFrame:
    """One raw source from a landing folder of Parquet exports, with ``_ord``.

    Exports of text sources hold every value as read; CSV and XML readers
    turn missing-value tokens into NULL, so that rule is applied here. JSON
    and database sources keep their values. A missing export is an error.
    """
    path = f"{data_dir.rstrip('/')}/{contract.source}.parquet"
    df = read_parquet(spark, path)
    if contract.applies_missing_tokens:
        df = df.select(
            *[null_if_missing(c).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes if c != ORD],
            ORD,
        )
    return df


def extract_sources(spark: SparkSession, origin: str | dict[str, Source], names: tuple[str, ...] | None = None) -> Tables:
    """The nine raw sources under their canonical names (lazy).

    ``origin`` is a folder of Parquet exports, or says for each table where it
    comes from; a table without a source is an error.
    """
    wanted = names or tuple(CONTRACTS)
    if isinstance(origin, str):
        return {n: landing_table(spark, origin, CONTRACTS[n]) for n in wanted}
    missing = [n for n in wanted if n not in origin]
    if missing:
        raise ValueError(f"no source given for {', '.join(missing)}")
    return {n: read_source(spark, origin[n], CONTRACTS[n].expected) for n in wanted}


# ----------------------------------------------------------------- bronze


def bronze(tables: Tables, pipeline_name: str, load_timestamp: dt.datetime | str) -> Tables:
    """Every raw table with lineage columns; values and rows unchanged."""
    return {n: add_lineage(df, pipeline_name, n, load_timestamp) for n, df in tables.items()}


# ------------------------------------------------------------- validation


def coerce_timestamps(df: DataFrame, contract: TableContract | None = None) -> DataFrame:
    """Parse text columns named like dates/timestamps into ``timestamp_ntz``."""
    types = dict(df.dtypes)
    return df.withColumns(
        {
            c: parse_timestamp(c)
            for c in df.columns
            if c != ORD and types[c] == "string" and is_timestamp_column(c, contract)
        }
    )


def validate_table(df: DataFrame, contract: TableContract) -> Validated:
    """The three quality checks of a table's contract, lineage ignored.

    Surviving rows get their date and time columns parsed.
    """
    return validate(
        df,
        contract.name,
        key=contract.key,
        critical=contract.critical,
        ignore=tuple(c for c in LINEAGE_COLUMNS if c in df.columns),
        finish=lambda valid: coerce_timestamps(valid, contract),
    )


def validate_all(tables: Tables) -> dict[str, Validated]:
    return {n: validate_table(df, CONTRACTS[n]) for n, df in tables.items()}


def validation_counts(results: dict[str, Validated]) -> DataFrame:
    """One row per table: valid_rows, duplicates, nulls, duplicate_pk."""
    frames = [r.counts for r in results.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ----------------------------------------------------------------- silver


def converted(name: str, dtype: str, contract: TableContract) -> Column | None:
    """The time or number that cleaning makes of a column; None if it makes none."""
    if name in contract.decimals:
        return _to_number(name, dtype, "decimal(18,2)")
    if name in contract.doubles:
        return _to_number(name, dtype, "double")
    if dtype == "string" and is_timestamp_column(name, contract):
        return parse_timestamp(name)
    return None


def clean_table(df: DataFrame, contract: TableContract) -> DataFrame:
    """Standard names, stripped text, parsed times and numbers, in one projection."""
    df = standardize_columns(df)
    exprs = []
    for name, dtype in df.dtypes:
        typed = None if name == ORD else converted(name, dtype, contract)
        if typed is not None:
            exprs.append(typed.alias(name))
        else:
            exprs.append(strip(name).alias(name) if dtype == "string" else F.col(name))
    return df.select(*exprs)


def _to_number(name: str, dtype: str, target: str) -> Column:
    if dtype == "string":
        return parse_number(name, target)
    return F.expr(f"try_cast({sql_name(name)} AS {target})")


def silver(valid: Tables) -> Tables:
    return {n: clean_table(df, CONTRACTS[n]) for n, df in valid.items()}


def only_columns(raw: DataFrame, contract: TableContract, used: Sequence[str]) -> DataFrame:
    """A raw table without the columns that neither its validation nor the
    Silver columns ``used`` need. Validation shuffles whole rows, so what is
    dropped afterwards would travel for nothing. Tables without a key keep
    all columns, since their rows are compared as a whole."""
    if not contract.key:
        return raw
    standardize_columns(raw)  # fails if any two names collide
    wanted = {*used, *contract.key, *contract.critical, ORD}
    return raw.select(*[F.col(sql_name(c)) for c in raw.columns if c in wanted or standard_name(c) in wanted])


def silver_from_raw(raw: Tables, used: dict[str, Sequence[str]] | None = None) -> Tables:
    """Silver tables straight from raw ones (validation included), lazily;
    with ``used``, only these columns of tables with a key are certain."""
    if used is not None:
        raw = {n: only_columns(df, CONTRACTS[n], used.get(n, ())) for n, df in raw.items()}
    return silver({n: validate_table(df, CONTRACTS[n]).valid for n, df in raw.items()})


def silver_tables(spark: SparkSession, data_dir: str, names: tuple[str, ...] | None = None) -> Tables:
    return silver_from_raw(extract_sources(spark, data_dir, names))


def profile_sources(raw: Tables) -> DataFrame:
    """A profile of every column of raw tables, with the number of values that
    cleaning would turn into NULL."""
    tables = {n: df.drop(ORD) for n, df in raw.items()}
    typed = {n: {c: converted(c, kind, CONTRACTS[n]) for c, kind in df.dtypes} for n, df in tables.items()}
    return profile_columns(tables, {n: {c: e for c, e in found.items() if e is not None} for n, found in typed.items()})


# ------------------------------------------------------------------ sales

SALES_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "payment_sequential",
    "payment_type",
    "payment_value",
    "review_id",
    "review_score",
    "product_category_name",
    "product_category_name_english",
    "seller_city",
    "seller_state",
)


#: What sales rows take from tables with a key.
SALES_SOURCES = {
    "orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date"),
    "reviews": ("order_id", "review_id", "review_score"),
    "customers": ("customer_id", "customer_unique_id", "customer_city", "customer_state"),
    "products": ("product_id", "product_category_name"),
    "sellers": ("seller_id", "seller_city", "seller_state"),
}


def sales_from_raw(raw: Tables) -> DataFrame:
    """The wide sales table straight from raw tables, lazily."""
    return sales_dataset(silver_from_raw(raw, SALES_SOURCES))


def _part(df: DataFrame, cols: Sequence[str], ord_name: str | None = None) -> DataFrame:
    df = drop_lineage(df)
    sel = [F.col(c) for c in cols]
    if ord_name:
        sel.append(F.col(ORD).alias(ord_name))
    return df.select(*sel)


def sales_dataset(s: Tables, salt_hot_keys: bool = True) -> DataFrame:
    """The wide sales table: order x item x payment x review, plus customer,
    product, seller and English category, all as left joins from orders.

    Customers join the narrow orders table and product, category and seller
    attributes join the item lines, so the wide fan-out rows are never
    reshuffled by customer, product or seller; the three ``order_id`` joins
    then share one partitioning. Every join is a left join keyed on columns
    of the preserved side, so this order gives the same rows as joining in
    sequence from orders. Dimensions are broadcast when provably small;
    otherwise hot customers, products and sellers are salted.
    """
    orders = _part(s["orders"], SALES_SOURCES["orders"], "_ord_o")
    items = _part(s["order_items"], ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"], "_ord_i")
    payments = _part(s["payments"], ["order_id", "payment_sequential", "payment_type", "payment_value"], "_ord_p")
    reviews = _part(s["reviews"], SALES_SOURCES["reviews"], "_ord_r")
    customers = _part(s["customers"], SALES_SOURCES["customers"])
    products = _part(s["products"], SALES_SOURCES["products"])
    sellers = _part(s["sellers"], SALES_SOURCES["sellers"])
    translation = _part(s["translation"], ["product_category_name", "product_category_name_english"])

    def hot(table: DataFrame, col: str):
        return (lambda: frequent_keys(table, col, HOT_KEY_SHARE)) if salt_hot_keys else None

    # Item attributes are attached to the item lines, before the payment and
    # review fan-out, so the fan-out rows are never shuffled by product or
    # seller; hot products and sellers are salted on the item side.
    small = check_sizes(
        {"customers": customers, "products": products, "sellers": sellers, "translation": translation}
    )
    enriched = lookup_join(
        items, products, "product_id", hot_keys=hot(items, "product_id"), salt_from=["_ord_i"], small=small["products"]
    )
    enriched = lookup_join(
        enriched, sellers, "seller_id", hot_keys=hot(items, "seller_id"), salt_from=["_ord_i"], small=small["sellers"]
    )
    enriched = lookup_join(enriched, translation, "product_category_name", small=small["translation"])
    df = (
        lookup_join(
            orders,
            customers,
            "customer_id",
            hot_keys=hot(orders, "customer_id"),
            salt_from=["_ord_o"],
            small=small["customers"],
        )
        .join(enriched, "order_id", "left")
        .join(payments, "order_id", "left")
        .join(reviews, "order_id", "left")
    )
    return df.select(*SALES_COLUMNS, *SALES_ORDINALS)


# --------------------------------------------------------------- business


def total_sale() -> Column:
    """price + freight_value in decimal(18,2); NULL if either is NULL."""
    return (F.col("price") + F.col("freight_value")).try_cast("decimal(18,2)")


def add_derived_columns(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {
            "total_sale": total_sale(),
            "order_year": F.year("order_purchase_timestamp"),
            "order_month": F.month("order_purchase_timestamp"),
            "delivery_days": elapsed_days("order_purchase_timestamp", "order_delivered_customer_date"),
        }
    )


def add_customer_windows(sales: DataFrame) -> DataFrame:
    """``customer_order_rank`` and ``running_customer_sales`` in source order."""
    return grouped_scan(
        sales,
        ["customer_id"],
        sales_order(),
        source_bucket("_ord_o"),
        rank="customer_order_rank",
        running_sum=RunningSum("total_sale", "running_customer_sales"),
    )


def business_rows(sales: DataFrame, windows: bool = True) -> DataFrame:
    out = add_derived_columns(sales)
    return add_customer_windows(out) if windows else out


def mean(col: str) -> Column:
    """Mean of non-NULL values as double(sum) / count; NULL when none."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def revenue_mart(rows: DataFrame) -> DataFrame:
    """Per customer state over sales rows (fan-out included): row count,
    revenue sum (0 when all NULL) and mean sale. NULL states are left out."""
    return (
        rows.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.coalesce(F.sum("total_sale"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
            mean("total_sale").alias("average_order_value"),
        )
    )


def kpi_summary(rows: DataFrame) -> DataFrame:
    """One row: exact distinct customers, orders, products and sellers;
    revenue; mean sale and mean review score over sales rows."""
    return rows.agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("product_id").alias("total_products"),
        F.count_distinct("seller_id").alias("total_sellers"),
        F.coalesce(F.sum("total_sale"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
        mean("total_sale").alias("average_order_value"),
        mean("review_score").alias("average_review_score"),
    )


# -------------------------------------------------------------------- scd

CUSTOMER_ATTRIBUTES = ["customer_unique_id", "customer_city", "customer_state"]


def dim_customer(rows: DataFrame) -> DataFrame:
    """Type 1: one row per customer_id seen in sales, from its last sales row."""
    return scd_type1(rows, "customer_id", CUSTOMER_ATTRIBUTES, [F.col(c) for c in SALES_ORDINALS])


def customer_versions(rows: DataFrame) -> DataFrame:
    """Type 2 versions of customers (one per sales row), with sales ordinals."""
    return scd_type2(
        rows,
        "customer_id",
        "order_purchase_timestamp",
        sales_order(),
        time_bucket("order_purchase_timestamp"),
    )


def dim_customer_history(rows: DataFrame) -> DataFrame:
    return customer_versions(rows).select(
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        "order_purchase_timestamp",
        "effective_start_date",
        "version",
        "effective_end_date",
        "is_current",
    )


# ------------------------------------------------------------------- gold


def first_translation(translation: DataFrame) -> DataFrame:
    """One English name per category: the first in file order."""
    t = drop_lineage(translation)
    row = F.min_by(F.col("product_category_name_english"), F.col(ORD)).alias("product_category_name_english")
    return t.groupBy("product_category_name").agg(row)


#: What Gold tables take from tables with a key, besides the sales rows.
GOLD_SOURCES = {
    "products": (
        "product_id",
        "product_category_name",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "sellers": ("seller_id", "seller_city", "seller_state"),
    "reviews": ("review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp"),
}


def dim_product(s: Tables) -> DataFrame:
    """Every valid product with its (first) English category and sizes."""
    products = drop_lineage(s["products"])
    joined = lookup_join(products, first_translation(s["translation"]), "product_category_name")
    return joined.select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def dim_seller(s: Tables) -> DataFrame:
    return drop_lineage(s["sellers"]).select(*GOLD_SOURCES["sellers"])


GEO_COLUMNS = (
    "geolocation_zip_code_prefix",
    "geolocation_lat",
    "geolocation_lng",
    "geolocation_city",
    "geolocation_state",
)


def dim_geolocation(s: Tables) -> DataFrame:
    return drop_lineage(s["geolocation"]).select(*GEO_COLUMNS).distinct()


def dim_date(rows: DataFrame) -> DataFrame:
    """One row per distinct purchase time (NULL included) with calendar parts."""
    ts = rows.select(F.col("order_purchase_timestamp").alias("date")).distinct()
    attrs = calendar_attributes("date")
    return ts.select(
        "date",
        F.year("date").alias("order_year"),
        F.month("date").alias("order_month"),
        attrs["day"].alias("day"),
        attrs["month_name"].alias("month_name"),
        attrs["quarter"].alias("quarter"),
        attrs["year"].alias("year"),
        attrs["weekday"].alias("weekday"),
    )


FACT_SALES_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "seller_id",
    "payment_type",
    "payment_value",
    "price",
    "freight_value",
    "total_sale",
    "review_score",
    "order_purchase_timestamp",
    "delivery_days",
)


def fact_sales(rows: DataFrame) -> DataFrame:
    return rows.select(*FACT_SALES_COLUMNS)


def fact_reviews(s: Tables) -> DataFrame:
    return (
        drop_lineage(s["reviews"])
        .select(*GOLD_SOURCES["reviews"])
        .distinct()
    )


def gold_tables(s: Tables, rows: DataFrame) -> Tables:
    """The ten Gold tables from Silver tables and business sales rows."""
    return {
        "dim_customer": dim_customer(rows),
        "dim_customer_history": dim_customer_history(rows),
        "dim_product": dim_product(s),
        "dim_seller": dim_seller(s),
        "dim_geolocation": dim_geolocation(s),
        "dim_date": dim_date(rows),
        "fact_sales": fact_sales(rows),
        "fact_reviews": fact_reviews(s),
        "revenue_mart": revenue_mart(rows),
        "kpi_summary": kpi_summary(rows),
    }
