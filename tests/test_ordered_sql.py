"""Order-dependent jobs against reference SQL over views that expose each
row's file position."""

from __future__ import annotations

import os

import duckdb
import pytest

from strata.plans import jobs
from strata.plans.oracle import ordered_queries
from tests.compare import RAW_TABLES, rows_equal

JOBS = {
    "kpi_summary": jobs.kpi_summary,
    "revenue_mart": jobs.revenue_mart,
    "running_customer_sales": jobs.running_customer_sales,
    "dim_customer_history": jobs.dim_customer_history,
    "dim_customer": jobs.dim_customer,
    "dim_product": jobs.dim_product,
    "fact_reviews": jobs.fact_reviews,
    "dim_date": jobs.dim_date,
    "delivery_performance_by_state": jobs.delivery_performance_by_state,
    "repeat_customers": jobs.repeat_customers,
    "dedupe_by_key": jobs.dedupe_by_key_job,
    "sales_dataset": jobs.sales_dataset,
    "fact_sales": jobs.fact_sales,
    "total_sale": jobs.total_sale,
    "business_layer": jobs.business_layer,
    "customer_order_rank": jobs.customer_order_rank,
    "version_number": jobs.version_number,
    "effective_range": jobs.effective_range,
    "join_customers": jobs.join_customers,
    "join_items": jobs.join_items,
    "join_payments": jobs.join_payments,
    "join_reviews": jobs.join_reviews,
    "join_products": jobs.join_products,
    "join_sellers": jobs.join_sellers,
    "join_translation": jobs.join_translation,
    "order_year_month": jobs.order_year_month,
    "delivery_days": jobs.delivery_days,
    "calendar_attributes": jobs.calendar_attributes,
    "distinct_rows": jobs.distinct_rows_job,
    "category_revenue_by_month": jobs.category_revenue_by_month,
    "review_score_by_category": jobs.review_score_by_category,
    "top_sellers_by_state": jobs.top_sellers_by_state,
    "sort_rows": jobs.sort_rows,
    "customer_address_history": jobs.customer_address_history,
    "incremental_order_upsert": jobs.incremental_order_upsert,
    "seller_delivery_sla": jobs.seller_delivery_sla,
    "customer_cohorts": jobs.customer_cohorts,
    "gold_layer": jobs.gold_layer,
    "records_processed": jobs.records_processed,
    "scd_layer": jobs.scd_layer,
    "warehouse_load": jobs.warehouse_load,
    "silver_layer": jobs.silver_layer,
    "reject_duplicate_keys": jobs.reject_duplicate_keys,
}


def positioned(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(
            f"CREATE VIEW {t} AS SELECT * EXCLUDE (file_row_number), file_row_number AS _pos "
            f"FROM read_parquet('{path}', file_row_number = true)"
        )
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_ordered_job_matches_sql(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    got = JOBS[name](spark, folder)
    con = positioned(folder)
    expected = con.execute(ordered_queries()[name]).fetchall()
    assert [d[0] for d in con.description] == got.columns
    ok, why = rows_equal(got.collect(), expected)
    assert ok, why
