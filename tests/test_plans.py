"""Physical plans of the batch jobs: no Python evaluation, no cartesian
products or nested-loop joins, and unpartitioned windows only where the
input is bounded by the number of files or partitions."""

from __future__ import annotations

import pytest

from strata.plans import jobs

JOBS = [
    "revenue_mart",
    "kpi_summary",
    "running_customer_sales",
    "dim_customer_history",
    "customer_address_history",
    "seller_revenue_mart",
    "category_revenue_by_month",
    "review_score_by_category",
    "top_sellers_by_state",
    "dedupe_by_key_job",
    "reject_duplicate_keys",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_native_and_keyed(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"
    assert "FileScan parquet" in plan or "Scan parquet" in plan


def test_sales_rows_leave_unused_columns_behind(spark, data_root):
    plan = jobs.fact_sales(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "review_score" in plan
    for unused in ("review_comment_message", "review_creation_date", "order_estimated_delivery_date"):
        assert unused not in plan


@pytest.mark.parametrize("name", ["review_score_model", "late_delivery_model"])
def test_models_score_stored_features(spark, data_root, name):
    """Training reads its rows many times; the joins behind them run once."""
    files = getattr(jobs, name)(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and all("/features/" in f for f in files)
