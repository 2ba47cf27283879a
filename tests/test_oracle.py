"""Jobs whose result does not depend on file order, against reference SQL."""

from __future__ import annotations

import pytest

from strata.plans import jobs
from strata.plans.oracle import oracle_queries
from tests.compare import duck, rows_equal

JOBS = {
    "extract_sources": jobs.extract_sources,
    "add_lineage": jobs.add_lineage_job,
    "drop_lineage": jobs.drop_lineage_job,
    "sink_parquet": jobs.sink_parquet,
    "reject_critical_nulls": jobs.reject_critical_nulls,
    "reject_duplicate_rows": jobs.reject_duplicate_rows,
    "strip_strings": jobs.strip_strings,
    "payment_type_mix": jobs.payment_type_mix,
    "seller_revenue_mart": jobs.seller_revenue_mart,
    "dim_seller": jobs.dim_seller,
    "dim_geolocation": jobs.dim_geolocation,
    "zip_centroids": jobs.zip_centroids,
    "coerce_timestamps": jobs.coerce_timestamps,
    "coerce_numerics": jobs.coerce_numerics,
    "join_product_translation": jobs.join_product_translation,
    "validate_tables": jobs.validate_tables,
    "records_rejected": jobs.records_rejected,
    "bronze_layer": jobs.bronze_layer,
    "sink_rejects": jobs.sink_rejects,
    "heavy_hitter_products": jobs.heavy_hitter_products,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, folder, name):
    sql = oracle_queries()[name]
    got = JOBS[name](spark, folder)
    con = duck(folder)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert got.columns == cols
    ok, why = rows_equal(got.collect(), expected)
    assert ok, why
