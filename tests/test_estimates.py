"""Jobs with allowed error: checked against exact brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.models.predict import review_score_model
from strata.plans import jobs
from strata.plans import marketplace as m


def test_approx_distinct_within_two_percent(spark, sf001):
    approx = jobs.approx_kpi_distinct(spark, sf001).first()
    exact = jobs.kpi_summary(spark, sf001).first()
    for a, e in [
        (approx.approx_customers, exact.total_customers),
        (approx.approx_orders, exact.total_orders),
        (approx.approx_products, exact.total_products),
        (approx.approx_sellers, exact.total_sellers),
    ]:
        assert abs(a - e) <= 0.02 * e


def test_quantiles_rank_error(spark, sf001):
    from strata.plans import analytics as a

    got = {r.customer_state: r for r in jobs.approx_delivery_quantiles(spark, sf001).collect()}
    values = a.delivered_orders(m.silver_tables(spark, sf001, ("orders", "customers"))).select(
        "customer_state", "delivery_days"
    ).toPandas().dropna()
    for state, grp in values.groupby("customer_state"):
        v = np.sort(grp["delivery_days"].to_numpy())
        n = len(v)
        r = got[state]
        assert r.n == n
        tol = max(1, math.ceil(0.01 * n))
        for q, p in ((r.p50, 0.5), (r.p90, 0.9)):
            target = math.ceil(p * n)
            ranks = np.nonzero(v == q)[0] + 1
            assert ranks.size and min(abs(ranks - target)) <= tol


def test_sample_size_and_membership(spark, sf001):
    full = jobs.fact_sales(spark, sf001)
    n = full.count()
    sample = jobs.sample_fact_sales(spark, sf001)
    k = sample.count()
    f = jobs.SAMPLE_FRACTION
    assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert sample.exceptAll(full).count() == 0
    again = jobs.sample_fact_sales(spark, sf001)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, sample.collect()), key=repr)


def test_heavy_hitters_bounds(spark, sf001):
    got = {r.product_id: r.approx_lines for r in jobs.heavy_hitter_products(spark, sf001).collect()}
    items = m.silver_tables(spark, sf001, ("order_items",))["order_items"]
    n = items.count()
    exact = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
    for pid, c in got.items():
        assert exact[pid] >= 0.005 * n and abs(c - exact[pid]) <= 0.005 * n


def test_zip_clusters_fixed_point(spark, sf001):
    out = jobs.zip_clusters(spark, sf001).toPandas()
    cents = jobs.zip_centroids(spark, sf001).select("zip_code_prefix", "lat", "lng").toPandas()
    df = out.merge(cents, on="zip_code_prefix")
    centers = df.groupby("cluster")[["center_lat", "center_lng"]].first()
    means = df.groupby("cluster")[["lat", "lng"]].mean()
    assert np.allclose(centers.to_numpy(), means.to_numpy(), rtol=1e-6, atol=1e-9)
    c = centers.to_numpy()
    pts = df[["lat", "lng"]].to_numpy()
    d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(df)), [list(centers.index).index(k) for k in df["cluster"]]]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert set(out["cluster"]) == set(range(len(centers)))


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_review_model_beats_mean(spark, data_root, folder):
    s = m.silver_tables(spark, f"{data_root}/{folder}")
    scored = review_score_model(s)
    assert scored.metrics["mse"] <= 0.9 * scored.metrics["baseline_mse"], scored.metrics
    preds = scored.predictions.agg(F.min("predicted_score"), F.max("predicted_score"), F.count("*")).first()
    assert 1.0 <= preds[0] <= preds[1] <= 5.0


def test_late_delivery_model_beats_chance(spark, sf001):
    from strata.models.predict import late_delivery_model

    s = m.silver_tables(spark, sf001, ("orders", "order_items", "payments", "sellers", "customers"))
    scored = late_delivery_model(s)
    assert scored.metrics["held_out_auc"] >= 0.7, scored.metrics
    out = scored.predictions.agg(
        F.count("*"), F.count_distinct("order_id"), F.min("late_probability"), F.max("late_probability")
    ).first()
    assert out[0] == out[1] == s["orders"].count()
    assert 0.0 <= out[2] <= out[3] <= 1.0


def test_purchase_time_features_come_from_no_later_time(spark, sf001):
    from strata.models.features import PURCHASE_TIME_FEATURES, order_features

    s = m.silver_tables(spark, sf001, ("orders", "order_items", "payments", "sellers", "customers"))
    later = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_status")
    blank = {c: F.lit(None).cast(s["orders"].schema[c].dataType) for c in later}
    features = order_features(s).select("order_id", *PURCHASE_TIME_FEATURES)
    unknown = order_features({**s, "orders": s["orders"].withColumns(blank)}).select("order_id", *PURCHASE_TIME_FEATURES)
    assert features.exceptAll(unknown).isEmpty()
