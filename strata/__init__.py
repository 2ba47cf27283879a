"""strata: raw marketplace exports to a warehouse star schema on Spark.

Layers (Bronze, validation, Silver, business, Gold) are built from generic
DataFrame operators in ``strata.operators`` and column functions in
``strata.functions``; ``strata.plans.jobs`` holds the runnable jobs.
"""
