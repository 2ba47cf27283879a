"""Prediction models trained with Spark ML on per-order features.

* ``review_score_model``: gradient-boosted regression of a review's score on
  its order's delivery, item and payment facts (no review text or score).
* ``late_delivery_model``: gradient-boosted classification, at purchase
  time, of whether an order will arrive after its estimated date.

Both train only on rows outside the held-out split and report the held-out
error next to a naive baseline. Training, testing and scoring each read the
features; ``keep`` may store these rows, so that they are joined only once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.models.features import PURCHASE_TIME_FEATURES, REVIEW_FEATURES, held_out, order_features
from strata.operators.lineage import drop_lineage
from strata.plans.marketplace import Tables

log = logging.getLogger(__name__)

Keep = Callable[[DataFrame], DataFrame]


@dataclass
class Scored:
    predictions: DataFrame
    metrics: dict


def review_score_model(s: Tables, seed: int = 11, keep: Keep = lambda rows: rows) -> Scored:
    """Predict every Silver review's score; metrics hold held-out MSEs."""
    reviews = drop_lineage(s["reviews"]).select("review_id", "order_id", "review_score")
    feats = order_features(s)
    cols = REVIEW_FEATURES
    data = keep(reviews.join(feats.select("order_id", *cols), "order_id", "left").fillna(-1.0, subset=cols))
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(data)
    data = data.withColumn("_held", held_out("review_id"))
    train = data.where(~F.col("_held") & F.col("review_score").isNotNull())
    model = GBTRegressor(
        featuresCol="features", labelCol="review_score", maxIter=30, maxDepth=3, seed=seed
    ).fit(train)
    scored = model.transform(data).withColumn(
        "predicted_score", F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("prediction")))
    )
    mean_score = train.agg(F.avg("review_score")).first()[0]
    test = scored.where(F.col("_held") & F.col("review_score").isNotNull())
    errors = test.agg(
        F.avg((F.col("predicted_score") - F.col("review_score")) ** 2).alias("mse"),
        F.avg((F.lit(mean_score) - F.col("review_score")) ** 2).alias("baseline_mse"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    metrics = {"mse": errors["mse"], "baseline_mse": errors["baseline_mse"], "held_out": errors["n"]}
    log.info("review score model held-out error: %s", metrics)
    return Scored(scored.select("review_id", "predicted_score"), metrics)


def late_delivery_model(s: Tables, seed: int = 13, keep: Keep = lambda rows: rows) -> Scored:
    """Probability that each Silver order arrives after its estimated date,
    from facts known at purchase time; trained on delivered orders."""
    cols = PURCHASE_TIME_FEATURES
    feats = keep(order_features(s).select("order_id", "late_label", *cols))
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    data = data.withColumns(
        {"_held": held_out("order_id"), "label": F.col("late_label").cast("double")}
    )
    train = data.where(~F.col("_held") & F.col("late_label").isNotNull())
    model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, seed=seed).fit(train)
    scored = model.transform(data).withColumn(
        "late_probability", vector_to_array(F.col("probability"))[1]
    )
    test = scored.where(F.col("_held") & F.col("late_label").isNotNull())
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    base_rate = train.agg(F.avg("label")).first()[0]
    metrics = {"held_out_auc": auc, "train_late_rate": base_rate}
    log.info("late delivery model held-out metrics: %s", metrics)
    out = scored.select(
        "order_id",
        F.col("late_probability").cast("double").alias("late_probability"),
        (F.col("late_probability") >= 0.5).alias("predicted_late"),
        F.col("late_label").alias("delivered_late"),
    )
    return Scored(out, metrics)
