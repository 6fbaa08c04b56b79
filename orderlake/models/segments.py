"""Segment customers by recency, frequency and lifetime value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.checkpoints import materialize_with_metrics
from orderlake.functions.numbers import finite_or_null
from orderlake.session import run_concurrently

MEASURES = ("recency_days", "order_count", "lifetime_value")


def customer_segments(
    customers: DataFrame, num_segments: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Add a zero-based `segment` to the output of `reports.customers.compute_rfm_metrics`.

    Runs k-means on log-transformed, standardised metrics so that an outlier such as a marketplace
    account does not form its own cluster. Uses the restart with the lowest training cost.
    """
    log_features = {
        name: F.log1p(F.greatest(finite_or_null(F.col(name)), F.lit(0)))
        for name in MEASURES
    }
    customers, stats = materialize_with_metrics(
        customers,
        size=F.count("*"),
        **{f"mean_{name}": F.avg(value) for name, value in log_features.items()},
        **{
            f"deviation_{name}": F.stddev_pop(value)
            for name, value in log_features.items()
        },
    )
    if not stats["size"]:
        return customers.withColumn("segment", F.lit(0))

    scaled_features = [
        (value - stats[f"mean_{name}"]) / (stats[f"deviation_{name}"] or 1.0)
        for name, value in log_features.items()
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(scaled_features))
    )
    estimators = [
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        )
        for seed in range(num_restarts)
    ]
    models = run_concurrently(
        customers.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
