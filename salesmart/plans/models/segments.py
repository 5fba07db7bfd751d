"""Cluster customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.reports.customers import customer_activity
from salesmart.session import map_concurrently
from salesmart.sources.tables import Location
from salesmart.storage.scratch import materialize, materialize_with_metrics

# Log-transform the features so that a few very large customers do not dominate the clusters.
_FEATURE_EXPRESSIONS = {
    "recency": "log1p(recency_days)",
    "frequency": "ln(order_count)",
    "spend": "log1p(greatest(revenue, 0))",
}
# Training points are binned on a grid with this many cells per standard deviation.
_CELLS_PER_STDDEV = 20


def customer_segments(
    spark: SparkSession, location: Location, segments: int = 5, starts: int = 3
) -> DataFrame:
    """Assign each customer with orders to a k-means segment, using standardized RFM features.

    Centroids are fitted to a fine grid of weighted points whose size does not grow with the number
    of customers. A single initialization can waste centroids on outliers, so the lowest-cost model
    of ``starts`` runs is kept. Each customer is then assigned to the nearest centroid.
    """
    stat_exprs = {
        feature: F.expr(
            f"array(avg({sql}), stddev_pop({sql}), max({sql}) - min({sql}))"
        )
        for feature, sql in _FEATURE_EXPRESSIONS.items()
    }
    activity, stats = materialize_with_metrics(
        customer_activity(spark, location), **stat_exprs
    )

    def standardize(feature: str) -> Column:
        mean, stddev, _ = stats[feature]
        return (F.expr(_FEATURE_EXPRESSIONS[feature]) - mean) / stddev

    scaled_features = [
        standardize(feature) for feature in _FEATURE_EXPRESSIONS if stats[feature][2]
    ]
    if not scaled_features:
        return activity.withColumn("segment", F.lit(0))
    grid_cells = materialize(
        activity.groupBy(
            [F.floor(value * _CELLS_PER_STDDEV) for value in scaled_features]
        )
        .agg(
            F.array([F.avg(value) for value in scaled_features]).alias("centre"),
            F.count("*").alias("n"),
        )
        .select(array_to_vector(F.col("centre")).alias("features"), "n")
    )

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=segments, seed=seed, weightCol="n", predictionCol="segment", tol=1e-2
        )
        return kmeans.fit(grid_cells)

    models = map_concurrently(spark, fit, range(starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    scoring_df = activity.withColumn(
        "features", array_to_vector(F.array(scaled_features))
    )
    return best_model.transform(scoring_df).drop("features")
