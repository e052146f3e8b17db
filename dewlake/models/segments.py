"""Market segments: clusters of products with similar price, rating, popularity and recommendation rate."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewlake.layer import Layer
from dewlake.reports.totals import compute_product_stats
from dewlake.session import run_concurrently
from dewlake.sources.scratch import materialize


def product_segments(
    silver: Layer, num_segments: int = 5, num_starts: int = 3
) -> DataFrame:
    """Assign each priced and reviewed product to one of `num_segments` k-means clusters.

    Price and review count are log-transformed, and all four features are standardised to carry equal weight. K-means
    can converge to a poor local optimum, so it runs with `num_starts` seeds and the lowest-cost model is kept.
    """
    product_stats = compute_product_stats(silver).filter(F.col("price").isNotNull())
    products = materialize(
        product_stats.select(
            "product_id", "price", "avg_rating", "review_count", "thumb_share"
        )
    )
    features = [
        F.log1p("price"),
        F.col("avg_rating"),
        F.log1p("review_count"),
        F.col("thumb_share"),
    ]
    feature_stats = products.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in features)
    ).collect()[0]
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(features, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return products.withColumn("segment", F.lit(0))

    features_df = products.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = (
        KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment")
        for seed in range(num_starts)
    )
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
