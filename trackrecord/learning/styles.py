"""Cluster models into trading styles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.reports.holdings import book_exposures
from trackrecord.sources.scratch import materialize

STYLE_FEATURES = ["gross", "net", "turnover"]


def model_style_clusters(
    positions: DataFrame, benchmark: str, num_styles: int = 4, restarts: int = 3
) -> DataFrame:
    """Return each model's mean gross exposure, net exposure and turnover, and its k-means ``style`` cluster.

    Features are standardised first. K-means can converge to a poor local optimum, so it runs ``restarts``
    times and the lowest-cost fit is used.
    """
    exposures = book_exposures(
        positions.filter(F.col("model_id") != benchmark)
    ).groupBy("model_id")
    features = exposures.agg(
        F.avg("gross").alias("gross"),
        F.avg("net").alias("net"),
        F.avg("traded").alias("turnover"),
    )
    features = materialize(
        VectorAssembler(inputCols=STYLE_FEATURES, outputCol="traits").transform(
            features
        )
    )
    if features.isEmpty():
        return features.select("model_id", *STYLE_FEATURES, F.lit(0).alias("style"))

    scaled = (
        StandardScaler(inputCol="traits", outputCol="features", withMean=True)
        .fit(features)
        .transform(features)
    )
    fits = [
        KMeans(
            k=num_styles, seed=seed, maxIter=100, tol=1e-4, predictionCol="style"
        ).fit(scaled)
        for seed in range(restarts)
    ]
    best_fit = min(fits, key=lambda fit: fit.summary.trainingCost)
    return best_fit.transform(scaled).select("model_id", *STYLE_FEATURES, "style")
