"""K-means clustering of stocks by return, risk and liquidity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.functions.bars import is_extreme_move
from barhouse.sources.scratch import materialise

FEATURE_COLUMNS = ("mean_return", "volatility", "log_volume")
MAX_FIT_ATTEMPTS = 10


def stock_profiles(metrics: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute clustering features for each stock with at least ``min_returns`` non-extreme returns."""
    daily_return = F.col("daily_return").cast("double")
    return (
        metrics.where(~is_extreme_move())
        .groupBy("stock_id")
        .agg(
            F.count("*").alias("returns"),
            F.avg(daily_return).alias("mean_return"),
            F.stddev_samp(daily_return).alias("volatility"),
            F.log1p(F.avg(F.greatest("volume_avg_7d", F.lit(0)))).alias("log_volume"),
        )
        .where(F.col("returns") >= min_returns)
        .drop("returns")
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Assign each stock a ``cluster`` using k-means on the standardised features."""
    profiles = materialise(profiles, "stock-profiles")
    effective_k = (
        profiles.select(*FEATURE_COLUMNS).distinct().limit(num_clusters).count()
    )
    if effective_k < 2:
        return profiles.withColumn("cluster", F.lit(0))

    vectors = profiles.withColumn("traits", array_to_vector(F.array(*FEATURE_COLUMNS)))
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    scaled_df = scaler.fit(vectors).transform(vectors)
    return (
        _fit_kmeans_with_retries(scaled_df, effective_k)
        .transform(scaled_df)
        .select(*profiles.columns, "cluster")
    )


def _fit_kmeans_with_retries(df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if the initialisation leads to an empty cluster."""
    for seed in range(MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
        ).fit(df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"each of {MAX_FIT_ATTEMPTS} starts left one of the {num_clusters} clusters empty"
    )
