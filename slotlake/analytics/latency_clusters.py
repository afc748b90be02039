"""Cluster sentries as fast, medium or slow by their lag behind each vote's first observation."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, log1p

from slotlake.analytics.sentries import SENTRY_KEY, compute_vote_lags
from slotlake.operators.percentiles import compute_exact_percentiles
from slotlake.session import materialize
from slotlake.sources import feeds
from slotlake.sources.reader import Sources

LAG_PERCENTILES = {"p50_lag_ms": 50, "p90_lag_ms": 90}
CLUSTERS = 3

_SEEDS = range(20)
_NUM_PARTITIONS = 8


def assign_latency_clusters(
    profiles: DataFrame, max_clusters: int = CLUSTERS
) -> DataFrame:
    """Add ``cluster`` using k-means on log-transformed lags, numbered from 0 for the fastest.

    Lags span orders of magnitude; without the log, one stalled sentry would form its own cluster.
    """
    num_clusters = (
        profiles.select(*LAG_PERCENTILES).distinct().limit(max_clusters).count()
    )
    if num_clusters < 2:
        return profiles.withColumn("cluster", lit(0))
    log_lags = array(*(log1p(name) for name in LAG_PERCENTILES))
    features = profiles.withColumn("features", array_to_vector(log_lags))
    # Seeded initialization depends on row layout, so partition and sort by value for determinism.
    training = features.repartition(
        _NUM_PARTITIONS, *LAG_PERCENTILES
    ).sortWithinPartitions(*LAG_PERCENTILES)
    model = _fit_kmeans(training, num_clusters)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    speed_rank = array(
        *(lit(sorted(centroids).index(centroid)) for centroid in centroids)
    )
    cluster = speed_rank[col("prediction")].alias("cluster")
    return model.transform(features).select(*profiles.columns, cluster)


def sentry_latency_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each sentry's p50 and p90 lag and its latency cluster across all networks."""
    lags = compute_vote_lags(Sources(spark, source_dir).read(feeds.VOTE_SIGHTINGS))
    profiles = compute_exact_percentiles(lags, SENTRY_KEY, "lag", LAG_PERCENTILES)
    return assign_latency_clusters(materialize(profiles))


def _fit_kmeans(features: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed if any cluster is empty."""
    for seed in _SEEDS:
        model = KMeans(k=num_clusters, seed=seed, maxIter=300, tol=1e-9).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"k-means found no {num_clusters} clusters in {len(_SEEDS)} starts"
    )
