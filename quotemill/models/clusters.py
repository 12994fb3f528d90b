"""K-means clustering of tickers by risk and return."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from quotemill.functions.sql import literal, aliased_columns, with_columns
from quotemill.operators.ordering import with_global_row_number
from quotemill.session import checkpoint

PROFILE_COLUMNS = ("volatility_30d", "return_20d", "sharpe_ratio")
# Maximum fraction of tickers that may still be closer to another cluster's mean at convergence.
CONVERGENCE_TOLERANCE = 0.005
MAX_ITERATIONS = 200
SEED = 7

Centroids = Sequence[Sequence[float]]

_AXES = [f"point[{axis}]" for axis in range(len(PROFILE_COLUMNS))]
_MEAN_POINT = f"array({', '.join(f'avg({axis})' for axis in _AXES)})"


def _with_feature_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    """Add the standardized feature vector ``point``, and return the DataFrame with its row count."""
    stat_exprs = (
        f"array(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), NULL))"
        for name in PROFILE_COLUMNS
    )
    count, *column_stats = df.selectExpr("count(*)", *stat_exprs).first()
    z_scores = (
        f"({name} - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        for name, (mean, stddev) in zip(PROFILE_COLUMNS, column_stats)
    )
    return with_columns(df, point=f"array({', '.join(z_scores)})"), count


def _squared_distances(centroids: Centroids) -> str:
    distances = (
        " + ".join(
            f"pow({axis} - {literal(coord)}, 2)" for axis, coord in zip(_AXES, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distances)})"


def _nearest_centroid_expr(centroids: Centroids) -> str:
    distances = _squared_distances(centroids)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _init_centroids(points: DataFrame, count: int, n_clusters: int) -> Centroids:
    """Return the k-means centroids, or the means of Sharpe ratio quantile buckets if those have a lower cost.

    K-means can converge to a poor local optimum. This ensures the clusters are never worse than the bucketing baseline.
    """
    features = points.select(array_to_vector("point").alias("features"))
    model = KMeans(k=n_clusters, maxIter=30, tol=0.01, seed=SEED).fit(features)

    bucket_size, remainder = divmod(count, n_clusters)
    bucket_expr = f"greatest((place - 1) div {bucket_size + 1}, (place - 1 - {remainder}) div {max(bucket_size, 1)})"
    variance = " + ".join(f"var_pop({axis})" for axis in _AXES)
    ranked, _ = with_global_row_number(points, ["sharpe_ratio", "ticker"])
    buckets = (
        ranked.groupBy(*aliased_columns(band=bucket_expr))
        .agg(*aliased_columns(mean=_MEAN_POINT, cost=f"count(*) * ({variance})"))
        .collect()
    )
    if sum(row.cost for row in buckets) < model.summary.trainingCost:
        return sorted(row.mean for row in buckets)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _refine_centroids(
    points: DataFrame, count: int, centroids: Centroids, n_clusters: int
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm until no cluster is missing and few rows would be reassigned.

    Returns the centroids and the mean of the rows assigned to each. This is needed because MLlib tests convergence on
    centroid movement and may return fewer clusters than requested.
    """
    for _ in range(MAX_ITERATIONS):
        assigned = with_columns(
            points,
            cluster_id=_nearest_centroid_expr(centroids),
            gap=f"array_min({_squared_distances(centroids)})",
        )
        agg_exprs = aliased_columns(
            mean=_MEAN_POINT,
            mixed="min(point) < max(point)",
            farthest="max(struct(gap, point))",
        )
        cluster_stats = sorted(assigned.groupBy("cluster_id").agg(*agg_exprs).collect())
        means = [cluster.mean for cluster in cluster_stats]
        outliers = [cluster.farthest for cluster in cluster_stats if cluster.mixed]
        if len(cluster_stats) < n_clusters and outliers:
            means.append(max(outliers).point)
        elif len(cluster_stats) == len(centroids):
            if (
                assigned.filter(
                    f"cluster_id <> {_nearest_centroid_expr(means)}"
                ).count()
                <= CONVERGENCE_TOLERANCE * count
            ):
                return centroids, means
        centroids = means
    raise ArithmeticError(f"the clusters did not settle in {MAX_ITERATIONS} passes")


def risk_return_clusters(ticker_metrics: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Assign each ticker with all three profile metrics to a cluster, and add its distance from the cluster mean."""
    points, count = _with_feature_vectors(
        checkpoint(ticker_metrics.select("ticker", *PROFILE_COLUMNS).dropna())
    )
    centroids = means = [[0.0] * len(PROFILE_COLUMNS)]
    if count > 1:
        centroids, means = _refine_centroids(
            points, count, _init_centroids(points, count, n_clusters), n_clusters
        )
    return with_columns(
        points, cluster_id=_nearest_centroid_expr(centroids)
    ).selectExpr(
        "ticker",
        *PROFILE_COLUMNS,
        "cluster_id",
        f"sqrt({_squared_distances(means)}[cluster_id]) AS distance",
    )
