"""Clustering of sites by weekday hourly profile into usage types such as commuter, leisure and mixed use."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from velotally.functions.arrays import array_sum
from velotally.functions.periods import END_HOUR, FIRST_HOUR, hour_of_day
from velotally.operators.ranking import compute_cumulative_counts
from velotally.operators.staging import filter_daytime, filter_weekdays
from velotally.storage.scratch import materialize

PEAK_HOURS = (7, 8, 17, 18)

_N_HOURS = END_HOUR - FIRST_HOUR
_MAX_PASSES = 1_000
_CONVERGENCE_THRESHOLD = 0.01

Centroids = dict[int, list[float]]


def build_weekday_profiles(staged: DataFrame) -> DataFrame:
    """Compute each site's ``profile``: its mean weekday count per daytime hour, normalized to sum to 1.

    Sites with a missing hour or no traffic are dropped.
    """
    hourly_means = sort_array(collect_list(struct("hour", "level")))["level"]
    return (
        filter_daytime(filter_weekdays(staged))
        .where(col("site_id").isNotNull())
        .groupBy("site_id", hour_of_day(col("start_time")).alias("hour"))
        .agg(avg("count_value").alias("level"))
        .groupBy("site_id")
        .agg(hourly_means.alias("levels"))
        .withColumn("total", array_sum(col("levels"), "double"))
        .where((size("levels") == _N_HOURS) & (col("total") > 0))
        .select(
            "site_id",
            transform("levels", lambda hourly_mean: hourly_mean / col("total")).alias(
                "profile"
            ),
        )
        .withColumn(
            "peak_share", sum(col("profile")[hour - FIRST_HOUR] for hour in PEAK_HOURS)
        )
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = 3) -> DataFrame:
    """Assign each site a ``cluster_no`` and compute its ``distance`` from that cluster's centroid.

    Runs k-means initialized with equal-sized groups ordered by ``peak_share``, which each iteration can only
    improve on. Spark ML's k-means does not accept a custom initialization, and its random one depends on the
    partitioning of the input.
    """
    sites = materialize(profiles, "profiles")
    n_clusters = min(n_clusters, sites.select("profile").distinct().count())
    quantile_bucket = floor((col("n_at_most") - 1) * n_clusters / col("n_in_group"))
    initial_assignments = compute_cumulative_counts(
        sites, [], ["peak_share", "site_id"]
    ).select("site_id", quantile_bucket.alias("start"))
    sites = materialize(sites.join(initial_assignments, "site_id"), "started_profiles")
    cluster, centroids = (
        _run_kmeans(sites, col("start"), n_clusters)
        if n_clusters
        else (col("start"), {})
    )
    return sites.withColumn("cluster_no", cluster).select(
        "site_id",
        "peak_share",
        "cluster_no",
        sqrt(_distance_to_assigned_centroid(col("cluster_no"), centroids)).alias(
            "distance"
        ),
    )


def _run_kmeans(
    sites: DataFrame, cluster: Column, n_clusters: int
) -> tuple[Column, Centroids]:
    """Reassign sites to their nearest centroid until convergence, and return the assignments and centroids.

    An empty cluster is reinitialized from the site that is farthest from its assigned centroid.
    """
    centroids, _ = _update_centroids(sites, cluster, cluster)
    for _ in range(_MAX_PASSES):
        empty_clusters = set(range(n_clusters)) - set(centroids)
        if empty_clusters:
            centroids[min(empty_clusters)] = (
                sites.orderBy(
                    _distance_to_assigned_centroid(cluster, centroids).desc(), "site_id"
                )
                .first()
                .profile
            )
        new_cluster = _nearest_cluster(centroids)
        new_centroids, reassigned_fraction = _update_centroids(
            sites, cluster, new_cluster
        )
        if not empty_clusters and reassigned_fraction <= _CONVERGENCE_THRESHOLD:
            return cluster, centroids
        cluster, centroids = new_cluster, new_centroids
    raise ArithmeticError(f"The clusters did not settle in {_MAX_PASSES} passes.")


def _update_centroids(
    sites: DataFrame, old_cluster: Column, new_cluster: Column
) -> tuple[Centroids, float]:
    """Return the centroid of each non-empty new cluster, and the fraction of sites that were reassigned."""
    cluster_stats = (
        sites.withColumns({"old": old_cluster, "new": new_cluster})
        .groupBy("new")
        .agg(
            array(*(avg(col("profile")[hour]) for hour in range(_N_HOURS))).alias(
                "centre"
            ),
            count("*").alias("n_sites"),
            count_if(col("old") != col("new")).alias("n_moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.n_moved for row in cluster_stats) / sum(
        row.n_sites for row in cluster_stats
    )
    return {row.new: row.centre for row in cluster_stats}, reassigned_fraction


def _nearest_cluster(centroids: Centroids) -> Column:
    candidates = [
        struct(
            _squared_distance(centroid), lit(cluster_no).cast("bigint").alias("number")
        )
        for cluster_no, centroid in centroids.items()
    ]
    return array_min(array(*candidates))["number"]


def _distance_to_assigned_centroid(cluster: Column, centroids: Centroids) -> Column:
    cases = [
        when(cluster == cluster_no, _squared_distance(centroid))
        for cluster_no, centroid in centroids.items()
    ]
    return coalesce(*cases, lit(None).cast("double"))


def _squared_distance(centroid: list[float]) -> Column:
    return array_sum(
        zip_with("profile", lit(centroid), lambda x, mean: (x - mean) * (x - mean)),
        "double",
    )
