"""Clustering of meters by their daily load shape."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.periods import LOCAL_ZONE, to_local_time
from wattledger.operators.groups import exact_median
from wattledger.operators.power import filter_valid_power
from wattledger.sources.folders import materialize
from wattledger.sources.table import Table

HOURS_PER_DAY = 24
MAX_STARTS, MAX_ITERATIONS = 10, 500


def load_shapes(readings: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Return each meter's median power for the 24 local hours as the L2-normalised array `shape`.

    Meters with a missing hour or all-zero medians are dropped.
    """
    hourly = filter_valid_power(readings).withColumn(
        "hour", F.hour(to_local_time("tm", time_zone))
    )
    # Divide by the peak first so that curves differing only in scale become bit-identical.
    return (
        exact_median(hourly, ["meter_id", "hour"], "pwr")
        .groupBy("meter_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(hour, median_pwr))).median_pwr AS curve"
            ),
            F.expr("max(abs(median_pwr)) AS peak"),
        )
        .filter(f"size(curve) = {HOURS_PER_DAY} AND peak > 0")
        .selectExpr("meter_id", "transform(curve, x -> x / peak) AS curve")
        .selectExpr(
            "*", "sqrt(reduce(curve, 0D, (total, x) -> total + x * x)) AS length"
        )
        .selectExpr("meter_id", "transform(curve, x -> x / length) AS shape")
    )


def cluster_shapes(
    shapes: DataFrame, centroids_table: Table, num_clusters: int = 4
) -> DataFrame:
    """Run k-means, store the centroids, and return each meter's `cluster` and centroid `distance`.

    Clusters are numbered from 0, ordered by their minimum `meter_id`. There are fewer than
    `num_clusters` only if there are fewer distinct shapes.
    """
    clustered = _k_means(materialize(shapes, "load-shapes"), num_clusters)
    centroid_sql = ", ".join(f"avg(shape[{hour}])" for hour in range(HOURS_PER_DAY))
    # The aggregate has one row per cluster, so the unpartitioned window and broadcast stay small.
    centroids_table.replace(
        clustered.groupBy("group")
        .agg(
            F.expr(f"array({centroid_sql}) AS centre"),
            F.expr("count(*) AS meters"),
            F.expr("min(meter_id) AS first_meter"),
        )
        .withColumn("cluster", F.row_number().over(Window.orderBy("first_meter")) - 1)
    )
    differences_sql = "zip_with(shape, centre, (x, c) -> x - c)"
    return clustered.join(F.broadcast(centroids_table.read()), "group").selectExpr(
        "meter_id",
        "cluster",
        f"sqrt(reduce({differences_sql}, 0D, (total, d) -> total + d * d)) AS distance",
    )


def _k_means(shapes: DataFrame, num_clusters: int) -> DataFrame:
    """Add the cluster label `group`. Retry with a new seed on empty clusters or non-convergence."""
    k = shapes.select("shape").distinct().limit(num_clusters).count()
    if k < 2:
        return shapes.withColumn("group", F.lit(0))
    points = shapes.withColumn("features", array_to_vector("shape"))
    for attempt in range(MAX_STARTS):
        kmeans = KMeans(
            k=k, seed=attempt, initSteps=2 + attempt, tol=1e-7, maxIter=MAX_ITERATIONS
        )
        model = kmeans.setPredictionCol("group").fit(points)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_non_empty == k and model.summary.numIter < MAX_ITERATIONS:
            return model.transform(points).drop("features")
    raise RuntimeError(
        f"found no settled split into {k} clusters in {MAX_STARTS} starts"
    )
