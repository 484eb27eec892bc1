"""Deterministic k-means clustering.

Spark's k-means initialises by sampling each partition, so its result depends on the file layout, and
it may return fewer clusters than requested. Here the caller supplies the initial grouping, each
iteration is a single aggregation that returns one row per cluster, and empty clusters are reseeded.
"""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    count,
    count_if,
    desc,
    from_json,
    get,
    lit,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from hallscope.storage import materialize

Centres = list[list[float]]


def _mean_vector(features_col: str, n_features: int) -> Column:
    return array(*(avg(get(features_col, index)) for index in range(n_features))).alias(
        "mean"
    )


def _distances_to_centres(features_col: str, centres: Centres) -> Column:
    def euclidean_distance(centre: Column) -> Column:
        squared_diffs = zip_with(features_col, centre, lambda x, y: (x - y) * (x - y))
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    return transform(
        from_json(lit(json.dumps(centres)), "array<array<double>>"), euclidean_distance
    )


def _nearest_centre(features_col: str, centres: Centres) -> Column:
    distances = _distances_to_centres(features_col, centres)
    return array_position(distances, array_min(distances)).cast("int") - 1


def _reassign_clusters(
    df: DataFrame, features_col: str, centres: Centres, assignment: Column | None
) -> list[Row]:
    """Assign each row to its nearest centre and collect statistics for the non-empty clusters, in order.

    ``n_moved`` counts the rows whose cluster differs from the previous ``assignment``. ``outlier`` is
    the cluster's farthest point and its distance, or null if all its points are identical.
    """
    nearest = _nearest_centre(features_col, centres)
    farthest = F.max(
        struct(array_min(_distances_to_centres(features_col, centres)), features_col)
    )
    clusters = df.groupBy(nearest.alias("number")).agg(
        _mean_vector(features_col, len(centres[0])),
        count("*").alias("n_rows"),
        count_if(lit(True) if assignment is None else assignment != nearest).alias(
            "n_moved"
        ),
        when(F.min(features_col) != F.max(features_col), farthest).alias("outlier"),
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.number)


def with_clusters(
    df: DataFrame,
    features_col: str,
    n_features: int,
    seed: str,
    k: int,
    tolerance: float = 0.01,
    max_iterations: int = 100,
) -> DataFrame:
    """Cluster arrays of ``n_features`` doubles, adding ``cluster_no`` and the ``distance`` to the cluster's mean.

    The initial centres are the means of the ``k`` largest groups in the ``seed`` column. The algorithm
    converges once the fraction of rows nearer to another cluster's mean than to their own is at most
    ``tolerance``, and raises ``RuntimeError`` if that takes more than ``max_iterations``.
    The result has ``k`` non-empty clusters unless there are fewer than ``k`` distinct points.
    """
    df = materialize(df)
    seed_groups = df.groupBy(seed).agg(
        count("*").alias("n_rows"), _mean_vector(features_col, n_features)
    )
    centres = [
        group.mean for group in seed_groups.orderBy(desc("n_rows"), seed).head(k)
    ]
    if not centres:
        return df.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})

    # Invariant: whenever assignment is set, the centres are the means of its clusters.
    assignment = None
    for _ in range(max_iterations):
        clusters = _reassign_clusters(df, features_col, centres, assignment)
        moved_fraction = sum(cluster.n_moved for cluster in clusters) / sum(
            cluster.n_rows for cluster in clusters
        )
        if assignment is not None and moved_fraction <= tolerance:
            distance = get(_distances_to_centres(features_col, centres), "cluster_no")
            return df.withColumn("cluster_no", assignment).withColumn(
                "distance", distance
            )
        means = [cluster.mean for cluster in clusters]
        outliers = [cluster.outlier for cluster in clusters if cluster.outlier]
        if len(clusters) < k and outliers:
            centres, assignment = [*means, max(outliers)[features_col]], None
        else:
            centres, assignment = means, _nearest_centre(
                features_col, [centres[cluster.number] for cluster in clusters]
            )
    raise RuntimeError(
        f"the clusters did not settle within {max_iterations} iterations"
    )
