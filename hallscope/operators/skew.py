"""Partitioning helpers for mitigating data skew."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, isnull, struct, zeroifnull

from hallscope.schemas import SEAT_KEY
from hallscope.session import get_max_group_rows
from hallscope.storage import materialize

Transformation = Callable[[DataFrame], DataFrame]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the DataFrame has fewer partitions than that.

    Use this for rows that are expensive to process relative to their stored size, such as highly compressed pages.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def _compute_num_partitions(spark: SparkSession, n_rows: int) -> int:
    return max(
        math.ceil(n_rows / get_max_group_rows(spark)),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_row_count(
    df: DataFrame, n_rows: int, partition_cols: Sequence[str]
) -> DataFrame:
    """Hash-partition by ``partition_cols``, scaling the partition count with ``n_rows`` to bound the rows per task."""
    return df.repartition(
        _compute_num_partitions(df.sparkSession, n_rows), *partition_cols
    )


def join_range_partitioned(
    df: DataFrame, n_rows: int, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner-join ``n_rows`` rows to a ``lookup`` with few rows per key, producing range partitions of bounded size.

    Unless the lookup is small enough to broadcast, a regular join would need a hash shuffle before the
    range partitioning. Unioning both sides first takes a single shuffle regardless of size.
    """
    lookup_struct = struct(*lookup.drop(*join_keys).columns).alias("_match")
    unioned = df.unionByName(
        lookup.dropna(subset=join_keys).select(*join_keys, lookup_struct),
        allowMissingColumns=True,
    )
    return (
        unioned.repartitionByRange(
            _compute_num_partitions(df.sparkSession, n_rows), *join_keys
        )
        .withColumn(
            "_matches", collect_list("_match").over(Window.partitionBy(*join_keys))
        )
        .filter(isnull("_match"))
        .select(*df.columns, inline("_matches"))
    )


def repartition_by_hall(df: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
    """Repartition by hall into partitions of bounded size, so aggregations within a hall need no further shuffle.

    If any hall is too large for one task, partition by seat instead; aggregations across seats then shuffle again.
    Hall sizes are counted from ``df``, or from ``sized_by`` if given: a cheaper scan with a similar row count.
    """
    hall_counts = (df if sized_by is None else sized_by).groupBy("hall_id").count()
    n_rows, max_hall_rows = hall_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    return repartition_by_row_count(
        df,
        n_rows,
        (
            ["hall_id"]
            if max_hall_rows <= get_max_group_rows(df.sparkSession)
            else SEAT_KEY
        ),
    )


def apply_by_group_size(
    df: DataFrame,
    group_cols: Sequence[str],
    ordinary: Transformation,
    oversized: Transformation,
    max_rows: int | None = None,
) -> DataFrame:
    """Apply ``ordinary`` to the groups that fit in one task and ``oversized`` to the rest.

    Group sizes come from a count that reads only the grouping columns. Most runs find no oversized
    group, so that count is the only overhead. ``max_rows`` overrides the session's limit.
    """
    is_oversized = col("count") > (max_rows or get_max_group_rows(df.sparkSession))
    oversized_groups = (
        df.groupBy(*group_cols).count().filter(is_oversized).drop("count")
    )
    if oversized_groups.isEmpty():
        return ordinary(df)
    oversized_groups = materialize(oversized_groups)
    ordinary_df = ordinary(df.join(oversized_groups, list(group_cols), "left_anti"))
    oversized_df = oversized(
        materialize(df.join(oversized_groups, list(group_cols), "left_semi"))
    )
    return ordinary_df.unionByName(oversized_df)
