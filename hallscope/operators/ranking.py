"""Compute exact ranks within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, spark_partition_id, struct, when

from hallscope.functions import ColumnOrName, as_column
from hallscope.operators.skew import apply_by_group_size
from hallscope.session import get_max_group_rows, get_shuffle_partitions
from hallscope.storage import materialize

SortOrder = Sequence[ColumnOrName]


def nulls_last(*keys: ColumnOrName) -> list[Column]:
    """Build a sort order for :func:`with_ranks` that ranks null keys last instead of leaving them unranked."""
    return [sort_col for key in keys for sort_col in (isnull(key), as_column(key))]


def sort_key(order: SortOrder) -> Column:
    """Pack the sort columns into a struct that preserves their ordering and works as a null-safe join key."""
    return struct(
        *(
            as_column(sort_col).alias(f"part{index}")
            for index, sort_col in enumerate(order)
        )
    )


def with_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    max_group_size: int | None = None,
    /,
    **orders: SortOrder,
) -> DataFrame:
    """Add one rank column per keyword argument: one plus the number of rows in the group that sort lower.

    Each keyword lists the columns to sort by, ascending. Ties share a rank, so an order ending in a
    unique column yields row numbers. Rows whose first sort value is null get a null rank and are not counted.
    Group sizes are counted first, unless ``max_group_size`` guarantees that every group fits in one task.
    """
    if max_group_size is not None and max_group_size <= get_max_group_rows(
        df.sparkSession
    ):
        return _rank_with_window(df, group_cols, orders)
    ranked = apply_by_group_size(
        df,
        group_cols,
        ordinary=lambda subset: _rank_with_window(subset, group_cols, orders),
        oversized=lambda subset: _rank_distributed(subset, group_cols, orders),
    )
    return ranked.select(*df.columns, *orders)


def _rank_with_window(
    df: DataFrame, group_cols: Sequence[str], orders: Mapping[str, SortOrder]
) -> DataFrame:
    ranks = {}
    for rank_col, order in orders.items():
        primary_key, *tiebreakers = map(as_column, order)
        window = Window.partitionBy(*group_cols).orderBy(
            primary_key.asc_nulls_last(), *tiebreakers
        )
        ranks[rank_col] = when(primary_key.isNotNull(), F.rank().over(window)).cast(
            "bigint"
        )
    return df.withColumns(ranks)


def _rank_distributed(
    df: DataFrame, group_cols: Sequence[str], orders: Mapping[str, SortOrder]
) -> DataFrame:
    ranked = df
    for rank_col, order in orders.items():
        keys = df.filter(as_column(order[0]).isNotNull()).select(
            *group_cols, sort_key(order).alias("_key")
        )
        ranks = materialize(
            _rank_distinct_keys(keys, group_cols).withColumnRenamed("_rank", rank_col)
        )
        ranked = (
            ranked.withColumn("_key", sort_key(order))
            .join(ranks, [*group_cols, "_key"], "left")
            .drop("_key")
        )
    return ranked


def _rank_distinct_keys(keys: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ``_rank`` of each distinct ``_key`` within its group.

    Duplicate keys are aggregated before the shuffle, and the distinct keys are range-partitioned.
    A rank adds the group's row count in earlier partitions to the preceding rows in the key's own partition.
    Spark samples the range boundaries, so the partitions are materialized to keep both sums consistent.
    """

    def count_preceding_rows(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum("_rows").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("_rows")

    range_cols = [*group_cols, "_range"]
    key_counts = materialize(
        keys.groupBy(*group_cols, "_key")
        .agg(count("*").alias("_rows"))
        .repartitionByRange(
            get_shuffle_partitions(keys.sparkSession), *group_cols, "_key"
        )
        .withColumn("_range", spark_partition_id())
    )
    offsets = (
        key_counts.groupBy(*range_cols)
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *range_cols, count_preceding_rows(group_cols, "_range").alias("_offset")
        )
    )
    rank = 1 + col("_offset") + count_preceding_rows(range_cols, "_key")
    return key_counts.join(offsets, range_cols).select(
        *group_cols, "_key", rank.alias("_rank")
    )
