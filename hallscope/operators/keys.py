"""Deduplication by key and surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from hallscope.functions import ColumnOrName


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``, which must be a total order.

    Spark also applies this limit before the shuffle, so even a heavily skewed key shuffles only
    one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_turn", row_number).filter(col("_turn") == 1).drop("_turn")


def with_surrogate_keys(
    df: DataFrame, id_col: str, key_cols: Sequence[str], id_offset: int, n_buckets: int
) -> DataFrame:
    """Assign unique ids to n rows with distinct keys, from ``id_offset + 1`` to at most ``id_offset + n * n_buckets``.

    Rows are hash-bucketed by key, and each bucket draws ids from its own residue class modulo ``n_buckets``.
    Buckets are numbered independently, the ids are nearly contiguous, and task retries produce the same ids.
    """
    row_index = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*key_cols))
        .cast("bigint")
        - 1
    )
    return (
        df.withColumn("_lane", pmod(xxhash64(*key_cols), lit(n_buckets)))
        .withColumn(id_col, row_index * n_buckets + col("_lane") + 1 + id_offset)
        .drop("_lane")
    )
