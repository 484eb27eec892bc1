"""Cluster halls by the days on which their payout is high."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    lit,
    when,
)

from hallscope.functions.dates import day_last_digit
from hallscope.functions.rates import payout_ratio, sum_columns
from hallscope.operators.clustering import with_clusters
from hallscope.sources.tables import TableSource, Tables

_DIGITS = range(10)


def hall_profile_clusters(
    spark: SparkSession, data: TableSource, *, n_clusters: int = 4
) -> DataFrame:
    """Cluster halls by profile: the payout ratio for each last digit of the date, minus the hall's overall ratio.

    Halls in the same cluster hold their events on the same days. The clustering is deterministic.
    """
    baseline_ratio = payout_ratio(F.sum("medals"), F.sum("game"))
    lifts = [
        coalesce(
            F.max(when(col("digit") == digit, payout_ratio())) - baseline_ratio,
            lit(0.0),
        )
        for digit in _DIGITS
    ]
    profiles = (
        Tables(spark, data)["results"]
        .filter(col("game") > 0)
        .dropna(subset=["medals"])
        .groupBy("hall_id", day_last_digit().alias("digit"))
        .agg(*sum_columns("game", "medals"))
        .groupBy("hall_id")
        .agg(array(*lifts).alias("profile"))
        .withColumn(
            "best_digit",
            array_position("profile", array_max("profile")).cast("int") - 1,
        )
        .withColumn("best_lift", array_max("profile"))
    )
    return with_clusters(
        profiles, "profile", len(_DIGITS), seed="best_digit", k=n_clusters
    ).drop("profile")
