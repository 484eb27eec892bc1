"""Per-model summaries from mergeable sketches, whose size does not grow with the number of results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)
from pyspark.sql.group import GroupedData

from hallscope.functions.dates import month_start, format_month
from hallscope.functions.rates import sum_columns
from hallscope.operators.grids import format_key_label
from hallscope.schemas import SEAT_KEY
from hallscope.sources.tables import TableSource, Tables

PERCENTILES = (5, 25, 50, 75, 95)

# A percentile's rank error is at most its group's row count divided by this value.
_PERCENTILE_ACCURACY = 400
# HyperLogLog sketches use 2**14 registers, for a standard error below 1%.
_LOG_REGISTERS = 14


def _group_by_month_and_overall(df: DataFrame) -> GroupedData:
    return df.groupingSets([["model_id", "month"], ["model_id"]], "model_id", "month")


def medal_quantiles_approx(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute approximate percentiles of net medals per played machine-day for each model, by month and overall.

    They show a model's volatility, which its payout rate does not. Every percentile is an observed
    value, not an interpolation.
    """
    played_results = (
        Tables(spark, data)["results"].filter(col("game") > 0).dropna(subset=["medals"])
    )
    percentiles = percentile_approx(
        "medals", [pct / 100 for pct in PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        _group_by_month_and_overall(played_results.withColumn("month", month_start()))
        .agg(count("*").alias("n_results"), percentiles.alias("percentiles"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(PERCENTILES)), "percentiles")).alias(
                "pct", "medals_at"
            ),
        )
        .select(
            "model_id",
            format_key_label(format_month("month")).alias("month_label"),
            "pct",
            "n_results",
            "medals_at",
        )
    )


def distinct_units_approx(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute approximate distinct counts of seats and halls for each model, by month and overall.

    Shows models being rolled out and retired. The overall count merges the monthly sketches, so each
    seat is counted only once.
    """
    sketch_inputs = {"n_units": xxhash64(*SEAT_KEY), "n_halls": col("hall_id")}
    monthly_sketches = (
        Tables(spark, data)["results"]
        .groupBy("model_id", month_start().alias("month"))
        .agg(
            count("*").alias("n_results"),
            *(
                hll_sketch_agg(value, _LOG_REGISTERS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    return (
        _group_by_month_and_overall(monthly_sketches)
        .agg(
            *sum_columns("n_results"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
        .select(
            "model_id",
            format_key_label(format_month("month")).alias("month_label"),
            "n_results",
            *sketch_inputs,
        )
    )
