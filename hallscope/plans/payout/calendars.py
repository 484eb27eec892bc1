"""Payout by calendar period: machine-day, weekday, day of month and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    dayofmonth,
    inline,
    lit,
    struct,
    try_divide,
    weekday,
)

from hallscope.defaults import MODEL_FAMILY
from hallscope.functions.dates import month_start, format_month
from hallscope.functions.rates import (
    total_bonuses,
    medal_rate,
    rate_columns,
    sum_columns,
)
from hallscope.operators.areas import with_area
from hallscope.operators.grids import (
    PAYOUT_COUNTERS,
    TOTAL_LABEL,
    aggregate_with_totals,
    format_key_label,
)
from hallscope.schemas import COUNTER_COLUMNS, SEAT_KEY, UNIT_DAY_KEY
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import materialize


def unit_bonus_rates(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute the per-spin bonus probabilities and the payout rate of each machine-day.

    A metric is null if the day has no spins or a required counter is missing.
    """
    return Tables(spark, data)["results"].select(
        "result_id",
        *UNIT_DAY_KEY,
        try_divide("bb", "game").alias("bb_prob"),
        try_divide("rb", "game").alias("rb_prob"),
        try_divide(total_bonuses(), "game").alias("total_prob"),
        medal_rate().alias("medal_rate"),
    )


def weekday_rate(spark: SparkSession, data: TableSource) -> DataFrame:
    """Aggregate play volume, payout and bonus odds by hall and weekday (Monday is 0).

    Shows whether a hall pays less on its busy days.
    """
    return (
        Tables(spark, data)["results"]
        .groupBy("hall_id", "play_date")
        .agg(count("*").alias("n_results"), *sum_columns(*COUNTER_COLUMNS))
        .groupBy("hall_id", weekday("play_date").alias("weekday"))
        .agg(count("*").alias("n_days"), *sum_columns("n_results", *COUNTER_COLUMNS))
        .withColumns(
            {"mean_medals": col("medals") / col("n_results"), **rate_columns()}
        )
        .drop("bb", "rb")
    )


def model_day_wide(spark: SparkSession, data: TableSource) -> DataFrame:
    """Pivot the payout rate by hall and model into one column per day of month.

    Unlike the report sheets, this covers all models and dates and has the same schema for every hall,
    which suits a dashboard. A day without play is null, never 0.
    """
    tables = Tables(spark, data)
    day = dayofmonth("play_date").alias("day")
    daily_sums = (
        tables["results"]
        .groupBy("hall_id", "model_id", day)
        .agg(*sum_columns(*PAYOUT_COUNTERS))
    )
    cells = aggregate_with_totals(
        tables.with_model(tables.of_known_halls(daily_sums)), ["model_name"], "day"
    )
    pivot_label = coalesce(
        concat(lit("day_"), col("day").cast("string")), lit("all_days")
    )
    return (
        cells.withColumn("heading", pivot_label)
        .groupBy("hall_id", "model_name")
        .pivot("heading", [*(f"day_{day_no}" for day_no in range(1, 32)), "all_days"])
        .agg(F.max(medal_rate()))
        .withColumn("model_name", format_key_label("model_name"))
        .withColumnRenamed("model_name", "model_label")
    )


def island_month_rate(
    spark: SparkSession, data: TableSource, *, family: str = MODEL_FAMILY
) -> DataFrame:
    """Aggregate payout by island (bank of machines) and calendar month, with totals.

    Shows where on the floor a hall places its high settings over the long term.
    """
    tables = Tables(spark, data)
    family_results = tables.of_family(tables["results"], family)
    monthly_sums = family_results.groupBy(*SEAT_KEY, month_start().alias("month")).agg(
        *sum_columns(*PAYOUT_COUNTERS)
    )
    sums_with_area = with_area(
        materialize(monthly_sums), tables["halls"], tables["area_maps"]
    )
    return aggregate_with_totals(sums_with_area, ["area"], "month").select(
        "hall_id",
        format_key_label("area").alias("area_label"),
        format_key_label(format_month("month")).alias("month_label"),
        *PAYOUT_COUNTERS,
        medal_rate().alias("medal_rate"),
    )


def prefecture_rate_rollup(spark: SparkSession, data: TableSource) -> DataFrame:
    """Roll up monthly payout and bonus odds to the hall, prefecture and country levels.

    The higher levels are benchmarks for a hall's own metrics. All rates are computed from summed counters.
    """
    tables = Tables(spark, data)

    def build_scope(kind: str, scope_id, name):
        return struct(
            lit(kind).alias("scope_kind"),
            scope_id.alias("scope_id"),
            name.alias("scope_name"),
        )

    scopes = array(
        build_scope("hall", col("hall_id"), col("hall_name")),
        build_scope("prefecture", col("prefecture_id"), col("prefecture_name")),
        build_scope("country", lit(0), lit(TOTAL_LABEL)),
    )
    return (
        tables["results"]
        .groupBy("hall_id", month_start().alias("month"))
        .agg(count("*").alias("n_results"), *sum_columns(*COUNTER_COLUMNS))
        .join(tables["halls"], "hall_id")
        .join(tables["prefectures"], "prefecture_id")
        .select(
            format_month("month").alias("month"),
            inline(scopes),
            "n_results",
            *COUNTER_COLUMNS,
        )
        .groupBy("month", "scope_kind", "scope_id", "scope_name")
        .agg(count("*").alias("n_halls"), *sum_columns("n_results", *COUNTER_COLUMNS))
        .withColumns(rate_columns())
        .drop("bb", "rb")
    )
