"""Analyses of whether a machine's recent medal totals predict its next day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    date_add,
    datediff,
    row_number,
    unix_date,
    zeroifnull,
)

from hallscope.defaults import MODEL_FAMILY, RUN_DATE
from hallscope.functions.dates import Period
from hallscope.functions.rates import sum_columns
from hallscope.operators.areas import assign_seat_areas
from hallscope.operators.grids import format_key_label
from hallscope.operators.ranking import with_ranks
from hallscope.operators.rolling import with_rolling_medals
from hallscope.schemas import UNIT_DAY_KEY
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import materialize

_HALL_MODEL = ("hall_id", "model_id")
_WINDOW_SIZES = (3, 5, 7)


def _select_daily_medals(results: DataFrame) -> DataFrame:
    return results.select(*UNIT_DAY_KEY, "model_id", "medals").fillna(0, ["medals"])


def rolling_medal_ranks(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute rolling medal sums over 3, 5 and 7 dates and rank units by them within each hall, model and date.

    The unit with the lowest sum ranks first; a unit without a full window has rank 0.
    """
    rolling_sums = with_rolling_medals(
        _select_daily_medals(Tables(spark, data)["results"]),
        _HALL_MODEL,
        ["unit_no"],
        _WINDOW_SIZES,
    )
    rolling_cols = [f"rolling{size}" for size in _WINDOW_SIZES]
    rank_specs = {
        "rank1": ["medals"],
        **{f"rank{size}": [name] for size, name in zip(_WINDOW_SIZES, rolling_cols)},
    }
    ranked = with_ranks(rolling_sums, [*_HALL_MODEL, "play_date"], **rank_specs)
    return ranked.select(
        *UNIT_DAY_KEY,
        "model_id",
        "medals",
        *rolling_cols,
        *(zeroifnull(name).cast("int").alias(name) for name in rank_specs),
    )


def rank_backtest(
    spark: SparkSession,
    data: TableSource,
    *,
    run_date: date = RUN_DATE,
    family: str | None = None,
    base_days: int = 29,
    prior_days: int = 7,
    drop_last_unit: bool = False,
) -> DataFrame:
    """Backtest how machines pay according to their medal rank over the preceding ``prior_days``.

    On each base day, units are ranked within their hall and model by ``prior`` medals, lowest first, and
    that day's medals are summed by rank. ``prior`` uses only earlier days, so there is no lookahead.
    ``drop_last_unit`` excludes each day's highest-numbered unit from the sums, but not from the ranking.
    """
    tables = Tables(spark, data)
    start_date = run_date - timedelta(days=base_days)
    results = tables.results(
        Period.of(start_date - timedelta(days=prior_days), run_date - timedelta(days=1))
    )
    lookback_window = (
        Window.partitionBy(*_HALL_MODEL, "unit_no")
        .orderBy(unix_date("play_date"))
        .rangeBetween(-prior_days, -1)
    )
    daily_medals = (
        _select_daily_medals(tables.of_family(results, family) if family else results)
        .withColumn("prior", F.sum("medals").over(lookback_window))
        .filter(col("play_date") >= start_date)
    )
    partition_cols = [*_HALL_MODEL, "play_date"]
    ranked = with_ranks(daily_medals, partition_cols, rank_pos=["prior", "unit_no"])
    if drop_last_unit:
        ranked = with_ranks(
            ranked, partition_cols, from_last=[bitwise_not("unit_no")]
        ).filter(col("from_last") > 1)
    rank_key = [*_HALL_MODEL, "rank_pos"]
    detail_key = [*rank_key, "play_date", "unit_no", "prior"]
    return (
        ranked.dropna(subset=["prior"])
        .groupingSets([detail_key, rank_key], *detail_key)
        .agg(*sum_columns("medals"), count("*").alias("n_days"))
        .withColumns(
            {
                "rank_pos": col("rank_pos").cast("int"),
                "play_date": format_key_label("play_date"),
            }
        )
        .withColumnRenamed("play_date", "date_label")
    )


def next_day_picks(
    spark: SparkSession,
    data: TableSource,
    *,
    family: str = MODEL_FAMILY,
    n_picks: int = 3,
    prior_days: int = 7,
) -> DataFrame:
    """For each hall and model, select the installed machines that paid least over the last ``prior_days``.

    The picks are for the day after the hall's latest date, and assume that halls raise the settings of machines
    with low recent payouts. :func:`rank_backtest` shows where that assumption holds.
    """
    tables = Tables(spark, data)
    family_results = tables.with_model(tables["results"], family)
    pick_dates = family_results.groupBy("hall_id").agg(
        date_add(F.max("play_date"), 1).alias("pick_date")
    )
    age_days = datediff("pick_date", "play_date")
    rank_window = Window.partitionBy("hall_id", "model_name").orderBy(
        "prior", "unit_no"
    )
    picks = (
        family_results.join(materialize(pick_dates), "hall_id")
        .filter(age_days <= prior_days)
        .groupBy("hall_id", "model_name", "pick_date", "unit_no")
        .agg(
            zeroifnull(F.sum("medals")).alias("prior"),
            count("*").alias("n_days"),
            F.min(age_days).alias("age"),
        )
        .filter(col("age") == 1)
        .withColumn("pick_no", row_number().over(rank_window))
        .filter(col("pick_no") <= n_picks)
    )
    return assign_seat_areas(picks, tables["halls"], tables["area_maps"]).select(
        "hall_id",
        "model_name",
        "pick_no",
        "pick_date",
        "unit_no",
        "area",
        "prior",
        "n_days",
    )
