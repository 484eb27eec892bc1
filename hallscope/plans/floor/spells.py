"""Model change history per seat. A spell is a continuous period with the same model at a seat."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag, lead, when

from hallscope.functions.rates import medal_rate, sum_columns
from hallscope.operators.grids import PAYOUT_COUNTERS
from hallscope.schemas import SEAT_KEY
from hallscope.sources.tables import TableSource, Tables


def _with_spells(results: DataFrame) -> DataFrame:
    """Add each seat's ``spell_no`` and the spell's start date, ``installed_on`` (null for the first spell)."""
    seat_window = Window.partitionBy(*SEAT_KEY).orderBy("play_date", "model_id")
    return results.withColumn(
        "is_new", lag("model_id").over(seat_window) != col("model_id")
    ).withColumns(
        {
            "spell_no": count_if("is_new").over(seat_window).cast("int") + 1,
            "installed_on": F.max(when(col("is_new"), col("play_date"))).over(
                seat_window
            ),
        }
    )


def unit_model_spells(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each seat's model history, with date ranges and spin and medal totals.

    There is one row per spell. Missing days do not end a spell, and a model that is reinstalled
    starts a new one.
    """
    next_start_date = lead("first_date").over(
        Window.partitionBy(*SEAT_KEY).orderBy("spell_no")
    )
    spell_key = [*SEAT_KEY, "spell_no", "model_id"]
    return (
        _with_spells(Tables(spark, data)["results"])
        .groupBy(*spell_key)
        .agg(
            F.min("play_date").alias("first_date"),
            F.max("play_date").alias("last_date"),
            count("*").alias("n_results"),
            *sum_columns(*PAYOUT_COUNTERS),
        )
        .select(
            *spell_key,
            "first_date",
            "last_date",
            next_start_date.alias("replaced_on"),
            "n_results",
            *PAYOUT_COUNTERS,
        )
    )


def new_machine_rate(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute each hall's payout rate by machine age: first week, rest of the first month, and later.

    Age is measured from the day the seat changed model. Results with no earlier model change are labelled
    'original' and serve as the baseline.
    """
    age_days = datediff("play_date", "installed_on")
    age_band = (
        when(age_days.isNull(), "original")
        .when(age_days < 7, "first_week")
        .when(age_days < 30, "first_month")
    )
    return (
        _with_spells(Tables(spark, data)["results"])
        .groupBy(*SEAT_KEY, age_band.otherwise("later").alias("age_band"))
        .agg(count("*").alias("n_results"), *sum_columns(*PAYOUT_COUNTERS))
        .groupBy("hall_id", "age_band")
        .agg(count("*").alias("n_units"), *sum_columns("n_results", *PAYOUT_COUNTERS))
        .withColumn("medal_rate", medal_rate())
    )
