"""Payout analysis by seat number and by position within a bank of machines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    col,
    count,
    explode,
    format_string,
    least,
    when,
)

from hallscope.functions.dates import day_last_digit
from hallscope.functions.rates import medal_rate, sum_columns
from hallscope.functions.seats import has_repeated_last_digits, unit_last_digit
from hallscope.operators.areas import assign_seat_areas
from hallscope.operators.grids import PAYOUT_COUNTERS
from hallscope.operators.ranking import with_ranks
from hallscope.schemas import SEAT_KEY
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import materialize


def unit_number_evidence(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compare the payout rate of each seat number pattern with the rest of the hall.

    The patterns are the last digit, repeated last digits, and a last digit matching the date's. If a hall
    favours a pattern, its ``medal_rate`` is well above ``other_rate``, the rate of non-matching results.
    """
    pattern_columns = {
        "digit": unit_last_digit(),
        "doubled": has_repeated_last_digits(),
        "date_match": unit_last_digit() == day_last_digit(),
    }
    pattern_totals = (
        Tables(spark, data)["results"]
        .withColumns(pattern_columns)
        .groupBy("hall_id", *pattern_columns)
        .agg(count("*").alias("n_results"), *sum_columns(*PAYOUT_COUNTERS))
    )
    pattern_names = array(
        format_string("ends_%d", "digit"),
        when(col("doubled"), "doubled"),
        when(col("date_match"), "date_match"),
    )
    hall_totals = {
        f"hall_{name}": F.sum(name).over(Window.partitionBy("hall_id"))
        for name in PAYOUT_COUNTERS
    }
    other_rate = medal_rate(
        col("hall_medals") - col("medals"), col("hall_game") - col("game")
    )
    return (
        pattern_totals.withColumns(hall_totals)
        .withColumn("pattern_name", explode(array_compact(pattern_names)))
        .groupBy("hall_id", "pattern_name", *hall_totals)
        .agg(*sum_columns("n_results", *PAYOUT_COUNTERS))
        .withColumns({"medal_rate": medal_rate(), "other_rate": other_rate})
        .drop(*hall_totals)
    )


def corner_position_rate(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute the payout rate by seat position from the nearer end of its bank, where end seats are 1.

    Halls are said to favour the seats most visible to passers-by. A bank is the set of seats matched by
    one floor plan rule. Unused seat numbers do not count towards the position.
    """
    tables = Tables(spark, data)
    seat_totals = (
        tables["results"]
        .groupBy(*SEAT_KEY)
        .agg(count("*").alias("n_results"), *sum_columns(*PAYOUT_COUNTERS))
    )
    mapped_seats = materialize(
        assign_seat_areas(seat_totals, tables["halls"], tables["area_maps"]).dropna(
            subset=["rule_pos"]
        )
    )
    bank_key = ["hall_id", "rule_pos"]
    ranked_seats = with_ranks(
        mapped_seats,
        bank_key,
        from_low_end=["unit_no"],
        from_high_end=[bitwise_not("unit_no")],
    )
    return (
        ranked_seats.groupBy(
            "hall_id",
            least("from_low_end", "from_high_end").cast("int").alias("corner_pos"),
        )
        .agg(count("*").alias("n_units"), *sum_columns("n_results", *PAYOUT_COUNTERS))
        .withColumn("medal_rate", medal_rate())
    )
