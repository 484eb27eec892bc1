"""Floor plan rule validation, seat-to-island mapping and audits against the latest floor layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct

from hallscope.functions.rates import sum_columns
from hallscope.operators.areas import assign_seat_areas
from hallscope.operators.overlaps import with_earlier_overlaps
from hallscope.operators.ranking import with_ranks
from hallscope.schemas import SEAT_KEY
from hallscope.sinks.exports import quarantine
from hallscope.sources.floor_plans import parse_rules, find_unreadable_plans
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import materialize, resolve_output_folder


def area_rules(
    spark: SparkSession, data: TableSource, *, out_dir: str | None = None
) -> DataFrame:
    """Return all floor plan rules, flagging those that are invalid or overlap earlier rules.

    Unreadable files produce no rules and go to ``quarantine/floor_plans``.
    """
    area_maps = Tables(spark, data)["area_maps"]
    quarantine(
        find_unreadable_plans(area_maps),
        resolve_output_folder(spark, out_dir),
        "floor_plans",
        ["file_name", "body"],
    )
    return with_earlier_overlaps(parse_rules(area_maps))


def unit_areas(spark: SparkSession, data: TableSource) -> DataFrame:
    """Map every seat to its island, including the floor plan and rule that matched.

    Uses the hall's own plan if it has one, otherwise the fallback. ``map_file`` is null if neither exists.
    """
    tables = Tables(spark, data)
    return assign_seat_areas(
        tables["results"].select(*SEAT_KEY).distinct(),
        tables["halls"],
        tables["area_maps"],
    )


def _get_latest_floor_layout(tables: Tables) -> DataFrame:
    """Return the seats on each hall's latest ``play_date``, with their ``model_name``."""
    latest_date = F.max("play_date").alias("play_date")
    seat_models = materialize(
        tables.with_model(
            tables["results"].groupBy(*SEAT_KEY, "model_id").agg(latest_date)
        )
    )
    return seat_models.join(
        seat_models.groupBy("hall_id").agg(latest_date),
        ["hall_id", "play_date"],
        "left_semi",
    )


def area_map_audit(spark: SparkSession, data: TableSource) -> DataFrame:
    """Check each hall's latest layout for signs of a stale floor plan: mixed-model islands and unmapped seats.

    An island usually holds one model, so units of other models (``n_strays``) indicate that machines were moved.
    """
    tables = Tables(spark, data)
    island_key = ["hall_id", "area", "play_date"]
    return (
        assign_seat_areas(
            _get_latest_floor_layout(tables), tables["halls"], tables["area_maps"]
        )
        .groupBy(*island_key, "model_name")
        .agg(
            count("*").alias("n_units"),
            F.min("unit_no").alias("first_unit"),
            F.max("unit_no").alias("last_unit"),
            count_if(col("rule_pos").isNull()).alias("n_uncovered"),
        )
        .groupBy(*island_key)
        .agg(
            *sum_columns("n_units"),
            F.min("first_unit").alias("first_unit"),
            F.max("last_unit").alias("last_unit"),
            *sum_columns("n_uncovered"),
            count("*").alias("n_models"),
            min_by("model_name", struct(-col("n_units"), "first_unit")).alias(
                "main_model"
            ),
            (F.sum("n_units") - F.max("n_units")).alias("n_strays"),
        )
    )


def floor_plan_draft(spark: SparkSession, data: TableSource) -> DataFrame:
    """Draft floor plan ranges from consecutive seats with the same model in each hall's latest layout.

    Uses the gaps-and-islands technique: the difference between a seat's rank by unit number and its rank
    by model and unit number is constant within a range. Unused seat numbers do not split a range.
    """
    tables = Tables(spark, data)
    latest_layout = tables.of_known_halls(_get_latest_floor_layout(tables))
    return (
        with_ranks(
            latest_layout,
            ["hall_id"],
            place=["unit_no"],
            model_place=["model_name", "unit_no"],
        )
        .groupBy(
            "hall_id",
            "play_date",
            "model_name",
            (col("place") - col("model_place")).alias("run"),
        )
        .agg(
            F.min("unit_no").alias("start_unit"),
            F.max("unit_no").alias("end_unit"),
            count("*").alias("n_units"),
        )
        .select(
            "hall_id", "start_unit", "end_unit", "model_name", "n_units", "play_date"
        )
    )
