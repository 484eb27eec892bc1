"""Enriched machine-days, exported as CSV for analysts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from hallscope.functions.dates import calendar_parts
from hallscope.functions.seats import unit_last_digit
from hallscope.operators.areas import assign_seat_areas
from hallscope.operators.enrichment import FIGURES, with_daily_figures
from hallscope.operators.posterior import five_more, rescore
from hallscope.operators.skew import join_range_partitioned
from hallscope.schemas import COUNTER_COLUMNS, SEAT_KEY, UNIT_DAY_KEY
from hallscope.sinks.exports import current_export, publish_csv_per_hall, read_csv
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import materialize, resolve_output_folder

ENRICHED_SCHEMA = (
    "hall_id BIGINT, unit_no BIGINT, play_date DATE, hall_name STRING, model_name STRING, "
    "game BIGINT, bb BIGINT, rb BIGINT, medals BIGINT, "
    "bb_odds DOUBLE, rb_odds DOUBLE, total_odds DOUBLE, grape_odds DOUBLE, five_more DOUBLE, "
    "area STRING, year INT, month STRING, day INT, weekday INT, last_digit INT, unit_last STRING"
)


def _enrich_results(
    results: DataFrame, tables: Tables, cherry_aimed: bool
) -> DataFrame:
    """Enrich results that already have a hall name and area, broadcasting the small model tables to avoid a shuffle."""
    tables = tables.replace(
        models=broadcast(tables["models"]), model_specs=broadcast(tables["model_specs"])
    )
    scored = with_daily_figures(
        tables.with_model(results), tables["model_specs"], cherry_aimed
    )
    scored = scored.select(
        *UNIT_DAY_KEY, "hall_name", "model_name", *COUNTER_COLUMNS, *FIGURES, "area"
    )
    return scored.withColumns(
        {**calendar_parts(), "unit_last": unit_last_digit().cast("string")}
    )


def enrich_unit_days(
    spark: SparkSession,
    data: TableSource,
    *,
    out_dir: str | None = None,
    cherry_aimed: bool = False,
    compression: str = "gzip",
) -> DataFrame:
    """Enrich every machine-day with names, odds, area, calendar parts and its high-setting probability.

    No column is null: missing or undefined values are filled with 0. The rows are written as gzipped CSV per
    hall and fully replace the previous ``enriched`` export. Set ``compression`` to 'none' for uncompressed files.
    """
    tables = Tables(spark, data)
    results = tables["results"]
    seats = assign_seat_areas(
        results.select(*SEAT_KEY).distinct(),
        tables["halls"],
        tables["area_maps"],
        "hall_name",
    )
    seat_lookup = materialize(seats.select(*SEAT_KEY, "hall_name", "area"))
    # Only the export needs rows co-located by hall. Shuffle before enriching, as the derived columns
    # are cheaper to recompute than to shuffle.
    partitioned_results = join_range_partitioned(
        results, results.count(), seat_lookup, SEAT_KEY
    )
    publish_csv_per_hall(
        _enrich_results(partitioned_results, tables, cherry_aimed),
        f"{resolve_output_folder(spark, out_dir)}/enriched",
        compression,
    )
    return _enrich_results(
        results.join(seat_lookup, list(SEAT_KEY)), tables, cherry_aimed
    )


def rescore_saved_csv(
    spark: SparkSession,
    data: TableSource,
    *,
    out_dir: str | None = None,
    saved_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Recompute the setting estimates from a saved CSV export, e.g. after published odds are corrected.

    ``saved_dir`` is a previous export of the enriched rows, gzipped or uncompressed. If omitted, the rows are
    exported first with the given ``compression``. Rows are scored without a shuffle.
    """
    if saved_dir is None:
        out_dir = resolve_output_folder(spark, out_dir)
        enrich_unit_days(spark, data, out_dir=out_dir, compression=compression)
        saved_dir = f"{out_dir}/enriched"
    saved_df = (
        read_csv(spark, current_export(spark, str(saved_dir)), ENRICHED_SCHEMA)
        .fillna("")
        .withColumnRenamed("five_more", "five_more_saved")
        .select(
            *UNIT_DAY_KEY,
            "hall_name",
            "model_name",
            "area",
            *COUNTER_COLUMNS,
            "grape_odds",
            "five_more_saved",
        )
    )
    rescored_df = rescore(saved_df, broadcast(Tables(spark, data)["model_specs"]))
    return rescored_df.select(*saved_df.columns, five_more().alias("five_more_new"))
