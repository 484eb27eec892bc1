"""Queries on the manually maintained worklist of halls to collect and report on."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    desc,
    explode_outer,
    least,
    lit,
    sequence,
)

from hallscope.defaults import MODEL_FAMILY, RUN_DATE
from hallscope.functions.dates import Period, sheet_period
from hallscope.functions.rates import sum_columns
from hallscope.operators.hall_search import resolve_halls
from hallscope.operators.ranking import with_ranks
from hallscope.schemas import COUNTER_COLUMNS
from hallscope.sources.tables import TableSource, Tables, collect_distinct_dates
from hallscope.storage import materialize, materialize_with_aggregates

# Lower bound on requested dates, regardless of the length of an entry's period.
EARLIEST_DAY = date(2000, 1, 1)


def _resolve_worklist(tables: Tables) -> DataFrame:
    return resolve_halls(
        tables["hall_worklist"], tables["halls"], tables["prefectures"]
    )


def hall_lookup(spark: SparkSession, data: TableSource) -> DataFrame:
    """Resolve each worklist entry to a hall, by exact match if it has a prefecture and by substring otherwise.

    If several halls match, the lowest ID is used. ``n_matches`` above 1 marks an ambiguous entry that
    should be made more specific.
    """
    return _resolve_worklist(Tables(spark, data)).select(
        "entry_id", "match_kind", "n_matches", "hall_id", "resolved_name"
    )


def _with_row_position(results: DataFrame) -> DataFrame:
    """Add ``row_pos`` as the rank within a day plus the row count of later days, avoiding a hall-wide sort."""
    hall_day_key = ["hall_id", "play_date"]
    n_rows = count("*")
    row_offset = (
        F.sum(n_rows).over(Window.partitionBy("hall_id").orderBy(desc("play_date")))
        - n_rows
    )
    offsets = results.groupBy(*hall_day_key).agg(row_offset.alias("newer_rows"))
    return (
        with_ranks(results, hall_day_key, day_pos=["unit_no", "result_id"])
        .join(offsets.hint("merge"), hall_day_key)
        .withColumn("row_pos", col("newer_rows") + col("day_pos"))
    )


def worklist_extract(
    spark: SparkSession,
    data: TableSource,
    *,
    run_date: date = RUN_DATE,
    period: Period | None = None,
    family: str | None = MODEL_FAMILY,
) -> DataFrame:
    """Extract the results of the worklist's halls, with hall and model names.

    Rows are numbered per hall by descending date, then ascending unit number. ``period`` defaults to the
    sheet period for ``run_date``. If ``family`` is None, all models are included.
    """
    tables = Tables(spark, data)
    resolved_halls = (
        _resolve_worklist(tables)
        .dropna(subset=["hall_id"])
        .select("hall_id", col("resolved_name").alias("hall_name"))
    )
    results_with_model = tables.with_model(
        tables.results(period or sheet_period(run_date)), family
    )
    worklist_results = results_with_model.join(
        materialize(resolved_halls.distinct()), "hall_id"
    )
    return _with_row_position(worklist_results).select(
        "result_id",
        "hall_id",
        "hall_name",
        "model_name",
        "unit_no",
        "play_date",
        *COUNTER_COLUMNS,
        "row_pos",
    )


def worklist_due_days(
    spark: SparkSession, data: TableSource, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the hall-days requested by the worklist, flagging those that still need to be fetched.

    This is the collector's work queue. Entries may overlap, but each hall-day is listed only
    once.
    """
    tables = Tables(spark, data)
    max_days_ago = (run_date - EARLIEST_DAY).days
    days_ago = col("days_ago")
    day_offsets = sequence(
        days_ago, days_ago + least(col("period_days") - 1, max_days_ago - days_ago)
    )
    due_days, play_dates = materialize_with_aggregates(
        _resolve_worklist(tables)
        .filter(
            col("hall_id").isNotNull()
            & days_ago.between(1, max_days_ago)
            & (col("period_days") >= 1)
        )
        .groupBy("hall_id", "days_ago", "period_days")
        .agg(count("*").alias("n_entries"), F.min("entry_id").alias("first_entry_id"))
        .withColumn("age", explode_outer(day_offsets))
        .groupBy(
            "hall_id",
            date_sub(lit(run_date), col("age").cast("int")).alias("play_date"),
        )
        .agg(
            *sum_columns("n_entries"), F.min("first_entry_id").alias("first_entry_id")
        ),
        collect_distinct_dates(),
    )
    stored_counts = (
        tables.results_on_dates(play_dates)
        .groupBy("hall_id", "play_date")
        .agg(count("*").alias("stored_units"))
    )
    return (
        due_days.join(stored_counts, ["hall_id", "play_date"], "left")
        .fillna(0, ["stored_units"])
        .withColumn("to_fetch", col("stored_units") == 0)
        .withColumnRenamed("play_date", "due_date")
    )
