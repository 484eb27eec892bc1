"""Date coverage, gap detection and data quality checks for each hall's stored results."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    inline,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from hallscope.defaults import COLLECTION_START, RUN_DATE
from hallscope.functions import any_null, dates
from hallscope.functions.rates import MEDALS_PER_SPIN, medal_rate, sum_columns
from hallscope.operators.areas import assign_seat_areas
from hallscope.schemas import COUNTER_COLUMNS, SEAT_KEY
from hallscope.sources.tables import TableSource, Tables

REPORT_PERIODS = {
    "rate": dates.rate_period,
    "half_year": dates.half_year_period,
    "history": dates.history_period,
    "predict": dates.predict_period,
    "two_months": dates.two_month_period,
}


def _aggregate_hall_days(results: DataFrame) -> DataFrame:
    """Count rows per hall and day. One row per date keeps large halls from skewing later steps."""
    return results.groupBy("hall_id", "play_date").agg(count("*").alias("n_rows"))


def stored_days(
    spark: SparkSession, data: TableSource, *, period: dates.Period | None = None
) -> DataFrame:
    """Return row and model counts, spins and payout for each stored hall-day.

    This is the complement of :func:`missing_dates` and provides a daily time series for charting a hall.
    """
    tables = Tables(spark, data)
    daily_totals = (
        tables.results(period)
        .groupBy("hall_id", "play_date")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("model_id").alias("n_models"),
            *sum_columns("game", "medals"),
        )
    )
    return tables.with_hall(daily_totals).select(
        "hall_id",
        "play_date",
        "hall_name",
        "n_rows",
        "n_models",
        "game",
        "medals",
        medal_rate().alias("medal_rate"),
    )


def missing_dates(
    spark: SparkSession,
    data: TableSource,
    *,
    run_date: date = RUN_DATE,
    first_day: date = COLLECTION_START
) -> DataFrame:
    """Return each hall's dates without results, from ``first_day`` to the day before ``run_date``.

    Reports silently skip these dates, so run this check before relying on one. Every row includes its
    hall's total number of missing days.
    """
    tables = Tables(spark, data)
    period = dates.Period.of(first_day, run_date - timedelta(days=1))
    stored_dates = (
        _aggregate_hall_days(tables.results(period))
        .groupBy("hall_id")
        .agg(collect_list("play_date").alias("present"))
    )
    expected_dates = when(
        period.start <= period.end, sequence(period.start, period.end)
    )
    return (
        tables["halls"]
        .join(stored_dates, "hall_id", "left")
        .withColumn(
            "missing", array_except(expected_dates, coalesce("present", array()))
        )
        .withColumn("n_missing", size("missing").cast("bigint"))
        .select(
            "hall_id",
            explode("missing").alias("missing_date"),
            "hall_name",
            "n_missing",
        )
    )


def backfill_worklist(
    spark: SparkSession, data: TableSource, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each hall's gaps since its first stored date as worklist entries (``days_ago``, ``period_days``).

    There is one row per range of consecutive missing dates, which may extend to the day before ``run_date``.
    """
    tables = Tables(spark, data)
    hall_window = Window.partitionBy("hall_id").orderBy("play_date")
    next_stored_date = coalesce(lead("play_date").over(hall_window), lit(run_date))
    gaps = (
        _aggregate_hall_days(tables["results"].filter(col("play_date") < run_date))
        .select(
            "hall_id",
            date_add("play_date", 1).alias("gap_start"),
            date_sub(next_stored_date, 1).alias("gap_end"),
        )
        .filter(col("gap_start") <= col("gap_end"))
    )
    return tables.with_hall(gaps).withColumns(
        {
            "days_ago": datediff(lit(run_date), "gap_end").cast("bigint"),
            "period_days": datediff("gap_end", "gap_start").cast("bigint") + 1,
        }
    )


def short_days(
    spark: SparkSession,
    data: TableSource,
    *,
    n_days: int = 7,
    min_missing: int = 3,
    min_percent: int = 10
) -> DataFrame:
    """Detect partially collected days, which have markedly fewer units than the days before and after.

    The gap checks count these days as present, so use this list to refetch them. The expected row count is
    the smaller of two upper medians, taken over up to ``n_days`` preceding and following stored days, so a
    permanent change in hall size is not reported. A day is flagged if it is short by at least
    ``min_missing`` units and ``min_percent`` percent. A hall's first and last days have a baseline on only
    one side and are never reported.
    """
    hall_window = Window.partitionBy("hall_id").orderBy("play_date")

    def rolling_median(frame_start: int, frame_end: int) -> Column:
        row_counts = sort_array(
            collect_list("n_rows").over(hall_window.rowsBetween(frame_start, frame_end))
        )
        return get(row_counts, (size(row_counts) / 2).cast("int"))

    missing_rows = col("missing_rows")
    return (
        _aggregate_hall_days(Tables(spark, data)["results"])
        .withColumns(
            {"before": rolling_median(-n_days, -1), "after": rolling_median(1, n_days)}
        )
        .dropna(subset=["before", "after"])
        .select(
            "hall_id",
            "play_date",
            "n_rows",
            least("before", "after").alias("expected_rows"),
        )
        .withColumn("missing_rows", col("expected_rows") - col("n_rows"))
        .filter(
            (missing_rows >= max(min_missing, 1))
            & (100 * missing_rows >= min_percent * col("expected_rows"))
        )
    )


def report_period_coverage(spark: SparkSession, data: TableSource) -> DataFrame:
    """Measure the data coverage of each report period, as of the day after a hall's latest stored date.

    The sheets themselves do not show whether they were built from a full period or only a few days.
    """

    def build_period_struct(name: str) -> Column:
        start, end = REPORT_PERIODS[name](col("run_date"))
        return struct(
            lit(name).alias("period_name"),
            start.alias("start_date"),
            end.alias("end_date"),
        )

    in_period = col("play_date").between(col("start_date"), col("end_date"))
    return (
        _aggregate_hall_days(Tables(spark, data)["results"])
        .withColumn(
            "run_date",
            date_add(F.max("play_date").over(Window.partitionBy("hall_id")), 1),
        )
        .select("*", inline(array(*map(build_period_struct, REPORT_PERIODS))))
        .groupBy("hall_id", "period_name", "run_date", "start_date", "end_date")
        .agg(
            (datediff("end_date", "start_date").cast("bigint") + 1).alias(
                "days_expected"
            ),
            count_if(in_period).alias("days_present"),
            F.sum(when(in_period, col("n_rows")).otherwise(0)).alias("n_rows"),
        )
    )


def extract_summary(spark: SparkSession, data: TableSource) -> DataFrame:
    """Summarize each hall's stored data: row, day and unit counts, date range, models and areas.

    Every registered hall is included, so halls that were never collected appear with zero counts.
    """
    tables = Tables(spark, data)
    results_with_model = tables.with_model(tables["results"])
    date_stats = (
        _aggregate_hall_days(results_with_model)
        .groupBy("hall_id")
        .agg(
            *sum_columns("n_rows"),
            F.min("play_date").alias("first_date"),
            F.max("play_date").alias("last_date"),
            count("*").alias("n_days"),
        )
    )
    floor_stats = (
        assign_seat_areas(
            results_with_model.select(*SEAT_KEY, "model_name").distinct(),
            tables["halls"],
            tables["area_maps"],
        )
        .groupBy("hall_id")
        .agg(
            count_distinct("unit_no").alias("n_units"),
            collect_set("model_name").alias("model_names"),
            collect_set("area").alias("areas"),
        )
    )
    return (
        tables["halls"]
        .select("hall_id")
        .join(date_stats, "hall_id", "left")
        .join(floor_stats, "hall_id", "left")
        .fillna(0, ["n_rows", "n_days", "n_units"])
        .withColumns(
            {
                name: sort_array(coalesce(name, array()))
                for name in ("model_names", "areas")
            }
        )
    )


def store_audit(spark: SparkSession, data: TableSource) -> DataFrame:
    """Audit results per hall and month for unknown halls or models, null counters and impossible values.

    The store accepts counters as halls publish them, so invalid values are only detected here. One
    result may fail several checks.
    """
    tables = Tables(spark, data)
    game, medals = col("game"), col("medals")
    quality_checks = {
        "n_null": any_null(*COUNTER_COLUMNS),
        "n_negative": least("game", "bb", "rb") < 0,
        "n_idle_payout": (game == 0) & (medals != 0),
        "n_impossible_loss": (game > 0) & (medals < -MEDALS_PER_SPIN * game),
        "n_zero_medals": (game > 0) & (medals == 0),
    }
    unknown_model_count = when(col("model_name").isNull(), col("n_rows")).otherwise(0)
    count_columns = ["n_rows", "n_unknown_model", *quality_checks]
    return (
        tables["results"]
        .groupBy("hall_id", dates.month_start().alias("month"), "model_id")
        .agg(
            count("*").alias("n_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
        .join(tables["models"], "model_id", "left")
        .withColumn("n_unknown_model", unknown_model_count)
        .groupBy("hall_id", "month")
        .agg(*sum_columns(*count_columns))
        .join(tables["halls"], "hall_id", "left")
        .withColumns(
            {
                "month": dates.format_month("month"),
                "hall_known": col("hall_name").isNotNull(),
            }
        )
        .select("hall_id", "month", "hall_known", *count_columns)
    )
