"""Daily pipeline: harvest pages, load results and build reports for the worklist's halls."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dayofmonth,
    explode,
    format_string,
    least,
    when,
    zeroifnull,
)

from hallscope.defaults import EVENT_DAYS, MODEL_FAMILY, HIT_RATE, RUN_DATE
from hallscope.functions.dates import Period, history_period, sheet_period
from hallscope.functions.rates import sum_columns
from hallscope.operators.areas import assign_seat_areas
from hallscope.operators.skew import repartition_by_hall
from hallscope.plans.collection.harvest import harvest_pages
from hallscope.plans.loading.files import open_drop_folder
from hallscope.plans.reports.day_of_month import RATE_SHEETS, lay_out_rates
from hallscope.plans.reports.history import lay_out_history
from hallscope.plans.reports.unit_dates import lay_out_days
from hallscope.schemas import COUNTER_COLUMNS, SEAT_KEY, UNIT_DAY_KEY
from hallscope.session import run_concurrently
from hallscope.sinks.loader import Loader
from hallscope.sinks.store import Store
from hallscope.sinks.workbooks import Workbooks
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import (
    materialize,
    materialize_with_aggregates,
    resolve_output_folder,
)


def _get_listed_halls(tables: Tables) -> DataFrame:
    """Return the halls that exactly match a worklist entry, each with its longest requested history."""
    return (
        tables["halls"]
        .join(tables["prefectures"], "prefecture_id")
        .join(tables["hall_worklist"], ["prefecture_name", "hall_name"])
        .groupBy("hall_id", "hall_name", "prefecture_name")
        .agg(F.max(zeroifnull("extra_months")).alias("extra_months"))
    )


def _extract_report_results(
    tables: Tables,
    listed_halls: DataFrame,
    max_extra_months: int,
    run_date: date,
    family: str,
) -> DataFrame:
    """Extract the results for all sheets, with model name, area and ``for_rates``/``for_history`` flags."""
    rate_range = sheet_period(run_date)
    history_range = history_period(run_date, max_extra_months)
    combined_range = Period(
        when(
            history_range.start.isNotNull(),
            least(rate_range.start, history_range.start),
        ),
        rate_range.end,
    )
    report_flags = {
        "for_rates": rate_range.contains(),
        "for_history": history_period(run_date, col("extra_months")).contains(),
    }
    results = tables.results(combined_range)
    seat_areas = assign_seat_areas(
        results.select(*SEAT_KEY).distinct(),
        listed_halls,
        tables["area_maps"],
        "extra_months",
    )
    return materialize(
        tables.with_model(results, family)
        .join(materialize(seat_areas), list(SEAT_KEY))
        .withColumns(report_flags)
        .filter("for_rates OR for_history")
        .select(*UNIT_DAY_KEY, "model_name", "area", *COUNTER_COLUMNS, *report_flags)
    )


def _summarize_sheet_sources(
    report_results: DataFrame, sheet_names: list[str]
) -> DataFrame:
    """Return the source row count, date range and totals for each hall and sheet."""
    rate_sheets = [*RATE_SHEETS, format_string("DAY%d", dayofmonth("play_date"))]
    target_sheets = [
        *(when(col("for_rates"), name) for name in rate_sheets),
        when(col("for_history"), "HISTORY"),
    ]
    return (
        report_results.groupBy("hall_id", "play_date", "for_rates", "for_history")
        .agg(count("*").alias("source_rows"), *sum_columns("game", "medals"))
        .withColumn("sheet", explode(array(*target_sheets)))
        .filter(col("sheet").isin(sheet_names))
        .groupBy("hall_id", "sheet")
        .agg(
            *sum_columns("source_rows"),
            F.min("play_date").alias("first_date"),
            F.max("play_date").alias("last_date"),
            *sum_columns("game", "medals"),
        )
    )


def daily_run(
    spark: SparkSession,
    data: TableSource,
    *,
    out_dir: str | None = None,
    drop_dir: str | None = None,
    run_date: date = RUN_DATE,
    family: str = MODEL_FAMILY,
    fetched_since: datetime | None = None,
    harvest: bool = True,
    model_rate: bool = True,
    island_rate: bool = True,
    unit_rate: bool = True,
    day_rate: bool = True,
    history: bool = True,
) -> DataFrame:
    """Harvest the listed halls' pages, load the drop folder and overwrite the listed halls' sheets.

    Delivered files take precedence over harvested ones, and all sheets are built from a single extract
    of the store. The boolean flags toggle harvesting and individual reports, and ``fetched_since`` skips
    older pages. The run is idempotent: rerunning it produces the same store and sheets. Returns a
    summary of the source results for each hall and sheet.
    """
    output_root = resolve_output_folder(spark, out_dir)
    store = Store(spark, output_root, data)
    drop_folder, (listed_halls, max_extra_months) = run_concurrently(
        spark,
        lambda: open_drop_folder(store, drop_dir),
        lambda: materialize_with_aggregates(
            _get_listed_halls(store), zeroifnull(F.max("extra_months"))
        ),
    )
    if harvest:
        harvest_pages(
            spark,
            store,
            out_dir=output_root,
            drop_dir=drop_folder.path,
            fetched_since=fetched_since,
            only_halls=listed_halls,
        )
    Loader(store).load_folder(drop_folder)

    report_results = _extract_report_results(
        store, listed_halls, max_extra_months, run_date, family
    )
    rate_results = report_results.filter("for_rates")
    report_tasks = []
    if rate_sheet_names := [
        name
        for name, enabled in zip(RATE_SHEETS, (model_rate, island_rate, unit_rate))
        if enabled
    ]:
        by_day = repartition_by_hall(rate_results).groupBy(
            *SEAT_KEY, "area", "model_name", dayofmonth("play_date").alias("day")
        )
        report_tasks.append(
            partial(
                lay_out_rates,
                by_day.agg(*sum_columns("game", "medals")),
                rate_sheet_names,
                HIT_RATE,
            )
        )
    if day_rate:
        report_tasks.append(partial(lay_out_days, rate_results, EVENT_DAYS))
    if history:
        report_tasks.append(
            partial(
                lay_out_history,
                report_results.filter("for_history"),
                store["model_specs"],
            )
        )
    sheets = [
        sheet
        for _, report_sheets in run_concurrently(spark, *report_tasks)
        for sheet in report_sheets
    ]
    Workbooks(listed_halls, output_root).replace(run_date, *sheets)
    return _summarize_sheet_sources(report_results, [sheet.name for sheet in sheets])
