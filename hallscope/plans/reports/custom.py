"""A pivot table with user-defined row and column keys."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, dayofmonth

from hallscope.defaults import RUN_DATE
from hallscope.functions.dates import Period, calendar_parts
from hallscope.functions.rates import rate_columns, sum_columns
from hallscope.functions.seats import unit_last_digit
from hallscope.operators.areas import with_area
from hallscope.operators.grids import aggregate_with_totals, format_key_label
from hallscope.plans.reports.unit_dates import FULL_MEASURES
from hallscope.schemas import COUNTER_COLUMNS
from hallscope.sinks.workbooks import Sheet, Workbooks
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import materialize

# A sheet must have few columns, so keys whose cardinality grows with hall size can only be row keys.
COLUMN_KEYS = (
    "play_date",
    "year",
    "month",
    "day",
    "weekday",
    "last_digit",
    "unit_last",
)
LINE_KEYS = ("model_name", "area", "unit_no", *COLUMN_KEYS)


def _validate_pivot_keys(line: Sequence[str], column: str) -> None:
    if column not in COLUMN_KEYS:
        raise ValueError(f"the column must be one of {COLUMN_KEYS}, not {column!r}")
    if not line or len(set(line) & set(LINE_KEYS) - {column}) != len(line):
        raise ValueError(
            f"the line must be some of {LINE_KEYS} besides the column, not {tuple(line)}"
        )


def rate_grid(
    spark: SparkSession,
    data: TableSource,
    *,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    family: str | None = None,
    period: Period | None = None,
    day_of_month: int | None = None,
    line: Sequence[str] = ("area", "model_name"),
    column: str = "weekday",
    totals: bool = True,
    newest_first: bool = False,
    sheet: str = "RATE_GRID",
) -> DataFrame:
    """Pivot each hall's sums, rates and mean medals by the given row and column keys, for ad hoc analysis.

    The row keys in ``line`` can be model_name, area, unit_no or any of the column keys: play_date, year, month,
    day, weekday, last_digit and unit_last. All models and dates are included unless filtered by ``family``,
    ``period`` or ``day_of_month``. Writes the named sheet, with all eight measures under each column header.
    """
    _validate_pivot_keys(line, column)
    tables = Tables(spark, data)
    results = tables.with_model(tables.results(period), family)
    if day_of_month is not None:
        results = results.filter(dayofmonth("play_date") == day_of_month)
    if "area" in line:
        results = with_area(results, tables["halls"], tables["area_maps"])
    sums = tables.of_known_halls(
        results.withColumns({**calendar_parts(), "unit_last": unit_last_digit()})
        .groupBy("hall_id", *line, column)
        .agg(count("*").alias("n_results"), *sum_columns(*COUNTER_COLUMNS))
    )
    if totals:
        sums = aggregate_with_totals(
            sums, line, column, ["n_results", *COUNTER_COLUMNS]
        )
    cells = materialize(sums).withColumns(
        {**rate_columns(), "mean_medals": col("medals") / col("n_results")}
    )
    measures = {**FULL_MEASURES, "MEAN_MEDALS": "mean_medals"}
    Workbooks(tables["halls"], out_dir).replace(
        run_date, Sheet(sheet, cells, line, column, measures, newest_first)
    )
    labels = (format_key_label(key).alias(f"{key}_label") for key in (*line, column))
    return cells.select("hall_id", *labels, "n_results", *measures.values())
